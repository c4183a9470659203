"""Reference SQL (DuckDB dialect) that states what several jobs return.

Each ``sql/<name>.sql`` file is one SELECT over views named like the stored
tables. The files are used as independent checks of the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
