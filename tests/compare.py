"""Row-set comparison of a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ["expression_values", "specimens", "cohorts", "districts", "biopsies", "blooms",
          "typing_sessions", "keystrokes"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def same(a, b, rel: float = 1e-9) -> bool:
    """Equal values, floats within a relative tolerance, element-wise for sequences."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y, rel) for x, y in zip(a, b))
    return a == b


def same_rows(got: list[tuple], want: list[tuple]) -> bool:
    return len(got) == len(want) and all(same(g, w) for g, w in zip(got, want))


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, sorted([tuple(norm(x) for x in r) for r in df.collect()], key=_key)


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.sql(sql)
    return res.columns, sorted([tuple(norm(x) for x in r) for r in res.fetchall()], key=_key)
