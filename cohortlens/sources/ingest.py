"""Ingest jobs: raw rows in, clean typed tables out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.numeric import null_tokens, parse_decimal
from cohortlens.sources.cells import latest_cells
from cohortlens.sources.store import write_table

SPECIMEN_NUMERIC = ["age_at_diagnosis", "age_at_initial_pathologic_diagnosis", "days_to_death",
                    "days_to_last_followup", "platelet_count", "ecog_score",
                    "tobacco_smoking_age_started"]


def clean_matrix(raw: DataFrame) -> DataFrame:
    """One row per (sample_id, feature) with the latest run's value and run count."""
    return latest_cells(raw, with_runs=True)


def ingest_expression(raw: DataFrame, table: str = "expression_clean") -> DataFrame:
    """Write the clean long matrix; a rerun writes a new version, never appends."""
    return write_table(clean_matrix(raw), table)


def type_specimens(meta: DataFrame, numeric: list[str] | None = None,
                   key: str = "sample_id") -> DataFrame:
    """Missing-value tokens become NULL in text fields; numeric fields become doubles."""
    numeric = SPECIMEN_NUMERIC if numeric is None else numeric
    cols = []
    for c in meta.columns:
        if c in numeric:
            cols.append(parse_decimal(c).alias(c))
        elif c == key:
            cols.append(F.col(c))
        else:
            cols.append(null_tokens(c).alias(c))
    return meta.select(*cols)


def ingest_specimens(meta: DataFrame, table: str = "specimens_typed") -> DataFrame:
    return write_table(type_specimens(meta), table)
