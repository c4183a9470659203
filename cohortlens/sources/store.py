"""Writing result tables into the shared folder.

Each write goes to a fresh version folder under ``<shared>/tables/<name>/`` and
the caller reads that version back, so a rerun replaces the table a reader
sees without deleting anything another job may still read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortlens.session import table_location


def write_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and return the stored rows."""
    spark = df.sparkSession
    path = table_location(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)
