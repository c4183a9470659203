"""Dense row numbering in a global order without a single-task window.

Rows are range-partitioned on the order and sorted within each partition;
``monotonically_increasing_id`` then encodes (partition, position). The rows are
written once with both, because a second run could draw other range limits.
Adding the sizes of all earlier partitions (a table with one row per partition)
gives the global position. Only one shuffle, and no step moves all rows into one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import checkpoint

_LOW_BITS = 33


def dense_index(df: DataFrame, order: list[str], name: str = "idx",
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: the zero-based position of each row in ``order``.

    Ties in ``order`` are numbered in an arbitrary order; pass a unique order
    for a deterministic result.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    mid = F.monotonically_increasing_id()
    ranged = checkpoint(
        df.repartitionByRange(n, *order).sortWithinPartitions(*order)
        .withColumn("_mid", mid)
        .withColumn("_part", F.shiftright("_mid", _LOW_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOW_BITS) - 1)), "numbered")
    sizes = ranged.groupBy("_part").agg(F.count("*").alias("_size"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    return ranged.join(F.broadcast(offsets), "_part") \
        .withColumn(name, (F.col("_local") + F.col("_offset")).cast("long")) \
        .drop("_mid", "_part", "_local", "_offset")
