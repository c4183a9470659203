"""A keyed table that takes upserts without rewriting or deleting files.

Rows live under ``<path>/version=<n>/``. A merge appends one new version per
incoming batch holding only the rows that change the table (new keys, or keys
whose row the batch replaces); the current table is the latest version of
each key. Readers therefore never see a half-applied merge, a rerun of a
merge that changes nothing writes nothing, and earlier versions stay readable
until an operator compacts them. This is the merge-on-read layout that table
formats such as Delta or Iceberg provide; it needs only Parquet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from cohortlens.session import shared_dir


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, key: list[str]):
        self.spark, self.path, self.key = spark, path.rstrip("/"), list(key)

    @classmethod
    def in_shared_dir(cls, spark: SparkSession, name: str, key: list[str]) -> "KeyedTable":
        """A new, empty table under the shared folder."""
        return cls(spark, f"{shared_dir(spark)}/tables/{name}/{uuid.uuid4().hex}", key)

    def _stored(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException:
            return None

    def latest_version(self) -> int:
        stored = self._stored()
        if stored is None:
            return 0
        v = stored.agg(F.max("version")).first()[0]
        return int(v) if v is not None else 0

    def current(self) -> DataFrame:
        """The table as of its latest version: one row per key."""
        stored = self._stored()
        if stored is None:
            raise FileNotFoundError(f"no table at {self.path}")
        cols = [c for c in stored.columns if c not in self.key and c != "version"]
        latest = stored.groupBy(*self.key).agg(
            F.max_by(F.struct(*cols), F.col("version")).alias("_r"))
        return latest.select(*self.key, "_r.*")

    def merge(self, incoming: DataFrame, order: list[str] | None = None,
              batch_col: str | None = None) -> int:
        """Upsert ``incoming``; returns the number of versions written.

        With ``order``, an incoming row replaces the stored one only when its
        ``order`` columns are greater (a later load wins); within a batch the
        greatest row of each key is taken. Without it, an incoming row replaces
        the stored one whenever it differs. With ``batch_col``, incoming rows
        are applied as successive batches in ascending ``batch_col`` order, all
        in one job.
        """
        value_cols = [c for c in incoming.columns if c not in self.key and c != batch_col]
        stored = self._stored()
        base = self.latest_version()
        if batch_col is None:
            incoming = incoming.withColumn("_batch", F.lit(1))
            batches = [1]
        else:
            incoming = incoming.withColumnRenamed(batch_col, "_batch")
            batches = [r[0] for r in incoming.select("_batch").distinct().orderBy("_batch")
                       .collect()]
        ordinal = {b: i + 1 for i, b in enumerate(batches)}
        rank_map = F.create_map(*[x for b, i in ordinal.items() for x in (F.lit(b), F.lit(i))])
        cand = incoming.select(*self.key, *value_cols,
                               F.element_at(rank_map, F.col("_batch")).alias("_ord"))
        if stored is not None:
            cur = self.current().select(*self.key, *value_cols).withColumn("_ord", F.lit(0))
            cand = cand.unionByName(cur)
        rows = Window.partitionBy(*self.key)
        if order:
            # both windows share one sort: the greatest row of each batch, then the best of earlier ones
            later = F.lead("_ord").over(rows.orderBy("_ord", *order))
            cand = cand.withColumn("_next", later).where("_next is null or _next > _ord").drop("_next")
            best_before = F.max(F.struct(*order)).over(
                rows.orderBy("_ord").rangeBetween(Window.unboundedPreceding, -1))
            keep = best_before.isNull() | (F.struct(*order) > best_before)
        else:
            prev = F.lag(F.struct(*value_cols)).over(rows.orderBy("_ord"))
            keep = prev.isNull() | ~F.struct(*value_cols).eqNullSafe(prev)
        changed = cand.withColumn("_keep", keep).where((F.col("_ord") > 0) & F.col("_keep")) \
            .withColumn("version", F.col("_ord") + F.lit(base)).drop("_ord", "_keep")
        # a version's rows come together first, else every task writes a file for every version
        changed.hint("rebalance", "version").write.mode("append").partitionBy("version").parquet(self.path)
        return len(batches)

    def merge_first(self, incoming: DataFrame, order: Column) -> None:
        """Upsert ``incoming`` so that each key keeps the row that sorts first in ``order``.

        The result does not depend on how rows are cut into merges, and merging rows
        again writes nothing. Stored rows are read only for the keys that come in.
        """
        cols = [c for c in incoming.columns if c not in self.key]
        rows, stored, version = incoming.withColumn("_new", F.lit(1)), self._stored(), 1
        if stored is not None:
            version += self.latest_version()
            keys = incoming.select(*[F.col(k).alias(f"_in_{k}") for k in self.key])
            same = [F.col(k).eqNullSafe(F.col(f"_in_{k}")) for k in self.key]
            rows = rows.unionByName(stored.join(keys, same, "left_semi").drop("version")
                                    .withColumn("_new", F.lit(0)))
        first = F.min_by(F.struct(*cols, "_new"), F.struct(order, "_new"))
        rows.groupBy(*self.key).agg(first.alias("_r")).select(*self.key, "_r.*") \
            .where("_new = 1").drop("_new").withColumn("version", F.lit(version)) \
            .write.mode("append").partitionBy("version").parquet(self.path)
