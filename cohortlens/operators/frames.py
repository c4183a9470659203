"""Selection, reshaping and key-based joins over the long matrix and metadata.

The matrix is kept long, ``(sample_id, feature, value)``, so that no plan grows
with the number of samples; wide forms are built only for an explicit,
bounded list of features.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)


def first_positions(names: list[str]) -> list[tuple[str, int]]:
    """Distinct names with the zero-based position of their first occurrence."""
    seen: dict[str, int] = {}
    for i, name in enumerate(names):
        seen.setdefault(name, i)
    return list(seen.items())


def wanted_frame(spark: SparkSession, names: list[str]) -> DataFrame:
    """A small ``(feature, ord)`` frame for a requested name list."""
    schema = T.StructType([T.StructField("feature", T.StringType(), False),
                           T.StructField("ord", T.IntegerType(), False)])
    return spark.createDataFrame(first_positions(names), schema)


def smallest_features(cells: DataFrame, n: int = 5) -> list[str]:
    """The ``n`` smallest distinct feature names in code-point order.

    A top-k over the distinct names: only ``n`` strings reach the Spark driver.
    """
    rows = cells.select("feature").distinct().orderBy("feature").limit(n).collect()
    return [r["feature"] for r in rows]


def filter_cohort(meta: DataFrame, value: str, col: str = "cancer_type") -> DataFrame:
    """Ids of samples whose ``col`` equals ``value`` exactly."""
    return meta.where(F.col(col) == F.lit(value)).select("sample_id")


def select_columns(df: DataFrame, names: list[str], key: str | None = None) -> DataFrame:
    """Project named columns in the requested order; an unknown name raises."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"columns not in table: {missing}")
    cols = ([key] if key else []) + list(names)
    return df.select(*[F.col(f"`{c}`") for c in cols])


def filter_features(cells: DataFrame, wanted: list[str]) -> DataFrame:
    """Cells of the wanted features with the first request position as ``ord``.

    The ``isin`` filter reaches the Parquet scan; the request list is joined as
    a broadcast, its size being that of the parameter list.
    """
    spark = cells.sparkSession
    wf = wanted_frame(spark, wanted)
    kept = cells.where(F.col("feature").isin(list(dict.fromkeys(wanted))))
    return kept.join(F.broadcast(wf), "feature").select("feature", "ord", "sample_id", "value")


def missing_features(cells: DataFrame, wanted: list[str]) -> DataFrame:
    """Requested names that match no feature byte for byte, with first position."""
    spark = cells.sparkSession
    wf = wanted_frame(spark, wanted)
    present = cells.where(F.col("feature").isin(list(dict.fromkeys(wanted)))) \
        .select("feature").distinct()
    return wf.join(present, "feature", "left_anti").select("feature", "ord")


def decode_labels(df: DataFrame, col: str, mapping: dict[int, str],
                  out: str = "class_name") -> DataFrame:
    """Map codes to names; an unmapped code or NULL makes the job fail."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    lookup = F.create_map(*pairs)
    code = F.col(col)
    name = F.try_element_at(lookup, code)
    checked = F.when(code.isNull(), F.raise_error(F.lit(f"unknown {col} code: NULL"))) \
        .when(name.isNull(), F.raise_error(F.concat(F.lit(f"unknown {col} code: "),
                                                   code.cast("string")))) \
        .otherwise(name)
    return df.withColumn(out, checked)


def swap_labels(df: DataFrame, col: str, a: int, b: int, out: str = "swapped") -> DataFrame:
    """Exchange ids ``a`` and ``b`` at once; other ids and NULL are unchanged."""
    c = F.col(col)
    return df.withColumn(out, F.when(c == a, F.lit(b)).when(c == b, F.lit(a)).otherwise(c)
                         .cast(df.schema[col].dataType))


def transpose_features(cells: DataFrame, wanted: list[str]) -> DataFrame:
    """One row per sample with a wanted cell: ``features`` and aligned ``values``.

    Cells are gathered per sample into a map bounded by the request list, then
    read out in request order; no plan width depends on the list.
    """
    names = F.array(*[F.lit(n) for n in wanted]) if wanted else F.array().cast("array<string>")
    kept = cells.where(F.col("feature").isin(list(dict.fromkeys(wanted))))
    per_sample = kept.groupBy("sample_id").agg(
        F.map_from_entries(F.collect_list(F.struct("feature", "value"))).alias("m"))
    return per_sample.select(
        "sample_id",
        names.alias("features"),
        F.transform(names, lambda f: F.try_element_at(F.col("m"), f)).alias("values"))


def _fail_on(absent: DataFrame, what: str, named: int = 5) -> None:
    """Raise if any sample is absent, naming the first few."""
    first = [r["sample_id"] for r in absent.select("sample_id").orderBy("sample_id").limit(named + 1).collect()]
    if first:
        more = f" and more, {absent.count()} in all" if len(first) > named else ""
        raise KeyError(f"requested samples have no {what}: {', '.join(map(str, first[:named]))}{more}")


def subset_samples(cells: DataFrame, keys: DataFrame, strict: bool = False) -> DataFrame:
    """Cells whose sample is in ``keys``, plus the count of keys without cells.

    ``strict=True`` raises when a requested sample has no cells.
    """
    keys = keys.select("sample_id").distinct()
    kept = cells.join(keys, "sample_id", "left_semi")
    absent = keys.join(cells.select("sample_id").distinct(), "sample_id", "left_anti")
    n_missing = absent.agg(F.count("*").alias("n_missing_samples"))
    if strict:
        _fail_on(absent, "measurements")
    return kept.withColumn("n_missing_samples", n_missing.scalar())


def lookup_samples(meta: DataFrame, keys: DataFrame, columns: list[str],
                   strict: bool = False) -> DataFrame:
    """Metadata rows for a ``(sample_id, ord)`` key list; repeated keys repeat rows.

    ``strict=True`` raises when a requested sample has no metadata row.
    """
    if strict:
        _fail_on(keys.join(meta, "sample_id", "left_anti").select("sample_id").distinct(), "metadata")
    return keys.join(meta.select("sample_id", *columns), "sample_id") \
        .select("ord", "sample_id", *columns)


def merge_on_key(left: DataFrame, right: DataFrame, key: str = "sample_id",
                 suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Inner join on ``key``; other clashing names get the suffixes."""
    clash = (set(left.columns) & set(right.columns)) - {key}
    lsel = [F.col(c).alias(c + suffixes[0]) if c in clash else F.col(c) for c in left.columns]
    rsel = [F.col(c).alias(c + suffixes[1]) if c in clash else F.col(c) for c in right.columns]
    return left.select(*lsel).join(right.select(*rsel), key, "inner")


def attach_labels(df: DataFrame, labels: DataFrame, key: str = "id",
                  label: str = "label", out: str = "cluster") -> DataFrame:
    """Left join a label column by key; rows without a label get NULL."""
    return df.join(labels.select(key, F.col(label).alias(out)), key, "left")


def labeled_dataset(df: DataFrame, id_col: str, features: list[str], label: str) -> DataFrame:
    """``(id, features array<double>, label, feature_names)`` in fixed order."""
    return df.select(
        F.col(id_col).alias("id"),
        F.array(*[F.col(c).cast("double") for c in features]).alias("features"),
        F.col(label).cast("double").alias("label"),
        F.array(*[F.lit(c) for c in features]).alias("feature_names"))


def head(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in an explicit order, numbered ``rank`` from 1.

    A top-k (``TakeOrderedAndProject``); the numbering window sees only ``n`` rows.
    """
    top = df.orderBy(*order_by).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
