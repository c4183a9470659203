"""Profiles and grouped summaries.

All statistics of one grouping are computed in a single ``agg`` so that the
input is scanned and shuffled once. Quartiles are exact (``percentile``
interpolates at p*(n-1)); ``approx_quantiles`` is the bounded-memory variant
for very large groups.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.numeric import parse_decimal


def _value_stats(v: Column) -> list[Column]:
    q = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return [F.count(v).alias("count"), F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("std"), F.min(v).alias("min"), q.alias("_q"),
            F.max(v).alias("max")]


def describe_by(df: DataFrame, by: str, value: str = "value") -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per group."""
    out = df.groupBy(by).agg(*_value_stats(F.col(value)))
    return out.select(by, "count", "mean", "std", "min",
                      F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("q75"), "max")


def matrix_shape(raw: DataFrame) -> DataFrame:
    """Rows, distinct cells, features and samples, and NULL-or-NaN values."""
    per_cell = raw.groupBy("sample_id", "feature").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("value").isNull() | F.isnan("value")).alias("nulls"))
    return per_cell.agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.count("*").alias("n_cells"),
        F.count_distinct("feature").alias("n_features"),
        F.count_distinct("sample_id").alias("n_samples"),
        F.sum("nulls").cast("long").alias("n_null_values"))


def unpivot_columns(df: DataFrame, columns: list[str], key: list[str] | None = None,
                    name: str = "column", value: str = "value",
                    with_position: bool = False) -> DataFrame:
    """Long ``(key..., column[, position], value)`` rows for the named columns."""
    key = key or []
    items = []
    for i, c in enumerate(columns):
        fields = [F.lit(c).alias(name), F.col(f"`{c}`").alias(value)]
        if with_position:
            fields.insert(1, F.lit(i).alias("position"))
        items.append(F.struct(*fields))
    return df.select(*key, F.inline(F.array(*items)))


def column_info(df: DataFrame) -> DataFrame:
    """Position, name, Spark type name and non-NULL count of each column."""
    cols = df.columns
    counts = df.agg(F.count("*").alias("_n"),
                    *[F.count(F.col(f"`{c}`")).alias(f"_c{i}") for i, c in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(c).alias("name"),
                              F.lit(df.schema[c].dataType.simpleString()).alias("type"),
                              F.col(f"_c{i}").alias("non_null"))
                     for i, c in enumerate(cols)])
    return counts.select(F.inline(rows), F.col("_n").alias("n_rows"))


def describe_text_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, unique, top and freq of every text column (ties to the smaller value)."""
    spark = df.sparkSession
    columns = columns or df.columns
    long = unpivot_columns(df, columns).where(F.col("value").isNotNull())
    per_value = long.groupBy("column", "value").count()
    summary = per_value.groupBy("column").agg(
        F.sum("count").cast("long").alias("count"),
        F.count("*").alias("unique"),
        F.min_by(F.struct("value", "count"), F.struct(-F.col("count"), F.col("value"))).alias("t"))
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)],
                                  "column string, _pos int")
    out = names.join(summary, "column", "left")
    return out.select("column", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                      F.coalesce("unique", F.lit(0)).cast("long").alias("unique"),
                      F.col("t.value").alias("top"), F.col("t.count").cast("long").alias("freq"))


def describe_numeric_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of every named numeric column."""
    v = F.col("value")
    long = unpivot_columns(df.select(*[F.col(f"`{c}`").cast("double").alias(c) for c in columns]), columns)
    summary = exact_percentiles(
        long, ["column"], "value", [0.25, 0.5, 0.75], ["q25", "median", "q75"],
        (F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
         F.max(v).alias("max")))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return names.join(summary, "column", "left").select(
        "column", F.coalesce("n", F.lit(0)).cast("long").alias("count"), "mean", "std", "min",
        "q25", "median", "q75", "max")


def _join_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL, keeping one copy of each key."""
    r = right.select(*[F.col(k).alias(f"_key_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_key_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_key_{k}" for k in keys])


def _counted(value: str, n: Column) -> Column:
    return F.struct(F.col(value).cast("double").alias("v"), n.cast("long").alias("n"))


def _value_at(counted: Column, below: Column, rank: Column) -> Column:
    """The value at a zero-based rank, from sorted ``(v, n)`` pairs with ``below`` values before."""
    state = lambda seen, x: F.struct(seen.cast("long").alias("seen"), x.cast("double").alias("x"))
    return F.aggregate(
        counted, state(below, F.lit(None)),
        lambda acc, e: state(acc.seen + e.n,
                             F.when(acc.x.isNull() & (acc.seen + e.n > rank), e.v).otherwise(acc.x)),
        lambda acc: acc.x)


def exact_percentiles(df: DataFrame, keys: list[str], value: str, probs: list[float],
                      names: list[str], extra: tuple[Column, ...] = (),
                      accuracy: int = 10000) -> DataFrame:
    """Exact percentiles per group, without gathering a group's values in one buffer.

    Returns ``keys``, ``n`` (non-null values), the ``extra`` aggregates and one
    column per probability, interpolated at ``p * (n - 1)`` like ``percentile``.

    1. A sketch (``percentile_approx``, rank error at most ``n / accuracy``)
       gives values just below and above each wanted rank.
    2. A second pass counts the values under the lower one and gathers only
       the distinct values between the two with their counts, plus the nearest
       value on either side. Equal values are counted before the shuffle.
    3. The two order statistics around the rank are read from the running
       counts. A bracket that misses them fails the query rather than
       returning an approximate value.

    Groups that grow with the data (a feature across all samples) therefore
    cost a sketch and a thin slice each, where ``percentile`` would hold every
    value of the group in one task.
    """
    v = F.col(value)
    margin = 5.0 / accuracy
    cuts = [max(0.0, p - margin) for p in probs] + [min(1.0, p + margin) for p in probs]
    sketch = df.groupBy(*keys).agg(F.count(v).alias("n"), *extra,
                                   F.percentile_approx(v, cuts, accuracy).alias("_b"))
    spans = [(F.col("_b")[i], F.col("_b")[len(probs) + i]) for i in range(len(probs))]
    inside = [(v >= lo) & (v <= hi) for lo, hi in spans]
    counts, slices = [F.count("*").alias("_m")], []
    for i, (lo, hi) in enumerate(spans):
        counts += [F.count_if(v < lo).alias(f"_c{i}"), F.min(inside[i]).alias(f"_i{i}"),
                   F.max(F.when(v < lo, v)).alias(f"_l{i}"), F.min(F.when(v > hi, v)).alias(f"_h{i}")]
        slices += [F.sum(f"_c{i}").alias(f"_c{i}"), F.max(f"_l{i}").alias(f"_l{i}"),
                   F.min(f"_h{i}").alias(f"_h{i}"),
                   F.array_sort(F.collect_list(F.when(F.col(f"_i{i}"), _counted("_x", F.col("_m")))))
                   .alias(f"_w{i}")]
    sliced = _join_keys(df.where(v.isNotNull()), sketch.select(*keys, "_b"), keys) \
        .groupBy(*keys, F.when(reduce(Column.__or__, inside), v).alias("_x")).agg(*counts) \
        .groupBy(*keys).agg(*slices)
    out = _join_keys(sketch, sliced, keys, "left")
    n = F.col("n")
    cols = []
    for i, (p, name) in enumerate(zip(probs, names)):
        pos = (n - 1).cast("double") * F.lit(p)
        k0, k1 = F.floor(pos), F.ceil(pos)
        # The sketch's own rank convention can sit one rank off p * (n - 1), so
        # the nearest values just outside the bracket are added to it.
        w = F.filter(F.concat(F.array(_counted(f"_l{i}", F.lit(1))), f"_w{i}",
                              F.array(_counted(f"_h{i}", F.lit(1)))), lambda e: e.v.isNotNull())
        below = F.col(f"_c{i}") - F.when(F.col(f"_l{i}").isNotNull(), 1).otherwise(0)
        x0, x1 = _value_at(w, below, k0), _value_at(w, below, k1)
        picked = F.when(k1 == k0, x0).otherwise((k1 - pos) * x0 + (pos - k0) * x1)
        found = (k0 >= below) & x1.isNotNull()
        cols.append(F.when(n == 0, F.lit(None).cast("double")).when(found, picked).otherwise(
            F.raise_error(F.lit(f"percentile {p}: the sketch bracket missed the rank"))
            .cast("double")).alias(name))
    return out.select(*keys, "n", *[e for e in sketch.columns if e not in (*keys, "n", "_b")],
                      *cols)


def feature_summary(cells: DataFrame, stat: str) -> DataFrame:
    """Per-feature ``n`` and one of ``mean``, ``variance`` or ``median``.

    The median is exact but never gathers a feature's values in one task
    (``exact_percentiles``): a feature's group grows with the number of samples.
    """
    v = F.col("value")
    if stat == "median":
        return exact_percentiles(cells, ["feature"], "value", [0.5], ["median"])
    exprs = {"mean": F.avg(v), "variance": F.var_samp(v)}
    return cells.groupBy("feature").agg(F.count(v).alias("n"), exprs[stat].alias(stat))


def approx_quantiles(cells: DataFrame, probs=(0.25, 0.5, 0.75), accuracy: int = 10000,
                     names=("q25", "median", "q75")) -> DataFrame:
    """Per-feature quantiles from a bounded-size sketch; each is an actual value.

    The rank error is at most ``n / accuracy``; memory per group does not grow
    with the group.
    """
    v = F.col("value")
    q = F.percentile_approx(v, list(probs), accuracy)
    out = cells.groupBy("feature").agg(F.count(v).alias("n"), q.alias("_q"))
    return out.select("feature", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def column_ranges(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(feature, min, max)`` for each named column in one pass."""
    agg = df.agg(*[F.struct(F.min(c).alias("min"), F.max(c).alias("max")).alias(c)
                   for c in columns])
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"{c}.min").alias("min"),
                              F.col(f"{c}.max").alias("max")) for c in columns])
    return agg.select(F.inline(rows))


def group_value_counts(df: DataFrame, by: str, col: str) -> DataFrame:
    """Counts of each value within each group, ranked largest first (ties by value)."""
    counts = df.where(F.col(by).isNotNull() & F.col(col).isNotNull()).groupBy(by, col).count()
    w = Window.partitionBy(by).orderBy(F.desc("count"), F.col(col))
    return counts.withColumn("rank", F.row_number().over(w))


def group_mean_numeric(df: DataFrame, by: str, col: str) -> DataFrame:
    """Mean of a text field coerced to numbers, per non-NULL group; all-NULL groups stay."""
    age = parse_decimal(col, allow_infinity=False)
    return df.where(F.col(by).isNotNull()).groupBy(by).agg(
        F.count("*").alias("n_rows"), F.count(age).alias("n_age"), F.avg(age).alias("mean_age"))


def group_completeness(df: DataFrame, by: str, names: DataFrame | None = None,
                       name_col: str = "cancer_type_full") -> DataFrame:
    """Non-NULL fraction of every other field per group, with the group's full name."""
    fields = [c for c in df.columns if c != by]
    agg = df.where(F.col(by).isNotNull()).groupBy(by).agg(
        F.count("*").alias("n_rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"_c{i}") for i, c in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"_c{i}").alias("_nn"))
                     for i, c in enumerate(fields)])
    long = agg.select(by, "n_rows", F.inline(rows)) \
        .withColumn("frac_non_null", F.col("_nn") / F.col("n_rows")).drop("_nn")
    if names is not None:
        long = long.join(names.select(by, name_col), by, "left")
    else:
        long = long.withColumn(name_col, F.lit(None).cast(T.StringType()))
    return long.select(by, name_col, "field", "n_rows", "frac_non_null")
