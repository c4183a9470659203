"""The tables behind box plots, scatter plots, pair grids and scoring grids.

Plots themselves are not drawn; each function returns the numbers a chart
would show, computed by Spark over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.stats import exact_percentiles, unpivot_columns


def box_stats(df: DataFrame, by: str, value: str = "value", whis: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier count per group.

    Pass 1 computes exact quartiles per group (``exact_percentiles``, which
    never holds a group's values in one buffer); pass 2 joins each value to its
    group's fences and takes the furthest values inside them. Whiskers never
    end inside the box.
    """
    v = F.col(value)
    fences = exact_percentiles(df.where(v.isNotNull()), [by], value, [0.25, 0.5, 0.75],
                               ["q1", "median", "q3"])
    fences = fences.withColumn("_lo", F.col("q1") - whis * (F.col("q3") - F.col("q1"))) \
        .withColumn("_hi", F.col("q3") + whis * (F.col("q3") - F.col("q1")))
    joined = df.where(v.isNotNull()).select(by, v.alias("_v")).join(fences, by)
    # A value lies outside the final whiskers exactly when it lies outside the
    # fences, so the outlier count needs no third pass.
    outside = (F.col("_v") < F.col("_lo")) | (F.col("_v") > F.col("_hi"))
    w = joined.groupBy(by, "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("_wl"),
        F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("_wh"),
        F.count_if(outside).alias("n_outliers"))
    return w.select(by, "n", "q1", "median", "q3",
                    F.least(F.col("q1"), F.coalesce("_wl", "q1")).alias("whisker_low"),
                    F.greatest(F.col("q3"), F.coalesce("_wh", "q3")).alias("whisker_high"),
                    "n_outliers")


def box_stats_by_column(df: DataFrame, columns: list[str], whis: float = 1.5) -> DataFrame:
    """``box_stats`` for each named numeric column."""
    long = unpivot_columns(df, columns)
    return box_stats(long, "column", "value", whis)


def box_outliers(df: DataFrame, columns: list[str], key: str = "id",
                 whis: float = 1.5) -> DataFrame:
    """Rows a box plot draws as outlier points, with the side they fall on."""
    long = unpivot_columns(df, columns, key=[key])
    stats = box_stats(long, "column", "value", whis).select("column", "whisker_low", "whisker_high")
    j = long.join(stats, "column")
    side = F.when(F.col("value") < F.col("whisker_low"), F.lit("low")) \
        .when(F.col("value") > F.col("whisker_high"), F.lit("high"))
    return j.select("column", key, "value", side.alias("side")).where(F.col("side").isNotNull())


def equal_width_bin(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """floor((v - lo) / (hi - lo) * bins), the maximum in the last bin, 0 when hi = lo."""
    raw = F.floor((v - lo) / (hi - lo) * F.lit(bins)).cast("int")
    return F.when(hi == lo, F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1)))


def _ranges(df: DataFrame, columns: list[str]) -> dict[str, tuple[Column, Column]]:
    """Per-column (min, max) as scalar subqueries; Spark merges them into one scan."""
    agg = df.agg(*[F.min(c).alias(f"lo_{i}") for i, c in enumerate(columns)],
                 *[F.max(c).alias(f"hi_{i}") for i, c in enumerate(columns)])
    return {c: (agg.select(f"lo_{i}").scalar(), agg.select(f"hi_{i}").scalar())
            for i, c in enumerate(columns)}


def scatter_bins(df: DataFrame, x: str, y: str, hue: str, bins: int = 50) -> DataFrame:
    """Counts per (x bin, y bin, class) over equal-width bins of the observed ranges."""
    r = _ranges(df, [x, y])
    bx = equal_width_bin(F.col(x), *r[x], bins).alias("bx")
    by = equal_width_bin(F.col(y), *r[y], bins).alias("by")
    return df.select(bx, by, F.col(hue).alias("hue")).groupBy("bx", "by", "hue").count()


def pair_bins(df: DataFrame, columns: list[str], cls: str, bins: int = 20) -> DataFrame:
    """Binned counts for every ordered feature pair (diagonal included) per class.

    Each row is binned once; the d*d pairs are exploded from the binned row and
    counted with map-side partial aggregation.
    """
    r = _ranges(df, columns)
    binned = df.select(F.col(cls), F.array(*[equal_width_bin(F.col(c), *r[c], bins)
                                             for c in columns]).alias("b"))
    d = len(columns)
    pairs = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"),
                               F.col("b")[i].alias("bi"), F.col("b")[j].alias("bj"))
                      for i in range(d) for j in range(d)])
    return binned.select(F.col(cls), F.inline(pairs)).groupBy("i", "j", "bi", "bj", cls).count() \
        .select("i", "j", "bi", "bj", cls, "count")


def spaced(i: Column, lo: Column, hi: Column, n: int) -> Column:
    """The i-th of n evenly spaced points from lo to hi, the last exactly hi."""
    if n == 1:
        return lo.cast("double")
    step = lo + i.cast("double") * (hi - lo) / F.lit(float(n - 1))
    return F.when(i == n - 1, hi).otherwise(step).cast("double")


def linspace(spark: SparkSession, lo: Column, hi: Column, n: int) -> DataFrame:
    """``(i, x)`` for n evenly spaced points, both ends included."""
    return spark.range(n).select(F.col("id").cast("int").alias("i"),
                                 spaced(F.col("id"), lo, hi, n).alias("x"))


def feature_grid(df: DataFrame, x: str, y: str, n: int = 300) -> DataFrame:
    """A flattened n-by-n mesh over the observed ranges; x varies fastest.

    Generated with ``spark.range`` so the mesh is split across tasks.
    """
    spark = df.sparkSession
    r = _ranges(df, [x, y])
    g = spark.range(n * n).select(
        F.col("id"), (F.col("id") % n).cast("int").alias("ix"),
        (F.col("id") / n).cast("long").cast("int").alias("iy"))
    return g.select("id", "ix", "iy", spaced(F.col("ix"), *r[x], n).alias("x"),
                    spaced(F.col("iy"), *r[y], n).alias("y"))
