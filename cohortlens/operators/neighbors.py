"""Exact neighbour search by a grid-cell equi-join, and connected components.

Points are ``(id, v array<double>)``. A grid of side ``s`` is laid over at most
``MAX_GRID_DIMS`` coordinates; each query point is joined to the points of its
own and the adjacent cells (``3^g`` offsets). Any point outside those cells
differs by more than ``s`` in some gridded coordinate, so every pair within
distance ``s`` is found: the search is exact, and pairs further apart are
never formed. No cross join is used.

Connected components use min-label propagation with pointer jumping; the
labels are checkpointed every round so the lineage stays one round long.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import checkpoint, join_large

MAX_GRID_DIMS = 4


def sq_dist(a: Column, b: Column, width: int | None = None) -> Column:
    """Squared Euclidean distance of two equal-length double arrays.

    With the array ``width`` known, the sum is written out term by term, which
    whole-stage code generation compiles; otherwise it folds over the arrays.
    """
    if width is not None:
        terms = [(a[j] - b[j]) * (a[j] - b[j]) for j in range(width)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        return total
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0),
                       lambda acc, x: acc + x)


def distinct_vectors(points: DataFrame, keep: int, buckets: int = 256,
                     n: int | None = None) -> DataFrame:
    """``(vid, v, w, ids)``: each distinct vector of ``(id, v)`` rows, its row count
    ``w`` and its ``keep`` lowest ids (``vid`` the lowest).

    A vector repeated by a large share of the rows is never sorted in one task:
    its rows are split by a hash of the id into ``buckets`` groups, each group
    keeps its ``keep`` lowest ids, and the vector keeps the lowest of those
    (at most ``buckets * keep`` rows). Counts come from an aggregate combined
    map-side. ``n`` is the number of rows, if known.
    """
    by_bucket = Window.partitionBy("v", "_b").orderBy("id")
    low = points.select("id", "v", F.pmod(F.xxhash64("id"), F.lit(buckets)).alias("_b")) \
        .withColumn("_r", F.row_number().over(by_bucket)).where(F.col("_r") <= keep) \
        .groupBy("v").agg(F.slice(F.array_sort(F.collect_list("id")), 1, keep).alias("ids"))
    counts = points.groupBy("v").agg(F.count("*").alias("w"))
    return join_large(low, counts, "v", n=n).select(F.col("ids")[0].alias("vid"), "v", "w", "ids")


def grid_dims(points: DataFrame, d: int) -> list[int]:
    """The coordinates to grid on: all of them, or the highest-variance ones."""
    if d <= MAX_GRID_DIMS:
        return list(range(d))
    var = points.agg(*[F.var_pop(F.col("v")[j]).alias(f"s{j}") for j in range(d)]).first()
    ranked = sorted(range(d), key=lambda j: -(var[f"s{j}"] or 0.0))
    return sorted(ranked[:MAX_GRID_DIMS])


def _cell(v: Column, s: float, dims: list[int]) -> Column:
    return F.array(*[F.floor(v[j] / F.lit(s)).cast("long") for j in dims])


def grid_pairs(queries: DataFrame, points: DataFrame, s: float, dims: list[int],
               max_dist: float | None = None, width: int | None = None) -> DataFrame:
    """Pairs ``(qid, pid, d)`` of query and point within the adjacent cells.

    ``queries`` and ``points`` carry ``(id, v)`` plus any other columns, which
    come through prefixed ``q_`` and ``p_``. With ``max_dist``, only pairs at
    distance ``<= max_dist`` (which must not exceed ``s``) are kept. ``width``,
    the length of the vectors, lets the distance be compiled.
    """
    offsets = F.array(*[F.array(*[F.lit(o) for o in off])
                        for off in itertools.product((-1, 0, 1), repeat=len(dims))])
    q = queries.select(*[F.col(c).alias(f"q_{c}") for c in queries.columns])
    q = q.withColumn("_cell", F.explode(F.transform(
        offsets, lambda off: F.zip_with(_cell(F.col("q_v"), s, dims), off,
                                        lambda a, b: a + b))))
    p = points.select(*[F.col(c).alias(f"p_{c}") for c in points.columns]) \
        .withColumn("_cell", _cell(F.col("p_v"), s, dims))
    # Queries stand in up to 81 cells each, more than their table's size lets Spark expect, so
    # neither side is sent whole to every task.
    pairs = q.hint("merge").join(p, "_cell").drop("_cell")
    pairs = pairs.withColumn("d", F.sqrt(sq_dist(F.col("q_v"), F.col("p_v"), width)))
    if max_dist is not None:
        pairs = pairs.where(F.col("d") <= F.lit(max_dist))
    return pairs.withColumnRenamed("q_id", "qid").withColumnRenamed("p_id", "pid")


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, label)``: label is the smallest vertex id of the component.

    ``edges`` holds ``(src, dst)`` in both directions. Labels only
    fall, so the rounds end by themselves.
    """
    labels = checkpoint(vertices.select("id", F.col("id").alias("label")))
    while True:
        nbr = edges.join(labels.withColumnRenamed("id", "dst"), "dst") \
            .groupBy(F.col("src").alias("id")).agg(F.min("label").alias("nl"))
        step = labels.join(nbr, "id", "left") \
            .select("id", F.col("label").alias("old"),
                    F.least("label", F.coalesce("nl", "label")).alias("label"))
        jumped = step.join(step.select(F.col("id").alias("label"),
                                       F.col("label").alias("ll")), "label") \
            .select("id", F.least("label", "ll").alias("label"), "old")
        jumped = checkpoint(jumped.withColumn("changed", F.col("label") != F.col("old")))
        labels = jumped.select("id", "label")
        if jumped.where("changed").limit(1).count() == 0:
            return labels
