"""Exact DBSCAN on Spark.

Equal points are one vector with a weight. Vectors are dealt to cells so small
that all points of a cell are neighbours. A cell whose weights reach
``min_samples`` is dense: all its vectors are core and connected, and none of
the pairs among them is formed. Only the few vectors of the other cells are
compared with the points around them.

Two dense cells are connected if any of their vectors are within ``eps``. Their
middlemost vectors settle that for most; only cells that are still in different
clusters then are searched for a close pair, among the vectors that lie within
``eps`` of the other cell. Components are labelled by their smallest core row id and
numbered from 0 in that order. A non-core vector within ``eps`` of a core takes
the lowest cluster number among its core neighbours; the rest is noise (-1).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.neighbors import connected_components, grid_dims, grid_pairs, sq_dist
from cohortlens.operators.numbering import dense_index
from cohortlens.session import checkpoint


def _gap(a: Column, b: Column, width: int) -> Column:
    """Squared distance, in cell sides, of the nearest corners of two cells."""
    sides = [F.greatest(F.abs(a[j] - b[j]) - 1, F.lit(0.0)) for j in range(width)]
    return sum((s * s for s in sides[1:]), sides[0] * sides[0])


def _to_cell(v: Column, cell: Column, side: float, width: int) -> Column:
    """Squared distance of a vector from the nearest point of a cell."""
    out = [F.greatest(cell[j] * side - v[j], v[j] - (cell[j] + 1) * side, F.lit(0.0)) for j in range(width)]
    return sum((s * s for s in out[1:]), out[0] * out[0])


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"),
                                                               F.col("src").alias("dst")))


def dbscan(df: DataFrame, cols: list[str], eps: float = 0.6, min_samples: int = 5,
           key: str = "id") -> DataFrame:
    """``(id, cluster, is_core)`` for every row whose coordinates are all finite numbers."""
    width = len(cols)
    side = eps / math.sqrt(width) * (1 - 1e-9)
    pts = df.select(F.col(key).alias("rid"), F.array(*[F.col(c).cast("double") for c in cols]).alias("v")) \
        .where(F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    vecs = pts.groupBy("v").agg(F.min("rid").alias("id"), F.count("*").alias("w")) \
        .withColumn("cell", F.transform("v", lambda x: F.floor(x / side).cast("double")))
    vecs = checkpoint(vecs, "vectors")
    middle = F.struct(sq_dist(F.col("v"), F.transform("cell", lambda c: (c + 0.5) * side), width), "id", "v")
    cells = checkpoint(vecs.groupBy("cell").agg(
        F.min("id").alias("id"), (F.sum("w") >= min_samples).alias("dense"),
        F.min(middle)["v"].alias("middle")), "cells")
    spots = cells.select("id", F.col("cell").alias("v"), "dense", "middle")
    reach = 1.0 + math.isqrt(width)
    near = checkpoint(grid_pairs(spots, spots, reach, grid_dims(spots, width), width=width)
                      .where(_gap(F.col("q_v"), F.col("p_v"), width) <= width)
                      .select("qid", "pid", "q_dense", "p_dense", F.col("q_v").alias("q_cell"),
                              F.col("p_v").alias("p_cell"), "q_middle", "p_middle"), "near_cells")

    # vectors of the cells that are not dense, with all vectors within eps
    node = F.when(F.col("p_dense"), F.col("pid")).otherwise(F.col("p.id"))
    pairs = checkpoint(
        near.where("not q_dense").select("q_cell", "p_cell", "pid", "p_dense")
        .join(vecs.select(F.col("cell").alias("q_cell"), F.col("id").alias("src"), F.col("v").alias("q")), "q_cell")
        .join(vecs.select(F.col("cell").alias("p_cell"), F.struct("id", "v", "w").alias("p")), "p_cell")
        .where(F.sqrt(sq_dist(F.col("q"), F.col("p.v"), width)) <= eps)
        .groupBy("src", node.alias("dst"), "p_dense").agg(F.sum("p.w").alias("w")), "pairs")
    thin = checkpoint(pairs.groupBy("src").agg((F.sum("w") >= min_samples).alias("is_core")), "thin")
    core = thin.where("is_core").select("src")
    nodes = core.select(F.col("src").alias("id")).unionByName(cells.where("dense").select("id"))
    reached = pairs.join(nodes.select(F.col("id").alias("dst")), "dst", "left_semi")

    dense = near.where("q_dense and p_dense and qid < pid")
    met = dense.where(F.sqrt(sq_dist(F.col("q_middle"), F.col("p_middle"), width)) <= eps) \
        .select(F.col("qid").alias("src"), F.col("pid").alias("dst"))
    labels = connected_components(nodes, checkpoint(
        _both_ways(reached.join(core, "src", "left_semi").unionByName(met, allowMissingColumns=True)), "links"))

    side_of = lambda c: labels.select(F.col("id").alias(f"{c}id"), F.col("label").alias(c))
    apart = checkpoint(dense.join(side_of("q"), "qid").join(side_of("p"), "pid").where("q != p")
                       .select("q", "p", "q_cell", "p_cell"), "apart")
    if apart.limit(1).count():
        rim = lambda own, other: apart.join(vecs.select(F.col("cell").alias(own), "v"), own).where(
            _to_cell(F.col("v"), F.col(other), side, width) <= eps * eps * (1 + 1e-9))
        close = rim("q_cell", "p_cell").withColumnRenamed("v", "a").join(
            rim("p_cell", "q_cell").select("q_cell", "p_cell", F.col("v").alias("b")), ["q_cell", "p_cell"]) \
            .where(F.sqrt(sq_dist(F.col("a"), F.col("b"), width)) <= eps) \
            .select(F.col("q").alias("src"), F.col("p").alias("dst")).distinct()
        joined = connected_components(labels.select(F.col("label").alias("id")).distinct(),
                                      checkpoint(_both_ways(close), "links"))
        labels = labels.join(joined.select(F.col("id").alias("label"), F.col("label").alias("last")), "label") \
            .select("id", F.col("last").alias("label"))
    numbers = dense_index(labels.select("label").distinct(), ["label"], "cluster")
    clusters = checkpoint(labels.join(numbers, "label").select("id", "cluster"), "clusters")

    border = reached.join(thin.where("not is_core"), "src", "left_semi") \
        .join(clusters.withColumnRenamed("id", "dst"), "dst").groupBy("src").agg(F.min("cluster").alias("edge"))
    home = cells.where("dense").join(clusters, "id").select("cell", F.col("cluster").alias("home"))
    per_vec = vecs.select("v", "id", "cell").join(home, "cell", "left") \
        .join(thin.withColumnRenamed("src", "id"), "id", "left") \
        .join(clusters.join(core.withColumnRenamed("src", "id"), "id", "left_semi"), "id", "left") \
        .join(border.withColumnRenamed("src", "id"), "id", "left") \
        .select("v", F.coalesce("home", "cluster", "edge", F.lit(-1)).cast("int").alias("cluster"),
                F.coalesce("is_core", F.lit(True)).alias("is_core"))
    return pts.join(per_vec, "v").select(F.col("rid").alias(key), "cluster", "is_core")
