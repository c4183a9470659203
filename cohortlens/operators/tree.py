"""Exact CART classification tree with Gini impurity, grown level by level.

Per level, rows are routed to their node by the splits found so far (a CASE
expression over literals, so nothing is cached between levels). Class counts
are aggregated per (node, feature, value); running sums in value order give
the class counts left of every midpoint. The sums are computed per range
chunk and offset by the chunks before, so no task sorts a whole feature. Each candidate is scored by
``S = (L0^2 + L1^2)/nL + (R0^2 + R1^2)/nR``; maximizing S minimizes the
size-weighted Gini impurity of the children. S is written out to 24 decimals
by long division of exact integers, so equal scores compare equal at any number
of rows, and ties go to the lower feature index, then the lower threshold. Only the best split per node (a
handful of rows) reaches the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.session import checkpoint


@dataclass
class TreeNode:
    node: int
    depth: int
    n: int
    n0: int
    n1: int
    feature: int | None = None
    threshold: float | None = None

    @property
    def gini(self) -> float:
        if self.n == 0:
            return 0.0
        p0, p1 = self.n0 / self.n, self.n1 / self.n
        return 1.0 - p0 * p0 - p1 * p1

    @property
    def is_leaf(self) -> bool:
        return self.feature is None

    @property
    def majority(self) -> int:
        return 1 if self.n1 > self.n0 else 0


@dataclass
class TreeModel:
    features: tuple[str, ...]
    nodes: dict[int, TreeNode] = field(default_factory=dict)


def route(model: TreeModel, cols: list[str] | None = None, upto_depth: int | None = None) -> Column:
    """The node each row reaches, following splits down to ``upto_depth``."""
    cols = list(model.features) if cols is None else cols

    def walk(k: int) -> Column:
        nd = model.nodes.get(k)
        if nd is None or nd.is_leaf or (upto_depth is not None and nd.depth >= upto_depth):
            return F.lit(k)
        c = F.col(cols[nd.feature])
        return F.when(c <= F.lit(nd.threshold), walk(2 * k)).otherwise(walk(2 * k + 1))

    return walk(1)


def _node_counts(rows: DataFrame, label: str) -> dict[int, tuple[int, int]]:
    agg = rows.groupBy("node").agg(F.count_if(F.col(label) == 0).alias("c0"),
                                   F.count_if(F.col(label) == 1).alias("c1"))
    return {r["node"]: (int(r["c0"]), int(r["c1"])) for r in agg.collect()}


def running_counts(counts: DataFrame, parts: int) -> DataFrame:
    """``(node, f, v, nv, l0, l1, t0, t1)`` from class counts per ``(node, f, v)``.

    ``l0``/``l1`` count the rows at or below ``v`` within ``(node, f)``, ``nv``
    is the next value and ``t0``/``t1`` the totals. A continuous feature has
    about as many values as rows, so a ``(node, f)`` group is never sorted in
    one task: values are range-partitioned into ``parts`` chunks, each chunk
    keeps its own running sums, and a table with one row per chunk and group
    supplies the offsets, the first value of the next chunk and the totals.
    """
    mid = F.monotonically_increasing_id()
    # written once: a second run could draw other range limits
    ranged = checkpoint(counts.repartitionByRange(parts, "node", "f", "v")
                        .sortWithinPartitions("node", "f", "v")
                        .withColumn("_part", F.shiftright(mid, 33)), "counts")
    local = Window.partitionBy("_part", "node", "f").orderBy("v")
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chunks = ranged.select("_part", "node", "f", "v", F.lead("v").over(local).alias("_nv"),
                           F.sum("c0").over(upto).alias("_l0"), F.sum("c1").over(upto).alias("_l1"))
    sizes = ranged.groupBy("_part", "node", "f").agg(
        F.sum("c0").alias("_s0"), F.sum("c1").alias("_s1"), F.min("v").alias("_first"))
    order = Window.partitionBy("node", "f").orderBy("_part")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("node", "f")
    offsets = sizes.select(
        "_part", "node", "f",
        F.coalesce(F.sum("_s0").over(before), F.lit(0)).alias("_o0"),
        F.coalesce(F.sum("_s1").over(before), F.lit(0)).alias("_o1"),
        F.lead("_first").over(order).alias("_next"),
        F.sum("_s0").over(whole).alias("t0"), F.sum("_s1").over(whole).alias("t1"))
    return chunks.join(offsets, ["_part", "node", "f"]).select(
        "node", "f", "v", F.coalesce("_nv", "_next").alias("nv"),
        (F.col("_l0") + F.col("_o0")).alias("l0"), (F.col("_l1") + F.col("_o1")).alias("l1"),
        "t0", "t1")


def _best_splits(rows: DataFrame, features: list[str], label: str, open_nodes: list[int]):
    active = rows.where(F.col("node").isin(open_nodes))
    items = F.array(*[F.struct(F.lit(i).alias("f"), F.col(c).cast("double").alias("v"))
                      for i, c in enumerate(features)])
    counts = active.select("node", F.col(label).alias("_y"), F.inline(items)) \
        .groupBy("node", "f", "v").agg(F.count_if(F.col("_y") == 0).alias("c0"),
                                       F.count_if(F.col("_y") == 1).alias("c1"))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cand = running_counts(counts, parts).where(F.col("nv").isNotNull())
    l0, l1, t0, t1 = (F.col(c).cast("decimal(13,0)") for c in ("l0", "l1", "t0", "t1"))
    r0, r1 = t0 - l0, t1 - l1
    nl, nr = l0 + l1, r0 + r1
    num = (l0 * l0 + l1 * l1) * nr + (r0 * r0 + r1 * r1) * nl
    thr = (F.col("v") + F.col("nv")) / 2
    digits = cand.select("node", "f", thr.alias("thr"), num.alias("rest"), (nl * nr).alias("den")) \
        .selectExpr("*", "rest div den as s0", "rest % den * 1000000000000BD as rest1") \
        .selectExpr("*", "rest1 div den as s1", "rest1 % den * 1000000000000BD div den as s2")
    best = digits.groupBy("node").agg(F.min_by(
        F.struct("f", "thr"), F.struct(*(-F.col(s) for s in ("s0", "s1", "s2")), "f", "thr")).alias("b"))
    return {r["node"]: (int(r["b"]["f"]), float(r["b"]["thr"])) for r in best.collect()}


def tree_fit(df: DataFrame, features: list[str], label: str, max_depth: int = 3) -> TreeModel:
    """Grow the exact Gini tree; node 1 is the root, children of k are 2k and 2k+1."""
    model = TreeModel(tuple(features))
    base = df.select(*features, label)
    for depth in range(max_depth + 1):
        rows = base.withColumn("node", route(model, features))
        counts = _node_counts(rows, label)
        level = [k for k in counts if (k.bit_length() - 1) == depth]
        for k in level:
            c0, c1 = counts[k]
            model.nodes[k] = TreeNode(k, depth, c0 + c1, c0, c1)
        open_nodes = [k for k in level if counts[k][0] > 0 and counts[k][1] > 0]
        if depth == max_depth or not open_nodes:
            break
        for k, (f, thr) in _best_splits(rows, features, label, open_nodes).items():
            model.nodes[k].feature = f
            model.nodes[k].threshold = thr
    return model


def tree_predict(model: TreeModel, df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Adds ``leaf`` and ``prediction`` (the leaf's majority class, ties to 0)."""
    leaf = route(model, cols)
    pairs = []
    for k, nd in sorted(model.nodes.items()):
        if nd.is_leaf:
            pairs += [F.lit(k), F.lit(nd.majority)]
    lookup = F.create_map(*pairs)
    return df.withColumn("leaf", leaf.cast("int")) \
        .withColumn("prediction", F.element_at(lookup, F.col("leaf")).cast("int"))


def tree_frame(spark: SparkSession, model: TreeModel) -> DataFrame:
    rows = [(k, nd.depth, nd.feature, nd.threshold, nd.gini, nd.n, nd.n0, nd.n1, nd.is_leaf)
            for k, nd in sorted(model.nodes.items())]
    return spark.createDataFrame(
        rows, "node int, depth int, feature int, threshold double, gini double, n bigint, "
              "n0 bigint, n1 bigint, is_leaf boolean")


def tree_labels(spark: SparkSession, model: TreeModel, feature_names: list[str],
                class_names: list[str]) -> DataFrame:
    """Node labels as a tree diagram prints them: rule, impurity, size, counts, class."""
    rows = []
    for k, nd in sorted(model.nodes.items()):
        rule = None if nd.is_leaf else f"{feature_names[nd.feature]} <= {nd.threshold!r}"
        rows.append((k, rule, nd.gini, nd.n, [nd.n0, nd.n1], class_names[nd.majority]))
    return spark.createDataFrame(
        rows, "node int, rule string, gini double, samples bigint, value array<bigint>, "
              "class_name string")
