"""Two-feature classifiers for every pair of features, all fitted together.

Rows are repeated once per pair within a task, and one pass over the table serves one Newton
step of all logistic models, or one level of all trees. Only sums per pair reach the Spark driver.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.tree import _best_splits, _node_counts

_SUMS = [f"g{i}" for i in range(3)] + [f"h{i}{j}" for i in range(3) for j in range(i, 3)]


def paired_rows(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """``pair, a, b, label``: one row per row and unordered pair of features, pairs numbered from 0."""
    pairs = F.array(*(F.struct(F.lit(k).alias("pair"), F.col(a).cast("double").alias("a"),
                               F.col(b).cast("double").alias("b"))
                      for k, (a, b) in enumerate(combinations(features, 2))))
    return df.select(F.col(label).alias("label"), F.inline(pairs))


def _logistic_sums(rows: DataFrame, weights: dict[int, np.ndarray]) -> dict[int, dict]:
    """Log-likelihood, gradient, curvature and counts of right answers of each pair's model."""
    table = rows.sparkSession.createDataFrame(
        [(k, *map(float, w)) for k, w in weights.items()], "pair int, w0 double, w1 double, w2 double")
    margin = F.col("w0") + F.col("w1") * F.col("a") + F.col("w2") * F.col("b")
    m, y, x = F.col("m"), F.col("label"), [F.lit(1.0), F.col("a"), F.col("b")]
    p = 1 / (1 + F.exp(-m))
    sums = [F.sum((y - p) * x[i]) for i in range(3)] + \
        [F.sum(p * (1 - p) * x[i] * x[j]) for i in range(3) for j in range(i, 3)]
    return {r["pair"]: r.asDict() for r in rows.join(F.broadcast(table), "pair").withColumn("m", margin)
            .groupBy("pair").agg(
                F.count("*").alias("n"), F.count_if((m > 0) == (y == 1)).alias("right"),
                F.count_if(((m > 0) & (y == 1)) | ((m < 0) & (y == 0))).alias("apart"),
                F.sum(y * m - F.greatest(m, F.lit(0.0)) - F.log1p(F.exp(-F.abs(m)))).alias("ll"),
                *(s.alias(n) for s, n in zip(sums, _SUMS))).collect()}


def logistic_accuracies(rows: DataFrame, tolerance: float = 1e-9, max_steps: int = 200) -> dict[int, float]:
    """Training accuracy of each pair's maximum-likelihood model, without penalty.

    ``rows`` comes from ``paired_rows``. Where a line strictly separates the classes no maximum
    exists and the accuracy is 1; the steps find such a line. Features are scaled first.
    """
    scale = rows.groupBy("pair").agg(*(f(c).alias(f"{s}{c}") for c in "ab" for s, f in (("m", F.avg), ("s", F.stddev_pop))))
    z = lambda c: (F.col(c) - F.col(f"m{c}")) / F.when(F.col(f"s{c}") > 0, F.col(f"s{c}")).otherwise(1.0)
    rows = rows.join(F.broadcast(scale), "pair").select("pair", z("a").alias("a"), z("b").alias("b"), "label")
    known = {r["pair"] for r in scale.select("pair").collect()}
    weights = {k: np.zeros(3) for k in known}  # to be tried
    last, out, settled = {}, {}, set()
    for _ in range(max_steps):
        if not weights:
            return out
        for k, s in _logistic_sums(rows, weights).items():
            w = weights.pop(k)
            if s["apart"] == s["n"] or k in settled:
                out[k] = s["right"] / s["n"]
                continue
            if k in last and s["ll"] < last[k][1] - 1e-12 * abs(last[k][1]):
                # too far: half the step from the last place
                base, ll, step = last[k]
                last[k] = base, ll, step / 2
                weights[k] = base + step / 2
                continue
            curve = np.zeros((3, 3))
            for i in range(3):
                for j in range(i, 3):
                    curve[i, j] = curve[j, i] = s[f"h{i}{j}"]
            step = np.linalg.lstsq(curve, np.array([s[f"g{i}"] for i in range(3)]), rcond=1e-14)[0]
            last[k] = w, s["ll"], step
            weights[k] = w + step
            if np.abs(step).max() <= tolerance * max(1.0, np.abs(w).max()):
                settled.add(k)
    raise ValueError(f"no maximum found in {max_steps} steps for pairs {sorted(weights)}")


def tree_accuracies(rows: DataFrame, depth: int = 3) -> dict[int, float]:
    """Training accuracy of each pair's exact Gini tree of at most ``depth`` levels."""
    width = 2 ** (depth + 1)  # nodes of one tree; a node's number starts with its pair
    rows = rows.withColumn("node", F.col("pair") * width + 1)
    for level in range(depth):
        counts = _node_counts(rows, "label")
        mixed = [k for k, (c0, c1) in counts.items() if c0 and c1 and (k % width).bit_length() == level + 1]
        splits = _best_splits(rows, ["a", "b"], "label", mixed) if mixed else {}
        if not splits:
            break
        table = rows.sparkSession.createDataFrame([(k, f, t) for k, (f, t) in splits.items()],
                                                  "node int, f int, t double")
        right = (F.when(F.col("f") == 0, F.col("a")).otherwise(F.col("b")) > F.col("t")).cast("int")
        rows = rows.join(F.broadcast(table), "node", "left").withColumn("node", F.coalesce(
            F.col("node") + F.col("node") % width + right, "node")).drop("f", "t")
    right, total = {}, {}
    for k, (c0, c1) in _node_counts(rows, "label").items():
        right[k // width] = right.get(k // width, 0) + max(c0, c1)
        total[k // width] = total.get(k // width, 0) + c0 + c1
    return {k: right[k] / total[k] for k in total}


def pair_search(df: DataFrame, features: list[str], label: str, depth: int = 3) -> DataFrame:
    """``feature_1, feature_2, logistic_accuracy, tree_accuracy`` for every pair of ``features``.

    ``label`` is 0 or 1. Both accuracies are shares of all rows; an empty table gives NULLs.
    """
    rows = paired_rows(df, features, label)
    logistic, tree = logistic_accuracies(rows), tree_accuracies(rows, depth)
    return df.sparkSession.createDataFrame(
        [(a, b, logistic.get(k), tree.get(k)) for k, (a, b) in enumerate(combinations(features, 2))],
        "feature_1 string, feature_2 string, logistic_accuracy double, tree_accuracy double")
