"""Unpenalized logistic regression by Newton steps, and classifier scores.

Each Newton step is one aggregation pass: the gradient and Hessian of the
log-likelihood at the current coefficients (passed as literals) are summed by
Spark with partial aggregation, and the (d+1) x (d+1) system is solved on the
Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LogisticModel:
    features: tuple[str, ...]
    coefficients: tuple[float, ...]
    intercept: float
    iterations: int = 0


def margin(model: LogisticModel, cols: list[str] | None = None) -> Column:
    cols = list(model.features) if cols is None else cols
    expr = F.lit(float(model.intercept))
    for w, c in zip(model.coefficients, cols):
        expr = expr + F.lit(float(w)) * F.col(c)
    return expr


def _step_stats(df: DataFrame, features: list[str], label: str, beta: np.ndarray) -> dict:
    d = len(features)
    xs = [F.lit(1.0)] + [F.col(c).cast("double") for c in features]
    eta = F.lit(float(beta[0]))
    for k in range(d):
        eta = eta + F.lit(float(beta[k + 1])) * xs[k + 1]
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
    y = F.col(label).cast("double")
    wgt = p * (F.lit(1.0) - p)
    # log-likelihood written to stay finite for large margins
    ll = y * eta - F.greatest(eta, F.lit(0.0)) - F.log1p(F.exp(-F.abs(eta)))
    aggs = [F.sum(ll).alias("ll"), F.count("*").alias("n"),
            F.max(F.abs(eta)).alias("max_abs_eta")]
    for i in range(d + 1):
        aggs.append(F.sum((y - p) * xs[i]).alias(f"g{i}"))
        for j in range(i, d + 1):
            aggs.append(F.sum(wgt * xs[i] * xs[j]).alias(f"h{i}_{j}"))
    aggs.append(F.sum(F.when(((eta > 0) & (y == 1)) | ((eta < 0) & (y == 0)), 1).otherwise(0))
                .alias("n_right"))
    return df.agg(*aggs).first().asDict()


def logistic_fit(df: DataFrame, features: list[str], label: str, max_iter: int = 100,
                 tol: float = 1e-10) -> LogisticModel:
    """Maximum-likelihood binary logistic fit with intercept and no penalty.

    Raises when the classes are perfectly separable, since no finite maximum
    exists then.
    """
    d = len(features)
    beta = np.zeros(d + 1)
    prev_ll = None
    for it in range(1, max_iter + 1):
        s = _step_stats(df, features, label, beta)
        n = int(s["n"])
        if n == 0:
            raise ValueError("cannot fit on an empty table")
        if s["n_right"] == n and s["max_abs_eta"] > 30:
            raise ValueError("classes are perfectly separable; no maximum-likelihood fit exists")
        if prev_ll is not None and s["ll"] < prev_ll - 1e-12 * abs(prev_ll) and step_scale > 1e-6:
            # Newton overshot: halve the step and evaluate again.
            step_scale /= 2
            beta = beta_prev + step_scale * step
            continue
        g = np.array([s[f"g{i}"] for i in range(d + 1)])
        h = np.zeros((d + 1, d + 1))
        for i in range(d + 1):
            for j in range(i, d + 1):
                h[i, j] = h[j, i] = s[f"h{i}_{j}"]
        try:
            step = np.linalg.solve(h, g)
        except np.linalg.LinAlgError as e:
            raise ValueError("singular Hessian: classes separable or features collinear") from e
        beta_prev, prev_ll, step_scale = beta.copy(), s["ll"], 1.0
        beta = beta + step
        if np.max(np.abs(step)) <= tol * max(1.0, np.max(np.abs(beta))):
            return LogisticModel(tuple(features), tuple(float(v) for v in beta[1:]),
                                 float(beta[0]), it)
    raise ValueError(f"logistic fit did not converge in {max_iter} steps; "
                     "the classes may be separable")


def logistic_proba(model: LogisticModel, df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Adds ``margin``, ``p0``, ``p1`` and ``prediction`` (1 when margin > 0)."""
    m = margin(model, cols)
    p1 = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))
    return df.withColumn("margin", m).withColumn("p1", p1) \
        .withColumn("p0", F.lit(1.0) - F.col("p1")) \
        .withColumn("prediction", (F.col("margin") > 0).cast("int"))


def accuracy(df: DataFrame, label: str, pred: Column | str) -> DataFrame:
    """``(n, correct, accuracy)``: share of rows whose prediction equals the label."""
    pred = F.col(pred) if isinstance(pred, str) else pred
    agg = df.agg(F.count("*").alias("n"), F.count_if(F.col(label) == pred).alias("correct"))
    return agg.select("n", "correct", F.try_divide(F.col("correct"), F.col("n"))
                      .cast("double").alias("accuracy"))


def decision_boundary(surface: DataFrame, n: int) -> DataFrame:
    """Zero crossings of ``margin`` between grid neighbours, linearly interpolated.

    The surface is keyed by ``id = iy * n + ix``; each point meets its right and
    upper neighbour through an equi-join on the shifted id.
    """
    a = surface.select("id", "ix", "iy", F.col("x").alias("x1"), F.col("y").alias("y1"),
                       F.col("margin").alias("m1"))
    b = surface.select(F.col("id").alias("nid"), F.col("x").alias("x2"), F.col("y").alias("y2"),
                       F.col("margin").alias("m2"))
    right = a.where(F.col("ix") < n - 1).withColumn("nid", F.col("id") + 1) \
        .withColumn("axis", F.lit("x"))
    up = a.where(F.col("iy") < n - 1).withColumn("nid", F.col("id") + n) \
        .withColumn("axis", F.lit("y"))
    pairs = right.unionByName(up).join(b, "nid")
    crosses = ((F.col("m1") < 0) & (F.col("m2") >= 0)) | ((F.col("m1") >= 0) & (F.col("m2") < 0))
    t = F.col("m1") / (F.col("m1") - F.col("m2"))
    return pairs.where(crosses).select(
        "axis", "ix", "iy", (F.col("x1") + t * (F.col("x2") - F.col("x1"))).alias("x"),
        (F.col("y1") + t * (F.col("y2") - F.col("y1"))).alias("y"))
