"""Least squares fitted with one aggregation pass.

The d x d covariance of the features and their covariance with the target are
computed by Spark's streaming co-moment aggregates (numerically stable, one
pass, partial aggregation per task). Only that small matrix reaches the Spark
driver, where the normal equations are solved. R squared is then measured on
the rows in a second pass with the coefficients as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.stats import unpivot_columns


@dataclass(frozen=True)
class LinearModel:
    features: tuple[str, ...]
    coefficients: tuple[float, ...]
    intercept: float
    r2: float | None = None
    n: int = 0


def linear_predictor(model: LinearModel, cols: list[str] | None = None) -> Column:
    """``intercept + sum(w_i * x_i)`` as a column expression."""
    cols = list(model.features) if cols is None else cols
    expr = F.lit(float(model.intercept))
    for w, c in zip(model.coefficients, cols):
        expr = expr + F.lit(float(w)) * F.col(c)
    return expr


def r2_score(df: DataFrame, y: str, pred: Column | str) -> DataFrame:
    """``(n, r2)`` with r2 = 1 - SSres / SStot; NULL when SStot is 0."""
    pred = F.col(pred) if isinstance(pred, str) else pred
    res = F.pow(F.col(y) - pred, 2)
    agg = df.agg(F.count("*").alias("n"), F.sum(res).alias("ss_res"),
                 F.var_pop(y).alias("_vp"))
    ss_tot = F.col("_vp") * F.col("n")
    return agg.select("n", F.when(ss_tot != 0, 1 - F.col("ss_res") / ss_tot)
                      .cast("double").alias("r2"))


def _moments(df: DataFrame, features: list[str], y: str) -> dict:
    d = len(features)
    aggs = [F.count("*").alias("n"), F.avg(y).alias("my"), F.var_pop(y).alias("vy")]
    for i, a in enumerate(features):
        aggs.append(F.avg(a).alias(f"m{i}"))
        aggs.append(F.covar_pop(a, y).alias(f"cy{i}"))
        for j in range(i, d):
            aggs.append(F.covar_pop(a, features[j]).alias(f"c{i}_{j}"))
    return df.agg(*aggs).first().asDict()


def ols_fit(df: DataFrame, features: list[str], y: str, score: bool = True) -> LinearModel:
    """Ordinary least squares with intercept and no penalty.

    Zero-variance features get slope 0; a rank-deficient system takes the
    minimum-norm solution.
    """
    d = len(features)
    m = _moments(df, features, y)
    n = int(m["n"])
    if n == 0:
        raise ValueError("cannot fit on an empty table")
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = m[f"c{i}_{j}"]
    cxy = np.array([m[f"cy{i}"] for i in range(d)], dtype=float)
    means = np.array([m[f"m{i}"] for i in range(d)], dtype=float)
    keep = np.array([cov[i, i] > 0 for i in range(d)])
    w = np.zeros(d)
    if keep.any():
        sub = cov[np.ix_(keep, keep)]
        w[keep] = np.linalg.lstsq(sub, cxy[keep], rcond=None)[0]
    intercept = float(m["my"] - means @ w)
    model = LinearModel(tuple(features), tuple(float(v) for v in w), intercept, None, n)
    if not score:
        return model
    r2 = r2_score(df, y, linear_predictor(model)).first()["r2"]
    return LinearModel(model.features, model.coefficients, intercept,
                       0.0 if r2 is None else float(r2), n)


def model_frame(spark, model: LinearModel, name: str = "model") -> DataFrame:
    """``(term, coefficient, r2)`` rows of a fitted model."""
    rows = [("intercept", model.intercept, model.r2)]
    rows += [(f, c, model.r2) for f, c in zip(model.features, model.coefficients)]
    return spark.createDataFrame(rows, "term string, coefficient double, r2 double")


def simple_fits(df: DataFrame, features: list[str], y: str) -> DataFrame:
    """One least-squares line per feature, all in one grouped pass.

    ``(feature, n, slope, intercept, r2)``; a constant feature gets slope 0,
    intercept mean(y) and r2 0, and a constant target r2 0.
    """
    long = unpivot_columns(df, features, key=[y], name="feature", value="x")
    g = long.groupBy("feature").agg(
        F.count("*").alias("n"), F.avg("x").alias("mx"), F.avg(y).alias("my"),
        F.var_pop("x").alias("vx"), F.var_pop(y).alias("vy"), F.covar_pop("x", y).alias("cxy"))
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx")).otherwise(F.lit(0.0))
    r2 = F.when((F.col("vx") > 0) & (F.col("vy") > 0),
                F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).otherwise(F.lit(0.0))
    return g.select("feature", "n", slope.alias("slope"),
                    (F.col("my") - slope * F.col("mx")).alias("intercept"), r2.alias("r2"))


def feature_screen(df: DataFrame, features: list[str], y: str) -> DataFrame:
    """``simple_fits`` ranked by r2 descending, ties by feature name."""
    fits = simple_fits(df, features, y)
    w = Window.orderBy(F.desc("r2"), F.col("feature"))
    return fits.select("feature", "slope", "intercept", "r2",
                       F.row_number().over(w).cast("int").alias("rank"))
