"""How a trait goes with earlier death: Cox regression and its score test, many traits at once.

Rows are ``(trait, stratum, day, died, x)``: one per patient and trait. Patients are compared
within their stratum only. Rows are summed per day first, so the windows that build risk sets
see at most one row per day of a stratum and trait.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.markers import adjust_p
from cohortlens.session import checkpoint

_ACCURACY = 1e-10  # of a coefficient, in standard deviations of its trait


def _standard(patients: DataFrame) -> DataFrame:
    """Add ``z``, the trait in standard deviations from its mean, and that deviation as ``sd``."""
    spread = patients.groupBy("trait").agg(F.avg("x").alias("_mean"), F.stddev_pop("x").alias("_sd"))
    return patients.join(F.broadcast(spread), "trait").withColumn("sd", F.when(F.col("_sd") > 0, F.col("_sd")).otherwise(1.0)) \
        .withColumn("z", (F.col("x") - F.col("_mean")) / F.col("sd")).drop("_mean", "_sd")


def risk_sums(patients: DataFrame, weight: Column) -> DataFrame:
    """``trait, patients, deaths, score, information, above, below`` over all deaths of a trait.

    Every death adds its ``z`` less the mean of its risk set, weighted by ``weight``, to ``score`` and
    the risk set's variance to ``information``. ``above`` sums how far the risk set reaches above
    the dead, ``below`` how far below; days with ties share one risk set.
    """
    z, dead = F.col("z"), F.col("died")
    days = patients.withColumn("_w", weight).groupBy("trait", "stratum", "day").agg(
        F.count("*").alias("n"), F.count_if(dead).alias("d"), F.sum(F.when(dead, z)).alias("zd"),
        F.sum("_w").alias("s0"), F.sum(F.col("_w") * z).alias("s1"), F.sum(F.col("_w") * z * z).alias("s2"),
        F.min(z).alias("low"), F.max(z).alias("high"))
    at_risk = Window.partitionBy("trait", "stratum").orderBy(F.desc("day")) \
        .rowsBetween(Window.unboundedPreceding, 0)
    sets = days.select("trait", "n", "d", "zd", *(F.sum(c).over(at_risk).alias(c) for c in ("s0", "s1", "s2")),
                       F.min("low").over(at_risk).alias("low"), F.max("high").over(at_risk).alias("high"))
    mixed = (F.col("d") > 0) & (F.col("low") < F.col("high"))
    mean = F.col("s1") / F.col("s0")
    total = lambda c: F.coalesce(F.sum(F.when(mixed, c)), F.lit(0.0))
    return sets.groupBy("trait").agg(
        F.sum("n").alias("patients"), F.sum("d").alias("deaths"),
        total(F.col("zd") - F.col("d") * mean).alias("score"),
        total(F.col("d") * F.greatest(F.col("s2") / F.col("s0") - mean * mean, F.lit(0.0))).alias("information"),
        total(F.col("d") * F.col("high") - F.col("zd")).alias("above"),
        total(F.col("zd") - F.col("d") * F.col("low")).alias("below"))


def _normal_p(z: pd.Series) -> pd.Series:
    return z.map(lambda v: math.erfc(abs(v) / math.sqrt(2))).astype(float)


def normal_p(z: Column) -> Column:
    """Two-sided probability of ``z`` under the standard normal distribution; NULL where ``z`` is."""
    return F.nanvl(F.pandas_udf(_normal_p, "double")(z), F.lit(None).cast("double"))


def score_tests(patients: DataFrame) -> DataFrame:
    """``trait, patients, deaths, z, p_value, q_value``: does the trait go with earlier death?

    ``z`` is positive if it does. It is NULL, with both probabilities, if ``x`` is constant within
    every risk set. ``q_value`` is adjusted over all traits (Benjamini-Hochberg). The patients are
    written once, so that no task has to hold them while it adds up days.
    """
    sums = risk_sums(_standard(checkpoint(patients, "patients")), F.lit(1.0))
    tests = sums.select("trait", "patients", "deaths", F.when(
        F.col("information") > 0, F.col("score") / F.sqrt("information")).alias("z"))
    tests = checkpoint(tests.withColumn("p_value", normal_p(F.col("z"))).withColumn("_all", F.lit(1)), "tests")
    return adjust_p(tests, "_all").drop("_all")


def _next_guess(at: float, score: float, information: float, low: float, high: float) -> float:
    """Newton's step towards the zero of a falling score, kept within the known bounds."""
    reach = 1 + abs(at)
    step = score / information if information > 0 else math.copysign(reach, score)
    guess = at + max(-reach, min(reach, step))
    return guess if low < guess < high else (low + high) / 2


def cox_fits(patients: DataFrame) -> DataFrame:
    """``trait, patients, deaths, coefficient, hazard_ratio, std_error, p_value``, each trait fitted alone.

    The partial likelihood has a baseline hazard per stratum and Breslow's rule for ties. The last
    four are NULL if it has no single finite maximum: some death must lie below the largest
    ``x`` of its risk set, and some death above the smallest. All traits take their Newton steps
    in the same pass over the patients; the Spark driver holds a few numbers per trait.
    """
    spark = patients.sparkSession
    rows = checkpoint(_standard(patients), "patients")
    scale = {r["trait"]: r["sd"] for r in rows.groupBy("trait").agg(F.max("sd").alias("sd")).collect()}
    start = {r["trait"]: r for r in risk_sums(rows, F.lit(1.0)).collect()}
    sums, at = dict(start), dict.fromkeys(start, 0.0)
    bounds = {t: (-math.inf, math.inf) for t, r in start.items() if r["above"] > 0 and r["below"] > 0}
    open_traits = set(bounds)
    while open_traits:
        for t in sorted(open_traits):
            score, (low, high) = sums[t]["score"], bounds[t]
            bounds[t] = low, high = (at[t], high) if score > 0 else (low, at[t])
            guess = at[t] if score == 0 else _next_guess(at[t], score, sums[t]["information"], low, high)
            if abs(guess - at[t]) <= _ACCURACY * (1 + abs(guess)):
                open_traits.discard(t)
            at[t] = guess
        guesses = spark.createDataFrame([(t, at[t]) for t in bounds], "trait string, _at double")
        weight = F.exp(F.col("_at") * F.col("z"))
        sums |= {r["trait"]: r for r in risk_sums(rows.join(F.broadcast(guesses), "trait"), weight).collect()}
    out = []
    for t, r in start.items():
        fit = (None,) * 4
        if t in bounds:
            coefficient, error = at[t] / scale[t], 1 / math.sqrt(sums[t]["information"]) / scale[t]
            fit = (coefficient, math.exp(coefficient), error,
                   math.erfc(abs(coefficient / error) / math.sqrt(2)))
        out.append((t, r["patients"], r["deaths"], *fit))
    return spark.createDataFrame(out, "trait string, patients long, deaths long, coefficient double, "
                                      "hazard_ratio double, std_error double, p_value double")
