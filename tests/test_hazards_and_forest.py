"""Cox regression, score tests and held-out house values."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import forest, hazards, regression
from cohortlens.plans import cohort, models
from cohortlens.sources.tables import DISTRICT_FEATURES, DISTRICT_TARGET


def plain_sums(rows, beta):
    """Score and information of the partial likelihood, death by death."""
    score = information = 0.0
    for stratum, day, died, x in rows:
        if died:
            risk = np.array([r[3] for r in rows if r[0] == stratum and r[1] >= day])
            w = np.exp(beta * (risk - x))
            mean = (w * risk).sum() / w.sum()
            score += x - mean
            information += (w * (risk - mean) ** 2).sum() / w.sum()
    return score, information


def invented_patients(seed, n=90):
    rng = np.random.default_rng(seed)
    x = rng.normal(50, 12, n).round(1)
    days = np.ceil(rng.exponential(20 * np.exp(-0.03 * (x - 50))))
    return [("ab"[i % 2], float(days[i]), bool(rng.random() < .7), float(x[i])) for i in range(n)]


def table(spark, traits):
    rows = [(t, *r) for t, patients in traits.items() for r in patients]
    return spark.createDataFrame(rows, "trait string, stratum string, day double, died boolean, x double")


def test_cox_fit_is_the_zero_of_the_score(spark):
    traits = {f"t{i}": invented_patients(i) for i in range(3)}
    got = {r["trait"]: r for r in hazards.cox_fits(table(spark, traits)).collect()}
    for t, rows in traits.items():
        low, high = -1.0, 1.0
        for _ in range(60):
            mid = (low + high) / 2
            low, high = (mid, high) if plain_sums(rows, mid)[0] > 0 else (low, mid)
        error = 1 / math.sqrt(plain_sums(rows, low)[1])
        r = got[t]
        assert (r["patients"], r["deaths"]) == (len(rows), sum(d for _, _, d, _ in rows))
        assert r["coefficient"] == pytest.approx(low, rel=1e-7)
        assert r["hazard_ratio"] == pytest.approx(math.exp(low), rel=1e-7)
        assert r["std_error"] == pytest.approx(error, rel=1e-7)
        assert r["p_value"] == pytest.approx(math.erfc(abs(low / error) / math.sqrt(2)), rel=1e-6)


def test_no_fit_without_a_finite_maximum(spark):
    traits = {
        "oldest die first": [("a", 1.0, True, 9.0), ("a", 2.0, True, 7.0), ("a", 3.0, False, 1.0)],
        "constant in each stratum": [("a", 1.0, True, 2.1), ("a", 2.0, True, 2.1), ("b", 1.0, True, 0.7)],
        "nobody dies": [("a", 1.0, False, 2.0), ("a", 2.0, False, 3.0)],
        "steep": [("a", float(i), True, v) for i, v in enumerate([9.0, 8.0, 7.0, 6.0, 4.0, 5.0, 3.0])]}
    got = {r["trait"]: r for r in hazards.cox_fits(table(spark, traits)).collect()}
    assert [t for t, r in got.items() if r["coefficient"] is not None] == ["steep"]
    assert all(r["hazard_ratio"] is r["std_error"] is r["p_value"] is None for t, r in got.items() if t != "steep")
    assert plain_sums(traits["steep"], got["steep"]["coefficient"])[0] == pytest.approx(0, abs=1e-8)
    assert hazards.cox_fits(table(spark, traits).limit(0)).collect() == []


def test_score_tests_equal_plain_sums(spark):
    traits = {f"t{i}": invented_patients(i, 40) for i in range(4)}
    traits["flat"] = [("a", 1.0, True, 0.1), ("a", 2.0, True, 0.1), ("b", 1.0, True, 0.3), ("b", 4.0, False, 0.3)]
    got = {r["trait"]: r for r in hazards.score_tests(table(spark, traits)).collect()}
    p = {}
    for t in sorted(set(traits) - {"flat"}):
        score, spread = plain_sums(traits[t], 0)
        p[t] = math.erfc(abs(score) / math.sqrt(2 * spread))
        assert got[t]["z"] == pytest.approx(score / math.sqrt(spread), rel=1e-9)
        assert got[t]["p_value"] == pytest.approx(p[t], rel=1e-9)
    for t in p:
        assert got[t]["q_value"] == pytest.approx(
            min(min(1, 4 * v / sum(w <= v for w in p.values())) for v in p.values() if v >= p[t]))
    assert got["flat"]["z"] is got["flat"]["p_value"] is got["flat"]["q_value"] is None
    assert (got["flat"]["patients"], got["flat"]["deaths"]) == (4, 3)


def test_score_tests_sort_no_patients_to_join_them(spark, monkeypatch):
    """A task that sums up days must not hold its sorted patients besides."""
    plans, write = [], hazards.checkpoint
    monkeypatch.setattr(hazards, "checkpoint", lambda df, name: plans.append(
        df._jdf.queryExecution().executedPlan().toString()) or write(df, name))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert hazards.score_tests(table(spark, {"t": invented_patients(1)})).count() == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plans and not any("SortMergeJoin" in plan for plan in plans)


@pytest.mark.parametrize("which", ["sf0.1", "odd"])
def test_survival_jobs(spark, data_root, which):
    factors = {r["trait"]: r for r in cohort.survival_risk_factors(spark, f"{data_root}/{which}").collect()}
    assert sorted(factors) == ["age", "ecog_score", "male", "platelet_count", "stage", "tobacco_smoking_age_started"]
    assert all(r["deaths"] <= r["patients"] for r in factors.values())
    markers = cohort.survival_marker_features(spark, f"{data_root}/{which}")
    assert markers.columns == ["feature", "patients", "deaths", "z", "p_value", "q_value"]
    assert markers.where("p_value > q_value or patients < deaths").count() == 0 < markers.count()


def test_house_values_beat_least_squares(spark, data_root):
    got = models.house_value_prediction(spark, f"{data_root}/sf0.1")
    assert got.where("predicted is null").count() == 0
    districts = models._districts(spark, f"{data_root}/sf0.1").withColumn("fold", F.pmod("id", F.lit(5)))
    lines = [(fold, regression.ols_fit(districts.where(F.col("fold") != fold), DISTRICT_FEATURES, DISTRICT_TARGET))
             for fold in range(5)]
    linear = F.coalesce(*(F.when(F.col("fold") == f, regression.linear_predictor(m)) for f, m in lines))
    fit = lambda df, c: regression.r2_score(df, DISTRICT_TARGET, c).first()["r2"]
    assert fit(got, "predicted") > fit(districts, linear) + 0.03


def test_house_values_ignore_their_own_fold(spark):
    rng = np.random.default_rng(4)
    rows = [(i, i % 3, float(a), float(b), float(a * b)) for i, (a, b) in enumerate(rng.random((60, 2)))]
    houses = spark.createDataFrame(rows, "id long, fold int, a double, b double, y double")
    predict = lambda df: {r["id"]: r["predicted"] for r in forest.predict_values(df, "id", ["a", "b"], "y", 3, trees=5, depth=4)
                          .where("fold = 1").collect()}
    first = predict(houses)
    assert len(first) == 20 and None not in first.values()
    changed = houses.withColumn("y", F.when(F.col("fold") == 1, 99.0 * F.rand(1)).otherwise(F.col("y")))
    assert predict(changed.orderBy("y")) == pytest.approx(first, rel=1e-9)
    assert set(predict(houses.where("fold = 1")).values()) == {None}


def test_forest_does_not_follow_the_shuffle_setting(spark):
    rng = np.random.default_rng(6)
    rows = [(i, i % 2, float(a), float(a * a)) for i, a in enumerate(rng.random(80))]
    houses = spark.createDataFrame(rows, "id long, fold int, a double, y double")
    found, before = [], spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("3", "40"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            found.append({r["id"]: r["predicted"] for r in
                          forest.predict_values(houses, "id", ["a"], "y", 2, trees=3, depth=3).collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == pytest.approx(found[1], rel=1e-9)
