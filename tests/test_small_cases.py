"""Small hand-checked cases for the operators, on rows built in the tests."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.numeric import parse_decimal
from cohortlens.operators import classification, dbscan, frames, kmeans, plotdata
from cohortlens.operators import regression, sessions, stats, tree, ward
from cohortlens.sources.csv_scan import unique_names


def test_quartiles_and_box(spark):
    df = spark.createDataFrame([("s", float(v)) for v in (1, 2, 3, 10)], "sample_id string, value double")
    r = stats.describe_by(df, "sample_id").first()
    assert (r["mean"], round(r["std"] ** 2, 6)) == (4.0, 16.666667)
    assert (r["q25"], r["median"], r["q75"]) == (1.75, 2.5, 4.75)
    b = plotdata.box_stats(df, "sample_id").first()
    assert (b["whisker_low"], b["whisker_high"], b["n_outliers"]) == (1.0, 4.75, 1)


@pytest.mark.parametrize("text,value", [
    ("61", 61.0), (" 7 ", 7.0), ("1e2", 100.0), ("inf", math.inf), ("-Infinity", -math.inf),
    ("61.0", 61.0), ("[Not Available]", None), ("", None), ("NaN", None), ("1d", None),
    ("2f", None), ("0x1p3", None), (None, None)])
def test_parse_decimal(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(parse_decimal("t")).first()[0]
    assert got == value


def test_header_names():
    assert unique_names(["g", "full", "g", "x.1", ""]) == ["g", "full", "g.1", "x.1", "Unnamed: 4"]


def test_group_counts_mean_and_completeness(spark):
    rows = [("A", "F", "50"), ("A", "F", "61"), ("A", "M", "[Not Available]"), ("A", None, None),
            ("B", "M", None), (None, "F", "70")]
    df = spark.createDataFrame(rows, "cancer_type string, gender string, age string")
    counts = {(r[0], r[1]): r[2] for r in stats.group_value_counts(df, "cancer_type", "gender").collect()}
    assert counts == {("A", "F"): 2, ("A", "M"): 1, ("B", "M"): 1}
    means = {r[0]: r["mean_age"] for r in stats.group_mean_numeric(df, "cancer_type", "age").collect()}
    assert means == {"A": 55.5, "B": None}
    comp = {(r[0], r[2]): r["frac_non_null"]
            for r in stats.group_completeness(df, "cancer_type").collect()}
    assert comp[("A", "age")] == 0.75 and comp[("B", "age")] == 0.0


def test_simple_least_squares(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0), (3.0, 5.0), (4.0, 6.0)], "x double, y double")
    r = regression.simple_fits(df, ["x"], "y").first()
    assert (round(r["slope"], 9), round(r["intercept"], 9), round(r["r2"], 9)) == (1.4, 0.5, 0.98)
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    c = regression.simple_fits(const, ["x"], "y").first()
    assert (c["slope"], c["intercept"], c["r2"]) == (0.0, 2.5, 0.0)


def test_logistic_and_tree_small(spark):
    rows = [(0.0, 0), (0.0, 0), (0.0, 0), (0.0, 1), (1.0, 0), (1.0, 1), (1.0, 1), (1.0, 1)]
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(rows)], "id long, x double, y int")
    m = classification.logistic_fit(df, ["x"], "y")
    assert math.isclose(m.intercept, -math.log(3), abs_tol=1e-9)
    assert math.isclose(m.coefficients[0], 2 * math.log(3), abs_tol=1e-9)
    acc = classification.accuracy(classification.logistic_proba(m, df), "y", "prediction").first()
    assert acc["accuracy"] == 0.75
    t = tree.tree_fit(df, ["x"], "y", 3)
    root = t.nodes[1]
    assert (root.threshold, root.gini) == (0.5, 0.5)
    assert (t.nodes[2].n0, t.nodes[2].n1, t.nodes[3].n0, t.nodes[3].n1) == (3, 1, 1, 3)


def test_separable_logistic_fails(spark):
    df = spark.createDataFrame([(0.0, 0), (1.0, 0), (2.0, 1), (3.0, 1)], "x double, y int")
    with pytest.raises(ValueError):
        classification.logistic_fit(df, ["x"], "y")


def test_swap_and_agreement(spark):
    df = spark.createDataFrame([(1, 0), (1, 0), (0, 1), (2, 1)], "cluster int, species int")
    s = frames.swap_labels(df, "cluster", 0, 1)
    assert sum(r["swapped"] == r["species"] for r in s.collect()) == 3
    twice = frames.swap_labels(s.drop("cluster").withColumnRenamed("swapped", "cluster"), "cluster", 0, 1)
    assert [r["swapped"] for r in twice.collect()] == [1, 1, 0, 2]


def test_lloyd_small(spark):
    df = spark.createDataFrame([(float(v),) for v in (0, 1, 5, 7)], "x double")
    res = kmeans.lloyd(df, ["x"], [[0.0], [7.0]])
    assert [c[0] for c in res.centres] == [0.5, 6.0]


def test_ward_small(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate((0, 1, 5, 7))], "id long, x double")
    rows = sorted(tuple(r) for r in ward.ward_linkage(df, ["x"]).collect())
    assert [r[1:3] for r in rows] == [(0, 1), (2, 3), (4, 5)]
    assert [round(r[3], 6) for r in rows] == [1.0, 2.0, 7.778175]
    assert [r[4] for r in rows] == [2, 2, 4]


def test_ward_identical_points(spark):
    vals = [3.0, 0.0, 3.0, 0.0, 3.0, 10.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, x double")
    rows = sorted(tuple(r) for r in ward.ward_linkage(df, ["x"]).collect())
    assert rows[:3] == [(0, 0, 2, 0.0, 2), (1, 6, 4, 0.0, 3), (2, 1, 3, 0.0, 2)]
    assert len(rows) == 5 and rows[-1][4] == 6


def test_dbscan_small(spark):
    vals = [0, 1, 2, 3, 6, 9, 10, 11, 12, 30]
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(vals)], "id long, x double")
    got = [r["cluster"] for r in dbscan.dbscan(df, ["x"], eps=3, min_samples=4).orderBy("id").collect()]
    assert got == [0, 0, 0, 0, 0, 1, 1, 1, 1, -1]


def test_typing_small_case(spark):
    # A made-up session typed against the prompt "abcd".
    t0 = 1_000_000
    ev = [(1, 0, t0, "keydown", "a", False, False, 0, None), (1, 1, t0 + 1, "input", None, None, None, None, "a"),
          (1, 2, t0 + 2, "keydown", "x", False, False, 1, None), (1, 3, t0 + 3, "input", None, None, None, None, "ax"),
          (1, 4, t0 + 4, "keydown", "Backspace", False, False, 2, None), (1, 5, t0 + 5, "input", None, None, None, None, "a"),
          (1, 6, t0 + 6, "keydown", "b", False, False, 1, None), (1, 7, t0 + 7, "input", None, None, None, None, "ab"),
          (1, 8, t0 + 8, "keydown", "z", False, False, 2, None), (1, 9, t0 + 9, "input", None, None, None, None, "abz"),
          (1, 10, t0 + 10, "keydown", "c", True, False, 3, None),
          (1, 11, t0 + 61, "keydown", "d", False, False, 3, None), (1, 12, t0 + 61, "input", None, None, None, None, "abzd")]
    schema = ("session_id long, seq long, ts long, kind string, key string, ctrl boolean, meta boolean, "
              "pos int, text string")
    df = spark.createDataFrame(ev, schema).withColumn("ts", F.timestamp_seconds("ts")) \
        .withColumn("received_at", F.col("ts"))
    prompts = spark.createDataFrame([(1, "abcd")], "session_id long, prompt string")
    m = sessions.session_metrics(df, prompts).first()
    assert (m["keystrokes"], m["errors"], m["length"], m["wrong"]) == (4, 2, 3, 1)
    t = sessions.throughput(sessions.session_metrics(df, prompts)).first()
    assert t["cpm"] == 3 and math.isclose(t["seconds_needed"], 6.4e10)


def test_decode_unknown_code_fails(spark):
    df = spark.createDataFrame([(0,), (1,), (7,)], "diagnosis int")
    with pytest.raises(Exception, match="7"):
        frames.decode_labels(df, "diagnosis", {0: "malignant", 1: "benign"}).collect()


def test_exact_percentiles_match_numpy(spark):
    import numpy as np
    rng = np.random.default_rng(11)
    groups = {"big": rng.normal(0, 1, 60000).round(3), "ties": np.repeat([1.0, 2.0, 2.0, 5.0], 500),
              "one": np.array([4.0]), "two": np.array([1.0, 8.0]), "skewed": rng.exponential(1, 3001),
              "mostly zero": np.r_[np.zeros(7000), rng.normal(0, 1, 3000)]}
    rows = [(g, float(x)) for g, xs in groups.items() for x in xs] + [("nulls", None), ("big", None)]
    rows += [(None, 3.0), (None, 1.0), (None, 2.0)]
    df = spark.createDataFrame(rows, "g string, value double")
    probs = [0.25, 0.5, 0.75]
    got = {r["g"]: r for r in stats.exact_percentiles(
        df, ["g"], "value", probs, ["q1", "q2", "q3"],
        extra=(F.max("value").alias("top"),)).collect()}
    assert got["nulls"]["n"] == 0 and got["nulls"]["q2"] is None
    assert (got[None]["q1"], got[None]["q2"], got[None]["q3"]) == (1.5, 2.0, 2.5)
    for g, xs in groups.items():
        r = got[g]
        assert r["n"] == len(xs) and r["top"] == xs.max()
        for p, name in zip(probs, ["q1", "q2", "q3"]):
            assert math.isclose(r[name], float(np.percentile(xs, 100 * p)), rel_tol=1e-12, abs_tol=1e-12)


def test_running_counts_across_chunks(spark):
    rows = [(1, 0, float(v), v % 2, 1 - v % 2) for v in range(40)] + \
        [(1, 1, float(v), 1, 0) for v in (5, 3, 9)] + [(2, 0, 7.0, 2, 1)]
    counts = spark.createDataFrame(rows, "node int, f int, v double, c0 long, c1 long")
    got = {(r["node"], r["f"], r["v"]): (r["nv"], r["l0"], r["l1"], r["t0"], r["t1"])
           for r in tree.running_counts(counts, 7).collect()}
    assert got[(1, 0, 0.0)] == (1.0, 0, 1, 20, 20)
    assert got[(1, 0, 20.0)] == (21.0, 10, 11, 20, 20)
    assert got[(1, 0, 39.0)] == (None, 20, 20, 20, 20)
    assert got[(1, 1, 3.0)] == (5.0, 1, 0, 3, 0) and got[(1, 1, 9.0)] == (None, 3, 0, 3, 0)
    assert got[(2, 0, 7.0)] == (None, 2, 1, 2, 1)
    assert len(got) == 44


def test_a_written_step_takes_one_job(spark):
    from cohortlens.session import checkpoint
    context = spark.sparkContext
    context.setJobGroup("one-step", "a step of an iterative job")
    try:
        step = checkpoint(spark.range(5))
        jobs = context.statusTracker().getJobIdsForGroup("one-step")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) == 1 and step.count() == 5
