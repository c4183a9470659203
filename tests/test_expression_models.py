"""Components of the whole matrix, group prediction, marker tests, survival and the pair search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import expression, frames, pairsearch, survival
from cohortlens.plans import cohort, models


def matrix_of(cells):
    """A sample-by-feature table with missing cells filled by feature means."""
    wide = cells.toPandas().pivot(index="sample_id", columns="feature", values="value")
    wide = wide.dropna(how="all").dropna(how="all", axis=1)
    return wide.fillna(wide.mean())[sorted(wide.columns)]


def check_map(got, wide):
    centred = (wide - wide.mean()).to_numpy()
    _, _, axes = np.linalg.svd(centred, full_matrices=False)
    for k in range(2):
        axis = axes[k] * np.sign(axes[k][np.argmax(np.abs(axes[k]))])
        assert np.allclose(got.loc[wide.index][f"pc{k + 1}"], centred @ axis, atol=1e-6)


def test_sample_map_equals_numpy(spark, sf0001):
    from cohortlens.sources.cells import cell_values
    from cohortlens.sources.tables import read_table
    wide = matrix_of(cell_values(read_table(spark, sf0001, "expression_values")))
    got = cohort.sample_expression_map(spark, sf0001).toPandas().set_index("sample_id")
    assert len(got) == len(wide)
    check_map(got, wide)


def test_sample_map_of_small_tables(spark):
    rng = np.random.default_rng(5)
    rows = [(f"s{i}", f"f{j}", float(v) if rng.random() < .9 else None)
            for (i, j), v in np.ndenumerate(rng.normal(size=(40, 23)))]
    cells = spark.createDataFrame(rows, "sample_id string, feature string, value double")
    check_map(expression.sample_map(cells).toPandas().set_index("sample_id"), matrix_of(cells))
    one = expression.sample_map(cells.where("feature = 'f1' and sample_id < 's2'")).collect()
    assert one and all(r["pc2"] == 0 for r in one)
    same = expression.sample_map(cells.withColumn("value", F.lit(2.0))).collect()
    assert len(same) == 40 and all(r["pc1"] == r["pc2"] == 0 for r in same)
    assert expression.sample_map(cells.limit(0)).collect() == []


def test_leading_directions_end_where_samples_are_few(monkeypatch):
    """The rounding errors left after the last direction must not be taken for new ones."""
    for samples in (20, 39, 45):
        x = np.random.default_rng(samples).normal(size=(samples, 700))
        x -= x.mean(axis=0)
        passes = iter(range(30))

        def multiply(rows, directions):
            next(passes)
            return rows.T @ (rows @ directions)
        monkeypatch.setattr(expression, "_times_covariance", multiply)
        found = expression.leading_directions(x, 700)
        axes = np.linalg.svd(x, full_matrices=False)[2][:2]
        assert np.allclose(np.abs(axes @ found), np.eye(2), atol=1e-7)


def test_cancer_types_are_predicted_from_other_patients(spark, data_root):
    got = cohort.cancer_type_prediction(spark, f"{data_root}/sf0.1").toPandas()
    assert len(got) >= 300 and (got.predicted == got.cancer_type).mean() >= .75


def test_predictions_ignore_their_own_fold(spark):
    rng = np.random.default_rng(1)
    groups = ["abc"[i % 3] for i in range(60)]
    cells = spark.createDataFrame(
        [(f"s{i}", f"f{j}", float(rng.normal() + 2 * (j % 3 == i % 3))) for i in range(60) for j in range(9)],
        "sample_id string, feature string, value double")
    samples = spark.createDataFrame([(f"s{i}", i // 3 % 5, g) for i, g in enumerate(groups)],
                                    "sample_id string, fold int, cancer_type string")
    first = {r["sample_id"]: r for r in expression.predict_groups(cells, samples, "cancer_type").collect()}
    assert sum(r["predicted"] == r["cancer_type"] for r in first.values()) > 50
    other = samples.withColumn("cancer_type", F.when(F.col("fold") == 2, "z").otherwise(F.col("cancer_type")))
    again = expression.predict_groups(cells, other, "cancer_type").where("fold = 2").collect()
    assert len(again) == 12 and all(r["predicted"] == first[r["sample_id"]]["predicted"] for r in again)
    alone = expression.predict_groups(cells, samples.where("fold = 1"), "cancer_type").collect()
    assert len(alone) == 12 and {r["predicted"] for r in alone} == {None}


@pytest.mark.parametrize("wide", [4, 32])
def test_predictions_equal_plain_distances(spark, monkeypatch, wide):
    """Eleven groups, one of them in a single fold, over all cells once and not once per group."""
    plans, write = {}, expression.checkpoint
    monkeypatch.setattr(expression, "checkpoint", lambda df, name: plans.update(
        {name: df._jdf.queryExecution().optimizedPlan().toString()}) or write(df, name))
    monkeypatch.setattr(expression, "_WIDE", wide)
    rng = np.random.default_rng(8)
    group, fold = np.arange(99) % 11, np.arange(99) // 11 % 3
    fold[group == 10] = 1
    x = rng.normal(size=(99, 7)) + rng.normal(size=(11, 7))[group]
    x[rng.random(x.shape) < .2] = np.nan
    cells = spark.createDataFrame([(f"s{i}", f"f{j}", float(v)) for (i, j), v in np.ndenumerate(x) if v == v],
                                  "sample_id string, feature string, value double")
    samples = spark.createDataFrame([(f"s{i}", int(fold[i]), f"g{group[i]:02}") for i in range(99)],
                                    "sample_id string, fold int, cancer_type string")
    got = {r["sample_id"]: r["predicted"] for r in expression.predict_groups(cells, samples, "cancer_type").collect()}
    assert "Generate" not in plans["distances"]
    for i in range(99):
        others = fold != fold[i]
        n = {g: (others & (group == g)).sum() for g in range(11)}
        sums = {g: np.nansum(x[others & (group == g)], axis=0) for g in n if n[g]}
        known = {g: (~np.isnan(x[others & (group == g)])).sum(axis=0) for g in sums}
        mean = np.nanmean(x[others], axis=0)
        within = sum(np.nansum(x[others & (group == g)] ** 2, axis=0) - sums[g] ** 2 / np.maximum(known[g], 1) for g in sums)
        spread = within / sum(known.values())
        score = {g: np.nansum((x[i] - (sums[g] + 2 * mean) / (known[g] + 2)) ** 2 / spread) - 2 * math.log(n[g]) for g in sums}
        assert got[f"s{i}"] == f"g{min(score, key=score.get):02}"


def test_survival_with_ties_and_censoring(spark):
    rows = [("x", 5.0, True), ("x", 5.0, True), ("x", 5.0, False), ("x", 3.0, False), ("x", 8.0, True),
            ("x", 9.0, False), ("y", 1.0, True), ("z", 4.0, False)]
    got = survival.survival_curve(spark.createDataFrame(rows, "g string, day double, died boolean"), "g")
    assert [tuple(r) for r in got.orderBy("g", "day").collect()] == [
        ("x", 5.0, 5, 2, pytest.approx(.6)), ("x", 8.0, 2, 1, pytest.approx(.3)), ("y", 1.0, 1, 1, 0.0)]


def test_pair_search_equals_single_fits(spark, sf0001):
    got = {(r["feature_1"], r["feature_2"]): r for r in models.feature_pair_search(spark, sf0001).collect()}
    assert len(got) == 45
    want = {r["model"]: r["accuracy"] for r in models.classification_workflow(spark, sf0001).collect()}
    row = got["mean_radius", "mean_smoothness"]
    assert (row["logistic_accuracy"], row["tree_accuracy"]) == (want["logistic"], want["tree"])


def test_pair_search_with_separable_classes(spark):
    rows = [(float(i), float(i % 5), float(-(i % 3)), int(i > 20)) for i in range(40)]
    table = spark.createDataFrame(rows, "a double, b double, c double, y int")
    got = {(r[0], r[1]): tuple(r[2:]) for r in pairsearch.pair_search(table, ["a", "b", "c"], "y").collect()}
    assert got["a", "b"] == got["a", "c"] == (1.0, 1.0) and got["b", "c"][0] < 1


def test_strict_lookups_name_the_missing(spark):
    meta = spark.createDataFrame([("p", 1)], "sample_id string, age int")
    keys = spark.createDataFrame([("p", 0), ("q", 1), ("q", 2)], "sample_id string, ord int")
    with pytest.raises(KeyError, match="no metadata: q"):
        frames.lookup_samples(meta, keys, ["age"], strict=True)
    with pytest.raises(KeyError, match="no measurements: q"):
        frames.subset_samples(meta, keys, strict=True)
