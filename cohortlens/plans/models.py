"""Supervised jobs: least squares on the housing districts, logistic regression
and an exact tree on the biopsies, with their scores and scoring grids."""

from __future__ import annotations

import logging

from pyspark.sql import functions as F

from cohortlens.operators import classification as cls
from cohortlens.operators import forest, frames, pairsearch, plotdata, regression, stats, tree
from cohortlens.sources.tables import (BIOPSY_FEATURES, DISTRICT_FEATURES, DISTRICT_TARGET,
                                       read_table)

log = logging.getLogger(__name__)

BIOPSY_PAIR = ["mean_radius", "mean_smoothness"]
DIAGNOSIS_NAMES = {0: "malignant", 1: "benign"}
CLASS_NAMES = ["malignant", "benign"]


def _districts(spark, data_dir):
    return read_table(spark, data_dir, "districts")


def _biopsies(spark, data_dir):
    return read_table(spark, data_dir, "biopsies")


def _blooms(spark, data_dir):
    return read_table(spark, data_dir, "blooms")


def select_columns(spark, data_dir, names=None):
    names = BIOPSY_PAIR if names is None else names
    return frames.select_columns(_biopsies(spark, data_dir), names, key="id")


def decode_diagnosis(spark, data_dir):
    b = _biopsies(spark, data_dir).select("id", "diagnosis")
    return frames.decode_labels(b, "diagnosis", DIAGNOSIS_NAMES)


def swap_labels(spark, data_dir, a: int = 0, b: int = 1):
    return frames.swap_labels(_blooms(spark, data_dir).select("id", "species"), "species", a, b)


def attach_labels(spark, data_dir):
    bl = _blooms(spark, data_dir)
    feats = bl.select("id", "sepal_length", "sepal_width", "petal_length", "petal_width")
    return frames.attach_labels(feats, bl.select("id", "species"), "id", "species", "cluster")


def labeled_dataset(spark, data_dir):
    return frames.labeled_dataset(_districts(spark, data_dir), "id", DISTRICT_FEATURES,
                                  DISTRICT_TARGET)


def feature_range(spark, data_dir):
    return stats.column_ranges(_biopsies(spark, data_dir), BIOPSY_FEATURES)


def box_stats_by_column(spark, data_dir):
    return plotdata.box_stats_by_column(_biopsies(spark, data_dir), BIOPSY_FEATURES)


def box_outliers(spark, data_dir):
    return plotdata.box_outliers(_districts(spark, data_dir),
                                 ["ave_rooms", "ave_occup", "population"], "id")


def scatter_bins(spark, data_dir, bins: int = 50):
    return plotdata.scatter_bins(_biopsies(spark, data_dir), "mean_radius", "mean_smoothness",
                                 "diagnosis", bins)


def linspace_points(spark, data_dir, n: int = 100):
    d = _districts(spark, data_dir)
    r = d.agg(F.min("med_inc").alias("lo"), F.max("med_inc").alias("hi"))
    return plotdata.linspace(spark, r.select("lo").scalar(), r.select("hi").scalar(), n)


def feature_grid(spark, data_dir, n: int = 300):
    return plotdata.feature_grid(_biopsies(spark, data_dir), "mean_radius", "mean_smoothness", n)


def ols_simple(spark, data_dir):
    fit = regression.simple_fits(_districts(spark, data_dir), ["med_inc"], DISTRICT_TARGET)
    return fit.select("n", "slope", "intercept", "r2")


def ols_multiple(spark, data_dir):
    model = regression.ols_fit(_districts(spark, data_dir), DISTRICT_FEATURES, DISTRICT_TARGET)
    return regression.model_frame(spark, model)


def ols_predict_line(spark, data_dir, n: int = 100):
    d = _districts(spark, data_dir)
    fit = regression.simple_fits(d, ["med_inc"], DISTRICT_TARGET)
    pts = linspace_points(spark, data_dir, n)
    slope, intercept = fit.select("slope").scalar(), fit.select("intercept").scalar()
    return pts.select("i", "x", (intercept + slope * F.col("x")).alias("prediction"))


def r2_score(spark, data_dir):
    d = _districts(spark, data_dir)
    return regression.r2_score(d, DISTRICT_TARGET, F.lit(0.42) * F.col("med_inc") + F.lit(0.5))


def ols_feature_screen(spark, data_dir):
    return regression.feature_screen(_districts(spark, data_dir), DISTRICT_FEATURES,
                                     DISTRICT_TARGET)


def regression_workflow(spark, data_dir):
    """Each feature alone and all together: intercept, slopes and R squared."""
    d = _districts(spark, data_dir)
    singles = regression.simple_fits(d, DISTRICT_FEATURES, DISTRICT_TARGET).select(
        F.col("feature").alias("model"), "intercept", F.array("slope").alias("coefficients"),
        "r2")
    full = regression.ols_fit(d, DISTRICT_FEATURES, DISTRICT_TARGET)
    row = spark.createDataFrame([("all", full.intercept, list(full.coefficients), full.r2)],
                                "model string, intercept double, coefficients array<double>, "
                                "r2 double")
    return singles.unionByName(row)


def fit_logistic(spark, data_dir):
    return cls.logistic_fit(_biopsies(spark, data_dir), BIOPSY_PAIR, "diagnosis")


def logistic_fit(spark, data_dir):
    m = fit_logistic(spark, data_dir)
    rows = [("intercept", m.intercept)] + list(zip(m.features, m.coefficients))
    return spark.createDataFrame(rows, "term string, coefficient double")


def logistic_proba(spark, data_dir):
    m = fit_logistic(spark, data_dir)
    return cls.logistic_proba(m, _biopsies(spark, data_dir).select("id", *BIOPSY_PAIR)) \
        .select("id", "margin", "p0", "p1", "prediction")


def decision_surface(spark, data_dir, n: int = 300):
    m = fit_logistic(spark, data_dir)
    grid = plotdata.feature_grid(_biopsies(spark, data_dir), "mean_radius", "mean_smoothness", n)
    return grid.withColumn("margin", cls.margin(m, ["x", "y"]))


def decision_boundary(spark, data_dir, n: int = 300):
    return cls.decision_boundary(decision_surface(spark, data_dir, n), n)


def accuracy_score(spark, data_dir):
    b = _biopsies(spark, data_dir)
    return cls.accuracy(b, "diagnosis", (F.col("mean_radius") < 14.0).cast("int"))


def fit_tree(spark, data_dir):
    return tree.tree_fit(_biopsies(spark, data_dir), BIOPSY_PAIR, "diagnosis", 3)


def tree_fit(spark, data_dir):
    return tree.tree_frame(spark, fit_tree(spark, data_dir))


def tree_predict(spark, data_dir):
    model = fit_tree(spark, data_dir)
    return tree.tree_predict(model, _biopsies(spark, data_dir).select("id", *BIOPSY_PAIR)) \
        .select("id", "leaf", "prediction")


def tree_nodes(spark, data_dir):
    return tree.tree_labels(spark, fit_tree(spark, data_dir), BIOPSY_PAIR, CLASS_NAMES)


def classification_workflow(spark, data_dir):
    """Training accuracy of the logistic model and the depth-3 tree."""
    b = _biopsies(spark, data_dir)
    lm = cls.logistic_fit(b, BIOPSY_PAIR, "diagnosis")
    tm = tree.tree_fit(b, BIOPSY_PAIR, "diagnosis", 3)
    la = cls.accuracy(cls.logistic_proba(lm, b), "diagnosis", "prediction") \
        .select(F.lit("logistic").alias("model"), "accuracy", F.col("n").alias("n_rows"))
    ta = cls.accuracy(tree.tree_predict(tm, b), "diagnosis", "prediction") \
        .select(F.lit("tree").alias("model"), "accuracy", F.col("n").alias("n_rows"))
    return la.unionByName(ta)


def feature_pair_search(spark, data_dir):
    """Accuracy of the logistic model and the depth-3 tree on every pair of biopsy features."""
    return pairsearch.pair_search(_biopsies(spark, data_dir), BIOPSY_FEATURES, "diagnosis")


def house_value_prediction(spark, data_dir, folds: int = 5):
    """Every district's house value as told by a model that never saw the district.

    Districts are dealt into ``folds`` by id. The fit of the model and that of least squares on the
    same folds are logged.
    """
    # values fall with the distance from a coast that runs askew, while trees split along axes
    districts = _districts(spark, data_dir).withColumn("fold", F.pmod("id", F.lit(folds)).cast("int")) \
        .withColumn("across", F.col("latitude") + F.col("longitude")) \
        .withColumn("along", F.col("latitude") - F.col("longitude"))
    answers = forest.predict_values(districts, "id", DISTRICT_FEATURES, DISTRICT_TARGET, folds, ("across", "along"))
    fits = [regression.r2_score(answers, DISTRICT_TARGET, c).first()["r2"] for c in ("predicted", "linear")]
    log.info("r2 %s, least squares %s", *fits)
    return answers.select("id", "fold", DISTRICT_TARGET, "predicted")
