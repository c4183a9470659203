"""Values predicted by models that never saw the row: least squares, and a forest for what it misses."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.regression import linear_predictor, ols_fit
from cohortlens.session import checkpoint

_PART = 100_000  # rows for which a forest's rows are dealt into one part more


def predict_values(table: DataFrame, key: str, features: list[str], y: str, folds: int, derived: tuple[str, ...] = (),
                   trees: int = 30, depth: int = 8) -> DataFrame:
    """``table`` with ``linear``, ``y`` as least squares tell it, and ``predicted``, with a forest's correction.

    ``table`` holds ``fold``, from 0 to ``folds`` - 1. Both models of a fold are fitted on the rows of
    all others and see only ``features``; the forest also sees columns ``derived`` from them. Both
    answers are NULL where no other fold has a row. Rows are dealt by ``key``, as a forest draws its samples
    by partition: how the table is stored must not matter, nor what a fold's own ``y`` is.
    """
    rows = checkpoint(VectorAssembler(inputCols=[*features, *derived], outputCol="_x").transform(table), "folds")
    forest = RandomForestRegressor(featuresCol="_x", labelCol="_missed", predictionCol="_more", numTrees=trees,
                                   maxDepth=depth, maxBins=64, minInstancesPerNode=5,
                                   featureSubsetStrategy="0.5", seed=7)
    # each part sends its counts of every tree node, feature and bin, so parts follow the rows
    parts = 8 + rows.count() // _PART
    answers = []
    for fold in range(folds):
        own, others = rows.where(F.col("fold") == fold), rows.where(F.col("fold") != fold)
        if others.isEmpty():
            none = F.lit(None).cast("double")
            answers.append(own.withColumn("linear", none).withColumn("predicted", none).drop("_x"))
            continue
        line = linear_predictor(ols_fit(others, features, y, score=False))
        dealt = others.repartition(parts, key).sortWithinPartitions(key)
        model = forest.fit(dealt.select("_x", (F.col(y) - line).alias("_missed")))
        answers.append(model.transform(own).withColumn("linear", line)
                       .withColumn("predicted", F.col("linear") + F.col("_more")).drop("_x", "_more"))
    return checkpoint(reduce(DataFrame.unionByName, answers), "predictions")
