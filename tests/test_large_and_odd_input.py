"""Numbering and trees on larger tables, quoted CSV fields and unknown keys."""

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import frames, numbering, tree
from cohortlens.sources import csv_scan


def test_dense_index_counts_every_row_once(spark):
    df = spark.range(400_000).select(F.xxhash64("id").alias("x"), F.rand(1).alias("more"))
    got = numbering.dense_index(df, ["x"], partitions=16)
    row = got.agg(F.count_distinct("idx").alias("n"), F.min("idx").alias("a"), F.max("idx").alias("z")).first()
    assert tuple(row) == (400_000, 0, 399_999)
    ordered = got.where("idx < 50 or idx > 399949").orderBy("idx").collect()
    assert [r["x"] for r in ordered] == sorted(r["x"] for r in ordered)


def test_tree_on_five_million_rows(spark):
    df = spark.range(5_000_000).select(
        (F.col("id") % 10).cast("double").alias("b"), (F.col("id") % 10).cast("double").alias("a"),
        (F.col("id") % 10 >= 7).cast("int").alias("y"))
    model = tree.tree_fit(df, ["a", "b"], "y", max_depth=2)
    root = model.nodes[1]
    assert (root.feature, root.threshold, root.n) == (0, 6.5, 5_000_000)  # a tie goes to the first
    assert [model.nodes[k].n1 for k in (2, 3)] == [0, 1_500_000]
    predicted = tree.tree_predict(model, df)
    assert predicted.where("prediction != y").isEmpty()
    assert tree.tree_frame(spark, model).where("is_leaf").count() == 2


def test_doubled_quotes_stay_in_their_field(spark, tmp_path):
    (tmp_path / "t.csv").write_text('id,note,n\n1,"x ""y"", z",5\n2,plain,6\n')
    typed, summary = csv_scan.scan_keyed_csv(spark, str(tmp_path / "t.csv"))
    assert [tuple(r) for r in typed.orderBy("id").collect()] == [(1, 'x "y", z', 5), (2, "plain", 6)]
    assert {r["name"]: r["type"] for r in summary.collect()}["n"] == "bigint"


def test_strict_lookup_refuses_unknown_samples(spark):
    meta = spark.createDataFrame([("a", 1)], "sample_id string, age int")
    keys = spark.createDataFrame([("a", 0), ("b", 1)], "sample_id string, ord int")
    assert frames.lookup_samples(meta, keys, ["age"]).count() == 1
    with pytest.raises(KeyError):
        frames.lookup_samples(meta, keys, ["age"], strict=True)
