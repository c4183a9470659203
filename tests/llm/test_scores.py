"""Toxicity and quality: accuracy on held-out labels, and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import quality, toxicity


def ranking(rows):
    """The share of (1, 0) pairs that the scores put in the right order."""
    ones, zeros = (np.array([r["score"] for r in rows if r["y"] == y]) for y in (1, 0))
    return ((ones[:, None] > zeros).mean() + (ones[:, None] == zeros).mean() / 2)


@pytest.mark.parametrize("operator, label, least", [(toxicity, "toxic", 0.75), (quality, "quality", 0.95)])
def test_held_out_documents_rank_well(spark, sf001, operator, label, least):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    scored = operator.classify(docs, labels, F.crc32(F.col("doc_id").cast("string")) % 3 != 0)
    assert scored.count() == docs.count()
    rows = scored.where("held_out").join(labels.select("doc_id", F.col(label).alias("y")), "doc_id") \
        .where("y is not null").collect()
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)
    assert ranking(rows) > least


def test_toxic_documents_are_found_in_every_language(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scored = toxicity.classify(docs, labels, F.crc32(F.col("doc_id").cast("string")) % 4 != 2).where("held_out")
    rows = scored.join(labels, "doc_id").join(docs.select("doc_id", "lang"), "doc_id").where("toxic is not null") \
        .groupBy("lang", "toxic").agg(F.count("*").alias("n"), F.sum("predicted").alias("found")).collect()
    toxic = [r for r in rows if r["toxic"] == 1]
    assert len(toxic) >= 4 and all(r["found"] >= 0.8 * r["n"] for r in toxic)
    assert sum(r["found"] for r in rows if r["toxic"] == 0) < 0.02 * sum(r["n"] for r in rows if r["toxic"] == 0)


@pytest.mark.parametrize("operator, label", [(toxicity, "toxic"), (quality, "quality")])
def test_odd_rows_and_no_labels(spark, operator, label):
    docs = spark.createDataFrame([(None, None, "x"), (1, "", "x"), (1, "a\n\nb", "x"), (2, "w " * 60_000, "x")],
                                 "doc_id long, text string, score string")
    none = spark.createDataFrame([], f"doc_id long, {label} int")
    rows = operator.classify(docs, none, F.col("doc_id") > 0).collect()
    assert len(rows) == 4 and all(0 <= r["score"] <= 1 for r in rows)
    assert operator.classify(docs.limit(0), none, F.col("doc_id") > 0).collect() == []


def test_the_offending_sentence_is_found(spark):
    import pyarrow as pa
    texts = [f"fine day {i}. " + ("you awful lout. " if i % 2 else "nice walk. ") + "good bye."
             for i in range(200)]
    model = toxicity.fit(pa.table({"text": texts, "label": [i % 2 for i in range(200)]}))
    docs = spark.createDataFrame([(1, "good day. nice walk. you lout! bye")], "doc_id long, text string")
    row = toxicity.score_documents(docs, model).first()
    assert row["worst_sentence"] == 2 and row["score"] > 0.5


def test_long_clean_documents_are_not_toxic():
    import pyarrow as pa
    rng = np.random.default_rng(1)
    texts = [". ".join(f"word{k}" for k in rng.integers(0, 50, 20)) + (". you lout." if i % 10 == 0 else "")
             for i in range(2000)]
    model = toxicity.fit(pa.table({"text": texts, "label": [int(i % 10 == 0 or i % 17 == 0)
                                                            for i in range(2000)]}))
    for text, toxic in ((". ".join(["word1 word2"] * 3000), False), ("word3. you lout. word4", True)):
        logit, owner = toxicity._logits(model, pa.array([text]))
        assert (toxicity._noisy_or(logit, owner, 1, model.leak)[1][0] >= 0.3) == toxic


def test_line_marginals_equal_summing_over_all_labelings():
    rng = np.random.default_rng(0)
    good, pairs = rng.normal(size=6), rng.normal(size=(2, 2))
    total = np.zeros((6, 2))
    for code in range(64):
        y = [(code >> k) & 1 for k in range(6)]
        weight = np.exp(sum(g for g, s in zip(good, y) if s) + sum(pairs[a, b] for a, b in zip(y, y[1:])))
        total[range(6), y] += weight
    node, _ = quality.marginals(np.r_[good, 1.5], np.r_[np.zeros(6, int), 1], pairs)
    assert np.allclose(node[:6], total / total.sum(axis=1, keepdims=True))
    assert np.isclose(node[6, 1], 1 / (1 + np.exp(-1.5)))
