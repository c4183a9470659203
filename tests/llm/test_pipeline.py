"""The corpus pipeline over whole tables, and over tables with odd rows."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_runs_and_keeps_known_documents(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, f"{data_root}/{folder}")
    assert 0 < out.count() < docs.count()
    assert out.join(docs, "doc_id", "left_anti").where("doc_id is not null").count() == 0


def test_each_filtering_stage_keeps_the_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf0001).columns == docs.columns
