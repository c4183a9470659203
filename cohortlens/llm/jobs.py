"""Corpus jobs over a table folder: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import (chunks, contamination, minhash, pieces, pii, quality, similar, suffixes,
                            topk, toxicity, warc)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(parts: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three of four folds of the labels."""
    return toxicity.classify(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"),
                             _fold(4) != 2)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four of five folds of the labels."""
    return quality.classify(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"),
                            _fold(5) != 0)


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document under the 32,000-piece model in ``TOKENIZER_DIR``."""
    model = pieces.PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode_documents(_table(spark, data_dir, "documents"), model)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    documents = _table(spark, data_dir, "documents")
    return pii.find_personal_data(documents, pii.train(documents))


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page, written to web archives and read back."""
    return warc.archive_pages(_table(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best rows by inner product for every 20th vector."""
    return topk.top_k(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that documents repeat, and what to remove."""
    return chunks.repeated_passages(_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar.similar_groups(_table(spark, data_dir, "documents"), width=3, percent=90)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold, word for word or lightly edited."""
    return contamination.find_items(_table(spark, data_dir, "documents"),
                                    _table(spark, data_dir, "benchmark"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document covered by 400-byte strings that occur elsewhere."""
    return suffixes.repeated_bytes(_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, and which one to keep."""
    return minhash.near_duplicates(_table(spark, data_dir, "documents"), width=2, percent=80)
