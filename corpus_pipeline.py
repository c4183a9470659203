"""Prepares a text corpus for training, stage by stage.

Documents of poor quality go, of near duplicates one stays, documents that hold benchmark
items go, personal data is masked, and the texts are encoded as piece ids. Each stage reads
what the one before it kept, stored as Parquet in the shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import contamination, pieces, pii, quality, similar
from cohortlens.session import checkpoint


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose lines are mostly good, as learnt from the quality labels."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.keep_good(docs, quality.train(docs, labels, F.lit(True)))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return similar.keep_one(docs, width=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew."""
    masked = docs.mapInArrow(pii.mask_text(pii.train(docs)), docs.schema)
    if "n_chars" not in docs.columns:
        return masked
    size = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return masked.withColumn("n_chars", F.coalesce(size, "n_chars"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document under the 32,000-piece model in ``TOKENIZER_DIR``."""
    model = pieces.PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode_documents(docs, model)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir), name)
    return docs
