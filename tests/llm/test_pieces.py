"""Piece encoding against the SentencePiece library, and the way back."""

import os

import pytest
import sentencepiece

from cohortlens.llm import pieces

ODD = ["", " ", "   a  b ", "a", "ünïcödé ß 漢字 🙂", "tab\tand\nline", "x" * 3000, "the the the",
       "1234567890", " leading", "trailing ", "​\x07", "don't stop-now; (ok)?"]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_library(spark, sf0001, model_path):
    texts = [*ODD, *(r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect())]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = pieces.PieceModel.load(model_path)
    encoded = pieces.encode_documents(docs, model)
    got = {r["doc_id"]: r for r in encoded.collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    for i, text in enumerate(texts):
        assert got[i]["token_ids"] == library.encode(text or ""), text
        assert got[i]["lossless"] and got[i]["n_tokens"] == len(got[i]["token_ids"])
    back = {r["doc_id"]: r["text"] for r in pieces.decode_documents(encoded, model).collect()}
    assert back == {i: t or "" for i, t in enumerate(texts)}


def test_null_texts_clashing_columns_and_no_rows(spark, model_path):
    model = pieces.PieceModel.load(model_path)
    docs = spark.createDataFrame([(None, None, 1), (1, "a", 2)],
                                 "doc_id long, text string, token_ids int")
    got = {r["doc_id"]: r["n_tokens"] for r in pieces.encode_documents(docs, model).collect()}
    assert got == {None: 0, 1: 1}
    assert pieces.encode_documents(docs.limit(0), model).collect() == []
