"""Near duplicates by MinHash against comparing all pairs."""

import random

import numpy as np

from cohortlens.llm import minhash
from tests.llm.test_similar import expected, made_up_texts


def test_equals_comparing_all_pairs(spark):
    texts = made_up_texts(8)
    random.Random(1).shuffle(texts)
    rows = list(enumerate(texts, 10))
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, text string, node string, kept int")
    got = sorted(map(tuple, minhash.near_duplicates(docs, 2, 80).collect()))
    want = expected(rows, 2, 80)
    assert got == [(*r, r[0] == r[2]) for r in want]
    assert sum(r[0] != r[2] for r in want) > 100


def test_sets_share_keys_as_often_as_stated():
    rng = np.random.default_rng(1)
    tries, size = 3000, 90
    union = rng.integers(0, 2 ** 63, (tries, size), np.uint64)
    row = np.repeat(np.arange(tries), size * 8 // 9)
    # eight of nine shingles each, seven of them in common: similarity 7/9
    a = minhash.minhash_keys(union[:, :80].ravel(), row, tries)
    b = minhash.minhash_keys(union[:, 10:].ravel(), row, tries)
    share = (a == b).mean()
    assert abs(share - (7 / 9) ** minhash.ROWS) < .01
    halves = (a == b).reshape(tries, 2, minhash.KEYS).any(axis=2)
    assert halves.all(axis=1).mean() > .998


def test_empty_repeated_and_long_rows(spark):
    long = " ".join(str(i % 50_001) for i in range(200_000))
    rows = [(5, long), (6, long + " end"), (7, None), (8, " "), (9, "a b"), (9, "a b"), (None, "A b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, minhash.near_duplicates(docs).collect()), key=str)
    assert got == sorted([(5, 50_001, 5, True), (6, 50_002, 5, False), (7, 0, 7, True), (8, 0, 8, True),
                          (9, 1, 9, True), (9, 1, 9, True), (None, 1, 9, False)], key=str)
    assert minhash.near_duplicates(docs.limit(0)).collect() == []
