"""Repeated strings against a count of all strings of the given length."""

import hashlib
import random
from collections import Counter

import pytest

from cohortlens.llm import suffixes


def expected(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    count = Counter(t[k:k + length] for _, t in texts for k in range(len(t) - length + 1))
    out = []
    for i, t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if count[t[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        runs = sum(1 for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1]))
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((i, len(t), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def made_up_texts(seed):
    """Invented texts that share long passages, cut and joined at random places."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 9)))
    shared = [" ".join(word() for _ in range(rng.randint(60, 400))) for _ in range(6)]
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 4)):
            s = rng.choice(shared)
            a = rng.randint(0, len(s) // 2)
            parts += [word(), s[a:a + rng.randint(200, 1500)]]
        texts.append(" ".join(parts))
    return texts + ["a" * 1500, "ab" * 700, "a" * 399, "", None, texts[0], texts[0], "é" * 300]


@pytest.mark.parametrize("length, block", [(400, 2000), (256, 5)])
def test_equals_counting_all_strings(spark, monkeypatch, length, block):
    monkeypatch.setattr(suffixes, "BLOCK", block)
    rows = list(enumerate(made_up_texts(length)))
    rows += [rows[1], (None, rows[2][1])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, key int")
    got = suffixes.repeated_bytes(docs, length).drop("spans").collect()
    assert sorted(map(tuple, got), key=str) == expected(rows, length)


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert suffixes.repeated_bytes(none).collect() == []
