"""Passages planted in invented texts, also behind insertions."""

import random
from collections import Counter

import numpy as np
import pytest

from cohortlens.llm import chunks


def test_planted_passages(spark):
    rng = random.Random(3)
    prose = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))
    passage = prose(120)
    rows = [(i, f"{prose(50 + i)} {passage} {prose(40)}") for i in range(1, 9)]
    clean = [(i, prose(300)) for i in range(20, 40)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows + clean + [(50, None), (51, ""), (None, passage)]],
                                 "doc_id long, text string, _spans string, _id int")
    found = chunks.repeated_passages(docs)
    got = {r["doc_id"]: r for r in found.collect()}
    assert set(got) == set(range(1, 9))
    assert got[1]["n_removed"] == 0
    assert all(got[i]["n_removed"] > 0.7 * len(passage) for i in range(2, 9))
    left = {r["doc_id"]: r for r in chunks.remove_repeats(docs, found).collect()}
    assert left[1]["text"] == rows[0][1] and left[20]["text"] == clean[0][1]
    assert len(left[2]["text"]) == len(rows[1][1]) - got[2]["n_removed"]
    assert left[2]["_spans"] == "x" and left[2]["_id"] == 1 and left[50]["text"] is None


def test_repeats_within_one_text_and_no_rows(spark):
    text = "".join(random.Random(5).choices("abcdefgh ", k=900))
    docs = spark.createDataFrame([(1, text + " - " + text), (1, text + " - " + text)],
                                 "doc_id long, text string")
    row, = chunks.repeated_passages(docs).collect()
    assert 700 < row["n_removed"] <= 900
    assert chunks.repeated_passages(docs.limit(0)).collect() == []


@pytest.mark.parametrize("crowd", [1000, 3])
def test_short_passages_and_long_blocks_of_one_line_are_found_to_the_byte(spark, monkeypatch, crowd):
    monkeypatch.setattr(chunks, "_CROWD", crowd)
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))
    texts = []
    for _ in range(60):
        passage = prose(17)  # 101 bytes
        texts += [f"{prose(20)} {passage} {prose(9)}", f"{prose(7)} {passage} {prose(30)}"]
    for _ in range(8):
        line = prose(10) + "\n"
        texts += [prose(9) + line * 7 + prose(5), prose(4) + line * 12 + prose(8)]
    # common words met in changing company, and letters that differ in their last byte only
    words = [prose(6) for _ in range(6)]
    texts += [" ".join(rng.choices(words, k=9)) for _ in range(25)]
    texts += ["é" * 3 + texts[0] + "é", "è" * 2 + "é" + texts[0] + "è"]
    raws, first = [t.encode() for t in texts], {}
    want, gone = [], []
    count = Counter(r[i:i + 96] for r in raws for i in range(len(r) - 95))
    for doc, r in enumerate(raws):
        repeated, later = set(), set()
        for i in range(len(r) - 95):
            if count[r[i:i + 96]] > 1:
                repeated |= set(range(i, i + 96))
            if first.setdefault(r[i:i + 96], (doc, i)) != (doc, i):
                later |= set(range(i, i + 96))
        want.append(len(repeated))
        gone.append(len(later))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = chunks.repeated_passages(docs)
    got = {r["doc_id"]: r for r in found.collect()}
    assert [got[i]["n_repeated"] if i in got else 0 for i in range(len(texts))] == want
    assert [got[i]["n_removed"] if i in got else 0 for i in range(len(texts))] == gone
    left = {r["doc_id"]: r["text"] for r in chunks.remove_repeats(docs, found).collect()}
    assert not any("\ufffd" in t for t in left.values())
    assert left[len(texts) - 1] == "èèè"


def test_an_insertion_moves_only_the_cuts_beside_it():
    text = bytes(random.Random(2).choices(range(97, 123), k=5000))
    cuts = lambda t: set(chunks.gear_cuts(np.frombuffer(t, np.uint8), 48).tolist())
    before, after = cuts(text), cuts(text[:2000] + b"inserted" + text[2000:])
    moved = {c if c < 2000 else c + 8 for c in before}
    assert len(before) > 150
    assert all(1900 < c < 2060 for c in moved ^ after)
