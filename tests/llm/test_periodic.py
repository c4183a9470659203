"""Periodic runs of words against trying every period at every place."""

import hashlib
import random

import numpy as np

from cohortlens.llm import periodic


def brute_runs(words):
    codes = np.unique(words, return_inverse=True)[1] if words else np.zeros(0, int)
    found = {}
    for q in range(1, len(codes) // 3 + 1):
        same = np.r_[0, codes[q:] == codes[:-q], 0]
        starts, ends = np.flatnonzero(np.diff(same) == 1), np.flatnonzero(np.diff(same) == -1)
        for start, length in zip(starts.tolist(), (ends - starts + q).tolist()):
            if length >= max(24, 3 * q):
                found.setdefault((start, length), q)
    return sorted((s, n, q) for (s, n), q in found.items())


def made_up_words(rng):
    """Invented words with planted repeats: nested, touching, cut short, of one word or many."""
    words = []
    for _ in range(rng.randint(0, 6)):
        unit = [rng.choice("abc") for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 15]))]
        if rng.random() < .3:
            unit = unit * 4 + [rng.choice("abcd")]
        words += unit * rng.randint(1, 7) + unit[:rng.randint(0, len(unit))]
        words += [rng.choice("abcdefgh") for _ in range(rng.choice([0, 0, 1, 30]))]
    return words


def test_common_length_equals_plain_comparison():
    rng = np.random.default_rng(3)
    for _ in range(60):
        line = np.r_[9, np.tile(rng.integers(0, 2, rng.integers(1, 9)), 20), rng.integers(0, 3, 40), 8]
        levels = periodic.recompress(line)
        a = rng.integers(0, len(line) - 1, 200)
        b = rng.integers(a + 1, len(line))
        for grammar, text in ((levels, line), (periodic.mirror(levels), line[::-1])):
            want = [next(k for k in range(len(text)) if j + k == len(text) or text[i + k] != text[j + k])
                    for i, j in zip(a.tolist(), b.tolist())]
            assert periodic.common_length(grammar, a, b).tolist() == want


def test_runs_equal_trying_every_period(spark):
    rng = random.Random(5)
    texts = [made_up_words(rng) for _ in range(300)]
    texts += texts[:20]  # copies agree with each other, not with themselves
    rows = [(i, rng.choice([" ", "\n ", "\t"]).join(t), "x", 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int")
    got = {r["doc_id"]: r for r in periodic.find_runs(docs).collect()}
    some = 0
    for i, words in enumerate(texts):
        want = brute_runs(words)
        some += len(want)
        assert [tuple(r) for r in got[i]["runs"]] == want
        gone = {k for s, n, q in want for k in range(s + q, s + n)}
        assert got[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert got[i]["n_words"] == len(words)
    assert some > 200


def test_report_picks_the_strongest_run(spark):
    text = " ".join(["a b"] * 12 + ["x"] + ["c d"] * 12 + ["y"] + list("efghijklm") * 3 + ["nö"] * 50_000)
    docs = spark.createDataFrame([(1, " ".join(["a b"] * 12 + ["x"] + ["c d"] * 12)), (2, None), (2, None),
                                  (None, text), (4, " \n"), (5, "one two")], "doc_id long, text string")
    got = periodic.run_report(periodic.find_runs(docs)).collect()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    by_id = {r["doc_id"]: r for r in got}
    assert len(got) == 6
    assert tuple(by_id[1]) == (1, 2, 0, 24, 2, 12000, sha("0,24,2\n25,24,2\n"), sha("a b x c d"))
    for i in (2, 4):
        assert tuple(by_id[i]) == (i, 0, None, None, None, None, sha(""), sha(""))
    assert by_id[5]["collapsed_sha256"] == sha("one two")
    assert by_id[None][1:6] == (4, 77, 50_000, 1, 50_000_000)
    assert periodic.run_report(periodic.find_runs(docs.limit(0))).collect() == []
