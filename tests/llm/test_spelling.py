"""Spelling variants against trying every edit."""

import random
from collections import Counter

from pyspark.sql import functions as F

from cohortlens.llm import spelling


def edits(word, letters):
    """All strings with exactly one letter inserted, deleted or replaced."""
    for i in range(len(word) + 1):
        yield word[:i] + word[i + 1:]
        for x in letters:
            yield word[:i] + x + word[i:]
            yield word[:i] + x + word[i + 1:]


def brute(counts):
    rows, letters = {}, set("".join(counts))
    for w, n in counts.items():
        others = sorted((-counts[o], o) for o in set(edits(w, letters)) - {w} if o in counts)
        best = others[0] if others and -others[0][0] >= 2 * n else None
        rows[w] = [best and best[1], n, len(others), best and -best[0]]
    for w, (form, n, k, m) in rows.items():
        root = w
        while rows[root][0]:
            root = rows[root][0]
        yield w, form, root, n, k, m


def test_equals_trying_every_edit(spark):
    rng = random.Random(2)
    # invented words over few letters, so that many are near and letters repeat
    words = ["".join(rng.choice("aabé×") for _ in range(rng.randint(3, 7))) for _ in range(700)]
    text = [w for w in words for _ in range(rng.choice([1, 2, 3, 5, 6, 20, 41]))]
    rng.shuffle(text)
    cut = [" ".join(text[i:i + 40]).replace("b", rng.choice("bB")) for i in range(0, len(text), 40)]
    docs = spark.createDataFrame([(t, "x", 1) for t in [*cut, None, "", "a-b 12"]], "text string, word string, n int")
    counts = {w: n for w, n in Counter(text).items() if len(w) >= 5 and n >= 3}
    got = spelling.spelling_variants(docs).collect()
    assert len(counts) > 200
    assert sorted(map(tuple, got), key=lambda r: r[0]) == sorted(brute(counts), key=lambda r: r[0])


def test_equal_beginnings_share_a_node_across_ranges(spark):
    rng = random.Random(4)
    words = {"".join(rng.choice("ab") for _ in range(rng.randint(1, 9))) for _ in range(300)} | {"a" * 3000}
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    paths = {r["word"]: r["path"] for r in spelling.trie_nodes(table, "word", "path").collect()}
    node = {}
    for word, path in paths.items():
        assert len(path) == len(word) + 1
        for k, number in enumerate(path):
            assert node.setdefault(word[:k], number) == number
    assert len(set(node.values())) == len(node)
    assert [w for w in sorted(words)] == sorted(words, key=lambda w: paths[w][-1])


def test_long_words_and_empty_tables(spark):
    long = "ab" * 3000
    docs = spark.createDataFrame([(f"{long} {long} {long}x {long}x {long}x {long}",)] * 2, "text string")
    got = spelling.spelling_variants(docs).select(F.length("word"), F.length("root"), "n", "n_near", "form_n")
    assert sorted(map(tuple, got.collect())) == [(6000, 6000, 6, 1, None), (6001, 6001, 6, 1, None)]
    assert spelling.spelling_variants(docs.limit(0)).collect() == []
