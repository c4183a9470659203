"""Similar documents against comparing all pairs."""

import random
import re

import pytest

from cohortlens.llm import similar


def shingle_set(text, width):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lower)
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected(rows, width, percent):
    sets = [shingle_set(t, width) for _, t in rows]
    top = list(range(len(rows)))

    def root(i):
        while top[i] != i:
            i = top[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                top[root(i)] = root(j)
    low = {}
    for i, (doc, _) in enumerate(rows):
        low[root(i)] = min(doc, low.get(root(i), doc))
    return sorted((doc, len(sets[i]), low[root(i)]) for i, (doc, _) in enumerate(rows))


def made_up_texts(seed):
    """Invented texts of many lengths, each with chains of lightly edited copies."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghij") + rng.choice("klmnopqr") + rng.choice("stuvw")
    texts = []
    for size in [1, 2, 3, 4, 6, 9, 14, 25, 40, 41, 70, 120, 300, 800]:
        text = [word() for _ in range(size)]
        for _ in range(12):
            texts.append(" ".join(text))
            for _ in range(rng.randint(0, size // 60 + 1)):
                text = list(text)
                text[rng.randrange(len(text))] = word()
    return texts + ["", None, "  \n ", "A b\tC", "a  b c", "é É", "a a a a a", "a a a a a a a"]


@pytest.mark.parametrize("width, percent, hubs", [(3, 90, 128), (5, 80, 2)])
def test_equals_comparing_all_pairs(spark, monkeypatch, width, percent, hubs):
    monkeypatch.setattr(similar, "HUBS", hubs)
    texts = made_up_texts(width)
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, 10))
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, node int")
    got = similar.similar_groups(docs, width, percent).collect()
    assert sorted(map(tuple, got)) == expected(rows, width, percent)


def test_one_of_each_group_stays(spark):
    rows = [(3, "a b c d e f", 1), (2, "A b c d e f", 2), (None, "a b c d e f", 3), (4, None, 4), (5, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    assert sorted(r["label"] for r in similar.keep_one(docs).collect()) == [2, 3, 4, 5]
    assert similar.keep_one(docs.limit(0)).collect() == []


def test_texts_are_dealt_out_once(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(similar, "checkpoint", lambda df, name: plans.append(df) or df)
    docs = spark.createDataFrame([(1, "a b c", 0), (1, "a b c", 1), (1, "d e f", 2), (None, "a b c", 3)],
                                 "doc_id long, text string, node int")
    sets = similar.with_keys(docs).selectExpr("doc_id", "text_key", "text_key AS node")
    found = similar.texts_of(docs, sets, 3)
    assert sorted(r["text"] for r in found.collect()) == ["a b c", "d e f"]
    plan = plans[0]._jdf.queryExecution().executedPlan().toString()
    plan = plan.split("== Initial Plan ==")[-1]
    assert sum("Exchange" in line for line in plan.splitlines()) == 3  # texts, nodes, first rows
