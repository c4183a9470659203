"""Benchmark items in invented texts: word for word, edited, and absent."""

import random

import numpy as np

from cohortlens.llm import contamination


def test_items_are_found_where_they_were_put(spark):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choice("abcdefghijklm") for _ in range(5)) for _ in range(3000)]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = {i: prose(rng.randint(8, 60)) for i in range(80)}
    rows, edited = [], []
    for i, item in items.items():
        rows.append((i, " ".join(prose(90) + item + prose(70)).upper()))
        new = list(item)
        for at in rng.sample(range(len(item)), len(item) // 10):
            new[at] = rng.choice(vocabulary)
        rows.append((1000 + i, ", ".join(prose(40) + new)))
        rows.append((2000 + i, " ".join(prose(300))))
    rows += [(5000, None), (5001, ""), (None, " ".join(items[0]))]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()]
                                  + [(900, None), (901, "too short"), (902, " ".join(items[3]))],
                                  "item_id long, text string")
    got = contamination.find_items(docs, bench).collect()
    exact = {(r["doc_id"], r["item_id"], r["start_word"], r["n_edits"]) for r in got}
    assert {(i, i, 90, 0) for i in items} <= exact
    pairs = {(r["doc_id"], r["item_id"]) for r in got}
    assert sum((1000 + i, i) in pairs for i in items) >= 0.9 * len(items)
    assert pairs <= {(i, i) for i in items} | {(1000 + i, i) for i in items} | {(None, 0)}
    left = contamination.drop_contaminated(docs, bench)
    assert left.columns == docs.columns
    ids = {r["doc_id"] for r in left.collect()}
    assert {2000 + i for i in items} | {5000, 5001} <= ids and not ids & set(items)
    assert contamination.find_items(docs.limit(0), bench).collect() == []
    assert contamination.find_items(docs, bench.limit(0)).collect() == []


def test_edit_distance_to_a_beginning():
    def plain(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return min(row)
    rng = np.random.default_rng(4)
    item, windows = rng.integers(0, 3, 7), rng.integers(0, 3, (200, 9))
    assert contamination.edit_distances(item, windows).tolist() == [plain(item, w) for w in windows]
