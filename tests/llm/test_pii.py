"""Personal data; all addresses and numbers here are made up for the tests."""

import hashlib
import random
import re

import numpy as np

from cohortlens.llm import pii

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def luhn(digits):
    twice = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in twice) % 10 == 0


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    keep = [lambda m: True, lambda m: all(int(p) <= 255 for p in m[0].split(".")),
            lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m)),
            lambda m: 9 <= len(digits(m)) <= 15]
    return sorted((m.start(), kind, m.end()) for kind, (p, ok) in
                  enumerate(zip((EMAIL, IP, CARD, PHONE), keep)) for m in re.finditer(p, text) if ok(m))


def test_patterns_equal_the_plain_expressions():
    rng = random.Random(1)
    for alphabet in ("a@.-1 ", "0123.", "0123456789 -", "+0123456789 ().-", "ab@@.%é\n"):
        for _ in range(3000):
            text = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 60)))
            assert pii.pattern_spans(text) == plain_spans(text), text


def test_long_runs_take_little_time():
    for text in ("a" * 300_000, "1" * 300_000, "a." * 100_000 + "@", "1." * 100_000, "@a" * 100_000):
        assert len(pii.pattern_spans(text)) == text.count("1.") // 4


def test_repeats_share_their_label(spark):
    train = [f"call +1 555 010 {1000 + i} or write user{i}@mail.example now, part {i} of {i + 7}"
             for i in range(300)]
    model = pii.fit(train)
    docs = spark.createDataFrame([(1, train[0]), (2, None), (3, ""), (None, "no data")],
                                 "doc_id long, text string")
    got = {r["doc_id"]: r for r in pii.find_personal_data(docs, model).collect()}
    written = ",".join(f"{pii.KINDS[k]}:{a}:{b}" for a, k, b in plain_spans(train[0]))
    assert got[1]["base_sha256"] == hashlib.sha256(written.encode()).hexdigest()
    assert set(written.split(",")) <= set(got[1]["spans"].split(","))
    assert (got[1]["n_email"], got[1]["n_phone"]) == (1, 1)
    assert got[2]["spans"] == got[3]["spans"] == got[None]["spans"] == ""
    masked = docs.mapInArrow(pii.mask_text(model), docs.schema).where("doc_id = 1").first()["text"]
    assert "[EMAIL]" in masked and "@" not in masked


def test_distant_words_pull_each_other():
    model = pii.FieldModel({"bias": 0}, np.zeros((1, 5)), np.zeros((5, 5)), 3 * np.eye(5))
    words = pii.find_words("id7 " + "word " * 50 + "id7")
    assert words.edges == [(0, 1, 1)]
    words.looks = [("bias", "sure"), ("bias",)]
    model.features["sure"] = 1
    model.weights = np.vstack([model.weights, [[0, 4, 0, 0, 0]]])
    first, link = np.exp([0, 4, 0, 0, 0]), np.exp(3 * np.eye(5))
    exact = first @ link / (first @ link).sum()
    assert np.allclose(pii.marginals(model, words)[1], exact, atol=1e-3) and exact[1] > 0.7


def test_training_without_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pii.find_personal_data(none, pii.train(none)).collect() == []
