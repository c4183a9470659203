"""Toxicity by multiple-instance learning.

A document is a bag of sentences. Each sentence gets a logistic score from its words and their
beginnings, so that inflected and compound forms of an offensive word count too, and the
document is toxic if any sentence is: ``1 - prod(1 - p)`` (noisy-or). One more factor, the leak,
stands for labels that no sentence explains; without it, such labels would raise every
sentence's score, and long documents would seem toxic. Only documents are labelled; the gradient
through the noisy-or finds the sentences, so the model also says which sentence offends.
Sentences end at ``.``, ``!``, ``?`` or a line break; words are runs of letters in lower case.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.text import labelled_sample, list_parts, text_slices

TRAIN_DOCS = 8_000
TRAIN_CHARS = 20_000
MIN_DOCS_PER_WORD = 5
STEMS = (2, 3, 4, 5, 6, 7)  # letters of the beginnings that have weights of their own


@dataclass
class SentenceModel:
    """Weights of words and of their beginnings, the sentence score's bias, and the leak's log-odds.

    A beginning ends in ``*``.
    """

    words: list[str]
    weights: np.ndarray
    bias: float
    leak: float


def _features(words: pa.Array) -> pa.Array:
    """Each word and its beginnings, ``1 + len(STEMS)`` per word; NULL where the word is too short."""
    size = pc.utf8_length(words)
    stems = [pc.if_else(pc.greater_equal(size, n), pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, n), "*", ""), None) for n in STEMS]
    return pa.concat_arrays([words, *stems])


def _words(text: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Words, each word's sentence, each sentence's document, all in text order.

    Every document has at least one (possibly empty) sentence.
    """
    marked = pc.replace_substring_regex(pc.utf8_lower(text), r"[.!?\n]+", " . ")
    plain = pc.replace_substring_regex(marked, r"[^\p{L}.]+", " ")
    tokens, doc = list_parts(pc.split_pattern(plain, " "))
    stop = pc.equal(tokens, ".").to_numpy(zero_copy_only=False)
    first = np.r_[True, doc[1:] != doc[:-1]] if len(doc) else np.zeros(0, bool)
    sentence = np.cumsum(first | np.r_[False, stop[:-1]]) - 1 if len(doc) else doc
    owner = doc[np.flatnonzero(np.r_[True, sentence[1:] != sentence[:-1]])] if len(doc) else doc
    keep = ~stop & (pc.binary_length(tokens).to_numpy(zero_copy_only=False) > 0)
    return tokens.filter(pa.array(keep)), sentence[keep], owner, doc[keep]


def _chance(logit: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _noisy_or(logit: np.ndarray, owner: np.ndarray, docs: int, leak: float
              ) -> tuple[np.ndarray, np.ndarray]:
    """Sentence probabilities and document scores."""
    p = _chance(logit)
    miss = np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-12)), docs) + np.log1p(-_chance(leak))
    return p, -np.expm1(miss)


def fit(sample: pa.Table, rounds: int = 120, rate: float = 0.1, l1: float = 3e-4
        ) -> SentenceModel:
    """Fit word weights by Adam on the noisy-or likelihood of the document labels.

    The (smoothed) L1 penalty leaves weight only on words that explain more than ``l1`` of
    the documents; others would learn the wrong labels by heart.

    With no labelled rows, or one class only, every score is the (smoothed) base rate.
    """
    text = sample["text"].combine_chunks().cast(pa.string())
    y = sample["label"].to_numpy().astype(float)
    base = (y.sum() + 0.5) / (len(y) + 1)
    if len(set(y.tolist())) < 2:
        return SentenceModel([], np.zeros(0), -30.0, float(np.log(base / (1 - base))))
    tokens, sentence, owner, doc = _words(text)
    codes = tokens.dictionary_encode()
    code = codes.indices.to_numpy()
    # number of each word's features, by word; rare ones get the number after the last
    named = _features(codes.dictionary).dictionary_encode()
    feature = pc.fill_null(named.indices, len(named.dictionary)).to_numpy().reshape(1 + len(STEMS), -1).T
    pairs = np.unique(code.astype(np.int64) * len(y) + doc)
    docs = np.zeros(len(named.dictionary) + 1, np.int64)
    for column in feature.T:  # words and beginnings of each length have features of their own
        seen = np.unique(column[pairs // len(y)].astype(np.int64) * len(y) + pairs % len(y))
        docs += np.bincount(seen // len(y), minlength=len(docs))
    known = docs[:-1] >= MIN_DOCS_PER_WORD
    size = int(known.sum())
    feature = np.r_[np.where(known, np.cumsum(known) - 1, size), size][feature]
    per_doc = np.bincount(owner, minlength=len(y)).mean()
    w = np.r_[np.zeros(size), np.log(base / per_doc), -30.0]
    for leaking in (False, True):  # words come first, or the leak would explain every label
        m, v = np.zeros_like(w), np.zeros_like(w)
        if leaking:
            w[-1] = np.log(base / 2)
        for step in range(1, rounds + 1):
            word = np.r_[w[:-2], 0.0][feature].sum(axis=1)
            logit = np.bincount(sentence, word[code], len(owner)) + w[-2]
            p, score = _noisy_or(logit, owner, len(y), w[-1])
            pull = np.where(y == 1, (1 - score) / np.maximum(score, 1e-9), -1.0)
            up = pull[owner] * p
            word = np.bincount(code, up[sentence], len(feature))
            g = np.r_[np.bincount(feature.ravel(), np.repeat(word, feature.shape[1]), size + 1)[:-1], up.sum(),
                      leaking * pull.sum() * _chance(w[-1])] / len(y)
            g[:-2] -= l1 * np.tanh(50 * w[:-2])
            m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
            w += rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    words = named.dictionary.filter(pa.array(known)).to_pylist()
    return SentenceModel(words, w[:-2], float(w[-2]), float(w[-1]))


def _logits(model: SentenceModel, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    tokens, sentence, owner, _ = _words(text)
    codes = tokens.dictionary_encode()
    at = pc.index_in(_features(codes.dictionary), pa.array(model.words, pa.string()), skip_nulls=True)
    weight = np.r_[model.weights, 0.0][pc.fill_null(at, -1).to_numpy(zero_copy_only=False)] \
        .reshape(1 + len(STEMS), -1).sum(axis=0)
    return np.bincount(sentence, weight[codes.indices.to_numpy()], len(owner)) + model.bias, owner


def _scorer(model: SentenceModel) -> Callable:
    def score(batches):
        for batch, text in text_slices(batches):
            logit, owner = _logits(model, text)
            p, total = _noisy_or(logit, owner, len(text), model.leak)
            order = np.lexsort((-np.arange(len(p)), p, owner))
            last = order[np.flatnonzero(np.r_[owner[order][1:] != owner[order][:-1], True])]
            first = np.searchsorted(owner, np.arange(len(text)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.clip(total, 0, 1)),
                 pa.array((last - first).astype(np.int32)), pa.array(p[last])],
                ["doc_id", "score", "worst_sentence", "worst_score"])
    return score


def score_documents(documents: DataFrame, model: SentenceModel) -> DataFrame:
    """``doc_id, score, worst_sentence, worst_score`` for every row of ``documents``.

    ``worst_sentence`` is the position (from 0) of the sentence most likely to be toxic,
    the first among equals. NULL and empty texts hold one empty sentence, which gets the
    model's base score. Only ``doc_id`` and ``text`` are read.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _scorer(model), f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, "
                        "score double, worst_sentence int, worst_score double")


def classify(documents: DataFrame, labels: DataFrame, train_on: Column,
             threshold: float = 0.3) -> DataFrame:
    """Fit on the labelled rows where ``train_on`` holds, then score every document."""
    model = fit(labelled_sample(documents, labels, "toxic", train_on, TRAIN_DOCS, TRAIN_CHARS))
    return score_documents(documents, model) \
        .withColumn("held_out", ~F.coalesce(train_on, F.lit(True))) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int")) \
        .select("doc_id", "held_out", "score", "predicted", "worst_sentence", "worst_score")
