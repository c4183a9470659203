"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its evidence is the make-up of the line and of its two
neighbours (letters, capitals, digits, symbols, word length, words that repeat); chain
potentials tie neighbouring lines together. Forward-backward gives each line's marginal,
and the length-weighted mean of the marginals is the document's quality. Lines are
trained with the label of their document.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.text import labelled_sample, list_parts, text_bytes, text_slices

TRAIN_DOCS = 4_000
TRAIN_CHARS = 20_000

_CLASSES = np.zeros(256, np.int64)  # space, lower case, capital, digit, sentence mark, other sign
_CLASSES[ord("a"):ord("z") + 1] = 1
_CLASSES[128:] = 1
_CLASSES[ord("A"):ord("Z") + 1] = 2
_CLASSES[ord("0"):ord("9") + 1] = 3
_CLASSES[33:48] = _CLASSES[58:65] = _CLASSES[91:97] = _CLASSES[123:127] = 5
_CLASSES[[ord(c) for c in ".,;:'\"?()-"]] = 4


@dataclass
class LineModel:
    """Weights of "good" against "bad" per line feature, the log potentials of pairs, and
    the slope and shift that turn the log-odds of the mean marginal into those of the document."""

    weights: np.ndarray
    pairs: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)


def _line_features(lines: pa.Array) -> np.ndarray:
    raw, ends = text_bytes(lines)
    size = np.diff(ends)
    owner = np.repeat(np.arange(len(lines)), size)
    count = np.bincount(owner * 6 + _CLASSES[raw], minlength=len(lines) * 6).reshape(-1, 6)
    tokens, at = list_parts(pc.ascii_split_whitespace(lines))
    code = tokens.dictionary_encode().indices.to_numpy()
    again = np.r_[False, (code[1:] == code[:-1]) & (at[1:] == at[:-1])] if len(code) else at > 0
    n = np.maximum(size, 1)
    words = np.maximum(np.bincount(at, minlength=len(lines)), 1)
    repeat = np.bincount(at, again, len(lines)) / words
    return np.column_stack([
        count[:, 2] / n, count[:, 3] / n, count[:, 4] / n, np.sqrt(count[:, 5] / n), count[:, 0] / n,
        repeat, np.log1p(size) / 8, np.minimum(n / words, 40) / 20, size == 0])


def _features(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each line with its neighbours', the line's document, and its length."""
    lines, doc = list_parts(pc.split_pattern(text, "\n"))
    own = _line_features(lines)
    none = np.zeros((1, own.shape[1]))
    same = (doc[1:] == doc[:-1])[:, None]
    before = np.vstack([none, own[:-1] * same]) if len(own) else own
    after = np.vstack([own[1:] * same, none]) if len(own) else own
    edge = np.column_stack([np.r_[True, ~same[:, 0]], np.r_[~same[:, 0], True]]) \
        if len(own) else np.zeros((0, 2))
    return np.hstack([np.ones((len(own), 1)), own, before, after, edge]), doc, \
        pc.binary_length(lines).to_numpy(zero_copy_only=False) + 1.0


def _chain(step: np.ndarray, longest: int) -> np.ndarray:
    """Running products of 2 x 2 matrices over the last ``longest`` positions, rescaled.

    The span of every product doubles each round, so a document of n lines takes log2(n)
    rounds; the first matrix of a document has equal rows and so forgets what came before.
    """
    out, span = step.copy(), 1
    while span < longest:
        left, right = out[:-span], out[span:]
        joined = left[:, :, :1] * right[:, :1] + left[:, :, 1:] * right[:, 1:]
        out[span:] = joined / joined.max(axis=(1, 2), keepdims=True)
        span *= 2
    return out


def marginals(good: np.ndarray, doc: np.ndarray, pairs: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: each line's state marginals, and each pair's (zero before a first line)."""
    emit = np.exp(np.column_stack([np.zeros(len(good)), np.clip(good, -30, 30)])
                  - np.maximum(np.clip(good, -30, 30), 0)[:, None])
    first = np.r_[True, doc[1:] != doc[:-1]]
    longest = int(np.bincount(doc).max())
    link = np.where(first[:, None, None], 1.0, np.exp(pairs - pairs.max()))
    step = link * emit[:, None, :]
    ahead = _chain(step, longest + 1)[:, 0, :]
    turned = np.ascontiguousarray(np.r_[step[1:], np.ones((1, 2, 2))][::-1].transpose(0, 2, 1))
    back = _chain(turned, longest + 1)[::-1].transpose(0, 2, 1).sum(axis=2)
    node = ahead * back
    node /= node.sum(axis=1, keepdims=True)
    pair = np.r_[np.ones((1, 2)), ahead[:-1]][:, :, None] * step * back[:, None, :]
    pair /= pair.sum(axis=(1, 2), keepdims=True)
    return node, pair * ~first[:, None, None]


def fit(sample: pa.Table, rounds: int = 120, rate: float = 0.1, l2: float = 1e-3) -> LineModel:
    """Maximise the conditional likelihood of the line labels by Adam.

    Without two classes of labels, every line gets the (smoothed) base rate.
    """
    text = sample["text"].combine_chunks().cast(pa.string())
    y = sample["label"].to_numpy().astype(int)
    width = 3 * 9 + 3
    base = (y.sum() + 0.5) / (len(y) + 1)
    w = np.r_[np.log(base / (1 - base)), np.zeros(width - 1 + 4)]
    if len(set(y.tolist())) < 2:
        return LineModel(w[:width], np.zeros((2, 2)))
    x, doc, size = _features(text)
    label, same = y[doc], np.r_[False, doc[1:] == doc[:-1]]
    share = size / np.bincount(doc, size)[doc]  # a document counts once, however many lines it has
    seen = np.zeros((len(label), 2, 2))
    seen[np.arange(len(label)), label, label] = same
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, rounds + 1):
        node, pair = marginals(x @ w[:width], doc, w[width:].reshape(2, 2))
        g = np.r_[((label - node[:, 1]) * share) @ x,
                  ((seen - pair) * share[:, None, None]).sum(axis=0).ravel()] / len(y)
        g[1:] -= l2 * w[1:]
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w = w + rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    model = LineModel(w[:width], w[width:].reshape(2, 2))
    odds, scale = _log_odds(marginals(x @ model.weights, doc, model.pairs)[0][:, 1], doc, size), \
        np.array([1.0, 0.0])
    inputs = np.column_stack([odds, np.ones(len(y))])
    for _ in range(20):  # Newton steps of a two-parameter logistic regression
        p = 1 / (1 + np.exp(-np.clip(inputs @ scale, -30, 30)))
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs / len(y) + 1e-3 * np.eye(2)
        scale = scale + np.linalg.solve(
            curve, inputs.T @ (y - p) / len(y) - 1e-3 * (scale - [1.0, 0.0]))
    model.scale = (float(scale[0]), float(scale[1]))
    return model


def _log_odds(good: np.ndarray, doc: np.ndarray, size: np.ndarray) -> np.ndarray:
    mean = np.clip(np.bincount(doc, good * size) / np.bincount(doc, size), 1e-4, 1 - 1e-4)
    return np.log(mean / (1 - mean))


def _document_scores(model: LineModel, good: np.ndarray, doc: np.ndarray, size: np.ndarray
                     ) -> np.ndarray:
    """The length-weighted mean of the line marginals, calibrated on the training labels."""
    odds = model.scale[0] * _log_odds(good, doc, size) + model.scale[1]
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def line_scores(model: LineModel, text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probability that each line is good, the line's document, and its length."""
    x, doc, size = _features(text)
    return marginals(x @ model.weights, doc, model.pairs)[0][:, 1], doc, size


def _scorer(model: LineModel) -> Callable:
    def score(batches):
        for batch, text in text_slices(batches):
            good, doc, size = line_scores(model, text)
            total = _document_scores(model, good, doc, size)
            bad = np.bincount(doc, good < 0.5)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total),
                 pa.array(np.bincount(doc).astype(np.int64)), pa.array(bad.astype(np.int64))],
                ["doc_id", "score", "n_lines", "n_bad_lines"])
    return score


def score_documents(documents: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id, score, n_lines, n_bad_lines`` for every row of ``documents``.

    NULL and empty texts are one empty line. Only ``doc_id`` and ``text`` are read.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _scorer(model), f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, "
                        "score double, n_lines long, n_bad_lines long")


def train(documents: DataFrame, labels: DataFrame, train_on: Column) -> LineModel:
    """Fit on a bounded sample of the labelled rows where ``train_on`` holds."""
    return fit(labelled_sample(documents, labels, "quality", train_on, TRAIN_DOCS, TRAIN_CHARS))


def classify(documents: DataFrame, labels: DataFrame, train_on: Column,
             threshold: float = 0.3) -> DataFrame:
    """Fit on the labelled rows where ``train_on`` holds, then score every document."""
    return score_documents(documents, train(documents, labels, train_on)) \
        .withColumn("held_out", ~F.coalesce(train_on, F.lit(True))) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int")) \
        .select("doc_id", "held_out", "score", "predicted", "n_lines", "n_bad_lines")


def keep_good(documents: DataFrame, model: LineModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``documents`` whose quality reaches ``threshold``, all columns unchanged."""
    def keep(batches):
        for batch, text in text_slices(batches):
            scores = _document_scores(model, *line_scores(model, text))
            yield batch.filter(pa.array(scores >= threshold))
    return documents.mapInArrow(keep, documents.schema)
