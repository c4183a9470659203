"""Personal data by exact patterns and a skip-chain conditional random field.

Patterns find e-mail addresses, IPv4 addresses, card numbers (Luhn) and phone numbers.
The field then labels every word that holds a digit or ``@``: neighbours share a
potential, and so do repeats of one word and words of one shape, however far apart, so a
form seen as personal data in one place counts in all places of a document. Loopy message
passing gives the marginals. Words the field is sure of add spans; pattern spans stay.

The field is trained on the patterns' own labels in a bounded sample of documents.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.text import text_slices

TRAIN_DOCS = 6_000
TRAIN_CHARS = 20_000
KINDS = ("email", "ip", "card", "phone")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int, int]  # start, kind, end


def _luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(map(int, reversed(digits))):
        total += d if k % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans ``(start, kind, end)`` in code points, leftmost and non-overlapping per kind."""
    out, free = [], 0
    for m in _DOMAIN.finditer(text):
        # the address begins where the run of name characters before @ does
        start = m.start() - _LOCAL.match(text[free:m.start()][::-1]).end() if m.start() - free < 64 \
            else _run_start(text, free, m.start())
        if start < m.start():
            out.append((start, 0, m.end()))
            free = m.end()
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            out.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            out.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            out.append((m.start(), 3, m.end()))
    return sorted(out)


def _run_start(text: str, free: int, at: int) -> int:
    low = at
    while low > free:
        step = max(free, low - 4096)
        run = _LOCAL.match(text[step:low][::-1]).end()
        low -= run
        if low > step:
            break
    return low


@dataclass
class FieldModel:
    """Weights of word features, and the log potentials of neighbours and of alike words."""

    features: dict[str, int]
    weights: np.ndarray
    near: np.ndarray
    alike: np.ndarray


@dataclass
class Words:
    """Words with a digit or ``@`` of one text: where they lie and what they look like."""

    spans: list[tuple[int, int]]
    looks: list[tuple[str, ...]]
    edges: list[tuple[int, int, int]]  # two words, and 0 for neighbours or 1 for alike words


_WORD = re.compile(r"\S+")
_SIGNAL = re.compile(r"[0-9@]")
_SHAPE = [(re.compile(r"[0-9]+"), lambda m: f"9{min(len(m[0]), 20)}"),
          (re.compile(r"[^\W\d_]+"), lambda m: "a")]


def find_words(text: str) -> Words:
    """The field's words and edges; alike words are linked in a chain, so edges stay linear."""
    spans: list[tuple[int, int]] = []
    at = 0
    while m := _SIGNAL.search(text, at):
        start = m.start()
        back = re.search(r"\S*\Z", text[max(at, start - 256):start])
        start -= len(back[0])
        end = _WORD.match(text, m.start()).end()
        spans.append((start, end))
        at = end
    looks, edges = [], []
    last: dict[tuple[int, str], int] = {}
    shapes = []
    for i, (a, b) in enumerate(spans):
        word = shape = text[a:min(b, a + 256)].strip(".,;:!?\"'")
        for find, put in _SHAPE:
            shape = find.sub(put, shape)
        shapes.append(shape[:40])
        if i and a - spans[i - 1][1] <= 1:
            edges.append((i - 1, i, 0))
        for key in ((0, word), (1, shapes[-1])):
            j = last.get(key)
            if j is not None and (not edges or edges[-1] != (j, i, 1)):
                edges.append((j, i, 1))
            last[key] = i
    for i, shape in enumerate(shapes):
        digits = sum(c.isdigit() for c in text[spans[i][0]:spans[i][1]][:256])
        before = shapes[i - 1] if i and spans[i][0] - spans[i - 1][1] <= 1 else "-"
        after = shapes[i + 1] if i + 1 < len(spans) and spans[i + 1][0] - spans[i][1] <= 1 else "-"
        looks.append(("bias", f"s={shape}", f"b={before}", f"a={after}", f"d={min(digits, 20)}",
                      f"@={'@' in shape}", f".={min(shape.count('.'), 4)}", f"+={shape[:1] == '+'}"))
    return Words(spans, looks, edges)


def _labels(words: Words, spans: list[Span]) -> list[int]:
    out = [0] * len(words.spans)
    for start, kind, end in spans:
        for i, (a, b) in enumerate(words.spans):
            if a < end and start < b:
                out[i] = kind + 1
    return out


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(texts: list[str], rounds: int = 150, rate: float = 0.1, l2: float = 1e-3) -> FieldModel:
    """Maximise the pseudo-likelihood of the pattern labels by Adam.

    Without any word that holds a digit or ``@``, the field finds nothing.
    """
    names: dict[str, int] = {}
    rows, cols, label, edges = [], [], [], []
    for text in texts:
        words = find_words(text)
        edges += [(a + len(label), b + len(label), k) for a, b, k in words.edges]
        for look in words.looks:
            for f in look:
                cols.append(names.setdefault(f, len(names)))
        label += _labels(words, pattern_spans(text))
    k, n = len(KINDS) + 1, len(label)
    if not n:
        return FieldModel({}, np.zeros((0, k)), np.zeros((k, k)), np.zeros((k, k)))
    rows = np.repeat(np.arange(n), len(cols) // n)
    cols, y, e = np.array(cols), np.array(label), np.array(edges, int).reshape(-1, 3)
    around = np.zeros((n, 2, k))  # labels of the words on a word's edges
    for a, b in ((0, 1), (1, 0)):
        np.add.at(around, (e[:, a], e[:, 2], y[e[:, b]]), 1)
    x = cols.reshape(n, -1)
    # with little to learn from, neighbours stay independent and alike words agree
    prior = np.stack([np.zeros((k, k)), 2.5 * np.eye(k)])
    w, pair = np.zeros((len(names), k)), prior.copy()
    state = [np.zeros_like(w), np.zeros_like(w), np.zeros_like(pair), np.zeros_like(pair)]
    for step in range(1, rounds + 1):
        p = _softmax(w[x].sum(axis=1) + np.einsum("nta,tab->nb", around, pair))
        miss = (np.eye(k)[y] - p) / n
        gw = np.column_stack([np.bincount(cols, miss[rows, c], len(names)) for c in range(k)])
        gp = np.einsum("nta,nb->tab", around, miss)
        for i, (value, g) in enumerate(((w, gw - l2 * w), (pair, gp - l2 * (pair - prior)))):
            m, v = state[2 * i], state[2 * i + 1]
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            value += rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        pair = (pair + pair.transpose(0, 2, 1)) / 2
    return FieldModel(names, w, pair[0], pair[1])


def marginals(model: FieldModel, words: Words, rounds: int = 12) -> np.ndarray:
    """Loopy sum-product with damping: the label probabilities of each word."""
    k, known = len(KINDS) + 1, model.features
    unary = np.array([model.weights[[known[f] for f in look if f in known]].sum(axis=0)
                      for look in words.looks]).reshape(-1, k)
    if not len(unary) or not words.edges:
        return _softmax(unary) if len(unary) else unary
    e = np.array(words.edges)
    source, to = np.r_[e[:, 0], e[:, 1]], np.r_[e[:, 1], e[:, 0]]
    back = np.r_[len(e):2 * len(e), 0:len(e)]
    link = np.exp(np.where(np.r_[e[:, 2], e[:, 2]][:, None, None] == 0, model.near, model.alike))
    sent = np.full((2 * len(e), k), 1 / k)
    for _ in range(rounds):
        belief = unary.copy()
        np.add.at(belief, to, np.log(sent))
        out = _softmax(belief[source] - np.log(sent[back]))
        new = np.einsum("ea,eab->eb", out, link)
        sent = 0.5 * sent + 0.5 * new / new.sum(axis=1, keepdims=True)
    belief = unary.copy()
    np.add.at(belief, to, np.log(sent))
    return _softmax(belief)


def added_spans(model: FieldModel, text: str, base: list[Span], sure: float = 0.5) -> list[Span]:
    """Spans of words the field labels with a probability of ``sure``, away from base spans."""
    words = find_words(text)
    if not words.spans or not len(model.weights):
        return []
    p, out, k = marginals(model, words), [], 0
    starts = sorted((s, e) for s, _, e in base)
    for (a, b), row in zip(words.spans, p):
        while k < len(starts) and starts[k][1] <= a:
            k += 1
        b = a + len(text[a:b].rstrip(".,;:!?\"'"))
        kind = int(row.argmax())
        if kind == 0 or row[kind] < sure or a == b or any(s < b and a < e for s, e in starts[k:k + 4]):
            continue
        if out and out[-1][1] == kind - 1 and a - out[-1][2] <= 1:
            out[-1] = (out[-1][0], kind - 1, b)
        else:
            out.append((a, kind - 1, b))
    return out


def find_spans(model: FieldModel, texts: pa.Array) -> Iterator[tuple[list[Span], list[Span]]]:
    """Pattern spans and added spans of each text; texts without digit or ``@`` have none."""
    signal = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    for text, some in zip(texts, signal):
        if not some:
            yield [], []
            continue
        text = text.as_py()
        base = pattern_spans(text)
        yield base, added_spans(model, text, base)


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def train(documents: DataFrame) -> FieldModel:
    """Fit on the documents with the lowest id hashes, at most ``TRAIN_DOCS`` of them."""
    picked = documents.select("doc_id").where("doc_id is not null").distinct() \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_DOCS)
    texts = documents.select("doc_id", "text").where(F.length("text") <= TRAIN_CHARS) \
        .where(F.col("text").rlike("[0-9@]")).join(F.broadcast(picked), "doc_id", "left_semi") \
        .orderBy("doc_id", "text").select("text").toArrow()
    return fit(texts["text"].to_pylist())


def find_personal_data(documents: DataFrame, model: FieldModel) -> DataFrame:
    """One row per row of ``documents``: counts and digest of pattern spans, and all spans.

    Spans are ``kind:start:end`` in code points, end exclusive, by start, joined by commas.
    NULL and empty texts have none. Only ``doc_id`` and ``text`` are read.
    """
    def run(batches):
        for batch, text in text_slices(batches):
            found = list(find_spans(model, text))
            counts = np.zeros((len(text), len(KINDS)), np.int64)
            for row, (base, _) in zip(counts, found):
                for _, kind, _ in base:
                    row[kind] += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, np.ascontiguousarray(counts.T)),
                 pa.array([hashlib.sha256(_written(b).encode()).hexdigest() for b, _ in found]),
                 pa.array([_written(b + more) for b, more in found], pa.string()),
                 pa.array([len(more) for _, more in found], pa.int64())],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_added"])
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, "
             + "".join(f"n_{k} long, " for k in KINDS)
             + "base_sha256 string, spans string, n_added long")


def mask_text(model: FieldModel) -> Callable:
    """A ``mapInArrow`` function that replaces spans in ``text`` by ``[EMAIL]``, ``[IP]`` ..."""
    def masked(text: str, spans: list[Span]) -> str:
        out, at = [], 0
        for start, kind, end in sorted(spans):
            if start >= at:
                out += [text[at:start], f"[{KINDS[kind].upper()}]"]
            at = max(at, end)
        return "".join([*out, text[at:]])

    def run(batches):
        for batch, text in text_slices(batches):
            new = [masked(t.as_py(), base + more) if base or more else t.as_py()
                   for t, (base, more) in zip(text, find_spans(model, text))]
            new = pc.if_else(pc.is_valid(batch.column("text")), pa.array(new, pa.string()), None)
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), new.cast(batch.schema.field(at).type))
    return run
