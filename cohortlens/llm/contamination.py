"""Benchmark items in documents, found by edit distance.

Both sides are sequences of words (runs of letters and digits, lower case). A random walk
embeds a window: at every step it writes the current word and, by a random bit of that
word, moves on or stays. Few edits between two windows then become few differing places.
Repeated samples of places are hash keys under which windows meet items; walks are added
until the wanted share of items, edited as much as allowed, is found. Each meeting is
verified by the exact edit distance.

Windows start at every word. Only those with enough words of the items in them are
embedded; others cannot be near any item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.text import list_parts, text_slices

ITEMS = 20_000  # items searched in one pass over the documents
MIN_WORDS = 5
_SAMPLES, _PLACES = 16, 4  # samples of each walk, places in a sample
_ODD = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB,
                 0xD6E8FEB86659FD93], np.uint64)


def words(text: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of each text, and the row of each word."""
    plain = pc.replace_substring_regex(pc.utf8_lower(text), r"[^\p{L}\p{N}]+", " ")
    tokens, row = list_parts(pc.split_pattern(plain, " "))
    full = pc.binary_length(tokens).to_numpy(zero_copy_only=False) > 0
    return tokens.filter(pa.array(full)), row[full]


class _Band:
    """Items of similar length: the walks over their first ``width`` words, and key tables."""

    def __init__(self, items: dict[int, np.ndarray], width: int, share: float, symbols: int,
                 recall: float, rng: np.random.Generator):
        self.items, self.width, self.walks = items, width, []
        self.edits = max(int(len(w) * share) for w in items.values())
        self.numbers = np.array(list(items))
        heads = np.array([w[:width] for w in items.values()])
        edited = np.array([self._edit(w, int(len(w) * share), symbols, rng)
                           for w in items.values() for _ in range(max(1, 200 // len(items)))])
        missed, own = np.ones(len(edited), bool), np.repeat(self.numbers, len(edited) // len(items))
        while missed.mean() > 1 - recall:
            bits = rng.integers(0, 2, (2 * width, symbols), np.int8)
            samples = np.sort(rng.integers(0, 2 * width, (_SAMPLES, _PLACES)), axis=1)
            keys = self._keys(heads.ravel(), np.arange(len(heads)) * width, bits, samples)
            order = np.argsort(keys, axis=1)
            self.walks.append((bits, samples, np.take_along_axis(keys, order, 1),
                               self.numbers[order]))
            at, item = self._meet(edited.ravel(), np.arange(len(edited)) * width, self.walks[-1])
            missed[at[item == own[at]]] = False

    def _edit(self, item: np.ndarray, edits: int, symbols: int, rng: np.random.Generator
              ) -> np.ndarray:
        out = item.tolist()
        for kind, word in zip(rng.integers(0, 3, edits), rng.integers(0, symbols - 1, edits)):
            at = int(rng.integers(0, len(out)))
            out[at:at + (kind != 0)] = [word] if kind != 1 else []
        return np.array((out + [symbols - 1] * self.width)[:self.width])

    def _keys(self, text: np.ndarray, starts: np.ndarray, bits: np.ndarray, samples: np.ndarray
              ) -> np.ndarray:
        """A key of each sample (rows) for each window (columns)."""
        written = np.empty((len(bits), len(starts)), np.int32)
        at, last = starts.copy(), starts + self.width - 1
        flat, symbols = bits.ravel(), bits.shape[1]
        for step in range(int(samples.max()) + 1):
            word = text[at]
            written[step] = word
            at = np.minimum(at + flat[step * symbols + word], last)
        keys = np.zeros((len(samples), len(starts)), np.uint64)
        for key, places in zip(keys, samples):
            for place, odd in zip(places, _ODD):
                key += (written[place].astype(np.uint64) + np.uint64(1)) * odd
        return keys

    def _meet(self, text: np.ndarray, starts: np.ndarray, walk: tuple
              ) -> tuple[np.ndarray, np.ndarray]:
        """Windows (by place in ``starts``) and items that share a key of one walk."""
        bits, samples, tables, numbers = walk
        found = []
        for key, table, number in zip(self._keys(text, starts, bits, samples), tables, numbers):
            low = np.searchsorted(table, key, "left")
            hit = np.flatnonzero(table[np.minimum(low, len(table) - 1)] == key)
            size = np.searchsorted(table, key[hit], "right") - low[hit]
            ends = np.cumsum(size)
            entry = np.repeat(low[hit] - ends + size, size) + np.arange(size.sum())
            found.append((np.repeat(hit, size), number[entry]))
        return tuple(map(np.concatenate, zip(*found)))

    def search(self, text: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of windows, and the items they may be near."""
        inside = known[self.width:] - known[:-self.width]
        starts = np.flatnonzero(inside >= self.width - self.edits)
        starts = starts[text[starts] != text[-1]]  # what lies behind a text begins no window
        at, item = [np.zeros(0, int)], [np.zeros(0, int)]
        for part in np.array_split(starts, len(starts) // 50_000 + 1):
            for walk in self.walks:
                a, i = self._meet(text, part, walk)
                at.append(part[a]), item.append(i)
        return np.concatenate(at), np.concatenate(item)


def edit_distances(item: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Least edits that turn ``item`` into some beginning of each window (rows)."""
    place = np.arange(windows.shape[1] + 1)
    row = np.tile(place, (len(windows), 1))
    for k, word in enumerate(item.tolist(), 1):
        new = np.empty_like(row)
        new[:, 0] = k
        new[:, 1:] = np.minimum(row[:, 1:] + 1, row[:, :-1] + (windows != word))
        row = np.minimum.accumulate(new - place, axis=1) + place
    return row.min(axis=1)


class ItemFinder:
    """Finds the items in texts; small enough to be sent to every task."""

    def __init__(self, ids: list, texts: list[str], share: float = 0.2, recall: float = 0.95):
        tokens, row = words(pa.array(texts, pa.string()))
        codes = tokens.dictionary_encode()
        self.ids, self.share, self.vocabulary = ids, share, codes.dictionary
        symbols = len(codes.dictionary) + 2  # and other words, and what lies behind a text
        code, begin = codes.indices.to_numpy(), np.searchsorted(row, np.arange(len(texts) + 1))
        self.items = {i: code[begin[i]:begin[i + 1]].astype(np.int64) for i in range(len(texts))
                      if begin[i + 1] - begin[i] >= MIN_WORDS}
        bands: dict[int, dict[int, np.ndarray]] = {}
        for i, item in self.items.items():
            width = MIN_WORDS
            while width * 5 // 4 + 1 <= len(item):
                width = width * 5 // 4 + 1
            bands.setdefault(width, {})[i] = item
        rng = np.random.default_rng(7)
        self.bands = [_Band(items, width, share, symbols, recall, rng)
                      for width, items in sorted(bands.items())]
        self.gap = max(map(len, self.items.values()), default=0) * 2

    def find(self, text: pa.Array) -> list[tuple[int, int, int, int]]:
        """``(row, item, start, edits)``: each item's best place in each text that holds it.

        ``start`` counts words. Of places with equally few edits the first is taken.
        """
        if not self.items:
            return []
        tokens, row = words(text)
        codes = tokens.dictionary_encode()
        other = len(self.vocabulary)
        number = pc.fill_null(pc.index_in(codes.dictionary, self.vocabulary), other) \
            .to_numpy(zero_copy_only=False).astype(np.int64)
        spot = np.arange(len(row)) + row * self.gap  # texts lie apart, so windows stay within one
        flat = np.full(len(row) + (len(text) + 1) * self.gap, other + 1)
        flat[spot] = number[codes.indices.to_numpy()]
        known = np.r_[0, np.cumsum(flat < other)]
        found = [band.search(flat, known) for band in self.bands]
        at, item = (np.concatenate(x) for x in zip(*found))
        pairs = np.unique(item * len(flat) + at)
        at, item = pairs % len(flat), pairs // len(flat)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        begin = np.searchsorted(row, np.arange(len(text))) + np.arange(len(text)) * self.gap
        for i in np.unique(item).tolist():
            own, limit = self.items[i], int(len(self.items[i]) * self.share)
            starts = at[item == i]
            for part in np.array_split(starts, len(starts) // 20_000 + 1):
                edits = edit_distances(own, flat[part[:, None] + np.arange(len(own) + limit)])
                for s, e in zip(part[edits <= limit].tolist(), edits[edits <= limit].tolist()):
                    doc = int(np.searchsorted(begin, s, "right")) - 1
                    key = (doc, i)
                    best[key] = min(best.get(key, (e, s - begin[doc])), (e, s - begin[doc]))
        return [(doc, i, int(s), e) for (doc, i), (e, s) in sorted(best.items())]


def finders(benchmark: DataFrame, share: float = 0.2, recall: float = 0.95
            ) -> Iterator[ItemFinder]:
    """One finder for every ``ITEMS`` distinct texts of ``item_id, text``, by hash."""
    items = benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").alias("item_id"))
    parts = max(1, -(-items.count() // ITEMS))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part) \
            .orderBy("item_id", "text").collect()
        yield ItemFinder([r["item_id"] for r in rows], [r["text"] for r in rows], share, recall)


def find_items(documents: DataFrame, benchmark: DataFrame, share: float = 0.2,
               recall: float = 0.95) -> DataFrame:
    """``doc_id, item_id, start_word, n_edits`` of every item that a document holds.

    An item is held if at most ``share`` of its words must be edited; ``recall`` is the
    share of items edited that much which the keys find (exact copies always are). Items of
    fewer than ``MIN_WORDS`` words and NULL texts take no part; of equal items the smallest
    id is named. A benchmark of more than ``ITEMS`` items takes several passes.
    """
    doc, item = (t.schema[c].dataType.simpleString()
                 for t, c in ((documents, "doc_id"), (benchmark, "item_id")))
    out = None
    for finder in finders(benchmark, share, recall):
        def run(batches, finder=finder):
            for batch, text in text_slices(batches):
                found = finder.find(text)
                rows, items, start, edits = zip(*found) if found else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows, pa.int64())),
                     pa.array([finder.ids[i] for i in items]).cast(pa.int64() if item == "bigint"
                                                                  else pa.string()),
                     pa.array(start, pa.int64()), pa.array(edits, pa.int64())],
                    ["doc_id", "item_id", "start_word", "n_edits"])
        part = documents.select("doc_id", "text").mapInArrow(
            run, f"doc_id {doc}, item_id {item}, start_word long, n_edits long")
        out = part if out is None else out.unionByName(part)
    return out


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, share: float = 0.2,
                      recall: float = 0.95) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark item, all columns unchanged."""
    for finder in finders(benchmark, share, recall):
        def run(batches, finder=finder):
            for batch, text in text_slices(batches):
                clean = np.ones(len(text), bool)
                clean[[row for row, *_ in finder.find(text)]] = False
                yield batch.filter(pa.array(clean))
        documents = documents.mapInArrow(run, documents.schema)
    return documents
