"""Periodic runs of words: stretches that repeat themselves at least three times.

Texts are compressed into a run-length grammar by recompression: blocks of one symbol and
pairs of neighbours become new symbols in turn, until one symbol is left. Equal stretches are
parsed alike but for their ends, so two places are compared symbol by symbol from large to
small, and how far they agree takes a logarithmic number of steps.

A run of period q holds two places q words apart on the grid of multiples of q. Grid places
that agree in their next words are candidates, and the grammar says how far each one extends.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.text import list_parts, text_slices

MIN_WORDS = 24  # of a run
MIN_PERIODS = 3
_AHEAD = 8  # words that a grid place and the next one share in any such run

_FOUND = "runs array<struct<start:long,length:long,period:long>>, n_words long, collapsed string"


class Level(NamedTuple):
    """One round of compression: the symbols it read, and the phrases it made of them."""

    symbols: np.ndarray
    begins: np.ndarray  # first symbol of each phrase
    phrase: np.ndarray  # of each symbol
    blocks: bool  # phrases are blocks of one symbol, else pairs or single symbols


def recompress(symbols: np.ndarray) -> list[Level]:
    """The grammar of a sequence, from its symbols up to a single one."""
    levels, blocks, salt = [], True, 0
    while len(symbols) > 1:
        if blocks:
            first = np.r_[True, symbols[1:] != symbols[:-1]]
        else:
            salt += 1
            mixed = (symbols.astype(np.uint64) + np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left = mixed >> np.uint64(63) == 1
            first = np.r_[True, ~(left[:-1] & ~left[1:])]
        if not first.all():
            begins = np.flatnonzero(first)
            size = np.diff(np.r_[begins, len(symbols)])
            second = size if blocks else np.where(size == 2, symbols[begins + size - 1] + 1, 0)
            levels.append(Level(symbols, begins, np.cumsum(first) - 1, blocks))
            symbols = pd.factorize(symbols[begins] * (len(first) + symbols.max() + 2) + second)[0]
        blocks = not blocks
    return levels


def mirror(levels: list[Level]) -> list[Level]:
    """The grammar of the sequence read backwards."""
    return [Level(s[::-1], len(s) - np.r_[b[1:], len(s)][::-1], len(b) - 1 - p[::-1], blocks)
            for s, b, p, blocks in levels]


def common_length(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols agree from ``a`` and from ``b`` on, for arrays of places with a < b.

    The sequence has to end in a symbol that occurs once.
    """
    def agree(level, x, y):
        """Step over what is equal at the two places."""
        same = level.symbols[x] == level.symbols[y]
        if level.blocks:
            ends = np.r_[level.begins[1:], len(level.symbols)]
            same = same * np.minimum(ends[level.phrase[x]] - x, ends[level.phrase[y]] - y)
        return x + same, y + same

    x, y, stopped = a.copy(), b.copy(), np.full(len(a), len(levels) - 1)
    live = np.arange(len(a))
    for t, level in enumerate(levels):  # up while both places begin a phrase
        u, v = x[live], y[live]
        begins = lambda at: level.begins[level.phrase[at]] == at
        equal = level.symbols[u] == level.symbols[v]
        inside = ~(begins(u) & begins(v))
        nu, nv = agree(level, u, v)
        u, v = np.where(inside, nu, u), np.where(inside, nv, v)
        up = equal & begins(u) & begins(v)
        x[live], y[live] = np.where(up, level.phrase[u], u), np.where(up, level.phrase[v], v)
        stopped[live[~up]] = t
        live = live[up]
    for t in range(len(levels) - 1, 0, -1):  # down to the first symbols that differ
        down = np.flatnonzero(stopped >= t)
        x[down], y[down] = agree(levels[t - 1], levels[t - 1].begins[x[down]],
                                 levels[t - 1].begins[y[down]])
    return x - a


def _candidates(words: np.ndarray, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods, by period and place, where the words agree with those a period later.

    Texts lie in ``words`` by growing size, each from ``begin`` on; the later place may be in
    the next text.
    """
    ahead = np.zeros(max(0, len(words) - _AHEAD + 1), np.uint64)
    for k in range(_AHEAD):
        ahead = (ahead + words[k:k + len(ahead)].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        ahead ^= ahead >> np.uint64(31)
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    longest = int(size.max(initial=0)) // MIN_PERIODS
    base = begin[np.searchsorted(size, MIN_PERIODS * np.arange(1, longest + 1))]
    for q, low in enumerate(base.tolist(), 1):
        grid = ahead[low::q]
        hits = np.flatnonzero(grid[1:] == grid[:-1])
        if len(hits):
            places.append(low + hits * q)
            periods.append(np.full(len(hits), q))
    return np.concatenate(places), np.concatenate(periods)


def find_in_words(words: np.ndarray, size: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, length and period of all runs, by text, start and period.

    ``words`` holds the word numbers of all texts, ``size`` how many each text has.
    """
    order = np.argsort(size, kind="stable")
    order = order[size[order] >= MIN_WORDS]
    first = np.cumsum(size) - size
    # a number of its own ends every text
    begin = np.cumsum(size[order] + 1) - size[order] - 1
    text = np.repeat(np.arange(len(order)), size[order] + 1)
    at = np.arange(len(text)) - begin[text]
    ends = at == size[order][text]
    line = words.max(initial=0) + 1 + text
    line[~ends] = words[(first[order][text] + at)[~ends]]
    place, period = _candidates(line, begin, size[order])
    inside = text[place] == text[place + period]
    place, period = place[inside], period[inside]

    # only texts with candidates enter the grammar, after one more number of its own
    kept = np.isin(text, text[place])
    moved = np.cumsum(kept)
    levels = recompress(np.r_[line.max(initial=0) + 1, line[kept]])
    back = mirror(levels)
    total = kept.sum() + 1
    found = [np.zeros((4, 0), np.int64)]
    while len(place):
        lead = np.r_[True, (period[1:] != period[:-1]) | (place[1:] - place[:-1] != period[1:])]
        i, q = place[lead], period[lead]
        right = common_length(levels, moved[i], moved[i] + q)
        left = common_length(back, total - moved[i] - q, total - moved[i])
        found.append(np.stack([text[i], at[i] - left, left + right + q, q]))
        # grid places within the stretch just found tell nothing new
        group = np.cumsum(lead) - 1
        rest = place >= (i + right)[group]
        place, period = place[rest], period[rest]
    owner, start, length, period = np.concatenate(found, axis=1)
    long = (length >= MIN_WORDS) & (length >= MIN_PERIODS * period)
    owner, start, length, period = (x[long] for x in (order[owner], start, length, period))
    by = np.lexsort((period, length, start, owner))
    owner, start, length, period = (x[by] for x in (owner, start, length, period))
    # a stretch found with several periods has the smallest
    new = np.r_[True, (owner[1:] != owner[:-1]) | (start[1:] != start[:-1]) |
                (length[1:] != length[:-1])][:len(owner)]
    owner, start, length, period = (x[new] for x in (owner, start, length, period))
    by = np.lexsort((period, start, owner))
    return owner[by], start[by], length[by], period[by]


def find_runs(documents: DataFrame) -> DataFrame:
    """``doc_id, runs, n_words, collapsed`` for every row of ``documents``.

    Words end at ASCII white space. ``runs`` lists start, length and period of every stretch of
    at least 24 words and three periods that no neighbouring word extends, by start and period;
    ``collapsed`` is the text with one period left of each run, its words joined by one space.
    NULL texts and texts without words have no runs and collapse to "". Repeated rows each get
    their own result. Only ``doc_id`` and ``text`` are read.
    """
    def find(batches):
        for batch, text in text_slices(batches):
            tokens, row = list_parts(pc.ascii_split_whitespace(text))
            full = pc.binary_length(tokens).to_numpy(zero_copy_only=False) > 0
            tokens, row = tokens.filter(pa.array(full)), row[full]
            size = np.bincount(row, minlength=len(text))
            first = np.cumsum(size) - size
            codes = tokens.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
            owner, start, length, period = find_in_words(codes, size)
            cover = np.zeros(len(row) + 1, np.int64)
            np.add.at(cover, first[owner] + start + period, 1)
            np.add.at(cover, first[owner] + start + length, -1)
            stays = np.cumsum(cover)[:-1] == 0
            words = pa.ListArray.from_arrays(
                np.r_[0, np.cumsum(np.bincount(row[stays], minlength=len(text)))].astype(np.int32),
                tokens.filter(pa.array(stays)))
            runs = pa.ListArray.from_arrays(
                np.r_[0, np.cumsum(np.bincount(owner, minlength=len(text)))].astype(np.int32),
                pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)],
                                           ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), runs, pa.array(size.astype(np.int64)), pc.binary_join(words, " ")],
                ["doc_id", "runs", "n_words", "collapsed"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, {_FOUND}")


def run_report(found: DataFrame) -> DataFrame:
    """One row per row of ``find_runs``: the run that repeats most often, and digests.

    The strongest run has the greatest length over period, compared exactly; ties go to the
    smallest start, then period. Without runs its columns are NULL. ``runs_sha256`` digests the
    lines ``start,length,period`` of all runs, ``collapsed_sha256`` the collapsed text.
    """
    better = lambda r, best: best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"])
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(better(r, best), r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")),
        F.lit("\n")))
    return found.withColumn("_best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "_best.start", "_best.length", "_best.period",
        F.expr("_best.length * 1000 div _best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
