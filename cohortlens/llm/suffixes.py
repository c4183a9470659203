"""Bytes covered by long strings that also start elsewhere, found by sorting suffixes.

Of every ``LENGTH``-byte string the least 16-byte hash among its first ``WINDOW`` places is
its anchor; equal strings have equal anchors, and the places that share an anchor form a
stretch. The text after an anchor that all its strings hold is its core. Strings whose core
occurs once are unique, and stretches that are equal as a whole are repeated, both by
counting hashes. What remains, the places where repeated text meets other text, is cut out
and sorted by suffix: multikey sorting of the first bytes, then blind tries, which look
only at words where a group branches, order the groups with long common prefixes.

Suffixes of one core are sorted together. A core with many different stretches is dealt
into blocks, and the strings that are single within their block are compared by digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.text import text_bytes, text_slices
from cohortlens.session import checkpoint

LENGTH = 400
WINDOW = 128
BLOCK = 2_000  # stretches of one core sorted together
_GRAM = 16
_SHALLOW = 16  # bytes sorted before the tries take over


def _least_gram(raw: np.ndarray, window: int) -> np.ndarray:
    """For each place, the first place of the least gram hash among the next ``window``."""
    h = (raw.astype(np.uint32) + np.uint32(1)) * np.uint32(0x9E3779B1)
    span, power = 1, np.uint32(0x01000193)
    while span < _GRAM:
        h[:-span] = h[:-span] * power + h[span:]
        power, span = power * power, span * 2
    h ^= h >> np.uint32(15)
    h *= np.uint32(0x85EBCA6B)
    best = ((h ^ (h >> np.uint32(13))).astype(np.uint64) << np.uint64(32)) \
        | np.arange(len(raw), dtype=np.uint64)
    span = 1
    while span < window:
        best[:-span] = np.minimum(best[:-span], best[span:])
        span *= 2
    return (best & np.uint64(0xFFFFFFFF)).astype(np.int64)


def stretches(raw: np.ndarray, ends: np.ndarray, length: int = LENGTH, window: int = WINDOW,
              anchors=_least_gram) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first and last start, and anchor of each stretch, as places in ``raw``.

    ``anchors(raw, window)`` picks each place's anchor among it and the next ``window`` - 1.
    """
    if len(raw) < length:
        return (np.zeros(0, np.int64),) * 4
    with np.errstate(over="ignore"):
        anchor = anchors(raw, window)
    doc = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    start = np.flatnonzero(np.arange(len(raw)) + length <= ends[doc + 1])
    if not len(start):
        return (np.zeros(0, np.int64),) * 4
    new = np.r_[True, (anchor[start[1:]] != anchor[start[:-1]]) | (doc[start[1:]] != doc[start[:-1]])]
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(start)] - 1
    return doc[start[first]], start[first], start[last], anchor[start[first]]


def _stretch_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text in text_slices(batches):
            raw, ends = text_bytes(text)
            doc, first, last, anchor = stretches(raw, ends, length)
            view, digest = memoryview(raw), xxhash.xxh3_64_intdigest
            core = length - WINDOW + 1
            a, b, m = first.tolist(), last.tolist(), anchor.tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(doc)),
                 pa.array((first - ends[doc]).astype(np.int32)),
                 pa.array((last - first + 1).astype(np.int32)),
                 pa.array(np.array([digest(view[x:x + core]) for x in m], np.uint64).view(np.int64)),
                 pa.array(np.array([digest(view[x:y + length], z - x) for x, y, z in zip(a, b, m)],
                                   np.uint64).view(np.int64))],
                ["key", "start", "n", "core", "whole"])
    return run


def equal_prefixes(data: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """A group number for each suffix that shares its first ``length`` bytes with another, else -1.

    ``data`` must go on for 8 bytes behind the last suffix's prefix.
    """
    words = np.ndarray((len(data) - 7,), ">u8", data.tobytes(), strides=(1,)).astype(np.uint64)
    depths = [*range(0, length - 7, 8)] + [length - 8] * (length % 8 > 0)
    shallow = [d for d in depths if d < _SHALLOW]
    order = np.lexsort([words[places + d] for d in reversed(shallow)])
    rows = places[order]
    new = np.zeros(len(rows), bool)
    new[:1] = True
    for d in shallow:
        w = words[rows + d]
        new[1:] |= w[1:] != w[:-1]
    group = np.cumsum(new) - 1

    def drop_single():
        nonlocal order, rows, group
        keep = np.bincount(group)[group] > 1
        order, rows = order[keep], rows[keep]
        group = np.unique(group[keep], return_inverse=True)[1]
    drop_single()
    for d in depths[len(shallow):]:
        if not len(rows):
            break
        word = words[rows + d]
        head = np.searchsorted(group, np.arange(group[-1] + 1))
        split = np.zeros(len(head), bool)
        split[group[word != word[head[group]]]] = True
        if not split.any():
            continue  # no group branches at this word, so no trie has a node here
        at = np.flatnonzero(split[group])
        sort = at[np.lexsort((word[at], group[at]))]
        order[at], rows[at], word[at] = order[sort], rows[sort], word[sort]
        new = np.r_[True, (group[1:] != group[:-1]) | (split[group[1:]] & (word[1:] != word[:-1]))]
        group = np.cumsum(new) - 1
        drop_single()
    out = np.full(len(places), -1)
    out[order] = group
    return out


def _sorter(length: int):
    """Sorts the stretches of whole (core, block) groups; input is ordered by them.

    Gives the spans of repeated starts, and for cores in several blocks (``split``) one row for
    each different string with its digest and how often (1 or 2) it is known to occur.
    """
    def solve(table: pa.Table) -> pa.RecordBatch:
        piece = table["piece"].combine_chunks()
        raw, ends = text_bytes(piece)
        n = table["n"].to_numpy().astype(np.int64)
        owner = np.repeat(np.arange(len(n)), n)
        shift = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
        places = ends[owner] + shift
        group = equal_prefixes(np.r_[raw, np.zeros(8, np.uint8)], places, length)
        known, split = (table[c].to_numpy()[owner] for c in ("known", "split"))
        key, start = table["key"].to_numpy()[owner], table["start"].to_numpy()[owner] + shift
        hit = np.flatnonzero((group >= 0) & ~known)
        joined = np.r_[False, (np.diff(hit) == 1) & (owner[hit[1:]] == owner[hit[:-1]])] \
            if len(hit) else np.zeros(0, bool)
        a = hit[~joined]
        b = hit[np.r_[~joined[1:], True]] if len(hit) else hit
        first = np.zeros(len(group), bool)
        first[np.unique(group, return_index=True)[1]] = True
        one = np.flatnonzero(split & ((group < 0) | first))
        view = memoryview(raw)
        both = np.frombuffer(b"".join(xxhash.xxh3_128_digest(view[p:p + length])
                                      for p in places[one].tolist()), np.int64).reshape(-1, 2)
        mask = np.r_[np.ones(len(a), bool), np.zeros(len(one), bool)]
        often = np.where((group[one] >= 0) | known[one], 2, 1)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.r_[key[a], key[one]]), pa.array(np.r_[start[a], start[one]].astype(np.int32)),
             pa.array(np.r_[start[b], start[one]].astype(np.int32) + length),
             pa.array(np.r_[np.zeros(len(a), np.int64), both[:, 0]], mask=mask),
             pa.array(np.r_[np.zeros(len(a), np.int64), both[:, 1]], mask=mask),
             pa.array(np.r_[np.zeros(len(a), np.int64), often])],
            ["key", "start", "end", "h1", "h2", "often"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            group = np.column_stack([batch.column(c).to_numpy() for c in ("core", "block")])
            while batch.num_rows:
                last = [held[-1].column(c)[-1].as_py() for c in ("core", "block")] if held else None
                size = sum(b.num_rows for b in held)
                # groups stay whole: cut where the group changes, once enough rows are held
                cuts = np.flatnonzero((group[1:] != group[:-1]).any(axis=1)) + 1
                if held and last != group[0].tolist():
                    cuts = np.r_[0, cuts]
                cut = cuts[np.searchsorted(cuts, max(0, BLOCK - size)):][:1]
                if not len(cut):
                    held.append(batch)
                    break
                held.append(batch.slice(0, int(cut[0])))
                yield solve(pa.Table.from_batches(held))
                held, batch, group = [], batch.slice(int(cut[0])), group[int(cut[0]):]
        if held:
            yield solve(pa.Table.from_batches(held))
    return run


def _cut_pieces(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["core", "block", "split", "known", "key", "start", "n"]
        for batch, text in text_slices(batches):
            rows = []
            for key, t, parts in zip(batch.column("key").to_pylist(), text.to_pylist(),
                                     batch.column("parts").to_pylist()):
                raw = t.encode()
                rows += [(p["core"], p["block"], p["split"], p["known"], key, p["start"], p["n"],
                          raw[p["start"]:p["start"] + p["n"] - 1 + length])
                         for p in parts if p["block"] is not None]
            types = [pa.int64(), pa.int32(), pa.bool_(), pa.bool_(), pa.int64(), pa.int32(),
                     pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 8, types)],
                [*names, "piece"])
    return run


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, text in text_slices(batches):
        out = []
        for t, *lists in zip(text.to_pylist(), batch.column("sure").to_pylist(),
                             batch.column("found").to_pylist()):
            raw, spans = t.encode(), []
            for s, e in sorted((p["start"], p["end"]) for x in lists for p in x or ()):
                if spans and s <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], e)
                else:
                    spans.append([s, e])
            kept, at = hashlib.sha256(), 0
            for s, e in spans:
                kept.update(raw[at:s])
                at = e
            kept.update(raw[at:])
            out.append((sum(e - s for s, e in spans), len(spans), kept.hexdigest(), spans))
        removed, count, digest, spans = zip(*out)
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array(removed, pa.int64()), pa.array(count, pa.int64()),
             pa.array(digest), pa.array(spans, pa.list_(pa.list_(pa.int32())))],
            ["key", "removed", "spans_", "digest", "spans"])


def repeated_bytes(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, spans`` for every row of ``documents``.

    A byte is removed if a string of ``length`` UTF-8 bytes that covers it also starts at
    another place of any text; ``length`` must be at least 256. ``spans`` lists the removed
    ``[start, end]``, NULL if there are none. NULL texts are empty. A repeated row is a place of
    its own. Only ``doc_id`` and ``text`` are read.
    """
    if length < 2 * WINDOW:
        raise ValueError(f"length must be at least {2 * WINDOW}")
    source = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("key", F.xxhash64("doc_id", "text"))
    cut = source.select("key", "text").where(F.octet_length("text") >= length).mapInArrow(
        _stretch_rows(length), "key long, start int, n int, core long, whole long")
    # written first, so that the join below can split a core with very many places
    shared = checkpoint(cut.groupBy("core").agg(F.count("*").alias("_n"), F.min("whole").alias("_a"),
                                     F.max("whole").alias("_z")) \
        .where("_n > 1").select("core", F.expr("_a != _z").alias("mixed")), "cores")
    places = checkpoint(cut.join(shared, "core"), "stretches")
    # in a core with different stretches, one of each takes part in the sorting
    spot = F.struct("key", "start")
    kinds = places.where("mixed").groupBy("core", "whole").agg(F.count("*").alias("_n"),
                                                               F.min(spot).alias("_spot"))
    blocks = kinds.groupBy("core").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("_blocks"))
    kinds = checkpoint(kinds.join(blocks, "core"), "kinds")
    own = F.col("_spot") == spot
    marked = places.join(kinds, ["core", "whole"], "left").select(
        "key", F.struct(
            "start", "n", "core", F.expr("_n is null or _n > 1").alias("known"),
            (F.col("_blocks") > 1).alias("split"),
            F.when(own, F.pmod(F.xxhash64("whole"), F.col("_blocks")).cast("int")).alias("block")
        ).alias("part"))
    parts = marked.groupBy("key").agg(F.collect_list("part").alias("parts"))
    partial = checkpoint(source.select("key", "text").join(parts, "key"), "repeating")
    pieces = partial.where(F.exists("parts", lambda p: p["block"].isNotNull())).mapInArrow(
        _cut_pieces(length), "core long, block int, split boolean, known boolean, key long, start int, "
                             "n int, piece binary")
    found = checkpoint(pieces.repartition("core", "block").sortWithinPartitions("core", "block")
                       .mapInArrow(_sorter(length), "key long, start int, end int, h1 long, h2 long, "
                                                    "often long"), "found")
    strings = found.where("h1 is not null")
    again = strings.groupBy("h1", "h2").agg(F.sum("often").alias("_n")).where("_n > 1").select("h1", "h2")
    spans = found.where("h1 is null").select("key", "start", "end").unionByName(
        strings.where("often = 1").join(again, ["h1", "h2"]).select("key", "start", "end")) \
        .groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("found"))
    sure = F.transform(F.filter("parts", lambda p: p["known"]), lambda p: F.struct(
        p["start"].alias("start"), (p["start"] + p["n"] - 1 + length).alias("end")))
    result = partial.select("key", "text", sure.alias("sure")).join(spans, "key", "left") \
        .mapInArrow(_removed, "key long, removed long, spans_ long, digest string, "
                              "spans array<array<int>>").where("removed > 0").dropDuplicates(["key"])
    whole = source.select("doc_id", "key", F.octet_length("text").cast("long").alias("n_bytes"),
                          F.sha2("text", 256).alias("_all"))
    return whole.join(result, "key", "left").select(
        "doc_id", "n_bytes", F.coalesce("removed", F.lit(0)).alias("n_removed"),
        F.coalesce("spans_", F.lit(0)).alias("n_spans"),
        F.coalesce("digest", "_all").alias("kept_sha256"), "spans")
