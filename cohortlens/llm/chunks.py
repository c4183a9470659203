"""Repeated passages by content-defined chunking: strings of ``MIN_RUN`` bytes with several places.

A gear hash rolls over the bytes of every text. A place cuts if its hash is the least of a
window, so cuts depend on the text around them alone, and an insertion moves the chunks next
to it, not the rest. All strings of ``MIN_RUN`` bytes that look ahead to the same cut form a
chunk; neighbouring chunks overlap, so that no string is split between two.

Chunks are deduplicated by digest, in two steps. The bytes behind the cut, which all strings of
the chunk hold, are its core; a chunk whose core occurs once is unique. Chunks that are equal
as a whole are repeated. Where repeated text meets other text, different chunks share a
core; one place of each is cut out and their strings are compared with each other, so
passages are found to the byte. The first place of each string, by document id and position,
stays and the others can be removed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.suffixes import stretches
from cohortlens.llm.text import list_parts, text_bytes, text_slices
from cohortlens.session import checkpoint

MIN_RUN = 96
_WINDOW = 48
_CORE = MIN_RUN - _WINDOW + 1
_ROLL = 16  # bytes that the gear hash covers
_GEAR = ((np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(29)) \
    .astype(np.uint32)
_SLICE = 1 << 18  # bytes of text whose work arrays fit in a processor's cache
_FILTER = 1 << 23  # bytes of the bitmap that spares most unique cores the shuffle
_CROWD = 1000  # different chunks of one core that are compared in one row


def gear_cuts(raw: np.ndarray, window: int) -> np.ndarray:
    """For each place, the next cut: the least gear hash among it and the ``window`` - 1 places behind."""
    h, span = _GEAR[raw], 1
    while span < _ROLL:  # each round doubles the bytes that a hash covers
        h[:-span] = (h[:-span] << np.uint32(span)) + h[span:]
        span *= 2
    best = (h.astype(np.uint64) << np.uint64(32)) | np.arange(len(raw), dtype=np.uint64)
    span = 1
    while span < window:
        step = min(span, window - span)
        best[:-step] = np.minimum(best[:-step], best[step:])
        span += step
    return (best & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _digests(parts: Iterator[bytes]) -> np.ndarray:
    """The 128-bit digest of each part, as two columns."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, parts)), np.int64).reshape(-1, 2)


def _cores(view: memoryview, anchor: np.ndarray) -> np.ndarray:
    digest = xxhash.xxh3_64_intdigest
    return np.array([digest(view[m:m + _CORE]) for m in anchor.tolist()], np.uint64).view(np.int64)


def _core_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, text in text_slices(batches, max_bytes=_SLICE):
        raw, ends = text_bytes(text)
        anchor = stretches(raw, ends, MIN_RUN, _WINDOW, gear_cuts)[3]
        yield pa.RecordBatch.from_arrays([pa.array(_cores(memoryview(raw), anchor))], ["core"])


def _core_filter(cores: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that has a bit for each of ``cores``, and so for a few others."""
    place = F.col("core").bitwiseAND(F.lit(8 * _FILTER - 1))
    bits = np.zeros((_FILTER // 4096, 4096), np.uint8)
    for slot, part in cores.groupBy(F.shiftright(place, 15).alias("slot")).agg(
            F.bitmap_construct_agg(place.bitwiseAND(F.lit(32767)))).collect():
        bits[slot] = np.frombuffer(part, np.uint8)
    return bits.ravel()


def _chunk_rows(bits: np.ndarray):
    """Rows of the chunks whose core is in the bitmap ``bits``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text in text_slices(batches, max_bytes=_SLICE):
            raw, ends = text_bytes(text)
            doc, first, last, anchor = stretches(raw, ends, MIN_RUN, _WINDOW, gear_cuts)
            view, digest = memoryview(raw), xxhash.xxh3_64_intdigest
            core = _cores(view, anchor)
            place = core & (8 * _FILTER - 1)
            keep = bits[place >> 3] >> (place & 7).astype(np.uint8) & 1 > 0
            doc, first, last, core = doc[keep], first[keep], last[keep] + MIN_RUN, core[keep]
            whole = np.array([digest(view[a:b]) for a, b in zip(first.tolist(), last.tolist())], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array((first - ends[doc]).astype(np.int32)),
                 pa.array((last - ends[doc]).astype(np.int32)), pa.array(core),
                 pa.array(whole.view(np.int64))], ["doc_id", "start", "end", "core", "whole"])
    return run


def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, text in text_slices(batches):
        parts, owner = list_parts(batch.column("parts"))
        start, end, core, crowd = parts.flatten()
        raws = [t.encode() for t in text.to_pylist()]
        piece = [raws[row][a:b] for row, a, b in zip(owner.tolist(), start.to_pylist(), end.to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(owner)), start, core, crowd, pa.array(piece, pa.binary())],
            ["doc_id", "start", "core", "crowd", "piece"])


def _strings(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The piece of each string of ``MIN_RUN`` bytes, and its place there."""
    count = np.array([max(0, len(p) - MIN_RUN + 1) for p in pieces], np.int64)
    owner = np.repeat(np.arange(len(count)), count)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of strings that several pieces of one core hold; each row lists the pieces of a core."""
    digest = xxhash.xxh3_64_intdigest
    for batch in batches:
        parts, core = list_parts(batch.column("pieces"))
        docs, begin, piece = parts.flatten()
        pieces = piece.to_pylist()
        owner, shift = _strings(pieces)
        if not len(owner):
            continue
        text = np.array([digest(pieces[p][i:i + MIN_RUN]) for p, i in zip(owner.tolist(), shift.tolist())],
                        np.uint64)
        start = begin.to_numpy()[owner] + shift
        rank = pc.rank(docs, tiebreaker="dense").to_numpy()[owner]
        order = np.lexsort([start, rank, text, core[owner]])
        t, c = text[order], core[owner][order]
        new = np.r_[True, (t[1:] != t[:-1]) | (c[1:] != c[:-1])]
        head = np.flatnonzero(new)
        size = np.diff(np.r_[head, len(order)])
        first, often = np.empty_like(order), np.empty(len(order), bool)
        first[order], often[order] = np.repeat(order[head], size), np.repeat(size > 1, size)
        at = np.flatnonzero(often)
        if not len(at):
            continue
        # strings one byte apart whose first places are also one byte apart make one run
        f = first[at]
        go = (np.diff(at) == 1) & (np.diff(owner[at]) == 0) & (np.diff(rank[f]) == 0) & (np.diff(start[f]) == 1)
        a = np.flatnonzero(np.r_[True, ~go])
        z = np.r_[a[1:], len(at)] - 1
        yield pa.RecordBatch.from_arrays(
            [docs.take(pa.array(owner[at[a]])), pa.array(start[at[a]].astype(np.int32)),
             pa.array((start[at[z]] + MIN_RUN).astype(np.int32)), docs.take(pa.array(owner[f[a]])),
             pa.array(start[f[a]].astype(np.int32))], ["doc_id", "start", "end", "first_id", "first_start"])


def _string_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pieces = batch.column("piece").to_pylist()
        owner, shift = _strings(pieces)
        both = _digests(pieces[p][i:i + MIN_RUN] for p, i in zip(owner.tolist(), shift.tolist()))
        start = batch.column("start").to_numpy()[owner] + shift
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(owner)), pa.array(start.astype(np.int32)),
             pa.array((start + MIN_RUN).astype(np.int32)), pa.array(both[:, 0]), pa.array(both[:, 1])],
            ["doc_id", "start", "end", "h1", "h2"])


def repeated_places(documents: DataFrame) -> DataFrame:
    """``doc_id, start, end, first_id, first_start`` of places whose text occurs in several.

    Together they cover every string of ``MIN_RUN`` bytes that starts at more than one place.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    source = documents.select("doc_id", "text").where("doc_id is not null and text is not null")
    long = source.where(F.octet_length("text") >= MIN_RUN)
    often = checkpoint(long.mapInArrow(_core_rows, "core long").groupBy("core")
                       .agg(F.count("*").alias("_n")).where("_n > 1").select("core"), "cores")
    # written first, so that the joins below can split a text with very many places
    places = checkpoint(long.mapInArrow(
        _chunk_rows(_core_filter(often)), f"doc_id {kind}, start int, end int, core long, whole long")
        .join(often, "core"), "chunks")
    spot = F.struct("doc_id", "start", "end")
    kinds = checkpoint(places.groupBy("core", "whole").agg(F.min(spot).alias("_a"),
                                                         F.max(spot).alias("_z")), "kinds")
    first = [F.col("_a.doc_id").alias("first_id"), F.col("_a.start").alias("first_start")]
    equal = places.join(kinds.where("_a != _z").select("core", "whole", *first), ["core", "whole"])
    # of a core with different chunks, the strings of one place each are compared
    mixed = kinds.groupBy("core").agg(F.count("*").alias("_n")).where("_n > 1") \
        .select("core", (F.col("_n") > _CROWD).alias("crowd"))
    parts = kinds.join(mixed, "core").groupBy("_a.doc_id").agg(
        F.collect_set(F.struct("_a.start", "_a.end", "core", "crowd")).alias("parts"))
    pieces = checkpoint(long.join(parts, "doc_id").mapInArrow(
        _cut_pieces, f"doc_id {kind}, start int, core long, crowd boolean, piece binary"), "pieces")
    place = f"doc_id {kind}, start int, end int, first_id {kind}, first_start int"
    few = pieces.where("not crowd").groupBy("core").agg(
        F.collect_set(F.struct("doc_id", "start", "piece")).alias("pieces")).select("pieces").mapInArrow(_compare, place)
    # a core with very many chunks, such as a line that most documents hold, is dealt by string
    strings = pieces.where("crowd").mapInArrow(_string_rows, f"doc_id {kind}, start int, end int, h1 long, h2 long")
    shared = strings.groupBy("h1", "h2").agg(F.min(spot).alias("_a"), F.max(spot).alias("_z")) \
        .where("_a != _z").select("h1", "h2", *first)
    return equal.drop("core", "whole").unionByName(few).unionByName(
        strings.join(shared, ["h1", "h2"]).drop("h1", "h2"))


def _highest_before(row: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The highest ``end`` of the entries before each one in its row, -1 for the first."""
    top = int(end.max(initial=0)) + 2
    so_far = np.maximum.accumulate(row * top + end + 1)
    return np.maximum(np.r_[0, so_far[:-1]] - row * top, 0) - 1


def _join_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins each document's sorted places into passages, and those to remove into spans."""
    for batch in batches:
        docs, count = batch.column("doc_id"), batch.num_rows
        parts, row = list_parts(batch.column("places"))
        start, end, kept, first = parts.flatten()
        start, end, first = (c.to_numpy().astype(np.int64) for c in (start, end, first))
        code = pa.concat_arrays([docs, kept]).dictionary_encode().indices.to_numpy()
        own, code = code[:count][row], code[count:]

        new = np.flatnonzero(start > _highest_before(row, end))
        tops = np.maximum.reduceat(end, new) if len(new) else end
        n_spans = np.bincount(row[new], minlength=count)
        n_repeated = np.bincount(row[new], tops - start[new], count)

        later = np.flatnonzero((code != own) | (first != start))
        last = _highest_before(row[later], end[later])
        on = end[later] > last  # the others add nothing
        at, last = later[on], last[on]
        opens = np.ones(len(at), bool)
        opens[1:] = (np.diff(row[at]) != 0) | (start[at[1:]] > last[1:]) | (np.diff(code[at]) != 0)
        head = np.flatnonzero(opens)
        begin = np.maximum(start[at[head]], last[head])
        close = end[at[np.r_[head[1:], len(at)] - 1]] if len(at) else end[at]
        n_removed = np.bincount(row[at[head]], close - begin, count)
        spans = pa.StructArray.from_arrays(
            [pa.array(begin.astype(np.int32)), pa.array(close.astype(np.int32)), kept.take(pa.array(at[head]))],
            ["start", "end", "kept_id"])
        edges = np.r_[0, np.cumsum(np.bincount(row[at[head]], minlength=count))].astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [docs, *(pa.array(n.astype(np.int64)) for n in (n_spans, n_repeated, n_removed)),
             pa.ListArray.from_arrays(pa.array(edges), spans)],
            ["doc_id", "n_spans", "n_repeated", "n_removed", "spans"])


def repeated_passages(documents: DataFrame) -> DataFrame:
    """One row per document that shares a passage with another place.

    ``n_spans`` and ``n_repeated`` count its repeated passages and their bytes, ``spans``
    lists the parts to remove as ``(start, end, kept_id)`` in UTF-8 bytes, ``n_removed``
    counts their bytes. The document that holds a passage first has nothing to remove there.
    Rows with a NULL id or text take no part; a row repeated with its id counts once.
    """
    places = repeated_places(documents).groupBy("doc_id").agg(F.array_sort(F.collect_set(
        F.struct("start", "end", F.col("first_id").alias("kept_id"), "first_start"))).alias("places"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return places.mapInArrow(_join_places, f"doc_id {kind}, n_spans long, n_repeated long, n_removed long, "
                                           f"spans array<struct<start:int,end:int,kept_id:{kind}>>")


def remove_repeats(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """``documents`` without the spans of :func:`repeated_passages`; other columns stay.

    A character of which a span holds only some bytes stays whole.
    """
    columns = documents.columns
    name = "_" * (1 + max(map(len, columns)))  # longer than any other, so it is free
    spans = passages.select("doc_id", F.col("spans").alias(name))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, out = batch.schema.get_field_index("text"), []
            for text, parts in zip(batch.column("text").to_pylist(),
                                   batch.column(name).to_pylist()):
                if parts:
                    raw, kept, last = text.encode(), [], 0
                    inside = lambda at: at < len(raw) and raw[at] & 0xC0 == 0x80
                    edges = Counter(p[c] for p in parts for c in ("start", "end"))
                    for part in parts:
                        start, end = part["start"], part["end"]
                        while edges[part["start"]] == 1 and start < end and inside(start):
                            start += 1
                        while edges[part["end"]] == 1 and start < end and inside(end):
                            end -= 1
                        kept.append(raw[last:start])
                        last = end
                    text = b"".join([*kept, raw[last:]]).decode()
                out.append(text)
            yield batch.set_column(at, batch.schema.field(at),
                                   pa.array(out, batch.schema.field(at).type)) \
                .select(columns)
    return documents.join(spans, "doc_id", "left").mapInArrow(cut, documents.schema)
