"""Documents whose sets of word shingles are nearly equal, by PartEnum signatures.

Sets of similar size share a level. Two sets of a level that reach the wanted Jaccard
similarity differ in at most k shingles, so if the shingle domain is cut into more than k
parts, some part holds the same shingles of both: the content of each part is a signature.
For small k, subsets of parts are enumerated instead, which leaves more shingles in each.
Pairs that share a signature are verified on their texts, so the result is exact. Sets that
hold too many shingles found in no other set have no partner and are not signed.

Equal sets are one node throughout. Links within a group of sets that share a signature
are found through hubs: a hub is compared with all members, and a group is done once its
members are connected or all its pairs are settled. A group of m near copies so takes about
m comparisons, not m squared.
"""

from __future__ import annotations

from functools import lru_cache, reduce
from itertools import combinations
from math import exp

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.text import list_parts, text_slices
from cohortlens.operators.neighbors import connected_components
from cohortlens.session import checkpoint, join_large

HUBS = 512  # members of a group compared with all others in one round
_CELLS = 256  # of a sketch
_PLANES = 4  # bits of each cell that a join compares
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    x = (x + np.uint64(salt)) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def shingles(text: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, with the text's row; both in row order.

    A-Z become lower case and words end at ASCII white space. A text of fewer than ``width``
    words is one shingle; a text without words has none.
    """
    tokens, row = list_parts(pc.ascii_split_whitespace(pc.ascii_lower(text)))
    full = pc.binary_length(tokens).to_numpy(zero_copy_only=False) > 0
    codes, row = tokens.filter(pa.array(full)).dictionary_encode(), row[full]
    if not len(row):
        return np.zeros(0, np.uint64), row
    words = np.array([xxhash.xxh3_64_intdigest(w) for w in codes.dictionary.to_pylist()], np.uint64)
    word = words[codes.indices.to_numpy()]
    size = np.bincount(row, minlength=len(text))
    first = np.searchsorted(row, row)
    left = size[row] - (np.arange(len(row)) - first)  # words from here to the end
    h = np.zeros(len(row), np.uint64)
    for k in range(width):
        there = np.minimum(np.arange(len(row)) + k, len(row) - 1)
        h = _mix(h * _ODD + np.where(k < left, word[there], np.uint64(k)), 1)
    keep = (left >= width) | ((size[row] < width) & (left == size[row]))
    h, row = h[keep], row[keep]
    order = np.lexsort((h, row))
    h, row = h[order], row[order]
    new = np.r_[True, (h[1:] != h[:-1]) | (row[1:] != row[:-1])]
    return h[new], row[new]


@lru_cache(maxsize=4096)
def level_scheme(level: int, percent: int) -> tuple[int, int, int, tuple[tuple[int, ...], ...], int]:
    """Of a level: its least size, the next level's, the number of parts, subsets of parts to
    sign (none: single parts), and how many empty parts a set may have unsigned.

    A level holds the sizes of two neighbouring bands, each ``100 / percent`` times as wide as
    it begins, so sets similar enough always share one.
    """
    bounds = [1]
    while len(bounds) < level + 3:
        bounds.append(bounds[-1] * 100 // percent + 1)
    low, middle, top = bounds[level:level + 3]
    k = (100 - percent) * 2 * (top - 1) // (100 + percent)
    if k <= 3:
        parts, size = ((1, 1), (3, 2), (5, 3), (6, 3))[k]
        return low, middle, parts, tuple(combinations(range(parts), size)), 0
    spare = 1
    while spare < 1.5 * (k + 1 + spare) * exp(-low / (k + 1 + spare)):
        spare += 1
    return low, middle, k + 1 + spare, (), spare


def signatures(h: np.ndarray, row: np.ndarray, rows: int, percent: int
               ) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of each set, and the set's row."""
    size = np.bincount(row, minlength=rows)
    out, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    begins = [level_scheme(0, percent)[0]]
    while begins[-1] <= size.max(initial=0):
        begins.append(level_scheme(len(begins) - 1, percent)[1])
    band = np.searchsorted(begins, size, "right") - 1
    place = _mix(h, 2)
    levels = np.unique(np.r_[band, band - 1])
    for level in levels[levels >= 0].tolist():
        _, _, parts, subsets, spare = level_scheme(level, percent)
        sets = np.flatnonzero((band == level) | (band == level + 1))
        at = np.full(rows, -1)
        at[sets] = np.arange(len(sets))
        mine = at[row] >= 0
        cell = at[row[mine]] * parts + (place[mine] % np.uint64(parts)).astype(np.int64)
        content = np.zeros(len(sets) * parts, np.uint64)
        np.add.at(content, cell, h[mine])
        content = content.reshape(-1, parts)
        if subsets:
            signed = np.stack([_mix(sum(_mix(content[:, p], p + 3) for p in s), 7 * k + 5)
                               for k, s in enumerate(subsets)], axis=1)
            keep = np.ones(signed.shape, bool)
        else:
            signed = _mix(content * _ODD + np.arange(parts, dtype=np.uint64), 3)
            filled = np.bincount(cell, minlength=content.size).reshape(content.shape) > 0
            keep = filled | ((~filled).sum(axis=1) > spare)[:, None]
        out.append(_mix(signed, 1000 + level)[keep])
        owner.append(np.repeat(sets, keep.sum(axis=1)))
    return np.concatenate(out), np.concatenate(owner)


def _nodes(h: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """A hash of each whole set; equal sets are one node."""
    total = np.zeros(rows, np.uint64)
    np.add.at(total, row, _mix(h, 9))
    return _mix(total, 11).view(np.int64)


def _sketches(h: np.ndarray, row: np.ndarray, rows: int) -> tuple[pa.Array, pa.Array]:
    """A byte for each of ``_CELLS`` parts of the shingle domain: what the set holds there.

    Two sets differ in at least as many shingles as their sketches do in bytes. The ``_PLANES``
    lowest bits of the bytes come second, each packed into longs that a join condition can compare.
    """
    content = np.zeros(rows * _CELLS, np.uint64)
    np.add.at(content, row * _CELLS + (_mix(h, 4) % np.uint64(_CELLS)).astype(np.int64), _mix(h, 6))
    cells = (content >> np.uint64(56)).astype(np.uint8)
    ends = np.arange(rows + 1, dtype=np.int32) * _CELLS
    planes = np.arange(_PLANES, dtype=np.uint8)[:, None]
    low = np.packbits(cells.reshape(rows, 1, _CELLS) >> planes & 1).view(np.int64)
    return (pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(ends), pa.py_buffer(cells)]),
            pa.ListArray.from_arrays(pa.array(ends // 64 * _PLANES), pa.array(low)))


def _may_be_similar(n: str, bits: str, other_n: str, other_bits: str, percent: int) -> Column:
    """False only for two sets that differ in more shingles than similar sets of their sizes can."""
    words = _CELLS // 64
    planes = [[F.col(bits)[at].bitwiseXOR(F.col(other_bits)[at]) for at in range(k, words * _PLANES, words)]
              for k in range(words)]
    differ = sum(F.bit_count(reduce(Column.bitwiseOR, same)) for same in planes)
    return (F.least(n, other_n) * 100 >= F.greatest(n, other_n) * percent) & \
        (differ * (100 + percent) <= (F.col(n) + F.col(other_n)) * (100 - percent))


def _similar_pairs(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` of nodes whose texts are similar enough.

    Pairs whose sketches differ in more bytes than similar sets can are left out first.
    """
    def maybe(batches):
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, _CELLS)
                    for c in ("sa", "sb"))
            differ = (a != b).sum(axis=1) * (100 + percent)
            yield batch.select(["a", "b"]).filter(
                pa.array(differ <= (100 - percent) * batch.column("size").to_numpy()))

    def verify(batches):
        for batch in batches:
            for part, left in text_slices([batch], "ta", 2 << 20):
                right = part.column("tb")
                (ha, ra), (hb, rb) = shingles(left, width), shingles(right, width)
                h, row = np.r_[ha, hb], np.r_[ra, rb]
                order = np.lexsort((h, row))
                h, row = h[order], row[order]
                both = np.bincount(row[1:][(h[1:] == h[:-1]) & (row[1:] == row[:-1])],
                                   minlength=len(left))
                union = np.bincount(row, minlength=len(left)) - both
                yield part.select(["a", "b"]).filter(pa.array(100 * both >= percent * union))
    side = lambda node, *more: texts.select(
        F.col("node").alias(node), *(F.col(c).alias(c[0] + node) for c in more))
    near = F.least("na", "nb") * 100 >= F.greatest("na", "nb") * percent
    left = pairs.join(side("a", "n", "sketch"), "a").join(side("b", "n", "sketch"), "b").where(near) \
        .select("a", "b", "sa", "sb", (F.col("na") + F.col("nb")).alias("size")) \
        .mapInArrow(maybe, "a long, b long")
    return left.join(side("a", "text"), "a").join(side("b", "text"), "b") \
        .select("a", "b", "ta", "tb").mapInArrow(verify, "a long, b long")


def _merge_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, label`` after new edges: only the graph of the components they join is walked."""
    side = lambda node: labels.select(F.col("id").alias(node), F.col("label").alias(f"l{node}"))
    joined = edges.join(side("a"), "a").join(side("b"), "b").where("la != lb")
    both = checkpoint(joined.select(F.explode(F.array(
        F.struct(F.col("la").alias("src"), F.col("lb").alias("dst")),
        F.struct(F.col("lb").alias("src"), F.col("la").alias("dst")))).alias("e"))
        .select("e.*").distinct(), "links")
    if both.isEmpty():
        return labels
    top = connected_components(both.select(F.col("src").alias("id")).distinct(), both) \
        .select(F.col("id").alias("label"), F.col("label").alias("_top"))
    return checkpoint(labels.join(top, "label", "left")
                      .select("id", F.coalesce("_top", "label").alias("label")), "labels")


def with_keys(documents: DataFrame) -> DataFrame:
    """``doc_id, text, text_key``: what ``node_columns`` takes; the key tells texts with one id apart."""
    return documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))


def node_columns(h: np.ndarray, row: np.ndarray, batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """The columns of ``batch`` but its text, and ``node, n`` by its shingles; a text without words has no node."""
    n = np.bincount(row, minlength=batch.num_rows)
    return {c: batch.column(c) for c in batch.schema.names if c != "text"} | {
        "node": pa.array(_nodes(h, row, batch.num_rows), mask=n == 0), "n": pa.array(n.astype(np.int64))}


def texts_of(documents: DataFrame, sets: DataFrame, width: int, percent: int | None = None) -> DataFrame:
    """One text for each node of ``sets`` (``doc_id, text_key, node``), with its sketch for ``link_groups``.

    With ``percent``, its signatures ``sigs`` come too.
    """
    def describe(batches):
        for batch, text in text_slices(batches):
            h, row = shingles(text, width)
            sketch, bits = _sketches(h, row, len(text))
            columns = node_columns(h, row, batch) | {"text": text, "sketch": sketch, "bits": bits}
            if percent is not None:
                found, owner = signatures(h, row, len(text), percent)
                ends = np.r_[0, np.cumsum(np.bincount(owner, minlength=len(text)))].astype(np.int32)
                sigs = pa.array(found[np.argsort(owner, kind="stable")].view(np.int64))
                columns["sigs"] = pa.ListArray.from_arrays(pa.array(ends), sigs)
            yield pa.RecordBatch.from_pydict(columns)

    schema = "node long, n long, text string, sketch binary, bits array<long>" \
        + (", sigs array<long>" if percent is not None else "")
    key = ["doc_id", "text_key"]
    first = sets.where("doc_id is not null").groupBy("node").agg(F.min(F.struct(*key)).alias("_first")).select("_first.*")
    # repeated rows meet in the join already, so texts are dealt out once
    return checkpoint(join_large(with_keys(documents), first, key, "left_semi").dropDuplicates(key)
                      .select("text").mapInArrow(describe, schema), "texts")


def link_groups(groups: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``id, label`` of the nodes in ``groups`` (``sig, node``): equal labels are linked.

    Nodes of one group may be similar, and are linked if their texts are. ``texts`` comes from
    ``texts_of``.
    """
    # the node in most groups is likely the origin of its near copies: the first hub
    fame = groups.groupBy("node").agg(F.count("*").alias("fame"))
    groups = groups.join(fame, "node")
    hub = groups.groupBy("sig").agg(F.max(F.struct("fame", "node")).alias("_hub")) \
        .select("sig", F.col("_hub.node").alias("_hub"))
    # groups with the same hub become one, so a pair that meets in many groups is compared once
    open_ = checkpoint(groups.join(hub, "sig").where("node != _hub")
                       .select(F.col("_hub").alias("sig"), "node", "fame").distinct(), "groups")
    pairs = open_.select(F.col("sig").alias("a"), F.col("node").alias("b"))
    labels = _merge_labels(fame.select(F.col("node").alias("id"), F.col("node").alias("label")),
                           checkpoint(_similar_pairs(pairs, texts, width, percent), "edges"))
    while True:
        # groups whose members are connected need no more comparisons
        marked = open_.join(labels.withColumnRenamed("id", "node"), "node")
        apart = marked.groupBy("sig").agg(F.min("label").alias("_a"), F.max("label").alias("_z")) \
            .where("_a != _z").select("sig")
        left = checkpoint(marked.join(apart, "sig").join(texts.select("node", "n", "bits"), "node"),
                          "open")
        if left.isEmpty():
            break
        # members of the smallest components first: an outsider is settled in one round
        sizes_ = left.groupBy("sig", "label").agg(F.count("*").alias("_size"))
        rank = F.row_number().over(Window.partitionBy("sig").orderBy("_size", F.desc("fame"), "node"))
        hubs = checkpoint(left.join(sizes_, ["sig", "label"]).withColumn("_rank", rank)
                          .where(F.col("_rank") <= HUBS)
                          .select("sig", F.col("node").alias("a"), F.col("label").alias("_la"),
                                  F.col("n").alias("_na"), F.col("bits").alias("_bits")), "hubs")
        pairs = left.join(hubs, "sig").where("label != _la") \
            .where(_may_be_similar("n", "bits", "_na", "_bits", percent)) \
            .select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct()
        labels = _merge_labels(labels, checkpoint(_similar_pairs(pairs, texts, width, percent), "edges"))
        open_ = left.drop("label", "n", "bits").join(hubs.select("sig", F.col("a").alias("node")),
                                        ["sig", "node"], "left_anti")
    return labels


def component_ids(sets: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``sets`` (``doc_id, node, n``)."""
    joined = sets.join(labels.withColumnRenamed("id", "node"), "node", "left") \
        .withColumn("label", F.coalesce("label", "node"))
    lowest = joined.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("_low"))
    return joined.join(lowest, "label", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("_low", "doc_id").alias("component_id"))


def _may_have_partner(documents: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """``sets`` without those that hold more shingles of their own than a similar set can lack.

    Only the shingles of a fixed part of the domain are looked at: that part is larger than the
    share a similar set can lack, so most sets without a partner show it there. They are hashed
    anew instead of being stored.
    """
    sampled = np.uint64(min(1.0, 1.3 * (100 - percent) / 100) * (2 ** 64 - 1))

    def sample(batches):
        for _, text in text_slices(batches):
            h, row = shingles(text, width)
            node = _nodes(h, row, len(text))[row]
            picked = _mix(h, 8) * _ODD <= sampled
            yield pa.RecordBatch.from_pydict({"shingle": pa.array(h[picked].view(np.int64)),
                                              "node": pa.array(node[picked])})

    alone = documents.select("text").mapInArrow(sample, "shingle long, node long").groupBy("shingle") \
        .agg(F.min("node").alias("node"), F.max("node").alias("_z")).where("node = _z") \
        .groupBy("node").agg(F.count("*").alias("_alone"))
    return sets.where("node is not null").join(alone, "node", "left") \
        .where(F.coalesce("_alone", F.lit(0)) * 100 <= (100 - percent) * F.col("n"))


def similar_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents``.

    Two documents are linked if their Jaccard similarity is at least ``percent`` hundredths;
    ``component_id`` is the smallest ``doc_id`` that links lead to. NULL texts and texts
    without words are linked with nothing. Repeated rows are linked with each other and each
    get a row. Only ``doc_id`` and ``text`` are read.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def sets_of(batches):
        for batch, text in text_slices(batches):
            yield pa.RecordBatch.from_pydict(node_columns(*shingles(text, width), batch))

    sets = checkpoint(with_keys(documents).mapInArrow(
        sets_of, f"doc_id {kind}, text_key long, node long, n long"), "sets")
    texts = texts_of(documents, _may_have_partner(documents, sets, width, percent), width, percent)
    signs = texts.select(F.explode("sigs").alias("sig"), "node")
    shared = signs.groupBy("sig").agg(F.min("node").alias("_a"), F.max("node").alias("_z")) \
        .where("_a != _z").select("sig")
    groups = checkpoint(signs.join(shared, "sig").distinct(), "groups")
    return component_ids(sets, link_groups(groups, texts.drop("sigs"), width, percent))


def keep_one(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each group of similar texts, all columns unchanged.

    The row with the smallest ``doc_id`` stays. Rows with a NULL id stay.
    """
    extra = similar_groups(documents, width, percent).where("component_id < doc_id") \
        .select("doc_id").distinct()
    return documents.join(extra, "doc_id", "left_anti").select(documents.columns)
