"""Exact top-k search by inner product with two cover trees.

Queries are dealt into groups, and every data row meets every group in batches, one after
another, so no task holds more than a group and a batch. Within a task the group and each
batch are indexed by a cover tree: a node has a centre and a covering radius, which bound
the scores between two nodes. Pairs of nodes that cannot beat the worst k-th score of
their queries are skipped; the scores of the others are computed and are exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP = 4096  # queries in a group
SHARE = 1024  # data rows that a task searches at least, if there are so many
LEAF = 256
FAN = 8


@dataclass
class Node:
    """Rows ``start:stop`` of a tree's point order, within ``radius`` of ``centre``."""

    start: int
    stop: int
    centre: np.ndarray
    radius: float
    children: list[Node]


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, Node]:
    """The order of points in which every node is a slice, and the root.

    A node's children are centred on points chosen farthest first, until they cover it with
    half its radius or there are ``FAN`` of them; each child's radius is measured.
    """
    order = np.arange(len(points))

    def grow(start: int, stop: int, centre: np.ndarray) -> Node:
        rows = order[start:stop]
        own = np.sqrt(((points[rows] - centre) ** 2).sum(axis=1))
        node = Node(start, stop, centre, float(own.max(initial=0.0)), [])
        if stop - start <= LEAF or node.radius == 0:
            return node
        centres, nearest, owner = [centre], own, np.zeros(len(rows), int)
        while len(centres) < FAN and nearest.max() > node.radius / 2:
            centres.append(points[rows[nearest.argmax()]])
            away = np.sqrt(((points[rows] - centres[-1]) ** 2).sum(axis=1))
            owner[away < nearest] = len(centres) - 1
            nearest = np.minimum(nearest, away)
        order[start:stop] = rows[np.argsort(owner, kind="stable")]
        ends = start + np.cumsum(np.bincount(owner, minlength=len(centres)))
        for c, a, b in zip(centres, np.r_[start, ends[:-1]].tolist(), ends.tolist()):
            if b > a:
                node.children.append(grow(a, b, c))
        return node
    return order, grow(0, len(points), points[0] if len(points) else np.zeros(points.shape[1]))


class Group:
    """A group of queries under one tree, with the best ``k`` rows found so far."""

    def __init__(self, keys: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
        order, self.root = cover_tree(vectors)
        self.keys, self.ids, self.vectors, self.k = keys[order], ids[order], vectors[order], k
        self.owner, self.found, self.scores = (np.zeros(0, np.int64) for _ in range(3))
        self.worst = np.full(len(ids), -np.inf)  # k-th score so far

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take the rows of one batch into account."""
        width = max(vectors.shape[1], self.vectors.shape[1])
        vectors, own = (np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in (vectors, self.vectors))
        order, root = cover_tree(vectors)
        ids, vectors = ids[order], vectors[order]
        exact = float(np.abs(vectors).max(initial=0)) * float(np.abs(own).max(initial=0)) * width
        if exact >= 2 ** 53:  # doubles would round
            own, vectors = own.astype(np.int64), vectors.astype(np.int64)
        pad = lambda c: np.pad(c, (0, width - len(c)))

        def bound(q: Node, d: Node) -> float:
            a, b = pad(q.centre), pad(d.centre)
            top = a @ b + q.radius * np.sqrt(b @ b) + d.radius * np.sqrt(a @ a) + q.radius * d.radius
            return top + 1e-9 * abs(top) + 1e-6

        def visit(q: Node, d: Node, most: float) -> None:
            if most < self.worst[q.start:q.stop].min():
                return
            if not q.children and not d.children:
                self._take(slice(q.start, q.stop), own, ids[d.start:d.stop], vectors[d.start:d.stop])
                return
            down = q.children and (not d.children or q.radius > d.radius)
            pairs = [(c, d) for c in q.children] if down else [(q, c) for c in d.children]
            for most, pair in sorted(((bound(*p), p) for p in pairs), key=lambda x: -x[0]):
                visit(*pair, most)
        visit(self.root, root, np.inf)

    def _take(self, rows: slice, own: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = own[rows] @ vectors.T
        wanted = (scores >= self.worst[rows, None]) & (self.ids[rows, None] != ids)
        q, d = np.nonzero(wanted)
        mine = (self.owner >= rows.start) & (self.owner < rows.stop)
        owner = np.r_[self.owner[mine], q + rows.start]
        found = np.r_[self.found[mine], ids[d]]
        score = np.r_[self.scores[mine], scores[q, d].astype(np.int64)]
        order = np.lexsort((found, -score, owner))
        owner, found, score = owner[order], found[order], score[order]
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
        self.worst[owner[rank == self.k - 1]] = score[rank == self.k - 1]
        keep = rank < self.k
        self.owner, self.found, self.scores = (
            np.r_[old[~mine], new[keep]] for old, new in
            ((self.owner, owner), (self.found, found), (self.scores, score)))

    def result(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(self.keys[self.owner]), pa.array(self.ids[self.owner]), pa.array(self.found),
             pa.array(self.scores)], ["_key", "query_id", "vec_id", "score"])


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Integer components as doubles; short vectors are filled with zeros."""
    size = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out = np.zeros((len(size), int(size.max(initial=0))))
    out[np.arange(out.shape[1]) < size[:, None]] = \
        np.floor(64 * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return out


def _searcher(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, at, waiting = None, None, []

        def opened() -> Group:
            table = pa.Table.from_batches(waiting).combine_chunks()
            return Group(table["_key"].to_numpy(), table["id"].to_numpy(),
                         _matrix(table["vector"].combine_chunks()), k)
        for batch in batches:
            part, data = batch.column("_part").to_numpy(), batch.column("_data").to_numpy()
            cuts = np.flatnonzero((part[1:] != part[:-1]) | (data[1:] != data[:-1])) + 1
            for a, b in zip(np.r_[0, cuts].tolist(), np.r_[cuts, len(part)].tolist()):
                if a == b:
                    continue
                if part[a] != at:
                    if group is not None:
                        yield group.result()
                    group, at, waiting = None, part[a], []
                piece = batch.slice(a, b - a)
                if data[a] == 0:
                    waiting.append(piece)
                elif waiting or group is not None:
                    if group is None:
                        group, waiting = opened(), []
                    group.search(piece.column("id").to_numpy(), _matrix(piece.column("vector")))
        if group is not None:
            yield group.result()
    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best rows for every query row.

    ``vectors`` holds ``vec_id`` and ``embedding``. Components become ``floor(64 * x)``, the
    score is the integer inner product, equal scores go to the smaller ``vec_id``. Rows with a
    NULL id, a NULL vector, or a NULL or non-finite component take no part; a shorter vector
    counts as filled up with zeros. Rows with a query's own id are not its candidates. A
    repeated query row is searched once, a repeated candidate row is found as often as it occurs.
    """
    x = F.col("embedding")
    usable = vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & F.forall(
        x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    rows = usable.select(F.col("vec_id").cast("long").alias("id"), x.alias("vector"))
    queries = usable.where(is_query).select(F.col("vec_id").cast("long").alias("id"),
                                            x.alias("vector")).distinct() \
        .withColumn("_key", F.xxhash64("id", "vector"))
    groups = max(1, -(-queries.count() // GROUP))
    # with few groups, each is searched in several tasks, each with a share of the data
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = max(1, min(-(-tasks // groups), rows.count() // SHARE))
    part = lambda group, share: (group * shares + share).cast("int").alias("_part")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("_share", each(shares)).select(
        part(F.pmod("_key", F.lit(groups)), F.col("_share")), F.lit(0).alias("_data"), "_key", "id",
        "vector")
    right = rows.withColumn("_group", each(groups)).select(
        part(F.col("_group"), F.pmod(F.xxhash64("id"), F.lit(shares))), F.lit(1).alias("_data"),
        F.lit(0).cast("long").alias("_key"), "id", "vector")
    found = left.unionByName(right).repartition(groups * shares, "_part") \
        .sortWithinPartitions("_part", "_data") \
        .mapInArrow(_searcher(k), "_key long, query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id", "_key").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
