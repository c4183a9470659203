"""Near duplicates by MinHash with tensored banding.

Each set gets two small collections of keys, each key made of a few minhashes. A table's key is
a pair of one key from each collection, so m + m keys serve m * m tables, and about the square
root of the minhashes that separate tables need is computed. Sets that meet in a table are
compared in full.

Two sets of Jaccard similarity s share a pair with probability (1 - (1 - s^ROWS)^KEYS)^2. At
0.8 all but one pair of sets in ten thousand meet; sets of similarity 0.1 meet in a table once
in a million.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.similar import component_ids, link_groups, node_columns, shingles, texts_of, with_keys
from cohortlens.llm.text import text_slices
from cohortlens.session import checkpoint

KEYS = 14  # of each collection
ROWS = 3  # minhashes in a key


def minhash_keys(h: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Both collections of keys of each set, as ``rows`` x 2 * KEYS numbers; zeros for empty sets.

    ``h`` holds the shingle hashes of all sets, ``row`` the set of each, in order.
    """
    keys = np.zeros((rows, 2 * KEYS), np.uint64)
    sets, first = np.unique(row, return_index=True)
    if not len(sets):
        return keys
    seeds = np.random.default_rng(7).integers(0, 2 ** 63, 2 * KEYS * ROWS, np.uint64)
    for k, seed in enumerate(seeds):
        mixed = (h ^ seed) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0x94D049BB133111EB)
        low = np.minimum.reduceat(mixed, first)
        keys[sets, k // ROWS] = (keys[sets, k // ROWS] ^ low) * np.uint64(0x9E3779B97F4A7C15) + seed
    return keys ^ (keys >> np.uint64(32))


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents``.

    Documents that share a table and ``percent`` hundredths of their word shingles are linked;
    ``component_id`` is the smallest ``doc_id`` that links lead to, and that document is kept.
    NULL texts and texts without words are linked with nothing and kept. Repeated rows are linked
    with each other and each get a row; a row with a NULL id is kept unless it is linked with one
    that has an id. Only ``doc_id`` and ``text`` are read.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def hashed(batches):
        for batch, text in text_slices(batches):
            h, row = shingles(text, width)
            keys = minhash_keys(h, row, len(text))
            ends = pa.array(np.arange(len(text) + 1, dtype=np.int32) * KEYS)
            yield pa.RecordBatch.from_pydict(node_columns(h, row, batch) | {
                "one": pa.ListArray.from_arrays(ends, pa.array(keys[:, :KEYS].ravel().view(np.int64))),
                "two": pa.ListArray.from_arrays(ends, pa.array(keys[:, KEYS:].astype(np.uint32).ravel()
                                                               .view(np.int32)))})

    sets = checkpoint(with_keys(documents).mapInArrow(
        hashed, f"doc_id {kind}, text_key long, node long, n long, one array<long>, two array<int>"), "sets")
    # a set travels once for each key of its first collection; pairs are formed where it arrives
    arrived = sets.where("node is not null").dropDuplicates(["node"]) \
        .select("node", "two", F.explode("one").alias("one")).repartition("one")
    table = Window.partitionBy("one", "two")
    groups = checkpoint(
        arrived.select("node", "one", F.explode("two").alias("two"))
        .withColumn("_a", F.min("node").over(table)).withColumn("_z", F.max("node").over(table))
        .where("_a != _z").select(F.xxhash64("one", "two").alias("sig"), "node").distinct(), "groups")
    sets = sets.select("doc_id", "text_key", "node", "n")
    texts = texts_of(documents, sets.join(groups.select("node").distinct(), "node", "left_semi"), width)
    return component_ids(sets, link_groups(groups, texts, width, percent)) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
