"""Arrow helpers shared by the text operators: bounded slices and word tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = 4 << 20) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Slices of at most ``max_bytes`` of text (or one row), with the text column, NULL as "".

    Work memory then follows the slice, not the number of rows Spark packs in a batch.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        text = pc.fill_null(batch.column(column).cast(pa.string()), "")
        ends = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start), text.slice(start, stop - start)
            start = stop


def list_parts(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """The flat values of a list array without NULLs, and the row number of each value."""
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    return lists.flatten(), np.repeat(np.arange(len(lists)), sizes)


def text_bytes(text: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string array without NULLs, and where each row begins and ends."""
    if not len(text):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(text.buffers()[1], np.int32)[text.offset:text.offset + len(text) + 1]
    data = text.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends.astype(np.int64) - ends[0]


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, train_on: Column,
                    max_docs: int, max_chars: int) -> pa.Table:
    """``(text, label)`` of a bounded, repeatable sample of labelled documents.

    Takes the ``max_docs`` labelled ids with the lowest hashes among those where
    ``train_on`` holds, and of these the texts of at most ``max_chars`` characters. An id
    labelled both ways counts as 1.
    """
    picked = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & train_on) \
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .where(F.length("text") <= max_chars)
    return texts.join(F.broadcast(picked), "doc_id").orderBy("doc_id", "text") \
        .select("text", "label").toArrow()
