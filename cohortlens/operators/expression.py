"""Whole-matrix models over long cells: principal components and group prediction.

Cells are ``(sample_id, feature, value)``. What reaches the Spark driver has one number per
feature and component, never one per sample or pair of features.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.numbering import dense_index
from cohortlens.session import checkpoint

_BLOCK = 6  # directions that one pass over the matrix multiplies
_WIDE = 32  # groups whose distances from a sample are summed side by side


def centred_rows(cells: DataFrame) -> tuple[DataFrame, int]:
    """``sample_id, at array<int>, x array<double>`` and the number of features.

    A sample's row holds its values less their feature's mean; a missing cell would hold 0 and
    is left out. ``at`` numbers the features in code-point order.
    """
    known = checkpoint(cells.where(F.col("value").isNotNull()).select("sample_id", "feature", "value"), "cells")
    means = checkpoint(dense_index(known.groupBy("feature").agg(F.avg("value").alias("_mean")),
                                   ["feature"], "_at"), "features")
    rows = known.join(means, "feature").groupBy("sample_id").agg(F.collect_list(F.struct(
        F.col("_at").cast("int").alias("at"), (F.col("value") - F.col("_mean")).alias("x"))).alias("c"))
    return checkpoint(rows.select("sample_id", F.col("c.at").alias("at"), F.col("c.x").alias("x")), "rows"), means.count()


def _flat_rows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature number and value of all cells of a batch."""
    at, x = batch.column("at"), batch.column("x")
    size = at.value_lengths().to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(size)), size), at.flatten().to_numpy(), x.flatten().to_numpy()


def _project(batch: pa.RecordBatch, directions: np.ndarray) -> np.ndarray:
    row, at, x = _flat_rows(batch)
    return np.stack([np.bincount(row, x * d[at], batch.num_rows) for d in directions.T], axis=1)


def _times_covariance(rows: DataFrame, directions: np.ndarray) -> np.ndarray:
    """The scatter matrix of ``rows`` times ``directions``, in one pass and without forming it."""
    width = directions.shape[1]

    def multiply(batches):
        total = np.zeros(directions.shape)
        for batch in batches:
            score = _project(batch, directions)
            row, at, x = _flat_rows(batch)
            for k in range(width):
                total[:, k] += np.bincount(at, x * score[row, k], len(total))
        yield pa.RecordBatch.from_pydict({"at": pa.array(np.arange(len(total), dtype=np.int32))} | {
            f"y{k}": pa.array(total[:, k]) for k in range(width)})

    names = [f"y{k}" for k in range(width)]
    sums = rows.mapInArrow(multiply, "at int, " + ", ".join(f"{n} double" for n in names)) \
        .groupBy("at").agg(*(F.sum(n).alias(n) for n in names)).toPandas().set_index("at")
    return sums.reindex(range(len(directions)), fill_value=0.0)[names].to_numpy()


def leading_directions(rows: DataFrame, features: int, k: int = 2, accuracy: float = 1e-11) -> np.ndarray:
    """The ``k`` leading unit eigenvectors of the covariance, one per column.

    Each pass multiplies a block of directions; the best combination of all blocks so far is
    taken (block Krylov), until multiplying it changes nothing but its length. Each vector's
    entry of largest size is positive. Directions without any spread are zeros.
    """
    rng = np.random.default_rng(0)
    block = np.linalg.qr(rng.standard_normal((features, min(_BLOCK, features))))[0]
    basis, image = np.zeros((features, 0)), np.zeros((features, 0))
    while True:
        basis, image = np.c_[basis, block], np.c_[image, _times_covariance(rows, block)]
        small = basis.T @ image
        sizes, turns = np.linalg.eigh((small + small.T) / 2)
        top = np.argsort(-sizes)[:k]
        found, sizes = basis @ turns[:, top], sizes[top]
        rest = np.linalg.norm(image @ turns[:, top] - found * sizes, axis=0)
        if basis.shape[1] == features or (rest <= accuracy * max(sizes[0], 1e-300)).all():
            break
        # what the last products hold beyond all directions so far
        new = image[:, -block.shape[1]:]
        scale = np.linalg.norm(new, axis=0).max()
        for _ in range(2):
            new = new - basis @ (basis.T @ new)
        left, spread, _ = np.linalg.svd(new, full_matrices=False)
        block = left[:, spread > 1e-13 * scale][:, :features - basis.shape[1]]
        if not block.shape[1]:
            break
        # a small remainder is largely rounding error, which leans on the directions so far
        for _ in range(2):
            block = np.linalg.qr(block - basis @ (basis.T @ block))[0]
    found[:, sizes <= 1e-14 * max(sizes[0], 0)] = 0
    size = np.abs(found)
    first = np.argmax(size >= size.max(axis=0) * (1 - 1e-9), axis=0)
    signs = np.where(found[first, np.arange(found.shape[1])] < 0, -1, 1)
    return np.c_[found * signs, np.zeros((features, k - found.shape[1]))]


def sample_map(cells: DataFrame, k: int = 2) -> DataFrame:
    """``sample_id, pc1, pc2, ...``: each sample's centred scores on the leading components.

    Samples and features without any value are left out; a missing cell counts as its
    feature's mean.
    """
    rows, features = centred_rows(cells)
    names = [f"pc{i + 1}" for i in range(k)]
    directions = leading_directions(rows, features, k) if features else np.zeros((0, k))

    def score(batches):
        for batch in batches:
            scores = _project(batch, directions)
            yield pa.RecordBatch.from_arrays([batch.column("sample_id"), *map(pa.array, scores.T)],
                                             ["sample_id", *names])
    return rows.mapInArrow(score, "sample_id string, " + ", ".join(f"{n} double" for n in names))


def predict_groups(cells: DataFrame, samples: DataFrame, group: str, shrink: float = 2.0) -> DataFrame:
    """``sample_id, fold, group, predicted``: each sample's group as the other folds tell it.

    ``samples`` holds ``sample_id``, ``fold`` and ``group``. A group is known by its mean of each
    feature, drawn towards the mean of all samples as if ``shrink`` of these belonged to it. The
    nearest group wins, distances being measured in each feature's spread within groups, with
    frequent groups ahead of rare ones as in a normal model. Only a sample's non-NULL cells count.
    ``cells`` are read twice, so they are best written before.
    """
    known = cells.where(F.col("value").isNotNull()).join(samples, "sample_id")
    # sums of the other folds: all folds less one's own
    parts = known.groupBy("feature", group, "fold").agg(F.count("*").alias("n"), F.sum("value").alias("s"),
                                                        F.sum(F.col("value") * F.col("value")).alias("q"))
    folds = samples.select("fold").distinct()
    others = folds.withColumnRenamed("fold", "test").join(F.broadcast(folds), F.col("test") != F.col("fold"))
    means = checkpoint(parts.join(F.broadcast(others), "fold").groupBy("test", "feature", group)
                       .agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("q").alias("q")), "means")
    overall = means.groupBy("test", "feature").agg(
        (F.sum("s") / F.sum("n")).alias("m"),
        (F.sum(F.col("q") - F.col("s") * F.col("s") / F.col("n")) / F.sum("n")).alias("v"))
    # the groups that the other folds hold, numbered: one row per fold and group
    at = F.row_number().over(Window.partitionBy("test").orderBy(group)) - 1
    sizes = checkpoint(samples.where(F.col(group).isNotNull()).join(F.broadcast(others), "fold")
                       .groupBy("test", group).agg(F.count("*").alias("size"))
                       .select("test", group, "size", F.floor(at / _WIDE).alias("part"), (at % _WIDE).alias("at")), "sizes")
    # one entry per such group, also where it lacks the feature
    centres = checkpoint(
        overall.join(F.broadcast(sizes), "test").join(means, ["test", "feature", group], "left")
        .withColumn("c", (F.coalesce("s", F.lit(0.0)) + shrink * F.col("m")) / (F.coalesce("n", F.lit(0)) + shrink))
        .groupBy("test", "feature", "part", F.greatest("v", F.lit(1e-6)).alias("v"))
        .agg(F.array_sort(F.collect_list(F.struct("at", "c")))["c"].alias("c")), "centres")
    away = [F.col("value") - F.get("c", F.lit(i)) for i in range(_WIDE)]
    sums = checkpoint(
        known.select("sample_id", "feature", "value", F.col("fold").alias("test"))
        .join(centres, ["test", "feature"], "left").groupBy("sample_id", "test", "part")
        .agg(*(F.sum(x * x / F.col("v")).alias(f"d{i}") for i, x in enumerate(away))), "distances")
    score = F.col("d") - 2 * F.log("size")
    best = sums.select("sample_id", "test", "part", F.posexplode(F.array(*(f"d{i}" for i in range(_WIDE)))).alias("at", "d")) \
        .where("d is not null").join(F.broadcast(sizes), ["test", "part", "at"]).groupBy("sample_id") \
        .agg(F.min_by(group, F.struct(score, group)).alias("predicted"))
    measured = samples.join(sums.select("sample_id").distinct(), "sample_id", "left_semi")
    return measured.join(best, "sample_id", "left").select("sample_id", "fold", group, "predicted")
