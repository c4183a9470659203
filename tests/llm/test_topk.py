"""Top-k search against scoring every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm.topk import top_k


def expected(rows, k):
    usable = [(i, np.floor(64 * np.array(v, float)).astype(int)) for i, v in rows
              if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for i, q in usable:
        if i % 4 == 0:
            best = sorted((-int(q @ v), j) for j, v in usable if j != i)[:k]
            out |= {(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("n, k", [(900, 7), (5, 20)])
def test_equals_scoring_all_pairs(spark, n, k):
    rng = np.random.default_rng(n)
    vectors = rng.integers(-3, 4, (n, 6)) / 3  # few values, so ties are common
    vectors[n // 2:] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(n + 3, None), (None, [1.0] * 6), (n + 4, [float("nan")] + [0.0] * 5),
             (n + 5, [float("inf")] + [0.0] * 5), (n + 6, [None] + [0.0] * 5)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>") \
        .withColumns({"score": F.lit("x"), "_data": F.lit(1)})
    got = [tuple(r) for r in top_k(frame, F.col("vec_id") % 4 == 0, k).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows, k)


def test_no_rows(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert top_k(none, F.col("vec_id") % 4 == 0).collect() == []
