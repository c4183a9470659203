"""The neighbour search over tiles, against all pairs."""

import math

import numpy as np
import pytest
from cohortlens.operators.neighbors import grid_pairs


def _first(found, k):
    got = {}
    for q, p, d in sorted((r["qid"], r["pid"], r["d"]) for r in found.collect()):
        got.setdefault(q, []).append((d, p))
    return {q: sorted(rows)[:k] for q, rows in got.items()}


def test_search_sends_no_multiplied_rows_to_every_task(spark):
    # a small written table is estimated by its file, although each of its rows stands in 81 cells
    from cohortlens.session import checkpoint
    points = checkpoint(spark.range(500).selectExpr("id", "array(id, id % 7, id % 5, id % 3) AS v")
                        .selectExpr("id", "cast(v AS array<double>) AS v"))
    plan = grid_pairs(points, points, 1.0, [0, 1, 2, 3], width=4)._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan
