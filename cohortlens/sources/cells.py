"""Reduce raw measurement rows to one clean cell per (sample_id, feature).

Several runs may measure the same cell, and whole runs may be loaded twice.
The cell keeps the row with the latest ``loaded_at``, ties going to the
greatest ``run_id``; NaN becomes NULL after the choice, so a chosen NULL or NaN
is not replaced by an older number.

Plan: the distinct ``(run_id, loaded_at)`` loads are ranked once (one row
per load, not per measurement), by range partitioning rather than a
single-task window. Each raw row then carries a
fixed-width ``load_rank`` and the per-cell choice is ``max_by(value,
load_rank)``, a hash aggregate whose partial step collapses repeated runs on
the map side. A sample re-measured in thousands of runs (such as a pooled
reference) therefore never sends its raw rows to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.numeric import nan_to_null
from cohortlens.operators.numbering import dense_index

CELL_KEY = ["sample_id", "feature"]


def ranked_loads(raw: DataFrame) -> DataFrame:
    """``(run_id, loaded_at, load_rank)``: loads numbered in (loaded_at, run_id) order.

    One row per load. A rank is a fixed-width key, so the per-cell choice stays
    a hash aggregate; a (timestamp, string) ordering key would force sorting
    every raw row.
    """
    loads = raw.select("run_id", "loaded_at").distinct()
    return dense_index(loads, ["loaded_at", "run_id"], "load_rank")


def latest_cells(raw: DataFrame, with_runs: bool = False, with_load: bool = True) -> DataFrame:
    """``(sample_id, feature, value[, run_id, loaded_at][, n_runs])``, one row per cell."""
    loads = ranked_loads(raw)
    tagged = raw.join(loads, ["run_id", "loaded_at"])
    aggs = [F.max_by("value", "load_rank").alias("value"), F.max("load_rank").alias("load_rank")]
    if with_runs:
        aggs.append(F.count_distinct("load_rank").alias("n_loads"))
        aggs.append(F.count_distinct("run_id").alias("n_runs"))
    cells = tagged.groupBy(*CELL_KEY).agg(*aggs).withColumn("value", nan_to_null("value"))
    if not with_load:
        return cells.select(*CELL_KEY, "value")
    out = cells.join(loads, "load_rank")
    cols = [*CELL_KEY, "value", "run_id", "loaded_at"]
    if with_runs:
        cols.append("n_runs")
    return out.select(*cols)


def cell_values(raw: DataFrame) -> DataFrame:
    """``(sample_id, feature, value)``: the clean matrix in long form."""
    return latest_cells(raw, with_load=False)
