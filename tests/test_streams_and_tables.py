"""Streaming jobs equal their batch versions and survive restarts; upserts obey their laws."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta

import pytest
import pyarrow as pa
from pyspark.sql import functions as F

from cohortlens.operators import sessions
from cohortlens.plans import cohort
from cohortlens.plans.typing import session_results
from cohortlens.sources.tables import read_table
from cohortlens.sources.upsert import KeyedTable
from cohortlens.streaming import keystrokes as K


@pytest.mark.parametrize("parts", [1, 3, 10])
def test_ingest_equals_batch_however_the_stream_is_cut(spark, odd, parts):
    # received_at does not rise along this table, so later files bring earlier copies
    work = tempfile.mkdtemp(prefix="cohortlens-stream-")
    events = read_table(spark, odd, "keystrokes").select(*K.EVENT_SCHEMA.names).collect()
    table = KeyedTable(spark, f"{work}/out", ["session_id", "seq"])
    for p in range(parts):
        chunk = events[len(events) * p // parts:len(events) * (p + 1) // parts]
        spark.createDataFrame(chunk, K.EVENT_SCHEMA) \
            .coalesce(1).write.parquet(f"{work}/src/part={p}")
        if p in (0, parts - 1):  # the second run restarts from the checkpoint
            stream = K.read_event_stream(spark, f"{work}/src/*/*.parquet", files_per_trigger=1,
                                         base_path=f"{work}/src").select(*K.EVENT_SCHEMA.names)
            out = K.ingest_events(stream, table, f"{work}/ck")
    batch = sessions.dedupe_events(read_table(spark, odd, "keystrokes")).select(out.columns)
    assert sorted(map(repr, out.collect())) == sorted(map(repr, batch.collect()))


def test_finished_session_stays_closed(spark):
    # Invented events: one typing test, and the same session typing again three hours later.
    work = tempfile.mkdtemp(prefix="cohortlens-stream-")
    start = datetime(2024, 1, 1, 12)
    event = lambda session, seq, hours, kind="input", key=None: (
        session, seq, start + timedelta(hours=hours), kind, key, False, False, 0, "a",
        start + timedelta(hours=hours))
    steps = [[event(1, 0, -5, "keydown", "a")], [event(2, 0, -0.5)], [event(1, 1, 0)],
             [event(2, 1, 2.5)], [event(1, 2, 3)], [event(2, 2, 9)], [event(1, 3, 9.5)],
             [event(2, 3, 20)]]
    prompts = spark.createDataFrame([(1, "a")], "session_id long, prompt string")
    for p, rows in enumerate(steps):
        spark.createDataFrame(rows, K.EVENT_SCHEMA).coalesce(1).write.parquet(f"{work}/src/part={p}")
        if p in (3, len(steps) - 1):
            stream = K.read_event_stream(spark, f"{work}/src/*/*.parquet", files_per_trigger=1,
                                         base_path=f"{work}/src").select(*K.EVENT_SCHEMA.names)
            out = K.run_to_table(K.session_metrics_stream(stream, prompts), f"{work}/out", f"{work}/ck")
    assert [(r["session_id"], r["cpm"], r["keystrokes"], r["errors"]) for r in out.collect()] == \
        [(1, 1, 1, 0)]


def test_session_stream_equals_batch(spark, sf001):
    work = tempfile.mkdtemp(prefix="cohortlens-stream-")
    raw = read_table(spark, sf001, "keystrokes")
    raw.write.parquet(f"{work}/src/part=0")
    # A made-up trailing event a day later that only advances event time.
    later = F.col("m") + F.expr("INTERVAL 1 DAY")
    raw.agg(F.max("ts").alias("m")).select(
        F.lit(-1).cast("long").alias("session_id"), F.lit(0).cast("long").alias("seq"),
        later.alias("ts"), F.lit("input").alias("kind"), F.lit(None).cast("string").alias("key"),
        F.lit(None).cast("boolean").alias("ctrl"), F.lit(None).cast("boolean").alias("meta"),
        F.lit(None).cast("int").alias("pos"), F.lit("").alias("text"),
        later.alias("received_at")).write.parquet(f"{work}/src/part=1")
    cols = [f.name for f in K.EVENT_SCHEMA.fields]
    ev = K.read_event_stream(spark, f"{work}/src/*/*.parquet", files_per_trigger=1,
                             base_path=f"{work}/src").select(*cols)
    prompts = read_table(spark, sf001, "typing_sessions")
    out = K.run_to_table(K.session_metrics_stream(ev, prompts), f"{work}/out", f"{work}/ck")
    want = session_results(raw, prompts).select(
        "session_id", "cpm", "keystrokes", "errors", F.col("raw_error_rate").alias("raw_rate"),
        F.col("proof_error_rate").alias("proof_rate"))
    assert out.count() == want.count()
    assert out.exceptAll(want).count() == 0


def test_session_starts_at_the_first_copy_of_an_event(spark):
    # made-up events: a later copy of the first input carries an earlier time
    at = lambda second: datetime(2026, 3, 1, 12, 0) + timedelta(seconds=second)
    event = lambda session, seq, ts, text, received: (
        session, seq, at(ts), "input", None, None, None, None, text, at(received))
    rows = [event(1, 0, 30, "a", 31), event(1, 1, 80, "ab", 81), event(1, 0, 0, "a", 90)]
    work = tempfile.mkdtemp(prefix="cohortlens-stream-")
    for part, some in enumerate([rows[:2], rows[2:], [event(-1, 0, 90_000, "", 90_000)]]):
        spark.createDataFrame(some, K.EVENT_SCHEMA).write.parquet(f"{work}/src/part={part}")
    stream = K.read_event_stream(spark, f"{work}/src/*/*.parquet", files_per_trigger=1, base_path=f"{work}/src") \
        .select(*[f.name for f in K.EVENT_SCHEMA.fields])
    prompts = spark.createDataFrame([(1, "abc")], "session_id long, prompt string")
    out = K.run_to_table(K.session_metrics_stream(stream, prompts), f"{work}/out", f"{work}/ck").collect()
    want = session_results(spark.createDataFrame(rows, K.EVENT_SCHEMA), prompts).first()
    assert [(r["session_id"], r["cpm"]) for r in out] == [(1, want["cpm"])] == [(1, 2)]


def test_run_merge_law(spark, sf0001):
    raw = read_table(spark, sf0001, "expression_values")
    folder = tempfile.mkdtemp(prefix="cohortlens-merge-")
    key = ["sample_id", "feature"]
    daily = KeyedTable(spark, f"{folder}/daily", key)
    by_day = cohort.merge_runs(raw, daily)
    single = cohort.merge_runs(raw, KeyedTable(spark, f"{folder}/single", key), batch_col=None)
    assert by_day.exceptAll(single).count() == 0 and single.exceptAll(by_day).count() == 0
    again = cohort.merge_runs(raw, daily)
    assert again.exceptAll(by_day).count() == 0 and again.count() == by_day.count()


def test_results_upsert_writes_changed_sessions_only(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="cohortlens-upsert-")
    table = KeyedTable(spark, f"{folder}/results", ["session_id"])
    raw = read_table(spark, sf0001, "keystrokes")
    prompts = read_table(spark, sf0001, "typing_sessions")
    first = session_results(raw.where(F.col("seq") < 40), prompts)
    table.merge(first)
    table.merge(first)
    stored = spark.read.parquet(table.path)
    assert stored.count() == first.count()
    table.merge(session_results(raw, prompts))
    assert table.current().exceptAll(session_results(raw, prompts)).count() == 0


def test_wide_csv_fields_travel_in_stretches(spark, tmp_path):
    """Lines wider than one stretch keep every non-empty cell; empty ones cost no row on the way."""
    from cohortlens.sources import csv_scan
    n = 3 * csv_scan.STRETCH + 5
    filled = {"plain": [1, csv_scan.STRETCH, csv_scan.STRETCH + 1, n], "a, b": [2, n - 1], "none": []}
    quote = lambda name: f'"{name}"' if "," in name else name
    lines = [",".join(["", *(f"s{k}" for k in range(1, n + 1))])]
    lines += [",".join([quote(f), *("0.5" if k in at else "" for k in range(1, n + 1))]) for f, at in filled.items()]
    (tmp_path / "wide.csv").write_text("\n".join(lines) + "\n")
    cells = csv_scan.scan_matrix_csv(spark, str(tmp_path / "wide.csv"))
    assert sorted(map(tuple, cells.collect())) == sorted((f, f"s{k}", 0.5) for f, at in filled.items() for k in at)
    split = csv_scan._stretches(False)([pa.RecordBatch.from_pydict({"value": lines[1:]})])
    assert sum(len(batch.column("text").flatten()) for batch in split) == 6


def test_a_merge_writes_few_files_for_each_version(spark, tmp_path):
    rows = spark.range(2000).selectExpr("id % 400 as k", "id div 400 as day", "id as at", "id * 2 as v")
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as with much data
    try:
        assert table.merge(rows.unionByName(rows).repartition(8), order=["at"], batch_col="day") == 5
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list((tmp_path / "t").glob("version=*/*.parquet"))) == 5
    assert {(r["k"], r["at"], r["v"]) for r in table.current().collect()} == {
        (k, 1600 + k, 3200 + 2 * k) for k in range(400)}
    assert spark.read.parquet(table.path).count() == 2000
