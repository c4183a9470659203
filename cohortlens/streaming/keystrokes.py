"""Streaming ingest and per-session metrics of raw key events.

Both jobs read a stream with a fixed schema. One stopped at any point resumes from
its checkpoint without losing or repeating output: a merge that runs twice writes
nothing the second time, and the metrics go through the exactly-once file sink.

* ``ingest_events`` merges every micro-batch into a keyed table with one row per
  event. Of the copies of an event the earliest stays, in whatever order and
  micro-batch they come, so no watermark is needed and no event is ever too late.

* ``session_metrics_stream`` buffers each session's events until the
  watermark on ``ts`` passes the end of its 60-second window, then emits one
  final row. Events are pruned on arrival once they fall after the current
  window end, because a start can only move earlier. Of a final session only a
  mark stays in the state, so later events never open it again; a session without
  an input event yet keeps its events until one comes.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cohortlens.operators import sessions as S
from cohortlens.sources.tables import SCHEMAS
from cohortlens.sources.upsert import KeyedTable

# The per-group state functions below run in Python workers; ship them by value
# so that workers need only pandas and PySpark, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EVENT_SCHEMA = SCHEMAS["keystrokes"]


def read_event_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None,
                      base_path: str | None = None) -> DataFrame:
    """Key events as a stream with the fixed event schema.

    ``path`` is a folder of event files or a glob of files; for a glob, pass
    the folder that holds them as ``base_path``. Files are taken in the order
    they appear, ``files_per_trigger`` at a time.
    """
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(path)


def _to_us(ts) -> int:
    return int(pd.Timestamp(ts).value // 1000)


def ingest_events(events: DataFrame, table: KeyedTable, checkpoint: str,
                  available_now: bool = True) -> DataFrame:
    """Merge a stream of events into ``table``, one row per (session_id, seq), and read it."""
    def merge(batch: DataFrame, _: int) -> None:
        table.merge_first(batch, S.arrival_order())

    q = events.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    (q.trigger(availableNow=True) if available_now else q).start().awaitTermination()
    if not table.latest_version():
        return events.sparkSession.createDataFrame([], events.schema)
    return table.current().select(events.columns)


def run_to_table(stream: DataFrame, path: str, checkpoint: str,
                 available_now: bool = True) -> DataFrame:
    """Drive a stream into the exactly-once Parquet file sink and read the result."""
    q = stream.writeStream.format("parquet").option("path", path) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    q = q.trigger(availableNow=True) if available_now else q
    handle = q.start()
    handle.awaitTermination()
    return stream.sparkSession.read.parquet(path)


METRIC_STATE = T.StructType([
    T.StructField("events", T.StringType()),
    T.StructField("start_us", T.LongType()),
    T.StructField("closed", T.BooleanType()),
])

FINAL_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("start_ts", T.TimestampType()),
    T.StructField("keystrokes", T.LongType()),
    T.StructField("errors", T.LongType()),
    T.StructField("final_text", T.StringType()),
])


def _session_group(key, frames: Iterator[pd.DataFrame], state: GroupState,
                   duration_us: int) -> Iterator[pd.DataFrame]:
    events, start, closed = [], None, False
    if state.exists:
        raw, start, closed = state.get
        events = json.loads(raw) if raw else []
    if state.hasTimedOut:
        yield _final_row(int(key[0]), events, start, duration_us)
        state.update(("", start, True))
        return
    if closed:
        return
    for pdf in frames:
        for r in pdf.itertuples(index=False):
            events.append([int(r.seq), _to_us(r.ts), _to_us(r.received_at), r.kind,
                           bool(r.counted), bool(r.is_error),
                           None if pd.isna(r.text) else r.text])
    # copies are settled first: a later copy of an event may carry another time
    events = _first_copies(events)
    start = min((e[1] for e in events if e[3] == "input"), default=None)
    state.update((json.dumps(events), start, False))
    if start is not None:
        # whole milliseconds, rounded up, and never before the current watermark
        state.setTimeoutTimestamp(max(-(-(start + duration_us) // 1000), state.getCurrentWatermarkMs() + 1))


def _first_copies(events: list[list]) -> list[list]:
    """Of the copies of each event, the one that arrived first."""
    best: dict[int, list] = {}
    for e in events:
        if e[0] not in best or (e[2], e[1]) < (best[e[0]][2], best[e[0]][1]):
            best[e[0]] = e
    return list(best.values())


def _final_row(session_id, events, start, duration_us) -> pd.DataFrame:
    kept = [e for e in events if e[1] < start + duration_us]
    counted = [e for e in kept if e[4]]
    texts = sorted((e for e in kept if e[3] == "input"), key=lambda e: e[0])
    final = texts[-1][6] if texts else None
    return pd.DataFrame({
        "session_id": [session_id],
        "start_ts": [pd.Timestamp(start, unit="us")],
        "keystrokes": [len(counted)],
        "errors": [sum(1 for e in counted if e[5])],
        "final_text": [final],
    })


def session_metrics_stream(events: DataFrame, prompts: DataFrame, delay: str = "2 hours",
                           duration_s: int = 60) -> DataFrame:
    """Final per-session metrics, one row per session once its window has closed.

    ``prompts`` is a static ``(session_id, prompt)`` table; events of sessions
    without a prompt are ignored.
    """
    p = prompts.select("session_id", "prompt")
    tagged = events.withWatermark("ts", delay).join(p, "session_id")
    wrong_key = (F.col("pos") >= F.char_length("prompt")) | \
        (F.col("key") != F.expr("substring(prompt, pos + 1, 1)"))
    counted = F.coalesce(S.counted_keystroke(), F.lit(False))
    tagged = tagged.select("session_id", "seq", "ts", "received_at", "kind", "text",
                           counted.alias("counted"),
                           F.coalesce(counted & wrong_key, F.lit(False)).alias("is_error"))

    def fn(key, frames, state):
        return _session_group(key, frames, state, duration_s * 1_000_000)

    finals = tagged.groupBy("session_id").applyInPandasWithState(
        fn, FINAL_SCHEMA, METRIC_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    out = finals.join(p, "session_id")
    length = F.coalesce(F.char_length("final_text"), F.lit(0)).cast("long")
    wrong = S.mismatch_count(F.coalesce("final_text", F.lit("")), F.col("prompt"))
    return out.select("session_id", length.alias("cpm"), "keystrokes", "errors",
                      S.rate(F.col("errors"), F.col("keystrokes")).alias("raw_rate"),
                      S.rate(wrong, length).alias("proof_rate"))
