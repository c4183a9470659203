"""Typing-test jobs: clipping, error rates, throughput, validation and upserts."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlens.operators import sessions as S
from cohortlens.operators.numbering import dense_index
from cohortlens.session import checkpoint
from cohortlens.sources.store import write_table
from cohortlens.sources.tables import read_table


def _events(spark, data_dir):
    return read_table(spark, data_dir, "keystrokes")


def _prompts(spark, data_dir):
    return read_table(spark, data_dir, "typing_sessions").select("session_id", "prompt")


def session_clip(spark, data_dir, duration_s: int = 60):
    clipped = S.clip_sessions(S.dedupe_events(_events(spark, data_dir)), duration_s)
    return clipped.select("session_id", "seq", "ts", "kind", "key", "ctrl", "meta", "pos", "text",
                          "start_ts")


def keystroke_error_rate(spark, data_dir, duration_s: int = 60):
    prompts = _prompts(spark, data_dir)
    clipped = S.clip_sessions(S.dedupe_events(_events(spark, data_dir)), duration_s)
    with_prompt = clipped.join(prompts.select("session_id"), "session_id", "left_semi")
    sessions = with_prompt.select("session_id").distinct()
    errs = S.keystroke_errors(with_prompt, prompts)
    out = sessions.join(errs, "session_id", "left")
    k = F.coalesce("keystrokes", F.lit(0)).cast("long")
    e = F.coalesce("errors", F.lit(0)).cast("long")
    return out.select("session_id", k.alias("keystrokes"), e.alias("errors"),
                      S.rate(e, k).alias("rate"))


def keystroke_confusions(spark, data_dir, duration_s: int = 60):
    """How often each character was typed where the prompt expects each other one."""
    prompts = _prompts(spark, data_dir).groupBy("session_id").agg(F.min("prompt").alias("prompt"))
    typed = S.clip_sessions(S.dedupe_events(_events(spark, data_dir)), duration_s) \
        .where(S.counted_keystroke() & F.col("pos").isNotNull()).join(prompts, "session_id")
    expected = F.when(F.col("pos") >= 0, F.substring("prompt", F.col("pos") + 1, F.lit(1)))
    pairs = typed.groupBy(F.coalesce(expected, F.lit("")).alias("expected"), F.col("key").alias("typed")) \
        .agg(F.count("*").alias("n"))
    return pairs.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("expected")))


def keystroke_repairs(spark, data_dir, duration_s: int = 60):
    """What became of each session's typing errors by the end, and how long a repair took."""
    prompts = _prompts(spark, data_dir).groupBy("session_id").agg(F.min("prompt").alias("prompt"))
    return S.error_repairs(S.clip_sessions(S.dedupe_events(_events(spark, data_dir)), duration_s), prompts)


def typist_progress(spark, data_dir, duration_s: int = 60):
    """Each user's first, last and best speed, and the trends of speed and errors over the tests.

    Tests are numbered across all users by range partitions, so a user with very many is no
    single task's work.
    """
    tests = session_throughput(spark, data_dir, duration_s).select("session_id", "cpm", "raw_rate") \
        .join(read_table(spark, data_dir, "typing_sessions").select("session_id", "user_id", "created_at"),
              "session_id")
    # numbers run on from user to user, which moves no slope
    numbered = dense_index(checkpoint(tests, "tests"), ["user_id", "created_at", "session_id"], "test")
    trend = lambda c: F.when(F.count("*") > 1, F.regr_slope(F.col(c), F.col("test")))
    return numbered.groupBy("user_id").agg(
        F.count("*").alias("tests"), F.min_by("cpm", "test").alias("first_cpm"),
        F.max_by("cpm", "test").alias("last_cpm"), F.max("cpm").alias("best_cpm"),
        trend("cpm").alias("cpm_trend"), trend("raw_rate").alias("error_trend"))


def text_mismatch_rate(spark, data_dir, duration_s: int = 60):
    m = S.session_metrics(_events(spark, data_dir), _prompts(spark, data_dir), duration_s)
    return m.select("session_id", "length", "wrong",
                    S.rate(F.col("wrong"), F.col("length")).alias("rate"))


def session_throughput(spark, data_dir, duration_s: int = 60):
    m = S.session_metrics(_events(spark, data_dir), _prompts(spark, data_dir), duration_s)
    return S.throughput(m).select("session_id", "cpm", "raw_rate", "proof_rate",
                                  "seconds_needed", "projected_errors", "projected_proof_errors")


def session_results(events, prompts, duration_s: int = 60):
    """Final per-session results as stored in the results table."""
    m = S.session_metrics(events, prompts, duration_s)
    t = S.throughput(m)
    return t.select("session_id", "start_ts", "cpm",
                    F.col("raw_rate").alias("raw_error_rate"),
                    F.col("proof_rate").alias("proof_error_rate"), "keystrokes", "errors")


def typing_results_upsert(spark, data_dir, table: str | None = None):
    from cohortlens.sources.upsert import KeyedTable
    results = session_results(_events(spark, data_dir), _prompts(spark, data_dir))
    target = KeyedTable.in_shared_dir(spark, "typing_results", ["session_id"]) \
        if table is None else KeyedTable(spark, table, ["session_id"])
    target.merge(results)
    return target.current()


def keystroke_validate(spark, data_dir):
    ev = _events(spark, data_dir)
    checked = S.validate_events(ev, read_table(spark, data_dir, "typing_sessions"))
    write_table(checked.where(F.col("reason").isNull()).drop("reason"), "keystrokes_valid")
    bad = write_table(checked.where(F.col("reason").isNotNull())
                      .select("session_id", "seq", "received_at", "reason"),
                      "keystrokes_quarantine")
    return bad


def keystroke_stream_ingest(spark, data_dir, table: str | None = None,
                            checkpoint: str | None = None):
    """Stream the raw events into the clean event table, one row per event; a restart
    with the same ``table`` and ``checkpoint`` resumes where the last run stopped."""
    import uuid

    from cohortlens.session import shared_dir
    from cohortlens.sources.upsert import KeyedTable
    from cohortlens.streaming import keystrokes as K
    key = ["session_id", "seq"]
    target = KeyedTable.in_shared_dir(spark, "keystrokes_clean", key) if table is None \
        else KeyedTable(spark, table, key)
    checkpoint = checkpoint or f"{shared_dir(spark)}/checkpoints/keystrokes_clean/{uuid.uuid4().hex}"
    stream = K.read_event_stream(spark, f"{data_dir.rstrip('/')}/keystrokes.parquet*",
                                 base_path=data_dir)
    return K.ingest_events(stream, target, checkpoint)
