"""Typing-session metrics over a log of raw key events.

A session's fixed window opens at its first ``input`` event and lasts
``duration`` seconds; events before the start still count (there is no lower
bound). Speed uses the length of the latest text in the window, raw errors
compare each counted keystroke with the prompt character at the caret, and
proof errors compare the final text with the prompt position by position.

Everything is grouped by session with hash aggregates and joined on
``session_id``; AQE splits a session that holds an outsized share of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EVENT_COLUMNS = ["session_id", "seq", "ts", "kind", "key", "ctrl", "meta", "pos", "text",
                 "received_at"]

# Characters typed in the projection of a typing speed to a large text.
PROJECTION_TARGET = 3.2e9


def arrival_order() -> Column:
    """Sort key among copies of an event: the earliest ``received_at``, then the other columns.

    False sorts before true, and NULL last.
    """
    order = ["received_at", *[c for c in EVENT_COLUMNS[2:] if c != "received_at"]]
    return F.struct(*[part for c in order for part in (F.col(c).isNull(), F.col(c))])


def dedupe_events(ev: DataFrame) -> DataFrame:
    """One row per (session_id, seq): the copy that comes first in ``arrival_order``."""
    cols = [c for c in ev.columns if c not in ("session_id", "seq")]
    return ev.groupBy("session_id", "seq").agg(F.min_by(F.struct(*cols), arrival_order()).alias("e")) \
        .select("session_id", "seq", "e.*")


def session_starts(ev: DataFrame) -> DataFrame:
    """``(session_id, start_ts)``: the earliest ``input`` event time of each session."""
    return ev.where(F.col("kind") == "input").groupBy("session_id") \
        .agg(F.min("ts").alias("start_ts"))


def clip_sessions(ev: DataFrame, duration_s: int = 60) -> DataFrame:
    """Events with ``ts < start + duration``; a session without input keeps all events."""
    starts = session_starts(ev)
    j = ev.join(starts, "session_id", "left")
    end = F.col("start_ts") + F.make_interval(secs=F.lit(duration_s))
    return j.where(F.col("start_ts").isNull() | (F.col("ts") < end))


def counted_keystroke(ev_key: Column = None) -> Column:
    """A keydown of exactly one character with neither Ctrl nor Meta held."""
    return (F.col("kind") == "keydown") & (F.char_length("key") == 1) & \
        (~F.col("ctrl")) & (~F.col("meta"))


def prompt_char(prompt: Column, pos: Column) -> Column:
    """The prompt character at zero-based ``pos``; empty past the end."""
    return F.substring(prompt, pos + 1, 1)


def keystroke_errors(clipped: DataFrame, prompts: DataFrame) -> DataFrame:
    """``(session_id, keystrokes, errors)`` over counted keystrokes of sessions with a prompt."""
    keys = clipped.where(counted_keystroke()).select("session_id", "key", "pos")
    j = keys.join(prompts.select("session_id", "prompt"), "session_id")
    wrong = (F.col("pos") >= F.char_length("prompt")) | \
        (F.col("key") != F.expr("substring(prompt, pos + 1, 1)"))
    return j.groupBy("session_id").agg(F.count("*").alias("keystrokes"),
                                       F.count_if(wrong).alias("errors"))


def _later(value: Column, *keys: str) -> Column:
    """The nearest later non-NULL ``value`` by ``seq`` among the rows with equal ``keys``."""
    onward = Window.partitionBy(*keys).orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    return F.last(value, ignorenulls=True).over(onward)


def error_repairs(clipped: DataFrame, prompts: DataFrame) -> DataFrame:
    """``session_id, errors, repaired, left_in, removed, median_seconds`` of sessions with prompt and input.

    An error is a counted keystroke other than the prompt's character at its place. The final text
    decides: it has the right character there, another one, or none. A repair takes until the
    first later text that is right there. Texts are compared with the one before, and only
    places that turned right are kept, so an error meets no list of all later texts.
    """
    events = clipped.join(prompts, "session_id")
    char = lambda text, pos: F.when(pos >= 0, F.substring(text, pos + 1, F.lit(1))).otherwise("")
    texts = events.where("kind = 'input'").select("session_id", "seq", "ts", "prompt", F.coalesce("text", F.lit("")).alias("text"))
    expected = char(F.col("prompt"), F.col("pos"))
    errors = events.where(counted_keystroke() & F.col("pos").isNotNull() & (F.col("key") != expected)) \
        .select("session_id", "seq", "ts", "pos", expected.alias("expected"))
    finals = texts.groupBy("session_id").agg(F.max_by("text", "seq").alias("final"))
    found = char(F.col("final"), F.col("pos"))
    judged = finals.join(errors, "session_id", "left").select(
        "session_id", "seq", "ts", "pos", "expected",
        F.when(F.col("seq").isNotNull(), F.when(found == "", "removed").when(found == F.col("expected"), "repaired")
               .otherwise("left_in")).alias("fate"))
    repaired = judged.where("fate = 'repaired'").drop("fate")

    # the next text after an error may have been right at that place all along
    text = F.struct("seq", "ts", "text")
    following = texts.select("session_id", "seq", "ts", text.alias("input")) \
        .unionByName(repaired.select("session_id", "seq", "ts", "pos", "expected"), allowMissingColumns=True) \
        .withColumn("next", _later(F.col("input"), "session_id")).where("pos is not null")
    at_once = following.where(char(F.col("next.text"), F.col("pos")) == F.col("expected")) \
        .select("session_id", "pos", "next.seq", "next.ts")
    before = F.lag("text", 1, "").over(Window.partitionBy("session_id").orderBy("seq"))
    chars = lambda c: F.regexp_extract_all(c, F.lit("(?s)."), F.lit(0))
    turned = F.filter(
        F.transform(F.arrays_zip(chars("text").alias("now"), chars("prompt").alias("want"), chars("before").alias("was")),
                    lambda c, i: F.when((c["now"] == c["want"]) & ~c["was"].eqNullSafe(c["want"]), i)),
        lambda i: i.isNotNull())
    righted = texts.withColumn("before", before).select("session_id", F.explode(turned).alias("pos"), "seq", "ts")
    marks = righted.unionByName(at_once).distinct().withColumn("righted", F.col("ts"))
    seconds = (F.unix_micros("until") - F.unix_micros("ts")) / 1e6
    times = marks.unionByName(repaired.drop("expected"), allowMissingColumns=True) \
        .withColumn("until", _later(F.col("righted"), "session_id", "pos")).where("righted is null") \
        .groupBy("session_id").agg(F.median(seconds).alias("median_seconds"))
    fates = judged.groupBy("session_id").agg(F.count("fate").alias("errors"), *(
        F.count_if(F.col("fate") == f).alias(f) for f in ("repaired", "left_in", "removed")))
    return fates.join(times, "session_id", "left")


def mismatch_count(text: Column, prompt: Column) -> Column:
    """Positions i below the text's length whose character differs from the prompt's."""
    n = F.char_length(text)
    idx = F.sequence(F.lit(0), n - 1)
    differs = F.filter(idx, lambda i: F.substring(text, i + 1, 1) != F.substring(prompt, i + 1, 1))
    return F.when(n > 0, F.size(differs)).otherwise(F.lit(0)).cast("long")


def final_texts(clipped: DataFrame) -> DataFrame:
    """``(session_id, start_ts, final_text)``: text of the kept input with the greatest seq."""
    return clipped.where(F.col("kind") == "input").groupBy("session_id").agg(
        F.min("start_ts").alias("start_ts"), F.max_by("text", "seq").alias("final_text"))


def session_metrics(ev: DataFrame, prompts: DataFrame, duration_s: int = 60) -> DataFrame:
    """Per session with a prompt and an input event: start, keystrokes, errors,
    final text length and proof mismatches."""
    clipped = clip_sessions(dedupe_events(ev), duration_s)
    texts = final_texts(clipped).join(prompts.select("session_id", "prompt"), "session_id")
    texts = texts.select("session_id", "start_ts",
                         F.coalesce(F.char_length("final_text"), F.lit(0)).cast("long")
                         .alias("length"),
                         mismatch_count(F.coalesce("final_text", F.lit("")), F.col("prompt"))
                         .alias("wrong"))
    errs = keystroke_errors(clipped, prompts)
    out = texts.join(errs, "session_id", "left")
    return out.select("session_id", "start_ts", "length", "wrong",
                      F.coalesce("keystrokes", F.lit(0)).cast("long").alias("keystrokes"),
                      F.coalesce("errors", F.lit(0)).cast("long").alias("errors"))


def rate(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0)).cast("double")


def throughput(metrics: DataFrame, target: float = PROJECTION_TARGET) -> DataFrame:
    """cpm and projections for ``target`` characters; the window always runs its
    full minute, so cpm is the final text length."""
    cpm = F.col("length")
    raw = rate(F.col("errors"), F.col("keystrokes"))
    proof = rate(F.col("wrong"), F.col("length"))
    ok = cpm > 0
    return metrics.select(
        "session_id", cpm.alias("cpm"), raw.alias("raw_rate"), proof.alias("proof_rate"),
        F.when(ok, F.lit(target) / (cpm / F.lit(60.0))).alias("seconds_needed"),
        F.when(ok, F.lit(target) * raw).alias("projected_errors"),
        F.when(ok, F.lit(target) * proof).alias("projected_proof_errors"),
        "start_ts", "keystrokes", "errors", "length", "wrong")


QUARANTINE_REASONS = ["duplicate", "bad_kind", "missing_field", "unknown_session", "bad_number"]


def validate_events(ev: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every event with ``reason``: NULL when valid, else the first rule it breaks."""
    w = Window.partitionBy("session_id", "seq").orderBy("received_at")
    known = sessions.select("session_id").distinct().withColumn("_known", F.lit(True))
    j = ev.withColumn("_copy", F.row_number().over(w)).join(known, "session_id", "left")
    kd, inp = F.col("kind") == "keydown", F.col("kind") == "input"
    missing = (kd & (F.col("key").isNull() | F.col("ctrl").isNull() | F.col("meta").isNull() |
                     F.col("pos").isNull())) | (inp & F.col("text").isNull())
    reason = F.when(F.col("_copy") > 1, F.lit("duplicate")) \
        .when(~F.coalesce(kd | inp, F.lit(False)), F.lit("bad_kind")) \
        .when(missing, F.lit("missing_field")) \
        .when(F.col("_known").isNull(), F.lit("unknown_session")) \
        .when((F.col("seq") < 0) | F.coalesce(F.col("pos") < 0, F.lit(False)), F.lit("bad_number"))
    return j.withColumn("reason", reason).drop("_copy", "_known")
