"""Gap-based sessions without putting a whole key in one task.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every event of a key to
one task, and one user may hold a large share of all clicks.  Instead events are
cut into fixed time chunks per key (an hour by default):

1. inside each (key, chunk) a ``lag`` window marks where a new local session
   starts (gap larger than the limit, or first event of the chunk);
2. each chunk is summarised by its first and last event and the start of its
   last local session - one small row per key and chunk;
3. over those summaries (a window per key, but only one row per active chunk)
   each chunk learns whether its first local session continues the previous
   chunk's last session, and the true start of that session;
4. events join back their chunk's summary to get their session start.

The heavy windows are bounded by one key's events in one chunk, and the per-key
window sees one row per chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def sessionize(df: DataFrame, key: str, ts: str, gap_seconds: int, *, chunk_seconds: int = 3600,
               out: str = "session_start") -> DataFrame:
    """Add ``out``: the time of the first event of the event's session.  Events of
    one key belong to one session while consecutive events are at most
    ``gap_seconds`` apart.  Rows with a null key or time get a null start."""
    gap = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    secs = F.unix_seconds(F.col(ts).cast("timestamp"))
    ev = df.withColumn("__chunk", F.floor(secs / F.lit(chunk_seconds)))
    local = Window.partitionBy(key, "__chunk").orderBy(ts)
    prev = F.lag(ts).over(local)
    ev = ev.withColumn("__new", prev.isNull() | (F.col(ts) > prev + gap))
    ev = ev.withColumn("__local_start", F.max(F.when(F.col("__new"), F.col(ts))).over(
        local.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    chunks = ev.groupBy(key, "__chunk").agg(F.min(ts).alias("__first"), F.max(ts).alias("__last"),
                                            F.max("__local_start").alias("__last_start"))
    per_key = Window.partitionBy(key).orderBy("__chunk")
    prev_last = F.lag("__last").over(per_key)
    chunks = chunks.withColumn("__continues", prev_last.isNotNull() & (F.col("__first") <= prev_last + gap))
    # The start of a chunk's last session when the chunk itself decides it.
    anchor = (F.when(F.col("__last_start") > F.col("__first"), F.col("__last_start"))
              .when(~F.col("__continues"), F.col("__first")))
    chunks = chunks.withColumn("__anchor", anchor)
    chunks = chunks.withColumn("__resolved_last", F.last("__anchor", ignorenulls=True).over(
        per_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    chunks = chunks.withColumn("__first_start", F.when(
        F.col("__continues"), F.lag("__resolved_last").over(per_key)).otherwise(F.col("__first")))
    summary = chunks.select(key, "__chunk", "__first", "__first_start")

    joined = ev.join(summary, on=[key, "__chunk"], how="left")
    start = F.when(F.col("__local_start") == F.col("__first"), F.col("__first_start")).otherwise(
        F.col("__local_start"))
    return joined.withColumn(out, start).drop("__chunk", "__new", "__local_start", "__first", "__first_start")
