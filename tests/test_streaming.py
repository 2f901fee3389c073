import datetime as dt
import os
import shutil
import zlib

import pytest
from pyspark.sql import functions as F

from shopquant.operators.sessions import sessionize
from shopquant.plans import reviews
from shopquant.plans.market import tick_latest_price
from shopquant.schemas import ENVELOPE


def _split_feed(spark, src, folder, parts):
    """Copy a feed into ``parts`` files by offset range, so a stream sees several batches."""
    feed = spark.read.parquet(src)
    bounds = feed.approxQuantile("offset", [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    paths = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("offset") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("offset") <= edges[i + 1])
        p = f"{folder}/part{i}"
        feed.where(cond).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _stage(paths, topic, i):
    for f in os.listdir(paths[i]):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(paths[i], f), os.path.join(topic, f"m{i}-{f}"))


def _brute_sessions(rows, gap):
    out = {}
    for user in {u for u, _ in rows}:
        times = sorted(t for u, t in rows if u == user)
        start = prev = None
        for t in times:
            if prev is None or (t - prev) > gap:
                start = t
            out.setdefault((user, t), start)
            prev = t
    return out


def test_sessionize_matches_brute_force(spark):
    base = dt.datetime(2024, 3, 1, 23, 0, 0)
    offsets = [0, 10, 29, 59, 89, 120, 150, 151, 181, 182, 300, 330, 360, 390, 420, 450, 2000]
    rows = [("u1", base + dt.timedelta(minutes=m)) for m in offsets]
    rows += [("u2", base + dt.timedelta(minutes=m, seconds=1)) for m in (0, 30, 61)]
    rows += [("u3", base + dt.timedelta(minutes=30 * i)) for i in range(60)]   # one session over many hours
    df = spark.createDataFrame(rows, "user string, ts timestamp_ntz")
    got = {(r.user, r.ts): r.session_start for r in sessionize(df, "user", "ts", 1800).collect()}
    assert got == _brute_sessions(rows, dt.timedelta(minutes=30))
    got_small_chunks = {(r.user, r.ts): r.session_start
                        for r in sessionize(df, "user", "ts", 1800, chunk_seconds=600).collect()}
    assert got_small_chunks == got


def _messages(spark, folder, rows):
    """A topic file of ``(value, minute, offset)`` messages."""
    at = dt.datetime(2024, 3, 1, 12)
    spark.createDataFrame(
        [(None, bytearray(v.encode()), "t", 0, o, at + dt.timedelta(minutes=m), 0) for v, m, o in rows],
        ENVELOPE).coalesce(1).write.mode("append").parquet(folder)
