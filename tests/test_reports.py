"""Buyer, moderation, load and profile reports against SQL, brute force and small made-up rows."""

import datetime as dt
import random

import pytest

from shopquant.plans import moderation


def test_bursts_match_brute_force(spark):
    """Windows reach over full hours and midnight, both ends count, and equal times all count."""
    rng = random.Random(8)
    start = dt.datetime(2024, 3, 1, 21)
    rows = [(u, start + dt.timedelta(minutes=10 * rng.randint(0, 60))) for u in ("a", "a", "b", None) for _ in range(12)]
    rows.append(("a", None))
    hour = dt.timedelta(hours=1)
    got = {r["user_id"]: tuple(r)[1:] for r in moderation.reviewer_bursts(
        spark.createDataFrame(rows, "user_id string, datetime_occured timestamp_ntz"), 3).collect()}
    want = {}
    for user in "ab":
        times = [t for u, t in rows if u == user and t]
        size = {t: sum(t <= x <= t + hour for x in times) for t in times}
        bursts = [t for t in size if size[t] > 3]
        if bursts:
            want[user] = (max(size.values()), sum(any(b <= t <= b + hour for b in bursts) for t in times), min(bursts))
    assert want and got == want


def test_bursts_shuffle_reviews_once(spark):
    """Rows keep their copies and empty fields; hours count to the microsecond, also across four-hour marks."""
    hour, tick = dt.timedelta(hours=1), dt.timedelta(microseconds=1)
    rows = []
    for user, mark in (("a", dt.datetime(2024, 3, 1, 4)), ("b", dt.datetime(1969, 12, 31, 20)), ("", dt.datetime(2024, 3, 1))):
        rows += [(user, mark + d) for d in (-hour - tick, -hour, -tick, -tick, 0 * tick, hour - tick, hour, 2 * hour, 5 * hour)]
    rows += [("a", None), (None, rows[0][1]), (None, rows[0][1]), (None, None)]
    marked = moderation.add_bursts(spark.createDataFrame(rows, "user_id string, datetime_occured timestamp_ntz"), 3)
    size = {(u, t): sum(v == u and x is not None and t <= x <= t + hour for v, x in rows) if u is not None and t else 0
            for u, t in rows}
    want = [(u, t, size[u, t], any(v == u and k > 3 and s <= t <= s + hour for (v, s), k in size.items() if s and t))
            for u, t in rows]
    assert sorted(map(tuple, marked.collect()), key=str) == sorted(want, key=str)
    assert {r[3] for r in want if r[2]} == {True, False}
    assert marked.where("in_burst")._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
