from pyspark.sql import functions as F

from shopquant.plans import feeds
from shopquant.schemas import ENVELOPE
from tests.compare import assert_same


def test_review_decode_matches_sql(spark, sf001):
    assert_same(feeds.run_review_feed_decode(spark, sf001), sf001, feeds.REVIEW_FEED_DECODE_SQL)


def test_review_quarantine_matches_sql(spark, sf001):
    assert_same(feeds.run_review_feed_quarantine(spark, sf001), sf001, feeds.REVIEW_FEED_QUARANTINE_SQL)


def _envelopes(spark, values):
    import datetime as dt
    rows = [(None, v.encode("utf-8"), "review", p, o, dt.datetime(2024, 5, 1, 0, 0, s), 0)
            for (v, p, o, s) in values]
    return spark.createDataFrame(rows, ENVELOPE)


def test_decode_edge_cases(spark):
    feed = _envelopes(spark, [
        ('{"review_id": "a", "star_rating": 5.0, "extra": 1, "review_body": "café <br />"}', 0, 1, 1),
        ('{"review_id": "b", "star_rating": "nan"', 0, 2, 2),      # cut off
        ('not json: {"review_id": "c"}', 0, 3, 3),
        ('{"review_id": "   ", "user_id": "u"}', 0, 4, 4),
        ('[1, 2]', 0, 5, 5),
    ])
    got = {r["offset"]: r for r in feeds.decode_reviews(feed).collect()}
    assert got[1]["star_rating"] == "5.0" and got[1]["review_body"] == "café <br />"
    assert got[1]["user_id"] is None
    assert all(got[o][f] is None for o in (2, 3, 5) for f in ("review_id", "user_id", "review_body"))
    q = {r["offset"]: r["reason"] for r in feeds.review_quarantine(feed).collect()}
    assert q == {2: "not_json", 3: "not_json", 4: "no_review_id", 5: "not_json"}


def test_dedup_keeps_first_arrival(spark):
    feed = _envelopes(spark, [
        ('{"review_id": "a", "user_id": "late"}', 1, 9, 30),
        ('{"review_id": "a", "user_id": "first"}', 1, 3, 10),
        ('{"review_id": "a", "user_id": "tie-higher-partition"}', 2, 1, 10),
        ('{"review_id": "A", "user_id": "other"}', 0, 1, 50),
        ('{"user_id": "no id"}', 0, 2, 5),
    ])
    got = {r["review_id"]: r["user_id"] for r in feeds.dedup_reviews(feeds.decode_reviews(feed)).collect()}
    assert got == {"a": "first", "A": "other"}


def test_dedup_is_independent_of_partitioning(spark, sf001):
    a = feeds.run_review_feed_dedup(spark, sf001)
    b = feeds.dedup_reviews(feeds.decode_reviews(
        spark.read.parquet(f"{sf001}/review_feed.parquet").repartition(13, F.rand(seed=3))))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
