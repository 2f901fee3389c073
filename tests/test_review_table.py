"""The bucketed review table and its daily sums against full scans."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from shopquant.operators.keyed import BucketedTable
from shopquant.plans import review_table
from shopquant.plans.review_table import ReviewTable
from shopquant.plans.reviews import review_leaderboards
from shopquant.schemas import REVIEW_TABLE

from tests.compare import assert_same


def random_reviews(spark, rng, ids):
    def row(i):
        at = dt.datetime(2024, 5, rng.randint(1, 30), *rng.choice([(0, 0), (13, 30)]))
        return (f"r{i}", f"u{rng.randint(1, 9)}", rng.choice([None, "17", "2", "3"]), rng.choice([None, float("nan"), 1.0, 4.0, 5.0]),
                "head", "body", rng.choice([None, float("nan"), -0.5, 0.1234, 0.9]), rng.choice([None, at, at, at]))
    return spark.createDataFrame([row(i) for i in ids], REVIEW_TABLE)


def boards(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_sums_follow_late_and_replaced_reviews(spark, tmp_path):
    rng = random.Random(4)
    table, expected = ReviewTable(spark, str(tmp_path), buckets=4), {}
    assert table.leaderboards().count() == 0
    for ids in (range(40), range(30, 60), range(0, 60, 7), []):
        changes = random_reviews(spark, rng, ids)
        table.load(changes)
        expected |= {r["review_id"]: r for r in changes.collect()}
        assert sorted(map(str, table.read().collect())) == sorted(map(str, expected.values()))
        for as_of in ("2024-05-21", "2024-05-31", "2024-07-01"):
            assert boards(table.leaderboards(as_of)) == boards(review_leaderboards(table.read(), as_of))


def test_a_stopped_load_leaves_table_and_sums_as_they_were(spark, tmp_path, monkeypatch):
    rng = random.Random(5)
    table = ReviewTable(spark, str(tmp_path), buckets=4)
    table.load(random_reviews(spark, rng, range(20)))
    before = boards(table.leaderboards())

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(BucketedTable, "upsert", stop)
    changes = random_reviews(spark, rng, range(10, 30))
    try:
        table.load(changes)
    except RuntimeError:
        pass
    monkeypatch.undo()
    assert boards(table.leaderboards()) == before
    table.load(changes)
    assert boards(table.leaderboards()) == boards(review_leaderboards(table.read()))


def test_a_load_shuffles_only_the_changes(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "t"), REVIEW_TABLE, "review_id", buckets=4)
    table.upsert(random_reviews(spark, random.Random(6), range(50)))
    plan = table.merged(random_reviews(spark, random.Random(7), range(5)))._jdf.queryExecution().executedPlan().toString()
    stored, changes = plan.split("FullOuter")[1].split("FileScan")
    assert "Exchange" not in stored and changes.count("Exchange") == 1
    files = [f for f in os.listdir(tmp_path / "t" / "version=000001") if f.endswith(".parquet")]
    assert len(files) <= 4


def test_daily_leaderboards(spark, sf0001):
    assert_same(review_table.run_daily_leaderboards(spark, sf0001).withColumns(
        {c: F.round(c, 12) for c in ("avg_scores", "avg_rating")}), sf0001, review_table.DAILY_LEADERBOARDS_SQL)
