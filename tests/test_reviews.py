import pytest

from shopquant.plans import reviews
from tests.compare import assert_same

CASES = [
    (reviews.run_product_review_scores, reviews.PRODUCT_REVIEW_SCORES_SQL),
    (reviews.run_product_review_scores_recent, reviews.PRODUCT_REVIEW_SCORES_RECENT_SQL),
    (reviews.run_review_leaderboards, reviews.REVIEW_LEADERBOARDS_SQL),
    (reviews.run_review_product_history, reviews.REVIEW_PRODUCT_HISTORY_SQL),
    (reviews.run_user_review_activity, reviews.USER_REVIEW_ACTIVITY_SQL),
    (reviews.run_product_rating_histogram, reviews.PRODUCT_RATING_HISTOGRAM_SQL),
    (reviews.run_review_text_compose, reviews.REVIEW_TEXT_COMPOSE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_rating_trend_matches_sql(spark, sf001):
    assert_same(reviews.run_review_rating_trend(spark, sf001), sf001, reviews.REVIEW_RATING_TREND_SQL)


def test_distinct_reviewers_within_bounds(spark, sf001):
    from pyspark.sql import functions as F
    store = spark.read.parquet(f"{sf001}/review_store.parquet")
    exact = {r.product_id: r.n for r in store.groupBy("product_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    got = {r.product_id: r.reviewers for r in reviews.run_product_distinct_reviewers_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    for pid, n in exact.items():
        if n <= 100:
            assert got[pid] == n, pid
        else:
            assert abs(got[pid] - n) <= 0.05 * n, pid


def test_median_rank_within_bounds(spark, sf001):
    import math
    from pyspark.sql import functions as F
    store = spark.read.parquet(f"{sf001}/review_store.parquet")
    ratings = {}
    for r in store.where(F.col("product_id").isNotNull() & ~F.isnan("star_rating")).select(
            "product_id", "star_rating").collect():
        if r.star_rating is not None:
            ratings.setdefault(r.product_id, []).append(r.star_rating)
    got = {r.product_id: r for r in reviews.run_product_rating_median_approx(spark, sf001).collect()}
    assert set(got) == set(ratings)
    for pid, vals in ratings.items():
        vals.sort()
        n = len(vals)
        assert got[pid].rated == n
        slack = max(1, math.floor(0.01 * n))
        mid = (n + 1) / 2
        ranks = [i + 1 for i, v in enumerate(vals) if v == got[pid].median_rating]
        assert ranks and any(abs(k - mid) <= slack for k in ranks), pid


def test_preview_returns_unchanged_distinct_rows(spark, sf001):
    store = spark.read.parquet(f"{sf001}/review_store.parquet")
    for n in (0, 3, 10):
        got = reviews.review_store_preview(store, n)
        assert got.count() == n and got.select("review_id").distinct().count() == n
        assert got.exceptAll(store).count() == 0
    tiny = store.limit(2)
    assert reviews.review_store_preview(tiny, 10).count() == 2
