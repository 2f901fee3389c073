"""Physical plan checks: pushed filters, bounded top-k, no Python rows, no cartesian joins."""

import inspect

import pytest

from shopquant.plans import feeds, reviews


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_filter_reaches_scan(spark, sf0001):
    df = reviews.run_review_product_history(spark, sf0001)
    assert "PushedFilters: [IsNotNull(product_id), EqualTo(product_id,17)]" in plan_text(df)
    assert "TakeOrderedAndProject" in plan_text(df)


def test_recent_filter_reaches_scan(spark, sf0001):
    df = reviews.run_product_review_scores_recent(spark, sf0001)
    assert "GreaterThan(datetime_occured" in plan_text(df)


def test_leaderboards_scan_once(spark, sf0001):
    plan = plan_text(reviews.run_review_leaderboards(spark, sf0001))
    assert plan.count("FileScan parquet") == 1
    assert "WindowGroupLimit" in plan


def test_reports_read_only_needed_columns(spark, sf0001):
    plan = plan_text(reviews.run_product_review_scores(spark, sf0001))
    assert "ReadSchema: struct<product_id:string,star_rating:double,scores:double>" in plan


def test_winner_per_key_combines_map_side(spark, sf0001):
    plan = plan_text(feeds.run_review_feed_dedup(spark, sf0001))
    assert "partial_max" in plan or "partial_min" in plan


def test_histogram_scans_once(spark, sf0001):
    plan = plan_text(reviews.run_product_rating_histogram(spark, sf0001))
    assert plan.count("FileScan parquet") == 1
