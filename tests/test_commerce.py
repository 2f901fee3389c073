import pytest

from shopquant.plans import commerce
from tests.compare import assert_same

CASES = [
    (commerce.run_checkout_parse, commerce.CHECKOUT_PARSE_SQL),
    (commerce.run_checkout_table_load, commerce.CHECKOUT_TABLE_LOAD_SQL),
    (commerce.run_payment_method_summary, commerce.PAYMENT_METHOD_SUMMARY_SQL),
    (commerce.run_click_feed_decode, commerce.CLICKS_SQL),
    (commerce.run_click_price_ranges, commerce.CLICK_PRICE_RANGES_SQL),
    (commerce.run_product_click_conversion, commerce.PRODUCT_CLICK_CONVERSION_SQL),
    (commerce.run_visit_baskets, commerce.VISIT_BASKETS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_checkout_reload_changes_nothing(spark, sf001, tmp_folder):
    root = f"{tmp_folder}/checkouts"
    feed = spark.read.parquet(f"{sf001}/checkout_feed.parquet")
    first = commerce.load_checkout_table(spark, feed, root)
    second = commerce.load_checkout_table(spark, feed, root)
    assert first.count() == second.count()
    assert first.exceptAll(second).count() == 0
