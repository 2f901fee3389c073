"""Hand-built edge cases for the review reports, parsing and market reports."""

import datetime as dt

from pyspark.sql import functions as F

from shopquant.functions.sentiment import add_sentiment
from shopquant.plans import commerce, market, reviews
from shopquant.schemas import ENVELOPE, REVIEW_TABLE

T = dt.datetime


def _store(spark, rows):
    full = [(r + (None,) * 8)[:8] for r in rows]
    return spark.createDataFrame(full, REVIEW_TABLE)


def test_recent_cutoff_is_strict_and_skips_null_times(spark):
    store = _store(spark, [
        ("a", "u", "p1", 5.0, None, None, 0.5, T(2024, 1, 20, 0, 0, 0)),
        ("b", "u", "p2", 4.0, None, None, 0.5, T(2024, 1, 20, 0, 0, 1)),
        ("c", "u", "p3", 3.0, None, None, 0.5, T(2024, 2, 5)),
        ("d", "u", "p4", 2.0, None, None, 0.5, None)])
    got = {r.product_id for r in reviews.product_review_scores_recent(store, "2024-01-30").collect()}
    assert got == {"p2", "p3"}


def test_ties_break_by_product_text_and_empty_means_rank_last(spark):
    store = _store(spark, [("a", "u", "9", 4.0, None, None, 0.1, T(2024, 5, 30)),
                           ("b", "u", "10", 4.0, None, None, 0.1, T(2024, 5, 30)),
                           ("c", "u", "11", None, None, None, None, T(2024, 5, 30)),
                           ("d", "u", "12", float("nan"), None, None, float("nan"), T(2024, 5, 30))])
    board = reviews.review_leaderboards(store, "2024-05-31").where(F.col("report") == "rating_all")
    ranked = [r.product_id for r in board.orderBy("rank").collect()]
    assert ranked == ["10", "9", "11", "12"]
    means = {r.product_id: r.avg_rating for r in reviews.product_review_scores(store).collect()}
    assert means["12"] is None and means["11"] is None


def test_history_keeps_newest_ten(spark):
    rows = [(f"r{i:02d}", "u", "p", 5.0, None, None, 0.0, T(2024, 3, 1 + i)) for i in range(12)]
    rows.append(("zz", "u", "p", 5.0, None, None, 0.0, None))
    store = _store(spark, rows)
    hist = reviews.review_product_history(store, "p").orderBy("rank").collect()
    assert [r.review_id for r in hist] == [f"r{i:02d}" for i in range(11, 1, -1)]
    assert reviews.review_product_history(store, "unknown").count() == 0


def test_checkout_text_survives(spark):
    # Made-up checkout for the test: an address with a line break and a non-ASCII name.
    value = ('{"checkout_id": "k1", "user_id": "u", "product_id": "17", "price": 12.50, "payment_method": "Café",'
             ' "num_product": "3", "shipping_address": "1 Rue\\nVille", "billing_address": "Box 9",'
             ' "user_agent": "ua", "ip_address": "192.0.2.1", "datetime_occured": "2024-05-01 10:00:00"}')
    feed = spark.createDataFrame([(None, value.encode("utf-8"), "checkout", 0, 1, T(2024, 5, 1), 0)], ENVELOPE)
    parsed = commerce.parse_checkouts(feed).first()
    assert parsed.price == "12.5" and parsed.payment_method == "Café"
    line = commerce.checkout_lines(feed).first()
    assert line.shipping_address == "1 Rue\nVille" and line.num_product == 3 and line.price == 12.5


def test_symbol_list_and_quotes(spark):
    lines = spark.createDataFrame([(1, "AAA"), (2, "BBB \r"), (3, "  "), (4, "AAA"), (5, "")],
                                  "line_no long, line string")
    assert [r.symbol for r in market.clean_symbols(lines).orderBy("line_no").collect()] == ["AAA", "BBB", "AAA"]
    payloads = spark.createDataFrame([
        ("AAA", "bars", T(2024, 5, 30, 15, 10), '{"ticker": "AAA", "data": []}'),
        ("BBB", "bars", T(2024, 5, 30, 15, 10),
         '{"ticker": "BBB", "data": [{"open": 1.5, "high": 2, "low": 1, "close": 1.75, "volume": 100, '
         '"tradingDate": "2024-05-30T00:00:00.000Z"}, {"open": 9, "high": 9, "low": 9, "close": 9, '
         '"volume": 1, "tradingDate": "2024-05-29T00:00:00.000Z"}]}'),
        ("CCC", "bars", T(2024, 5, 30, 15, 10), '{"error": "no data"}')],
        "symbol string, kind string, fetched_at timestamp_ntz, payload string")
    msgs = market.quote_messages(payloads, lines, "bars").collect()
    assert [m.value for m in msgs] == ["BBB,1.5,2,1,1.75,100,2024-05-30T00:00:00.000Z"]
    bars = market.bars_from_messages(payloads, lines)
    assert market.top_symbols_on_date(bars, "2024-05-29").count() == 0
    assert [r.symbol for r in market.top_symbols_on_date(bars, "2024-05-30").collect()] == ["BBB"]


def test_sentiment_of_empty_review_is_zero(spark):
    store = _store(spark, [("a", "u", "p", 5.0, None, None, None, None)])
    lex = spark.createDataFrame([("good", 1.9)], "token string, valence double")
    assert add_sentiment(store, lex).first().scores == 0.0
