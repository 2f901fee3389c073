"""Checkout and click topics: parsing, keyed loading and shop reports.

A checkout message is one basket line; lines of a basket share user, payment,
addresses and time.  Clicks arrive in visits of a few clicks minutes apart.
Both topics are at-least-once, so every report first keeps one message per id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shopquant.functions.codecs import decode_json_text, is_json_number, utf8_text
from shopquant.functions.parse import blank_to_null, parse_decimal, parse_int, parse_wire_time
from shopquant.functions.stats import exact_sum
from shopquant.operators.keyed import pick_per_key, upsert_table
from shopquant.operators.spread import spread
from shopquant.plans.feeds import json_objects_sql, json_text_field_sql
from shopquant.schemas import CHECKOUT_FIELDS, CHECKOUT_PARSED_FIELDS, CLICK_FIELDS
from shopquant.session import scratch_path, use_utc
from shopquant.sources.tables import read_table

LATEST_MESSAGE = ["timestamp", "partition", "offset"]


def parse_checkouts(feed: DataFrame) -> DataFrame:
    """The seven console fields of every checkout message, as text, keyed by
    (partition, offset).  A message that is not a JSON object gives seven nulls."""
    ev = decode_json_text(utf8_text("value"), CHECKOUT_PARSED_FIELDS)
    return feed.select("partition", "offset", *[ev[f].alias(f) for f in CHECKOUT_PARSED_FIELDS])


def checkout_messages(feed: DataFrame) -> DataFrame:
    """All eleven checkout fields as text, with the message position and time."""
    ev = decode_json_text(utf8_text("value"), CHECKOUT_FIELDS)
    return feed.select("timestamp", "partition", "offset", *[ev[f].alias(f) for f in CHECKOUT_FIELDS])


def type_checkout(text: DataFrame, *more: Column) -> DataFrame:
    """Typed checkout columns from text fields, and ``more`` (other columns dropped)."""
    return text.select(
        "checkout_id", "user_id", "product_id",
        parse_decimal("price").alias("price"), "payment_method",
        parse_int("num_product").alias("num_product"),
        "shipping_address", "billing_address", "user_agent", "ip_address",
        parse_wire_time("datetime_occured").alias("datetime_occured"), *more)


def checkout_lines(feed: DataFrame, *, keep_text_time: bool = False) -> DataFrame:
    """One typed line per checkout id: the copy with the latest message timestamp,
    ties by higher partition then offset.  Messages that do not parse or lack
    checkout_id are left out."""
    msgs = checkout_messages(feed).where(F.col("checkout_id").isNotNull())
    latest = pick_per_key(msgs, ["checkout_id"], LATEST_MESSAGE, latest=True)
    return type_checkout(latest, *[F.col("datetime_occured").alias("time_text")] * keep_text_time)


def checkout_fields(feed: DataFrame, fields: Sequence[str]) -> DataFrame:
    """The lines of :func:`checkout_lines` with only ``fields`` decoded, shuffled and returned."""
    msgs = checkout_messages(feed).where(F.col("checkout_id").isNotNull()).select("checkout_id", *LATEST_MESSAGE, *fields)
    typed = {"price": parse_decimal("price"), "num_product": parse_int("num_product"),
             "datetime_occured": parse_wire_time("datetime_occured")}
    return pick_per_key(msgs, ["checkout_id"], LATEST_MESSAGE).select(*[typed.get(f, F.col(f)).alias(f) for f in fields])


def load_checkout_table(spark: SparkSession, feed: DataFrame, table_root: str) -> DataFrame:
    """Upsert the feed's checkout lines into the keyed checkout table at
    ``table_root`` (a new version each load); a reload changes nothing."""
    return upsert_table(spark, table_root, checkout_lines(feed), ["checkout_id"])


def payment_method_summary(lines: DataFrame) -> DataFrame:
    """Lines, baskets, revenue and mean basket size per payment method.

    ``lines`` needs the typed checkout columns plus ``time_text``, the sent time.
    A basket is a distinct (user, sent time, shipping address) triple.
    """
    return lines.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.struct("user_id", "time_text", "shipping_address")).alias("baskets"),
        F.coalesce(exact_sum(F.col("price")), F.lit(0.0)).alias("revenue"),
        F.avg("num_product").alias("avg_basket_size"))


def decode_clicks(feed: DataFrame, columns: Sequence[str] = CLICK_FIELDS) -> DataFrame:
    """One typed click per click id (earliest message wins), with only ``columns``
    decoded and shuffled.  Empty titles and
    zero, negative or missing prices become null; product id "0" is kept."""
    text = utf8_text("value")
    ev = decode_json_text(text, CLICK_FIELDS)
    fields = {f: ev[f] for f in CLICK_FIELDS} | {"price": F.when(is_json_number(text, "price"), ev["price"])}
    msgs = feed.select("timestamp", "partition", "offset", *[
        fields[f].alias(f) for f in dict.fromkeys(["click_id", *columns])])
    first = pick_per_key(msgs.where(F.col("click_id").isNotNull()), ["click_id"], LATEST_MESSAGE,
                         latest=False)
    price = parse_decimal("price")
    typed = {"product_title": blank_to_null("product_title"), "price": F.when(price > 0, price),
             "datetime_occured": parse_wire_time("datetime_occured")}
    return first.select(*[typed.get(c, F.col(c)).alias(c) for c in columns])


def click_price_ranges(clicks: DataFrame) -> DataFrame:
    """Lowest, highest and latest price per product (latest by time, then click id)."""
    priced = clicks.where(F.col("product_id").isNotNull() & F.col("price").isNotNull())
    when_timed = F.when(F.col("datetime_occured").isNotNull(), F.struct("datetime_occured", "click_id"))
    return priced.groupBy("product_id").agg(
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.max_by("price", when_timed).alias("last_price"),
        F.count(F.lit(1)).alias("clicks"))


def product_click_conversion(clicks: DataFrame, lines: DataFrame) -> DataFrame:
    """Per product: distinct clickers, distinct buyers, users doing both, and the share.

    First one row per (product, user) with clicked/bought flags, then per product;
    both aggregates combine map-side, so a hot product costs little in the shuffle.
    """
    c = clicks.select("product_id", "user_id", F.lit(1).alias("clicked"), F.lit(0).alias("bought"))
    b = lines.select("product_id", "user_id", F.lit(0).alias("clicked"), F.lit(1).alias("bought"))
    pairs = (c.unionByName(b).where(F.col("product_id").isNotNull())
             .groupBy("product_id", "user_id")
             .agg(F.max("clicked").alias("clicked"), F.max("bought").alias("bought")))
    known = F.col("user_id").isNotNull()
    per = pairs.groupBy("product_id").agg(
        F.sum(F.when(known, F.col("clicked")).otherwise(0)).cast("bigint").alias("clickers"),
        F.sum(F.when(known, F.col("bought")).otherwise(0)).cast("bigint").alias("buyers"),
        F.sum(F.when(known, F.col("clicked") * F.col("bought")).otherwise(0)).cast("bigint").alias("converted"))
    return per.withColumn("conversion", F.try_divide(F.col("converted").cast("double"), F.col("clickers")))


def visit_baskets(clicks: DataFrame) -> DataFrame:
    """Each visit's clicked products in click order, repeats and nulls kept.

    A visit is one user's calendar day.  The list is the result itself, so it is
    built per visit; the sort key (time, click id) travels with each element.
    """
    rows = clicks.where(F.col("user_id").isNotNull() & F.col("datetime_occured").isNotNull())
    grouped = (rows.groupBy("user_id", F.to_date("datetime_occured").alias("visit_day"))
               .agg(F.array_sort(F.collect_list(F.struct("datetime_occured", "click_id", "product_id")))
                    .alias("__items")))
    return grouped.select("user_id", "visit_day",
                          F.transform("__items", lambda x: x["product_id"]).alias("products"),
                          F.size("__items").alias("basket_size"))


# ------------------------------------------------------------------ the same results in SQL (DuckDB)

CHECKOUT_PARSE_SQL = f"""
SELECT "partition", "offset", {', '.join(json_text_field_sql(f) for f in CHECKOUT_PARSED_FIELDS)}
FROM {json_objects_sql('checkout_feed')}
"""

_CHECKOUT_TEXT_SQL = f"""
SELECT "timestamp", "partition", "offset", {', '.join(json_text_field_sql(f) for f in CHECKOUT_FIELDS)}
FROM {json_objects_sql('checkout_feed')}
"""

_NUM = r"'^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'"
_INT = r"'^\s*[+-]?\d+\s*$'"
_TIME = r"'^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$'"

CHECKOUT_LINES_SQL = f"""
SELECT checkout_id, user_id, product_id,
       CASE WHEN regexp_matches(price, {_NUM}) THEN TRY_CAST(trim(price) AS DOUBLE) END AS price,
       payment_method,
       CASE WHEN regexp_matches(num_product, {_INT}) THEN TRY_CAST(trim(num_product) AS INTEGER) END AS num_product,
       shipping_address, billing_address, user_agent, ip_address,
       CASE WHEN regexp_matches(datetime_occured, {_TIME}) THEN TRY_CAST(datetime_occured AS TIMESTAMP) END AS datetime_occured,
       datetime_occured AS time_text
FROM ({_CHECKOUT_TEXT_SQL}) m
WHERE checkout_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY checkout_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
"""

CHECKOUT_TABLE_LOAD_SQL = f"""
SELECT * EXCLUDE (time_text) FROM ({CHECKOUT_LINES_SQL})
"""

PAYMENT_METHOD_SUMMARY_SQL = f"""
SELECT payment_method, count(*) AS lines,
       count(DISTINCT (user_id, time_text, shipping_address)) AS baskets,
       coalesce(sum(price), 0) AS revenue, avg(num_product) AS avg_basket_size
FROM ({CHECKOUT_LINES_SQL}) GROUP BY payment_method
"""

CLICKS_SQL = f"""
SELECT click_id, user_id, product_id,
       CASE WHEN NOT regexp_matches(coalesce(product_title, ''), '^\\s*$') THEN product_title END AS product_title,
       CASE WHEN regexp_matches(price, {_NUM}) AND TRY_CAST(trim(price) AS DOUBLE) > 0 THEN TRY_CAST(trim(price) AS DOUBLE) END AS price,
       url, user_agent, ip_address,
       CASE WHEN regexp_matches(datetime_occured, {_TIME}) THEN TRY_CAST(datetime_occured AS TIMESTAMP) END AS datetime_occured
FROM (SELECT "timestamp", "partition", "offset", {', '.join(json_text_field_sql(f) for f in CLICK_FIELDS)}
      FROM {json_objects_sql('click_feed')}) m
WHERE click_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY click_id ORDER BY "timestamp", "partition", "offset") = 1
"""

CLICK_PRICE_RANGES_SQL = f"""
SELECT product_id, min(price) AS min_price, max(price) AS max_price,
       arg_max(price, (datetime_occured, click_id)) FILTER (WHERE datetime_occured IS NOT NULL) AS last_price,
       count(*) AS clicks
FROM ({CLICKS_SQL}) WHERE product_id IS NOT NULL AND price IS NOT NULL GROUP BY product_id
"""

PRODUCT_CLICK_CONVERSION_SQL = f"""
WITH c AS (SELECT DISTINCT product_id, user_id FROM ({CLICKS_SQL}) WHERE product_id IS NOT NULL),
     b AS (SELECT DISTINCT product_id, user_id FROM ({CHECKOUT_LINES_SQL}) WHERE product_id IS NOT NULL),
     p AS (SELECT product_id FROM c UNION SELECT product_id FROM b),
     n AS (SELECT p.product_id,
       (SELECT count(*) FROM c WHERE c.product_id = p.product_id AND c.user_id IS NOT NULL) AS clickers,
       (SELECT count(*) FROM b WHERE b.product_id = p.product_id AND b.user_id IS NOT NULL) AS buyers,
       (SELECT count(*) FROM c JOIN b ON c.product_id = b.product_id AND c.user_id = b.user_id
        WHERE c.product_id = p.product_id) AS converted
     FROM p)
SELECT *, CASE WHEN clickers > 0 THEN converted / clickers END AS conversion FROM n
"""

VISIT_BASKETS_SQL = f"""
SELECT user_id, CAST(datetime_occured AS DATE) AS visit_day,
       list(product_id ORDER BY datetime_occured, click_id) AS products,
       CAST(count(*) AS INTEGER) AS basket_size
FROM ({CLICKS_SQL}) WHERE user_id IS NOT NULL AND datetime_occured IS NOT NULL
GROUP BY ALL
"""


# ------------------------------------------------------------------ runners over a data folder

def _feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return spread(read_table(spark, data_dir, name))


def run_checkout_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_checkouts(_feed(spark, data_dir, "checkout_feed"))


def run_checkout_table_load(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    root = table_root or scratch_path(spark, "checkout_table")
    return load_checkout_table(spark, _feed(spark, data_dir, "checkout_feed"), root)


def run_payment_method_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_method_summary(checkout_lines(_feed(spark, data_dir, "checkout_feed"), keep_text_time=True))


def run_click_feed_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_clicks(_feed(spark, data_dir, "click_feed"))


def run_click_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return click_price_ranges(decode_clicks(
        _feed(spark, data_dir, "click_feed"), ["click_id", "product_id", "price", "datetime_occured"]))


def run_product_click_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_click_conversion(decode_clicks(_feed(spark, data_dir, "click_feed"), ["product_id", "user_id"]),
                                    checkout_fields(_feed(spark, data_dir, "checkout_feed"), ["product_id", "user_id"]))


def run_visit_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return visit_baskets(decode_clicks(
        _feed(spark, data_dir, "click_feed"), ["click_id", "user_id", "product_id", "datetime_occured"]))
