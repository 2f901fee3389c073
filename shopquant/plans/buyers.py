"""What buyers do: basket sizes, repeat purchases, products bought together, and reviews by buyers.

All reports read checkout lines, one per checkout id (see
:func:`shopquant.plans.commerce.checkout_fields`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shopquant.functions.stats import exact_sum
from shopquant.operators.spread import spread
from shopquant.operators.topk import top_k_per_group
from shopquant.plans.commerce import CHECKOUT_LINES_SQL, checkout_fields
from shopquant.session import use_utc
from shopquant.sources.tables import read_table


def basket_mix(lines: DataFrame) -> DataFrame:
    """Lines and revenue per payment method and band of basket sizes."""
    n = F.col("num_product")
    band = F.when(n >= 11, "11+").when(n >= 6, "6-10").when(n >= 2, "2-5").when(n == 1, "1").otherwise("unknown")
    return lines.groupBy("payment_method", band.alias("size_band")).agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(exact_sum(F.col("price")), F.lit(0.0)).alias("revenue"))


def weekly_retention(lines: DataFrame) -> DataFrame:
    """Buyers of each first-purchase week who buy in it and in later weeks, and their share."""
    week = F.date_trunc("week", "datetime_occured").cast("date")
    weeks = lines.where("user_id is not null and datetime_occured is not null").select(
        "user_id", week.alias("week")).distinct()
    # One row per buyer and active week.
    first = F.min("week").over(Window.partitionBy("user_id"))
    later = weeks.select(first.alias("cohort_week"), F.datediff("week", first).alias("days")).groupBy(
        "cohort_week", (F.col("days") / 7).cast("int").alias("weeks_later")).agg(F.count(F.lit(1)).alias("buyers"))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_week"))
    return later.withColumn("share", F.col("buyers") / size)


def product_companions(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products most often in one basket with each product.

    A basket is what a user sends to one address at one time.
    """
    baskets = lines.where("user_id is not null and product_id is not null and datetime_occured is not null").groupBy(
        "user_id", "datetime_occured", "shipping_address").agg(F.collect_set("product_id").alias("products"))
    held = baskets.select("products", F.explode("products").alias("product_id"))
    # A product's basket count travels as its pair with itself.
    pairs = held.select("product_id", F.explode("products").alias("companion_id")).groupBy(
        "product_id", "companion_id").agg(F.count(F.lit(1)).alias("together"))
    own = F.col("product_id") == F.col("companion_id")
    totals = pairs.where(own).select("product_id", F.col("together").alias("baskets"))
    top = top_k_per_group(pairs.where(~own), ["product_id"], [F.desc("together"), F.asc("companion_id")], k)
    return top.join(totals, "product_id").select("product_id", "rank", "companion_id", "together", "baskets",
                                                 (F.col("together") / F.col("baskets")).alias("share"))


def purchase_check(reviews: DataFrame, lines: DataFrame) -> DataFrame:
    """For each review, when its author last bought the product up to then.

    Reviews and purchases of a user and product are put in one order of time, so
    no pairs of them are built.
    """
    keys = ["user_id", "product_id", "datetime_occured"]
    none = F.lit(None)
    both = reviews.select("review_id", *keys, none.cast("timestamp_ntz").alias("bought"), F.lit(True).alias("review")).unionByName(
        lines.dropna(subset=keys).select(none.cast("string").alias("review_id"), *keys, F.col("datetime_occured").alias("bought"),
                                         F.lit(False).alias("review")))
    # Reviews without user or product meet nobody, so they are spread by their own id.
    alone = F.when(F.col("user_id").isNull() | F.col("product_id").isNull(), F.col("review_id"))
    so_far = Window.partitionBy("user_id", "product_id", alone).orderBy("datetime_occured")      # equal times included
    found = both.withColumn("bought_at", F.max("bought").over(so_far)).where("review")
    return found.select("review_id", F.col("bought_at").isNotNull().alias("verified"), "bought_at")


# ------------------------------------------------------------------ the same results in SQL (DuckDB)

BASKET_MIX_SQL = f"""
SELECT payment_method, CASE WHEN num_product >= 11 THEN '11+' WHEN num_product >= 6 THEN '6-10' WHEN num_product >= 2 THEN '2-5'
                            WHEN num_product = 1 THEN '1' ELSE 'unknown' END AS size_band,
       count(*) AS lines, coalesce(sum(price), 0) AS revenue
FROM ({CHECKOUT_LINES_SQL}) GROUP BY ALL
"""

WEEKLY_RETENTION_SQL = f"""
WITH l AS (SELECT user_id, CAST(date_trunc('week', datetime_occured) AS DATE) AS week FROM ({CHECKOUT_LINES_SQL})
           WHERE user_id IS NOT NULL AND datetime_occured IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM l GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS size FROM c GROUP BY 1)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS INTEGER) AS weeks_later,
       count(DISTINCT user_id) AS buyers, count(DISTINCT user_id) / any_value(size) AS share
FROM l JOIN c USING (user_id) JOIN s USING (cohort_week) GROUP BY 1, 2
"""

PRODUCT_COMPANIONS_SQL = f"""
WITH b AS (SELECT DISTINCT product_id, (user_id, datetime_occured, coalesce('=' || shipping_address, '')) AS basket
           FROM ({CHECKOUT_LINES_SQL}) WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND datetime_occured IS NOT NULL),
n AS (SELECT product_id, count(*) AS baskets FROM b GROUP BY 1),
p AS (SELECT x.product_id, y.product_id AS companion_id, count(*) AS together
      FROM b x JOIN b y ON x.basket = y.basket AND x.product_id <> y.product_id GROUP BY 1, 2)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY together DESC, companion_id) AS INTEGER) AS rank,
       companion_id, together, baskets, together / baskets AS share
FROM p JOIN n USING (product_id) QUALIFY rank <= 5
"""

PURCHASE_CHECK_SQL = f"""
SELECT review_id, max(l.datetime_occured) IS NOT NULL AS verified, max(l.datetime_occured) AS bought_at
FROM review_store r LEFT JOIN ({CHECKOUT_LINES_SQL}) l
  ON l.user_id = r.user_id AND l.product_id = r.product_id AND l.datetime_occured <= r.datetime_occured
GROUP BY review_id
"""


# ------------------------------------------------------------------ runners over a data folder

def _lines(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    use_utc(spark)
    return checkout_fields(spread(read_table(spark, data_dir, "checkout_feed")), fields)


def run_basket_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_mix(_lines(spark, data_dir, "payment_method", "num_product", "price"))


def run_weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_retention(_lines(spark, data_dir, "user_id", "datetime_occured"))


def run_product_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_companions(_lines(spark, data_dir, "user_id", "product_id", "datetime_occured", "shipping_address"))


def run_purchase_check(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir, "user_id", "product_id", "datetime_occured")
    return purchase_check(read_table(spark, data_dir, "review_store"), lines)
