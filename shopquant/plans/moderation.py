"""Reviews a moderator should look at: bursts, copied texts, and stars that contradict the sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shopquant.functions.parse import nan_to_null
from shopquant.session import use_utc
from shopquant.sources.tables import read_table

BURST_LIMIT = 2
COPIED_WORDS = 10


def add_bursts(reviews: DataFrame, limit: int = BURST_LIMIT) -> DataFrame:
    """Add ``following``, the user's reviews from this one to an hour later, and ``in_burst``.

    A burst is an hour from one of a user's reviews on, both ends included, with
    more than ``limit`` of the user's reviews.  Reviews are handed to stretches of six
    hours that begin every four hours.  Each stretch decides on the reviews of its
    middle four hours, whose neighbours it all holds, so the rows are shuffled once
    and no task holds all reviews of a user.  Reviews without user or time are in no burst.
    """
    at, hour = F.col("datetime_occured"), F.expr("interval 1 hour")
    known = F.col("user_id").isNotNull() & at.isNotNull()
    dealt = reviews.where(known).withColumn("__from", F.window(at, "6 hours", "4 hours")["start"])
    # Running counts and maxima: their cost does not depend on how many reviews share an hour.
    so_far = Window.partitionBy("user_id", "__from").orderBy(at)
    until_hour_later = F.expr("count(1) over (partition by user_id, __from order by datetime_occured "
                              "range between unbounded preceding and interval 1 hour following)")
    counted = dealt.withColumn("following", until_hour_later - F.rank().over(so_far) + 1)
    last_burst = F.max(F.when(F.col("following") > limit, at)).over(so_far)
    marked = counted.withColumn("in_burst", F.coalesce(last_burst >= at - hour, F.lit(False))).where(
        (at >= F.col("__from") + hour) & (at < F.col("__from") + 5 * hour))
    others = reviews.where(~known).withColumns({"following": F.lit(0).cast("bigint"), "in_burst": F.lit(False)})
    return marked.drop("__from").unionByName(others)


def reviewer_bursts(reviews: DataFrame, limit: int = BURST_LIMIT) -> DataFrame:
    """Users with a burst: the most reviews in one hour, the reviews in bursts, and when the first began."""
    rows = add_bursts(reviews.select("user_id", "datetime_occured"), limit)
    return rows.where("in_burst").groupBy("user_id").agg(
        F.max("following").alias("peak"), F.count(F.lit(1)).alias("burst_reviews"),
        F.min(F.when(F.col("following") > limit, F.col("datetime_occured"))).alias("first_burst_at"))


def moderation_queue(reviews: DataFrame) -> DataFrame:
    """Reviews with at least one flag: ``burst``, ``copied`` between users, or ``contradicts`` the sentiment."""
    body = F.btrim(F.regexp_replace(F.lower("review_body"), r"\s+", " "))
    long_enough = F.size(F.split(body, " ")) >= COPIED_WORDS
    stars, score = nan_to_null("star_rating"), nan_to_null("scores")
    rows = add_bursts(reviews.select(
        "review_id", "user_id", "product_id", "datetime_occured", F.when(long_enough, F.sha2(body, 256)).alias("body"),
        F.coalesce((stars >= 4) & (score <= -0.5) | (stars <= 2) & (score >= 0.5), F.lit(False)).alias("contradicts")))
    copied = rows.where("body is not null").groupBy("body").agg(
        (F.min("user_id") < F.max("user_id")).alias("copied")).where("copied")
    return rows.join(copied, "body", "left").select(
        "review_id", "user_id", "product_id", F.col("in_burst").alias("burst"),
        F.coalesce("copied", F.lit(False)).alias("copied"), "contradicts").where("burst or copied or contradicts")


# ------------------------------------------------------------------ the same results in SQL (DuckDB)

_BURSTS_SQL = """
r AS (SELECT *, row_number() OVER () AS n FROM review_store WHERE user_id IS NOT NULL AND datetime_occured IS NOT NULL),
w AS (SELECT a.n, a.user_id, a.datetime_occured AS start, count(*) AS reviews
      FROM r a JOIN r b ON a.user_id = b.user_id AND b.datetime_occured BETWEEN a.datetime_occured AND a.datetime_occured + INTERVAL 1 HOUR
      GROUP BY ALL HAVING count(*) > 2),
m AS (SELECT DISTINCT r.n, r.user_id, r.review_id FROM r JOIN w ON r.user_id = w.user_id
      AND r.datetime_occured BETWEEN w.start AND w.start + INTERVAL 1 HOUR)
"""

REVIEWER_BURSTS_SQL = f"""
WITH {_BURSTS_SQL}
SELECT user_id, max(reviews) AS peak, any_value(k) AS burst_reviews, min(start) AS first_burst_at
FROM w JOIN (SELECT user_id, count(*) AS k FROM m GROUP BY 1) USING (user_id) GROUP BY user_id
"""

MODERATION_QUEUE_SQL = f"""
WITH {_BURSTS_SQL},
b AS (SELECT *, trim(regexp_replace(lower(review_body), '\\s+', ' ', 'g')) AS body FROM review_store),
c AS (SELECT body FROM b WHERE len(string_split(body, ' ')) >= 10 GROUP BY body HAVING count(DISTINCT user_id) > 1)
SELECT * FROM (
  SELECT review_id, user_id, product_id, review_id IN (SELECT review_id FROM m) AS burst,
         coalesce(body IN (SELECT body FROM c), false) AS copied,
         coalesce(NOT isnan(star_rating) AND NOT isnan(scores)
                  AND (star_rating >= 4 AND scores <= -0.5 OR star_rating <= 2 AND scores >= 0.5), false) AS contradicts
  FROM b) WHERE burst OR copied OR contradicts
"""


# ------------------------------------------------------------------ runners over a data folder

def run_reviewer_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return reviewer_bursts(read_table(spark, data_dir, "review_store"))


def run_moderation_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return moderation_queue(read_table(spark, data_dir, "review_store"))
