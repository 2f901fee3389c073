"""The keyed review table with daily sums beside it, so that leaderboards don't scan the reviews.

Every load replaces reviews whole and adds the difference it makes: what the new rows
add per product and event day, less what the rows they replace had added.  The sums of
all loads are the sums of the table, late and corrected reviews included, and they
grow with products and days, not with reviews.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopquant.operators.keyed import BucketedTable, complete_versions, next_version, pick_per_key
from shopquant.plans.landing import ARRIVAL_DAY, type_landed
from shopquant.plans.reviews import DEFAULT_AS_OF, DEFAULT_DAYS, TOP, mean_parts, rank_products, recent_cutoff
from shopquant.schemas import REVIEW_TABLE
from shopquant.session import materialized, scratch_path, use_utc
from shopquant.sources.tables import read_table

SUMS = ("s_sum", "s_n", "r_sum", "r_n", "reviews")


def day_sums(reviews: DataFrame) -> DataFrame:
    """Sums and counts of scores and stars per product and ``after``: the last day whose midnight came before the review."""
    after = F.to_date(F.col("datetime_occured") - F.expr("INTERVAL 1 MICROSECOND"))
    return reviews.groupBy("product_id", after.alias("after")).agg(*mean_parts())


class ReviewTable:
    """One row per review id under ``root``, kept by loads of changed reviews."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 200):
        self.spark, self._sums = spark, f"{root}/sums"
        self._table = BucketedTable(spark, f"{root}/reviews", REVIEW_TABLE, "review_id", buckets)

    def read(self) -> DataFrame:
        return self._table.read()

    def load(self, changes: DataFrame) -> None:
        """Put ``changes``, one row per review id, in the place of stored reviews with these ids, or add them.

        The sums are written first and count once the table's version of the same
        number is complete, so a stop at any point leaves both as they were.
        """
        version = max(next_version(self.spark, self._table.root), next_version(self.spark, self._sums))
        replaced = self.read().join(changes.select("review_id"), "review_id", "left_semi")
        taken = day_sums(replaced).select("product_id", "after", *[(-F.col(c)).alias(c) for c in SUMS])
        day_sums(changes).unionByName(taken).write.parquet(f"{self._sums}/version={version:06d}")
        self._table.upsert(changes, version)

    def sums(self) -> DataFrame:
        """The table's sums per product and day."""
        loaded = set(complete_versions(self.spark, self._table.root))
        paths = [f"{self._sums}/version={v:06d}" for v in complete_versions(self.spark, self._sums) if v in loaded]
        rows = self.spark.read.parquet(*paths) if paths else day_sums(self.read())
        return rows.groupBy("product_id", "after").agg(*[F.sum(c).alias(c) for c in SUMS])

    def leaderboards(self, as_of: dt.date | str = DEFAULT_AS_OF, days: int = DEFAULT_DAYS, k: int = TOP) -> DataFrame:
        """The leaderboards of ``review_leaderboards`` over the current table, from its sums."""
        recent = F.col("after") >= F.to_date(recent_cutoff(as_of, days))
        parts = [F.sum(c).alias(c) for c in SUMS] + [
            F.coalesce(F.sum(F.when(recent, F.col(c))), F.lit(0)).alias(f"{c}_recent") for c in SUMS]
        return rank_products(self.sums().groupBy("product_id").agg(*parts).where("reviews > 0"), k)


def daily_leaderboards(table: ReviewTable, landed: DataFrame, days: int = 7) -> DataFrame:
    """Load all landed reviews and return the leaderboards as they stood after each of the last ``days`` arrival days.

    Earlier arrivals are loaded in one go, the rest day by day, each reported as of its
    day.  Of arrivals with one id in a load, the latest day's wins, then the latest
    event time.
    """
    arrival = F.make_date(*ARRIVAL_DAY).alias("arrival")
    rows = materialized(type_landed(landed, ARRIVAL_DAY).select(*REVIEW_TABLE.names, arrival), "typed-reviews")
    last = [r["arrival"] for r in rows.select("arrival").distinct().sort(F.desc("arrival")).limit(days).collect()]

    def load(own: DataFrame) -> None:
        table.load(pick_per_key(own, ["review_id"], ["arrival", "datetime_occured"]).drop("arrival"))

    load(rows.where(~F.col("arrival").isin(last)))
    reports = rows.sparkSession.createDataFrame([], "day date, report string, rank int, product_id string, avg_scores double, avg_rating double")
    for day in reversed(last):
        load(rows.where(F.col("arrival") == day))
        reports = reports.unionByName(materialized(table.leaderboards(day).select(F.lit(day).alias("day"), "*"), "leaderboards"))
    return reports


def run_daily_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboards after each of the last seven arrival days of the landing zone."""
    use_utc(spark)
    table = ReviewTable(spark, scratch_path(spark, "review-table"), buckets=spark.sparkContext.defaultParallelism)
    return daily_leaderboards(table, read_table(spark, data_dir, "review_landing"))


#: The same from the landed rows alone: each day's table is the latest arrival of every id up to that day.
DAILY_LEADERBOARDS_SQL = """
WITH typed AS (
    SELECT review_id, product_id, make_date(year, month, day) AS arrival,
           CASE WHEN isfinite(scores) THEN scores END AS score,
           CASE WHEN isfinite(TRY_CAST(star_rating AS DOUBLE)) THEN TRY_CAST(star_rating AS DOUBLE) END AS rating,
           user_id, review_headline, review_body,
           TRY_STRPTIME(datetime_occured, '%Y-%m-%d %H:%M:%S') AS written
    FROM review_landing WHERE review_id <> ''),
days AS (SELECT DISTINCT arrival AS day FROM typed ORDER BY day DESC LIMIT 7),
current AS (
    SELECT * FROM days JOIN typed ON arrival <= day
    QUALIFY row_number() OVER (PARTITION BY day, review_id ORDER BY arrival DESC, written DESC NULLS LAST,
        user_id DESC NULLS LAST, product_id DESC NULLS LAST, rating DESC NULLS LAST, review_headline DESC NULLS LAST,
        review_body DESC NULLS LAST, score DESC NULLS LAST) = 1),
means AS (
    SELECT day, part, product_id, round(avg(CAST(score AS DECIMAL(18, 4))), 12) AS avg_scores, round(avg(rating), 12) AS avg_rating
    FROM current, (VALUES ('all'), ('recent')) parts(part)
    WHERE part = 'all' OR written > day - INTERVAL 10 DAY GROUP BY ALL),
ranked AS (
    SELECT day, metric || '_' || part AS report, product_id, avg_scores, avg_rating,
           row_number() OVER (PARTITION BY day, metric, part ORDER BY CASE metric WHEN 'rating' THEN avg_rating ELSE avg_scores END
                              DESC NULLS LAST, product_id NULLS LAST) AS rank
    FROM means, (VALUES ('rating'), ('scores')) metrics(metric))
SELECT day, report, CAST(rank AS INTEGER) AS rank, product_id, avg_scores, avg_rating FROM ranked WHERE rank <= 10
"""
