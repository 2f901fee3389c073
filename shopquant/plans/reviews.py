"""Review reports over the keyed review table.

The table has one row per review: review_id, user_id, product_id, star_rating,
review_headline, review_body, scores (sentiment in [-1, 1], four decimals) and
datetime_occured.  Means skip nulls and treat NaN as null, because one NaN
would turn a whole mean into NaN and sort it first.  Sentiment sums are taken
over scores scaled to integers, so a mean does not depend on the order in which
partitions are added up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from shopquant.functions.parse import nan_to_null
from shopquant.functions.sentiment import MAX_INLINE_LEXICON, add_sentiment, lexicon_map, tokens
from shopquant.functions.text import review_text
from shopquant.operators.spread import spread
from shopquant.operators.topk import top_k, top_k_per_group
from shopquant.schemas import REVIEW_TABLE_COLUMNS
from shopquant.session import scratch_path, use_utc
from shopquant.sources.tables import read_table

SCORE_SCALE = 10_000           # scores carry four decimals
DEFAULT_AS_OF = dt.date(2024, 5, 31)
DEFAULT_DAYS = 10
TOP = 10


def recent_cutoff(as_of: dt.date | str, days: int = DEFAULT_DAYS) -> Column:
    """Midnight ``days`` before ``as_of`` as a zone-less timestamp literal."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    cutoff = dt.datetime.combine(as_of - dt.timedelta(days=days), dt.time())
    return F.expr(f"TIMESTAMP_NTZ '{cutoff:%Y-%m-%d %H:%M:%S}'")


def is_recent(as_of: dt.date | str, days: int = DEFAULT_DAYS, ts: str = "datetime_occured") -> Column:
    """Rows strictly after midnight ``days`` before ``as_of``; no upper bound.  A null
    time gives null, which both ``where`` and ``when`` treat as not recent; the bare
    comparison lets the filter reach the Parquet scan."""
    return F.col(ts) > recent_cutoff(as_of, days)


def _score_units(c: Column) -> Column:
    return F.round(nan_to_null(c) * SCORE_SCALE).cast("bigint")


def mean_parts(cond: Column | None = None, suffix: str = "") -> list[Column]:
    def only(c: Column) -> Column:
        return c if cond is None else F.when(cond, c)
    return [
        F.sum(only(_score_units(F.col("scores")))).alias(f"s_sum{suffix}"),
        F.count(only(nan_to_null(F.col("scores")))).alias(f"s_n{suffix}"),
        F.sum(only(nan_to_null(F.col("star_rating")))).alias(f"r_sum{suffix}"),
        F.count(only(nan_to_null(F.col("star_rating")))).alias(f"r_n{suffix}"),
        F.count(only(F.lit(1))).alias(f"reviews{suffix}"),
    ]


def _means(suffix: str = "") -> list[Column]:
    return [
        F.try_divide(F.col(f"s_sum{suffix}").cast("double"),
                     F.col(f"s_n{suffix}") * SCORE_SCALE).alias("avg_scores"),
        F.try_divide(F.col(f"r_sum{suffix}"), F.col(f"r_n{suffix}")).alias("avg_rating"),
        F.col(f"reviews{suffix}").alias("reviews"),
    ]


def product_review_scores(store: DataFrame) -> DataFrame:
    """Mean sentiment, mean rating and review count per product (null product is a group)."""
    return store.groupBy("product_id").agg(*mean_parts()).select("product_id", *_means())


def product_review_scores_recent(store: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                                 days: int = DEFAULT_DAYS) -> DataFrame:
    """The same means over reviews of the last ``days`` days before ``as_of``."""
    recent = store.where(is_recent(as_of, days))
    return product_review_scores(recent)


def review_leaderboards(store: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                        days: int = DEFAULT_DAYS, k: int = TOP) -> DataFrame:
    """The four product leaderboards in one pass over the table.

    One aggregate computes all-time and recent means side by side (conditional
    aggregation, one shuffle).  Each product then yields one candidate row per
    report, and a per-report top-k keeps ten rows per report and task before the
    final small shuffle.
    """
    recent = is_recent(as_of, days)
    return rank_products(store.groupBy("product_id").agg(*mean_parts(), *mean_parts(recent, "_recent")), k)


def rank_products(agg: DataFrame, k: int = TOP) -> DataFrame:
    """The four leaderboards from each product's sums and counts, all time and recent."""
    means = agg.select("product_id", *[c.alias(f"{c_name}") for c, c_name in zip(_means(), ("a_s", "a_r", "n"))],
                       *[c.alias(f"{c_name}") for c, c_name in zip(_means("_recent"), ("r_s", "r_r", "rn"))])
    reports = [("rating_all", "a_s", "a_r", "a_r", None), ("scores_all", "a_s", "a_r", "a_s", None),
               ("rating_recent", "r_s", "r_r", "r_r", "rn"), ("scores_recent", "r_s", "r_r", "r_s", "rn")]
    candidates = F.array(*[
        F.when(F.lit(True) if cnt is None else F.col(cnt) > 0,
               F.struct(F.lit(name).alias("report"), F.col(s_col).alias("avg_scores"),
                        F.col(r_col).alias("avg_rating"), F.col(metric).alias("metric")))
        for name, s_col, r_col, metric, cnt in reports])
    rows = (means.select("product_id", F.explode(candidates).alias("c")).where(F.col("c").isNotNull())
            .select(F.col("c.report").alias("report"), "product_id", "c.avg_scores", "c.avg_rating", "c.metric"))
    order = [F.col("metric").desc_nulls_last(), F.col("product_id").asc_nulls_last()]
    top = top_k_per_group(rows, ["report"], order, k)
    return top.select("report", "rank", "product_id", "avg_scores", "avg_rating")


def review_product_history(store: DataFrame, product_id: str = "17", k: int = TOP) -> DataFrame:
    """The ``k`` most recent reviews of one product, newest first, ties by review_id."""
    rows = store.where(F.col("product_id") == F.lit(product_id))
    ranked = top_k(rows, [F.col("datetime_occured").desc_nulls_last(), F.col("review_id").asc()], k)
    return ranked.select("rank", *REVIEW_TABLE_COLUMNS)


def write_by_product(store: DataFrame, path: str, row_group_bytes: int = 16 << 20) -> None:
    """Write reviews so that one product's history reads few row groups.

    Rows are sorted by product, then time, which keeps the row groups' value ranges
    narrow; Bloom filters tell which of the remaining ones lack a product.  A product
    with very many reviews is spread over several files.
    """
    (store.repartitionByRange("product_id", "datetime_occured").sortWithinPartitions("product_id", "datetime_occured")
     .write.option("parquet.block.size", row_group_bytes).option("parquet.bloom.filter.enabled#product_id", "true")
     .option("parquet.bloom.filter.adaptive.enabled", "true").parquet(path))


def review_store_preview(store: DataFrame, n: int = 10) -> DataFrame:
    """A few unchanged rows of the table for a quick look (which rows is open)."""
    return store.select(*REVIEW_TABLE_COLUMNS).limit(n)


def user_review_activity(store: DataFrame) -> DataFrame:
    """Per reviewer: reviews, distinct products, mean rating, first and last review time."""
    return (store.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_distinct("product_id").alias("products"),
                 F.avg(nan_to_null(F.col("star_rating"))).alias("avg_rating"),
                 F.min("datetime_occured").alias("first_at"),
                 F.max("datetime_occured").alias("last_at")))


def product_rating_histogram(store: DataFrame) -> DataFrame:
    """Reviews per (product, star value) and each value's share of the product's reviews.

    The total is taken over the counted rows, a few per product, so one scan is enough.
    """
    counted = (store.withColumn("star", nan_to_null(F.col("star_rating")))
               .groupBy("product_id", "star").agg(F.count(F.lit(1)).alias("reviews")))
    total = F.sum("reviews").over(Window.partitionBy("product_id"))
    return counted.select("product_id", "star", "reviews", (F.col("reviews") / total).alias("share"))


def product_distinct_reviewers_approx(store: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct reviewers per product from mergeable HLL sketches.

    With ``lg_k = 14`` the relative standard error is about 0.8%, and small sets
    are counted exactly (the sketch keeps individual hashes until it fills).
    """
    return (store.groupBy("product_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col("user_id"), lg_k)).alias("reviewers")))


def product_rating_median_approx(store: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median star rating per product (rank error about 1/accuracy)."""
    rated = store.where(F.col("product_id").isNotNull() & nan_to_null(F.col("star_rating")).isNotNull())
    return rated.groupBy("product_id").agg(
        F.percentile_approx("star_rating", 0.5, accuracy).alias("median_rating"),
        F.count(F.lit(1)).alias("rated"))


def review_text_compose(store: DataFrame) -> DataFrame:
    """The text sentiment scoring reads: ``headline: body`` for each review."""
    return store.select("review_id", review_text().alias("review"))


def review_sentiment_score(store: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Each review's sentiment in [-1, 1] from its headline and body."""
    rows = spread(store.select("review_id", "review_headline", "review_body"))
    return add_sentiment(rows, lexicon).select("review_id", "scores")


def lexicon_token_hits(store: DataFrame, lexicon: DataFrame) -> DataFrame:
    """How often each lexicon word occurs in review text, and in how many reviews.

    With a word list small enough to inline, only tokens found in the (hashed,
    constant) lexicon are kept; each row emits its distinct words with their
    number of occurrences, so both counts come from one explode and are summed
    per word with map-side combining - the shuffle carries at most one row per
    lexicon word per task.  A larger word list is joined to the exploded tokens
    instead (adaptive execution decides whether to broadcast it).
    """
    toks = F.transform(tokens(review_text()), lambda t: F.lower(t))
    rows = spread(store.select("review_headline", "review_body"))
    if lexicon.count() <= MAX_INLINE_LEXICON:
        lex = lexicon_map(lexicon)
        hits = rows.select(F.filter(toks, lex.contains).alias("__hits"))
        counted = (hits.select(F.inline(F.transform(
                       F.array_distinct("__hits"),
                       lambda t: F.struct(t.alias("token"),
                                          F.size(F.filter("__hits", lambda x: x == t)).alias("h"))))))
        per_token = counted.groupBy("token").agg(F.sum("h").alias("hits"), F.count(F.lit(1)).alias("reviews"))
    else:
        words = rows.select(toks.alias("__t"))
        per_token = (words.select(F.explode("__t").alias("token"), F.lit(1).alias("h"), F.lit(0).alias("r"))
                     .unionByName(words.select(F.explode(F.array_distinct("__t")).alias("token"),
                                               F.lit(0).alias("h"), F.lit(1).alias("r")))
                     .join(lexicon.select("token"), on="token", how="left_semi")
                     .groupBy("token").agg(F.sum("h").alias("hits"), F.sum("r").alias("reviews")))
    return (lexicon.select("token", "valence").join(per_token, on="token", how="left")
            .select("token", "valence",
                    F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
                    F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews")))


def review_rating_trend(store: DataFrame) -> DataFrame:
    """Weekly review count and mean rating per product (weeks start on Monday),
    with the change from the product's previous week that had reviews.

    The week aggregate combines map-side; the change is a window per product
    over its weeks, one row per active week.
    """
    from pyspark.sql import Window
    rows = store.where(F.col("datetime_occured").isNotNull())
    weekly = rows.groupBy("product_id", F.to_date(F.date_trunc("week", "datetime_occured")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg(nan_to_null(F.col("star_rating"))).alias("avg_rating"))
    prev = F.lag("avg_rating").over(Window.partitionBy("product_id").orderBy("week_start"))
    return weekly.select("product_id", "week_start", "reviews", "avg_rating", prev.alias("prev_avg_rating"),
                         (F.col("avg_rating") - prev).alias("rating_change"))


# ------------------------------------------------------------------ the same results in SQL (DuckDB)

_MEANS_SQL = """
  CAST(sum(CAST(round(CASE WHEN isnan(scores) THEN NULL ELSE scores END * 10000) AS BIGINT)) AS DOUBLE)
    / (count(CASE WHEN isnan(scores) THEN NULL ELSE scores END) * 10000) AS avg_scores,
  sum(CASE WHEN isnan(star_rating) THEN NULL ELSE star_rating END)
    / count(CASE WHEN isnan(star_rating) THEN NULL ELSE star_rating END) AS avg_rating,
  count(*) AS reviews"""

PRODUCT_REVIEW_SCORES_SQL = f"""
SELECT product_id, {_MEANS_SQL}
FROM review_store GROUP BY product_id
"""

PRODUCT_REVIEW_SCORES_RECENT_SQL = f"""
SELECT product_id, {_MEANS_SQL}
FROM review_store WHERE datetime_occured > TIMESTAMP '2024-05-21 00:00:00'
GROUP BY product_id
"""

REVIEW_LEADERBOARDS_SQL = f"""
WITH a AS (SELECT product_id, {_MEANS_SQL} FROM review_store GROUP BY product_id),
r AS (SELECT product_id, {_MEANS_SQL} FROM review_store
      WHERE datetime_occured > TIMESTAMP '2024-05-21 00:00:00' GROUP BY product_id),
b AS (
  SELECT 'rating_all' AS report, CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, product_id ASC NULLS LAST) AS INTEGER) AS rank, product_id, avg_scores, avg_rating FROM a
  UNION ALL
  SELECT 'scores_all', CAST(row_number() OVER (ORDER BY avg_scores DESC NULLS LAST, product_id ASC NULLS LAST) AS INTEGER), product_id, avg_scores, avg_rating FROM a
  UNION ALL
  SELECT 'rating_recent', CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, product_id ASC NULLS LAST) AS INTEGER), product_id, avg_scores, avg_rating FROM r
  UNION ALL
  SELECT 'scores_recent', CAST(row_number() OVER (ORDER BY avg_scores DESC NULLS LAST, product_id ASC NULLS LAST) AS INTEGER), product_id, avg_scores, avg_rating FROM r)
SELECT * FROM b WHERE rank <= 10
"""

REVIEW_PRODUCT_HISTORY_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY datetime_occured DESC NULLS LAST, review_id) AS INTEGER) AS rank,
         review_id, user_id, product_id, star_rating, review_headline, review_body, scores, datetime_occured
  FROM review_store WHERE product_id = '17') WHERE rank <= 10
"""

POPULAR_PRODUCT_HISTORY_SQL = REVIEW_PRODUCT_HISTORY_SQL.replace("'17'", """(
    SELECT product_id FROM review_store WHERE product_id IS NOT NULL GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 1)""")

USER_REVIEW_ACTIVITY_SQL = """
SELECT user_id, count(*) AS reviews, count(DISTINCT product_id) AS products,
       avg(CASE WHEN isnan(star_rating) THEN NULL ELSE star_rating END) AS avg_rating,
       min(datetime_occured) AS first_at, max(datetime_occured) AS last_at
FROM review_store WHERE user_id IS NOT NULL GROUP BY user_id
"""

PRODUCT_RATING_HISTOGRAM_SQL = """
WITH c AS (SELECT product_id, CASE WHEN isnan(star_rating) THEN NULL ELSE star_rating END AS star, count(*) AS reviews
           FROM review_store GROUP BY ALL)
SELECT product_id, star, reviews, reviews / sum(reviews) OVER (PARTITION BY product_id) AS share FROM c
"""

REVIEW_RATING_TREND_SQL = """
WITH w AS (SELECT product_id, CAST(date_trunc('week', datetime_occured) AS DATE) AS week_start, count(*) AS reviews,
                  avg(CASE WHEN isnan(star_rating) THEN NULL ELSE star_rating END) AS avg_rating
           FROM review_store WHERE datetime_occured IS NOT NULL GROUP BY ALL)
SELECT *, lag(avg_rating) OVER (PARTITION BY product_id ORDER BY week_start) AS prev_avg_rating,
       avg_rating - lag(avg_rating) OVER (PARTITION BY product_id ORDER BY week_start) AS rating_change
FROM w
"""

REVIEW_TEXT_COMPOSE_SQL = """
SELECT review_id, coalesce(review_headline, '') || ': ' || coalesce(review_body, '') AS review FROM review_store
"""


# ------------------------------------------------------------------ runners over a data folder

def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "review_store")


def run_product_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_review_scores(_store(spark, data_dir))


def run_product_review_scores_recent(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                                     days: int = DEFAULT_DAYS) -> DataFrame:
    return product_review_scores_recent(_store(spark, data_dir), as_of, days)


def run_review_leaderboards(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return review_leaderboards(_store(spark, data_dir), as_of)


def run_review_product_history(spark: SparkSession, data_dir: str, product_id: str = "17") -> DataFrame:
    return review_product_history(_store(spark, data_dir), product_id)


def run_popular_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay the reviews out by product and return the newest reviews of the most reviewed one."""
    path = scratch_path(spark, "reviews-by-product")
    write_by_product(_store(spark, data_dir), path)
    laid_out = spark.read.parquet(path)
    most = top_k(laid_out.where("product_id IS NOT NULL").groupBy("product_id").count(), [F.desc("count"), F.asc("product_id")], 1)
    return review_product_history(laid_out, most.first()["product_id"])


def run_review_store_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return review_store_preview(_store(spark, data_dir), n)


def run_user_review_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_review_activity(_store(spark, data_dir))


def run_product_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_rating_histogram(_store(spark, data_dir))


def run_product_distinct_reviewers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_distinct_reviewers_approx(_store(spark, data_dir))


def run_product_rating_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_rating_median_approx(_store(spark, data_dir))


def run_review_text_compose(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_text_compose(_store(spark, data_dir))


def run_review_sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_sentiment_score(_store(spark, data_dir), read_table(spark, data_dir, "sentiment_lexicon"))


def run_lexicon_token_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return lexicon_token_hits(_store(spark, data_dir), read_table(spark, data_dir, "sentiment_lexicon"))


def run_review_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_rating_trend(_store(spark, data_dir))
