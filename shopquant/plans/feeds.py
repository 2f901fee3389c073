"""Decoding the review topic.

Messages arrive at least once: a replay carries the same review under a new
offset, so decoding keeps every message and deduplication is a separate step.
A message that is not one JSON object, or has no review id, cannot become a
review row; it is listed in a quarantine with its reason so it can be replayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shopquant.functions.codecs import decode_json_text, is_json_object, utf8_text
from shopquant.functions.parse import BLANK_PATTERN
from shopquant.operators.keyed import pick_per_key
from shopquant.operators.spread import spread
from shopquant.schemas import REVIEW_FIELDS
from shopquant.session import use_utc
from shopquant.sources.tables import read_table

MESSAGE_ORDER = ["arrival", "partition", "offset"]


def decode_reviews(feed: DataFrame) -> DataFrame:
    """One row per message: partition, offset, arrival and the seven review fields as text."""
    text = utf8_text("value")
    ev = decode_json_text(text, REVIEW_FIELDS)
    return feed.select("partition", "offset", F.col("timestamp").alias("arrival"),
                       *[ev[f].alias(f) for f in REVIEW_FIELDS])


def quarantine_reason(text: Column) -> Column:
    """Why a review message cannot become a row: ``not_json``, ``no_review_id`` or null."""
    rid = decode_json_text(text, ["review_id"])["review_id"]
    return (F.when(~is_json_object(text), F.lit("not_json"))
            .when(rid.isNull() | rid.rlike(BLANK_PATTERN), F.lit("no_review_id")))


def review_quarantine(feed: DataFrame) -> DataFrame:
    """Messages that fail to decode, with the reason and the raw text."""
    text = utf8_text("value")
    return (feed.select("partition", "offset", quarantine_reason(text).alias("reason"), text.alias("raw"))
            .where(F.col("reason").isNotNull()))


def dedup_reviews(decoded: DataFrame) -> DataFrame:
    """The first arrival of each review id (earliest timestamp, then lower partition,
    then lower offset).  The same rule holds however the feed is split into batches."""
    rows = decoded.where(F.col("review_id").isNotNull())
    first = pick_per_key(rows, ["review_id"], MESSAGE_ORDER, latest=False)
    return first.select("review_id", "partition", "offset", "arrival",
                        *[f for f in REVIEW_FIELDS if f != "review_id"])


# ------------------------------------------------------------------ the same results in SQL (DuckDB)

_VALID = "(json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT')"


def json_text_field_sql(f: str, obj: str = "o") -> str:
    """DuckDB: a field of a JSON object column as text, numbers in shortest decimal form."""
    return (f"(CASE json_type({obj}, '$.{f}') "
            f"WHEN 'DOUBLE' THEN CAST(CAST(json_extract({obj}, '$.{f}') AS DOUBLE) AS VARCHAR) "
            f"WHEN 'NULL' THEN NULL "
            f"ELSE json_extract_string({obj}, '$.{f}') END) AS {f}")


def json_objects_sql(table: str) -> str:
    """DuckDB: the envelope table with ``o``, the value when it is one JSON object, else null."""
    return f"""(SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o
      FROM (SELECT *, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS j FROM {table}))"""


REVIEW_FEED_DECODE_SQL = f"""
SELECT "partition", "offset", "timestamp" AS arrival, {', '.join(json_text_field_sql(f) for f in REVIEW_FIELDS)}
FROM {json_objects_sql('review_feed')}
"""

REVIEW_FEED_QUARANTINE_SQL = f"""
SELECT "partition", "offset",
       CASE WHEN o IS NULL THEN 'not_json' ELSE 'no_review_id' END AS reason,
       decode(value) AS raw
FROM {json_objects_sql('review_feed')}
WHERE o IS NULL OR json_extract_string(o, '$.review_id') IS NULL
   OR regexp_matches(json_extract_string(o, '$.review_id'), '^\\s*$')
"""


# ------------------------------------------------------------------ runners over a data folder

def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return spread(read_table(spark, data_dir, "review_feed"))


def run_review_feed_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_reviews(_feed(spark, data_dir))


def run_review_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_quarantine(_feed(spark, data_dir))


def run_review_feed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_reviews(decode_reviews(_feed(spark, data_dir)))
