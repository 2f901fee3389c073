"""Alerts on sudden price moves in the live tick topic."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from shopquant.plans.market import decode_ticks
from shopquant.session import scratch_path, use_utc
from shopquant.sources.tables import table_path, topic_stream
from shopquant.streaming.jobs import DRAIN, append_rows, stored_rows

ALERT_SCHEMA = ("partition int, offset bigint, arrival timestamp_ntz, symbol string, previous_price double, "
                "price double, change_pct double")
LAST_PRICE_SCHEMA = "symbol string, price double"
POSITION = ["arrival", "partition", "offset"]


def hourly_last_prices(ticks: DataFrame, known: DataFrame) -> DataFrame:
    """The last price per symbol and hour of arrival, and the ``known`` ones from before with no hour."""
    hours = ticks.groupBy("symbol", "hour").agg(F.max_by("price", F.struct(*POSITION)).alias("price"))
    return hours.unionByName(known.withColumn("hour", F.lit(None).cast("timestamp")))


def price_moves(ticks: DataFrame, last_prices: DataFrame, threshold: float) -> DataFrame:
    """Ticks whose price lies ``threshold`` per cent or more from the symbol's price before.

    Rows are compared within a symbol's hour, and an hour's first row with the last
    price of the hour before (``last_prices``), so no task holds all ticks of a symbol.
    """
    before = last_prices.select("symbol", "hour", F.lag("price").over(
        Window.partitionBy("symbol").orderBy(F.asc_nulls_first("hour"))).alias("__before"))
    inside = F.lag("price").over(Window.partitionBy("symbol", "hour").orderBy(*POSITION))
    moved = ticks.withColumn("__inside", inside).join(before, ["symbol", "hour"]).withColumn(
        "previous_price", F.coalesce("__inside", "__before"))
    change = (F.col("price") - F.col("previous_price")) / F.col("previous_price") * 100
    return moved.withColumn("change_pct", change).where(F.abs("change_pct") >= threshold).select(
        "partition", "offset", "arrival", "symbol", "previous_price", "price", "change_pct")


def start_price_alerts(spark: SparkSession, source: str | Mapping[str, str], root: str, checkpoint: str,
                       trigger: dict = DRAIN, *, threshold: float = 5.0, present_before: str | None = None) -> StreamingQuery:
    """Write an alert for every tick that moves a symbol's price by ``threshold`` per cent or more.

    The job starts at the latest message when it has no checkpoint, and resumes at
    the checkpoint otherwise.  ``present_before`` replays a stored topic as if the job
    had first started at that time.  Each micro-batch stores the last price of every
    symbol under its own number, so a batch repeated after a failure starts from the
    same prices.  Messages without a symbol or a price above 0 are passed over.
    """
    stream = topic_stream(spark, source, starting="latest", start_marks=f"{checkpoint}/start_marks",
                          present_before=present_before)

    def write(batch: DataFrame, batch_id: int) -> None:
        ticks = decode_ticks(batch).where("symbol != '' and price > 0 and not isnan(price)").select(
            *POSITION, "symbol", "price", F.date_trunc("hour", "arrival").alias("hour")).persist()
        known = stored_rows(spark, f"{root}/last_prices/{batch_id - 1}", LAST_PRICE_SCHEMA).distinct()
        hours = hourly_last_prices(ticks, known).persist()
        append_rows(price_moves(ticks, hours, threshold), f"{root}/alerts")
        newest = F.struct(F.col("hour").isNotNull(), "hour")
        append_rows(hours.groupBy("symbol").agg(F.max_by("price", newest).alias("price")), f"{root}/last_prices/{batch_id}")
        hours.unpersist()
        ticks.unpersist()

    return (stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{checkpoint}/alerts")
            .trigger(**trigger).start())


def price_alerts_view(spark: SparkSession, root: str) -> DataFrame:
    """All alerts so far, one per message."""
    return stored_rows(spark, f"{root}/alerts", ALERT_SCHEMA).dropDuplicates(["partition", "offset"])


def run_price_alerts(spark: SparkSession, data_dir: str, start: str = "2024-05-01 00:00:00") -> DataFrame:
    """Price moves of five per cent or more since 1 May, as a job first started then reports them."""
    use_utc(spark)
    work = scratch_path(spark, "price_alerts")
    query = start_price_alerts(spark, table_path(data_dir, "tick_feed"), work, f"{work}/_chk", present_before=start)
    query.awaitTermination()
    return price_alerts_view(spark, work)
