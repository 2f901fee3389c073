"""Price alerts against a plain walk over the topic, with restarts between arrivals."""

import os

from pyspark.sql import functions as F

from shopquant.plans.market import decode_ticks
from shopquant.schemas import ENVELOPE
from shopquant.sources.tables import read_table
from shopquant.streaming.alerts import price_alerts_view, run_price_alerts, start_price_alerts


def walk(feed, start, threshold):
    last, out = {}, {}
    rows = decode_ticks(feed.where(F.col("timestamp") >= F.lit(start).cast("timestamp_ntz"))).collect()
    for r in sorted(rows, key=lambda r: (r["arrival"], r["partition"], r["offset"])):
        if r["symbol"] and r["price"] is not None and r["price"] > 0:
            old = last.get(r["symbol"])
            if old and abs(r["price"] - old) / old * 100 >= threshold:
                out[r["partition"], r["offset"]] = (r["symbol"], old, r["price"])
            last[r["symbol"]] = r["price"]
    return out


def found(view):
    rows = view.collect()
    out = {(r["partition"], r["offset"]): (r["symbol"], r["previous_price"], r["price"]) for r in rows}
    assert len(out) == len(rows)
    return out


def test_matches_a_plain_walk(spark, sf001):
    want = walk(read_table(spark, sf001, "tick_feed"), "2024-05-01", 5.0)
    assert want and found(run_price_alerts(spark, sf001)) == want


def test_prices_outlive_restarts(spark, tmp_folder):
    base = f"{tmp_folder}/alerts"
    os.makedirs(f"{base}/topic")

    def arrive(day, *lines):
        rows = [(None, bytearray(x, "utf-8"), "ticks", 0, 10 * day + i, 0) for i, x in enumerate(lines)]
        frame = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, timestampType int")
        frame.withColumn("timestamp", F.lit(f"2024-05-0{day} 10:00:00").cast("timestamp_ntz")).select(
            *[f.name for f in ENVELOPE.fields]).coalesce(1).write.mode("append").parquet(f"{base}/topic")

    def run():
        start_price_alerts(spark, f"{base}/topic", f"{base}/out", f"{base}/chk").awaitTermination()
        return found(price_alerts_view(spark, f"{base}/out"))

    arrive(1, "AAA,100", "BBB,10")                  # there before the first start: never used
    assert run() == {}
    arrive(2, "AAA,50", "AAA,51", "CCC,1", ",7", "CCC,", "CCC,0")
    assert run() == {}
    arrive(3, "BBB,20")
    assert run() == {}
    arrive(4, "AAA,60", "CCC,0.5", "BBB,20.5")
    assert run() == {(0, 40): ("AAA", 51.0, 60.0), (0, 41): ("CCC", 1.0, 0.5)}
