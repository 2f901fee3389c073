"""Market data: ticker list, quote responses, bar and tick messages, bar table and reports.

Flow of daily bars: stored quote responses (``{"ticker": ..., "data": [...]}``)
become one CSV message per response of a listed symbol, those messages land as
CSV files under the fetch day, and the landed files are loaded into the keyed
bar table (one row per symbol and trading date).  Intraday ticks travel the
same way as CSV lines in the writer's field order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from shopquant.functions.codecs import csv_field, encode_csv_line, is_json_object, split_csv_line, utf8_text
from shopquant.functions.dates import epoch_seconds_at_midnight, is_weekend
from shopquant.functions.parse import parse_date, parse_decimal, parse_long, parse_wire_time, strip_ws
from shopquant.operators.keyed import pick_per_key, upsert_table
from shopquant.operators.spread import spread
from shopquant.operators.topk import top_k
from shopquant.schemas import BAR_FIELDS, TICK_FIELDS, TICK_NUMERIC
from shopquant.session import scratch_path, use_utc
from shopquant.sources.files import EXACT_CSV_READ
from shopquant.sources.tables import publish, read_table

BAR_TOPIC = "stockData"
TICK_TOPIC = "realtimeStockData"
# Header of landed bar files (six names start with a space, as the consumer writes them).
LANDED_BAR_HEADER = ["Symbol", " Open", " High", " Low", " Close", " Volume", " Trading date"]
LANDED_TO_TABLE = {"Symbol": "symbol", " Open": "open", " High": "high", " Low": "low",
                   " Close": "close", " Volume": "volume", " Trading date": "trading_date"}
# Backfill files use the response names title-cased, plus the ticker as Stockcode.
BACKFILL_TO_TABLE = {"Stockcode": "symbol", "Open": "open", "High": "high", "Low": "low",
                     "Close": "close", "Volume": "volume", "Tradingdate": "trading_date"}
BAR_RECORD_FIELDS = ["open", "high", "low", "close", "volume", "tradingDate"]
TICK_RECORD_FIELDS = ["p", "v", "cp", "rcp", "ba", "sa", "hl", "pcp", "t"]
BAR_METRICS = ("volume", "close", "high", "low", "open")
DEFAULT_DAY = dt.date(2024, 5, 30)
DEFAULT_SYMBOL = "AKL"


# ------------------------------------------------------------------ ticker list

def clean_symbols(lines: DataFrame) -> DataFrame:
    """One row per non-blank line of the ticker list, trimmed, case kept."""
    sym = strip_ws("line")
    return lines.select("line_no", sym.alias("symbol")).where(F.col("symbol") != "")


def listed_symbols(lines: DataFrame) -> DataFrame:
    """Each listed symbol once."""
    return clean_symbols(lines).select("symbol").distinct()


def quote_request_plan(lines: DataFrame, day: dt.date | str = DEFAULT_DAY) -> DataFrame:
    """Per listed symbol: the request window [midnight of day-1, midnight of day)
    in epoch seconds (UTC) and whether the day is a weekend."""
    d = F.lit(str(day)).cast("date")
    return listed_symbols(lines).select(
        "symbol",
        epoch_seconds_at_midnight(F.date_sub(d, 1)).alias("from_epoch"),
        epoch_seconds_at_midnight(d).alias("to_epoch"),
        is_weekend(d).alias("is_weekend"))


# ------------------------------------------------------------------ quote responses

def _records(payload: Column, fields: list[str]) -> Column:
    """The ``data`` array of a response with every field read as text (numbers in
    their shortest decimal form); null when the payload does not parse."""
    rec = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    schema = T.StructType([T.StructField("data", T.ArrayType(rec))])
    return F.when(is_json_object(payload), F.from_json(payload, schema)["data"])


def quote_messages(payloads: DataFrame, lines: DataFrame, kind: str) -> DataFrame:
    """One CSV message per response of a listed symbol, from its first record."""
    fields = BAR_RECORD_FIELDS if kind == "bars" else TICK_RECORD_FIELDS
    topic = BAR_TOPIC if kind == "bars" else TICK_TOPIC
    rows = (payloads.where(F.col("kind") == kind)
            .join(listed_symbols(lines), on="symbol", how="left_semi")
            .withColumn("__data", _records(F.col("payload"), fields))
            .where(F.size("__data") > 0))
    first = F.get(F.col("__data"), 0)
    value = encode_csv_line(F.col("symbol"), *[first[f] for f in fields])
    return rows.select("symbol", "fetched_at", F.lit(topic).alias("topic"), value.alias("value"))


def title_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its first letter upper-cased and the rest lower-cased
    (``stockCode`` becomes ``Stockcode``, ``tradingDate`` becomes ``Tradingdate``)."""
    return df.toDF(*[c[:1].upper() + c[1:].lower() for c in df.columns])


def load_backfill(spark: SparkSession, path: str, table_root: str,
                  order: list[Column] | None = None) -> DataFrame:
    """Load backfill CSV files into the keyed bar table (upsert by symbol and date)."""
    bars = read_backfill_bars(spark, path, order)
    return upsert_table(spark, table_root, bars, ["symbol", "trading_date"])


def bar_records(payloads: DataFrame) -> DataFrame:
    """Every data record of every bar response with its position, all symbols."""
    rows = payloads.where(F.col("kind") == "bars").select(
        "symbol", "fetched_at", F.posexplode(_records(F.col("payload"), BAR_RECORD_FIELDS)).alias("pos", "r"))
    return rows.select("symbol", "fetched_at", "pos", *[F.col(f"r.{f}").alias(f) for f in BAR_RECORD_FIELDS])


# ------------------------------------------------------------------ bars

def decode_bar_message(value: Column) -> list[Column]:
    """Typed bar columns from a ``symbol,open,high,low,close,volume,tradingDate`` line."""
    f = split_csv_line(value)
    return [csv_field(f, 1).alias("symbol"),
            parse_date(F.substring(csv_field(f, 7), 1, 10)).alias("trading_date"),
            parse_decimal(csv_field(f, 3)).alias("high"), parse_decimal(csv_field(f, 4)).alias("low"),
            parse_decimal(csv_field(f, 2)).alias("open"), parse_decimal(csv_field(f, 5)).alias("close"),
            parse_long(csv_field(f, 6)).alias("volume")]


def _bar_reads() -> Column:
    """A bar message is kept only when every field reads."""
    cond = F.lit(True)
    for c in BAR_FIELDS:
        cond = cond & F.col(c).isNotNull()
    return cond


def _line_key(fields: Sequence[str]) -> Column:
    """Tells landed lines apart by their text; null and empty fields are the same in a CSV file."""
    return F.xxhash64(*[F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in fields])


def land_bar_messages(messages: DataFrame, root: str, max_rows_per_file: int = 10_000) -> None:
    """Land bar messages as CSV under the fetch day (``year=/month=/day=`` folders)
    with the consumer's header, at most ``max_rows_per_file`` rows per file.

    The header has no room for the fetch time, so ``<root>-fetched`` keeps the time of
    every line, which tells loads the latest of several copies, whatever the order
    they were landed in.  ``messages`` are read twice and should be stored.
    """
    f = split_csv_line(F.col("value"))
    rows = messages.select(
        "fetched_at", *[csv_field(f, i + 1).alias(name) for i, name in enumerate(LANDED_BAR_HEADER)])
    rows.select("Symbol", _line_key(LANDED_BAR_HEADER).alias("line"), "fetched_at").write.mode("append").parquet(f"{root}-fetched")
    (rows.select(*LANDED_BAR_HEADER, F.year("fetched_at").alias("year"), F.month("fetched_at").alias("month"),
                 F.dayofmonth("fetched_at").alias("day")).write.mode("append")
     .option("header", True).option("maxRecordsPerFile", max_rows_per_file)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .partitionBy("year", "month", "day").csv(root))


def read_landed_bars(spark: SparkSession, root: str) -> DataFrame:
    """Landed bar files renamed to the table's columns and typed; of one symbol and
    trading date, the latest fetched copy whose fields all read wins."""
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("ignoreLeadingWhiteSpace", False).csv(root))
    fetched = spark.read.parquet(f"{root}-fetched").groupBy("Symbol", "line").agg(F.max("fetched_at").alias("fetched_at"))
    timed = raw.withColumn("line", _line_key(LANDED_BAR_HEADER)).join(fetched, ["Symbol", "line"], "left")
    typed = timed.select(*[F.col(f"`{src}`").alias(dst) for src, dst in LANDED_TO_TABLE.items()], "fetched_at").select(
        "symbol", parse_date(F.substring("trading_date", 1, 10)).alias("trading_date"),
        *[parse_decimal(c).alias(c) for c in ("high", "low", "open", "close")],
        parse_long("volume").alias("volume"), "fetched_at").where(_bar_reads())
    return pick_per_key(typed, ["symbol", "trading_date"], ["fetched_at"], latest=True).drop("fetched_at")


def read_backfill_bars(spark: SparkSession, path: str, order: list[Column] | None = None) -> DataFrame:
    """Backfill CSV files (header, columns in any order) as typed bars.

    Columns are matched by name, so extra columns and any column order are
    fine.  ``order`` are expressions over the raw file columns ranking copies of
    one symbol and trading date (greatest wins); without it the choice among
    copies is left to the values.
    """
    raw = spark.read.options(**EXACT_CSV_READ).csv(path)
    ranks = [o.alias(f"__r{i}") for i, o in enumerate(order or [F.lit(0)])]
    typed = raw.select(*[F.col(src).alias(dst) for src, dst in BACKFILL_TO_TABLE.items()], *ranks).select(
        "symbol", parse_date(F.substring("trading_date", 1, 10)).alias("trading_date"),
        *[parse_decimal(c).alias(c) for c in ("high", "low", "open", "close")],
        parse_long("volume").alias("volume"), *[f"__r{i}" for i in range(len(ranks))])
    typed = typed.where(F.col("symbol").isNotNull() & F.col("trading_date").isNotNull())
    rank_names = [f"__r{i}" for i in range(len(ranks))]
    return pick_per_key(typed, ["symbol", "trading_date"], rank_names, latest=True).select(*BAR_FIELDS)


def bar_table_from_quotes(spark: SparkSession, payloads: DataFrame, lines: DataFrame, topic_root: str, landing_root: str,
                          table_root: str, max_rows_per_file: int = 10_000) -> DataFrame:
    """Publish bar messages to the topic folder at ``topic_root``, land what it holds as
    dated CSV, load the landing into the keyed bar table (upsert by symbol and trading
    date) and return the table.  With a message broker, ``start_bar_landing`` does the
    middle step while the topic streams."""
    publish(quote_messages(payloads, lines, "bars").withColumnRenamed("fetched_at", "timestamp"), topic_root)
    published = spark.read.parquet(topic_root).select(F.col("timestamp").alias("fetched_at"), utf8_text("value").alias("value"))
    land_bar_messages(published, landing_root, max_rows_per_file)
    bars = read_landed_bars(spark, landing_root)
    return upsert_table(spark, table_root, bars.select(*BAR_FIELDS), ["symbol", "trading_date"])


def bars_from_messages(payloads: DataFrame, lines: DataFrame) -> DataFrame:
    """The bar table content the daily flow produces, computed without landing:
    of several messages of one symbol and trading date, the latest fetch wins."""
    msgs = quote_messages(payloads, lines, "bars")
    rows = msgs.select("fetched_at", *decode_bar_message(F.col("value")))
    rows = rows.where(_bar_reads())
    return pick_per_key(rows, ["symbol", "trading_date"], ["fetched_at"], latest=True).select(*BAR_FIELDS)


def top_symbols_on_date(bars: DataFrame, day: dt.date | str = DEFAULT_DAY, metric: str = "volume",
                        k: int = 10) -> DataFrame:
    """Top ``k`` tickers on a trading date by a bar metric, ties by symbol."""
    if metric not in BAR_METRICS:
        raise ValueError(f"metric must be one of {BAR_METRICS}")
    rows = bars.where(F.col("trading_date") == F.lit(str(day)).cast("date"))
    ranked = top_k(rows, [F.col(metric).desc_nulls_last(), F.col("symbol").asc()], k)
    return ranked.select("rank", *BAR_FIELDS)


def symbol_bar_history(bars: DataFrame, symbol: str = DEFAULT_SYMBOL, k: int = 10) -> DataFrame:
    """The ``k`` most recent bars of one ticker."""
    rows = bars.where(F.col("symbol") == F.lit(symbol))
    return top_k(rows, [F.col("trading_date").desc()], k).select("rank", *BAR_FIELDS)


def symbol_daily_change(bars: DataFrame) -> DataFrame:
    """Close-to-close change of each bar from the same ticker's previous bar.

    The window is per symbol over its bars: one row per trading day, so even the
    busiest ticker has only a few hundred rows a year.
    """
    w = Window.partitionBy("symbol").orderBy("trading_date")
    prev = F.lag("close").over(w)
    out = bars.select("symbol", "trading_date", "close", prev.alias("prev_close"))
    change = F.col("close") - F.col("prev_close")
    ok = F.col("prev_close") != 0
    return out.select("symbol", "trading_date", "close", "prev_close",
                      F.when(ok, change).alias("change"),
                      F.when(ok, F.try_divide(change, F.col("prev_close")) * 100).alias("change_pct"))


def volume_anomalies(bars: DataFrame, factor: float = 3.0, lookback: int = 20, min_history: int = 5) -> DataFrame:
    """Bars whose volume exceeds ``factor`` times the median volume of the same
    ticker's previous ``lookback`` bars (at least ``min_history`` of them).

    The previous volumes are gathered over a sliding frame of a per-ticker
    window (at most ``lookback`` values, one row per trading day) and their
    median is taken from the sorted list.
    """
    w = Window.partitionBy("symbol").orderBy("trading_date").rowsBetween(-lookback, -1)
    hist = F.array_sort(F.collect_list("volume").over(w))
    out = bars.select("symbol", "trading_date", "volume", hist.alias("__hist"))
    h = F.col("__hist")
    n = F.size(h)
    median = F.when(n == 0, F.lit(None).cast("double")).when(
        n % 2 == 1, F.try_element_at(h, ((n + 1) / 2).cast("int")).cast("double")).otherwise(
        (F.try_element_at(h, (n / 2).cast("int")) + F.try_element_at(h, (n / 2 + 1).cast("int"))) / 2.0)
    out = out.select("symbol", "trading_date", "volume", median.alias("median_volume"), n.alias("__history"))
    return (out.where((F.col("__history") >= min_history) & (F.col("volume") > F.col("median_volume") * factor))
            .select("symbol", "trading_date", "volume", "median_volume",
                    (F.col("volume") / F.col("median_volume")).alias("ratio")))


# ------------------------------------------------------------------ ticks

def decode_ticks(feed: DataFrame) -> DataFrame:
    """One typed tick per message, fields by position in the writer's order."""
    f = split_csv_line(utf8_text("value"))
    cols = [csv_field(f, 1).alias("symbol")]
    cols += [parse_decimal(csv_field(f, i + 2)).alias(n) for i, n in enumerate(TICK_NUMERIC)]
    cols += [csv_field(f, 10).alias("time")]
    return feed.select("partition", "offset", F.col("timestamp").alias("arrival"), *cols)


def tick_documents(ticks: DataFrame) -> DataFrame:
    """One current document per ``symbol_time``: every message supplies all fields,
    so the latest arrival (then higher partition, offset) is the document."""
    rows = ticks.where((F.coalesce(F.length("symbol"), F.lit(0)) > 0)
                       & (F.coalesce(F.length("time"), F.lit(0)) > 0))
    rows = rows.withColumn("doc_id", F.concat_ws("_", "symbol", "time"))
    latest = pick_per_key(rows.select("doc_id", "arrival", "partition", "offset", *TICK_FIELDS),
                          ["doc_id"], ["arrival", "partition", "offset"], latest=True)
    return latest.select("doc_id", *TICK_FIELDS)


def priced_ticks(docs: DataFrame) -> DataFrame:
    """Documents whose time reads as a wire time and whose price is known."""
    return (docs.withColumn("tick_time", parse_wire_time("time"))
            .where(F.col("tick_time").isNotNull() & F.col("price").isNotNull()))


def tick_latest_price(docs: DataFrame) -> DataFrame:
    """Per symbol, the document with the greatest time: its time, price and volume."""
    latest = priced_ticks(docs).groupBy("symbol").agg(
        F.max(F.struct("tick_time", "price", "volume")).alias("__l"))
    return latest.select("symbol", "__l.tick_time", "__l.price", "__l.volume")


def tick_daily_bars(docs: DataFrame) -> DataFrame:
    """Daily open, high, low, close, volume and tick count per symbol from ticks."""
    t = priced_ticks(docs)
    return t.groupBy("symbol", F.to_date("tick_time").alias("trading_date")).agg(
        F.min_by("price", "tick_time").alias("open"), F.max("price").alias("high"),
        F.min("price").alias("low"), F.max_by("price", "tick_time").alias("close"),
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"),
        F.count(F.lit(1)).alias("ticks"))


# ------------------------------------------------------------------ the same results in SQL (DuckDB)

SYMBOL_LIST_CLEAN_SQL = r"""
SELECT line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS symbol FROM symbol_lines
WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
"""

QUOTE_REQUEST_PLAN_SQL = rf"""
SELECT DISTINCT symbol,
       CAST(epoch(DATE '2024-05-29') AS BIGINT) AS from_epoch,
       CAST(epoch(DATE '2024-05-30') AS BIGINT) AS to_epoch,
       dayofweek(DATE '2024-05-30') IN (0, 6) AS is_weekend
FROM ({SYMBOL_LIST_CLEAN_SQL})
"""

_NUM_TEXT = "CASE json_type(r, '$.{f}') WHEN 'DOUBLE' THEN CAST(CAST(json_extract(r, '$.{f}') AS DOUBLE) AS VARCHAR) WHEN 'NULL' THEN '' ELSE coalesce(json_extract_string(r, '$.{f}'), '') END"


def _publish_sql(kind: str, fields: list[str], topic: str) -> str:
    parts = " || ',' || ".join(_NUM_TEXT.format(f=f) for f in fields)
    return rf"""
SELECT symbol, fetched_at, '{topic}' AS topic, symbol || ',' || {parts} AS value
FROM (SELECT symbol, fetched_at, json_extract(j, '$.data[0]') AS r
      FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM quote_payloads)
      WHERE kind = '{kind}' AND json_type(j) = 'OBJECT' AND json_type(j, '$.data') = 'ARRAY'
        AND json_array_length(j, '$.data') > 0
        AND symbol IN (SELECT symbol FROM ({SYMBOL_LIST_CLEAN_SQL})))
"""


BAR_QUOTE_PUBLISH_SQL = _publish_sql("bars", BAR_RECORD_FIELDS, BAR_TOPIC)
TICK_QUOTE_PUBLISH_SQL = _publish_sql("ticks", TICK_RECORD_FIELDS, TICK_TOPIC)

BARS_SQL = rf"""
SELECT symbol, trading_date, high, low, open, close, volume FROM (
  SELECT split_part(value, ',', 1) AS symbol,
         TRY_CAST(substr(split_part(value, ',', 7), 1, 10) AS DATE) AS trading_date,
         TRY_CAST(split_part(value, ',', 3) AS DOUBLE) AS high, TRY_CAST(split_part(value, ',', 4) AS DOUBLE) AS low,
         TRY_CAST(split_part(value, ',', 2) AS DOUBLE) AS open, TRY_CAST(split_part(value, ',', 5) AS DOUBLE) AS close,
         TRY_CAST(split_part(value, ',', 6) AS BIGINT) AS volume, fetched_at
  FROM ({BAR_QUOTE_PUBLISH_SQL}))
WHERE trading_date IS NOT NULL AND symbol IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
  AND open IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, trading_date ORDER BY fetched_at DESC) = 1
"""

TOP_SYMBOLS_ON_DATE_SQL = f"""
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY volume DESC NULLS LAST, symbol) AS INTEGER) AS rank, *
               FROM ({BARS_SQL}) WHERE trading_date = DATE '2024-05-30') WHERE rank <= 10
"""

SYMBOL_BAR_HISTORY_SQL = f"""
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY trading_date DESC) AS INTEGER) AS rank, *
               FROM ({BARS_SQL}) WHERE symbol = '{DEFAULT_SYMBOL}') WHERE rank <= 10
"""

SYMBOL_DAILY_CHANGE_SQL = f"""
SELECT symbol, trading_date, close, prev_close,
       CASE WHEN prev_close <> 0 THEN close - prev_close END AS change,
       CASE WHEN prev_close <> 0 THEN (close - prev_close) / prev_close * 100 END AS change_pct
FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY trading_date) AS prev_close FROM ({BARS_SQL}))
"""

SYMBOL_VOLUME_ANOMALIES_SQL = f"""
SELECT symbol, trading_date, volume, median_volume, volume / median_volume AS ratio FROM (
  SELECT symbol, trading_date, volume,
         median(volume) OVER (PARTITION BY symbol ORDER BY trading_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS median_volume,
         count(volume) OVER (PARTITION BY symbol ORDER BY trading_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS history
  FROM ({BARS_SQL}))
WHERE history >= 5 AND volume > median_volume * 3.0
"""

_TICK_NUM = r"CASE WHEN regexp_matches(trim(coalesce(split_part(v, ',', {i}), '')), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AND len(string_split(v, ',')) >= {i} THEN TRY_CAST(trim(split_part(v, ',', {i})) AS DOUBLE) END AS {n}"

TICK_CSV_DECODE_SQL = "SELECT \"partition\", \"offset\", arrival, split_part(v, ',', 1) AS symbol, " + ", ".join(
    _TICK_NUM.format(i=i + 2, n=n) for i, n in enumerate(TICK_NUMERIC)) + """,
  CASE WHEN len(string_split(v, ',')) >= 10 THEN split_part(v, ',', 10) END AS time
FROM (SELECT "partition", "offset", "timestamp" AS arrival, decode(value) AS v FROM tick_feed)
"""

TICK_DOCS_SQL = f"""
SELECT symbol || '_' || time AS doc_id, {', '.join(TICK_FIELDS)}
FROM ({TICK_CSV_DECODE_SQL})
WHERE coalesce(symbol, '') <> '' AND coalesce(time, '') <> ''
QUALIFY row_number() OVER (PARTITION BY symbol || '_' || time ORDER BY arrival DESC, "partition" DESC, "offset" DESC) = 1
"""

_PRICED_SQL = rf"""
SELECT *, CASE WHEN regexp_matches(time, '^\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}$') THEN TRY_CAST(time AS TIMESTAMP) END AS tick_time
FROM ({TICK_DOCS_SQL})
"""

TICK_LATEST_PRICE_SQL = f"""
SELECT symbol, max(tick_time) AS tick_time, arg_max(price, tick_time) AS price, arg_max(volume, tick_time) AS volume
FROM ({_PRICED_SQL}) WHERE tick_time IS NOT NULL AND price IS NOT NULL GROUP BY symbol
"""

TICK_DAILY_BARS_SQL = f"""
SELECT symbol, CAST(tick_time AS DATE) AS trading_date, arg_min(price, tick_time) AS open, max(price) AS high,
       min(price) AS low, arg_max(price, tick_time) AS close, coalesce(sum(volume), 0) AS volume, count(*) AS ticks
FROM ({_PRICED_SQL}) WHERE tick_time IS NOT NULL AND price IS NOT NULL GROUP BY ALL
"""


# ------------------------------------------------------------------ runners over a data folder

def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [spread(read_table(spark, data_dir, n)) for n in names]


def run_symbol_list_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    (lines,) = _tables(spark, data_dir, "symbol_lines")
    return clean_symbols(lines)


def run_quote_request_plan(spark: SparkSession, data_dir: str, day=DEFAULT_DAY) -> DataFrame:
    (lines,) = _tables(spark, data_dir, "symbol_lines")
    return quote_request_plan(lines, day)


def _publish_and_read(spark: SparkSession, msgs: DataFrame, name: str, sink: str | None) -> DataFrame:
    """Publish messages (unkeyed) to a topic folder and return what it received, with symbol and fetch time."""
    sink = sink or scratch_path(spark, name)
    publish(msgs.select("topic", "value", F.col("fetched_at").alias("timestamp")), sink)
    value = utf8_text("value")
    return spark.read.parquet(sink).select(csv_field(split_csv_line(value), 1).alias("symbol"),
                                           F.col("timestamp").alias("fetched_at"), "topic", value.alias("value"))


def run_bar_quote_publish(spark: SparkSession, data_dir: str, sink: str | None = None) -> DataFrame:
    payloads, lines = _tables(spark, data_dir, "quote_payloads", "symbol_lines")
    return _publish_and_read(spark, quote_messages(payloads, lines, "bars"), "bar_topic", sink)


def run_tick_quote_publish(spark: SparkSession, data_dir: str, sink: str | None = None) -> DataFrame:
    payloads, lines = _tables(spark, data_dir, "quote_payloads", "symbol_lines")
    return _publish_and_read(spark, quote_messages(payloads, lines, "ticks"), "tick_topic", sink)


def run_bar_table_from_quotes(spark: SparkSession, data_dir: str, landing_root: str | None = None,
                              table_root: str | None = None) -> DataFrame:
    payloads, lines = _tables(spark, data_dir, "quote_payloads", "symbol_lines")
    topic_root = scratch_path(spark, "bar_topic")
    landing_root = landing_root or scratch_path(spark, "bar_landing")
    table_root = table_root or scratch_path(spark, "bar_table")
    return bar_table_from_quotes(spark, payloads, lines, topic_root, landing_root, table_root)


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    payloads, lines = _tables(spark, data_dir, "quote_payloads", "symbol_lines")
    return bars_from_messages(payloads, lines)


def run_top_symbols_on_date(spark: SparkSession, data_dir: str, day=DEFAULT_DAY, metric: str = "volume") -> DataFrame:
    return top_symbols_on_date(_bars(spark, data_dir), day, metric)


def run_symbol_bar_history(spark: SparkSession, data_dir: str, symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    return symbol_bar_history(_bars(spark, data_dir), symbol)


def run_symbol_daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return symbol_daily_change(_bars(spark, data_dir))


def run_tick_csv_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    (feed,) = _tables(spark, data_dir, "tick_feed")
    return decode_ticks(feed)


def run_tick_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    (feed,) = _tables(spark, data_dir, "tick_feed")
    return tick_daily_bars(tick_documents(decode_ticks(feed)))


def run_symbol_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume_anomalies(_bars(spark, data_dir))
