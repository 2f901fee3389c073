import pytest
from pyspark.sql import functions as F

from shopquant.plans import market
from tests.compare import assert_same, duck

CASES = [
    (market.run_symbol_list_clean, market.SYMBOL_LIST_CLEAN_SQL),
    (market.run_quote_request_plan, market.QUOTE_REQUEST_PLAN_SQL),
    (market.run_top_symbols_on_date, market.TOP_SYMBOLS_ON_DATE_SQL),
    (market.run_symbol_bar_history, market.SYMBOL_BAR_HISTORY_SQL),
    (market.run_symbol_daily_change, market.SYMBOL_DAILY_CHANGE_SQL),
    (market.run_tick_csv_decode, market.TICK_CSV_DECODE_SQL),
    (market.run_tick_daily_bars, market.TICK_DAILY_BARS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", [(market.run_bar_quote_publish, market.BAR_QUOTE_PUBLISH_SQL),
                                     (market.run_tick_quote_publish, market.TICK_QUOTE_PUBLISH_SQL)])
def test_publish_reads_back(spark, sf001, job, sql):
    """Messages agree with the SQL field by field, compared as parsed numbers."""
    got = job(spark, sf001).toPandas()
    want = duck(sf001, sql)
    assert len(got) == len(want)

    def parsed(df):
        out = []
        for sym, ts, topic, value in df[["symbol", "fetched_at", "topic", "value"]].itertuples(index=False):
            fields = []
            for x in value.split(","):
                try:
                    fields.append(float(x))
                except ValueError:
                    fields.append(x)
            out.append((sym, str(ts), topic, tuple(fields)))
        return sorted(out, key=str)
    assert parsed(got) == parsed(want)


def test_bar_flow_end_to_end(spark, sf001, tmp_folder):
    table = market.run_bar_table_from_quotes(spark, sf001, f"{tmp_folder}/bars_landing", f"{tmp_folder}/bars_table")
    assert_same(table, sf001, market.BARS_SQL)


def test_tick_latest_price(spark, sf001):
    docs = market.tick_documents(market.decode_ticks(spark.read.parquet(f"{sf001}/tick_feed.parquet")))
    assert_same(market.tick_latest_price(docs), sf001, market.TICK_LATEST_PRICE_SQL)


def test_tick_decode_edge_cases(spark):
    import datetime as dt
    from shopquant.schemas import ENVELOPE
    rows = [(None, v.encode(), "realtimeStockData", 0, i, dt.datetime(2024, 1, 5, 9, 0, i), 0)
            for i, v in enumerate(["AAA,10.5,200,1,2,3,4,0,5,2024-01-05 09:15:00",
                                   "bbb,,1.2345E7,x", "CCC,1,2,3,4,5,6,7,8,09:15:00,extra"])]
    got = market.decode_ticks(spark.createDataFrame(rows, ENVELOPE)).orderBy("offset").collect()
    assert got[0]["price"] == 10.5 and got[0]["volume"] == 200 and got[0]["time"] == "2024-01-05 09:15:00"
    assert got[1]["symbol"] == "bbb" and got[1]["price"] is None and got[1]["volume"] == 12345000.0
    assert got[1]["cp"] is None and got[1]["time"] is None
    assert got[2]["time"] == "09:15:00"


def test_volume_anomalies_match_sql(spark, sf001):
    assert_same(market.run_symbol_volume_anomalies(spark, sf001), sf001, market.SYMBOL_VOLUME_ANOMALIES_SQL)


def test_volume_anomalies_flag_spike(spark):
    import datetime as dt
    rows = [("AAA", dt.date(2024, 1, d), 1.0, 1.0, 1.0, 1.0, 100) for d in range(1, 11)]
    rows.append(("AAA", dt.date(2024, 1, 11), 1.0, 1.0, 1.0, 1.0, 1000))
    bars = spark.createDataFrame(rows, "symbol string, trading_date date, high double, low double, open double, "
                                       "close double, volume bigint")
    got = market.volume_anomalies(bars).collect()
    assert [(r.trading_date.day, r.ratio) for r in got] == [(11, 10.0)]
