"""Cases the stored tables seldom hold: long chains, near-JSON text, bad newest messages, text like a null mark."""

import datetime as dt
from itertools import permutations

import pytest

from shopquant.functions.codecs import is_json_number, is_json_object
from shopquant.operators.components import connected_components
from shopquant.plans.market import land_bar_messages, read_landed_bars
from shopquant.sources.files import read_csv, write_csv
from pyspark.sql import functions as F


def test_long_chain_is_one_component(spark):
    order = [*range(1, 151), 0]
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(500, 501), (7, 7), (None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges, "a", "b").collect()}
    assert found == dict.fromkeys(range(151), 0) | {500: 500, 501: 500}


@pytest.mark.parametrize("text, whole", [
    ('{"a": 1}', True), (' {"a": {"b": []}} ', True), ("{}", True), ('{"a":"b"} x', False), ('{"a":1}{"b":2}', False),
    ('{"a":1},{"b":2}', False), ("{'a': 'b'}", False), ('{"a": 1', False), ("[1]", False), ("", False), (None, False)])
def test_only_one_whole_object_is_json(spark, text, whole):
    row = spark.createDataFrame([(text,)], "t string").select(is_json_object(F.col("t")))
    assert row.first()[0] is whole


def test_number_in_quotes_is_text(spark):
    rows = spark.createDataFrame([('{"p": 12.5}',), ('{"p": "12.5"}',), ('{"p": null}',), ("{",)], "t string")
    assert [r[0] for r in rows.select(is_json_number(F.col("t"), "p")).collect()] == [True, False, False, False]


def test_unreadable_newest_bar_leaves_the_older(spark, tmp_folder):
    def message(minute, line):
        return dt.datetime(2024, 5, 30, 15, minute), line
    first = [message(1, "AAA,1,2,1,2,100,2024-05-30"), message(2, "AAA,x,2,1,2,100,2024-05-30"),
             message(1, "BBB,9,9,9,9,9,2024-05-30")]
    root = f"{tmp_folder}/landed-copies"
    for rows in (first, [message(9, "BBB,1,1,1,1,1,2024-05-30")]):
        land_bar_messages(spark.createDataFrame(rows, "fetched_at timestamp_ntz, value string"), root)
    assert {r["symbol"]: r["open"] for r in read_landed_bars(spark, root).collect()} == {"AAA": 1.0, "BBB": 1.0}


def test_latest_fetch_wins_whatever_the_order_of_landings(spark, tmp_folder):
    def message(minute, price):
        return dt.datetime(2024, 5, 30, 15, minute), f"AAA,{price},2,1,2,100,2024-05-30"
    landings = [[message(1, 1), (dt.datetime(2024, 5, 30, 15, 10), "BBB,1,1,1,1,1,2024-05-30")], [message(8, 8)], [message(3, 3)]]
    for k, order in enumerate(permutations(landings)):
        root = f"{tmp_folder}/landing-order-{k}"
        for rows in order:
            land_bar_messages(spark.createDataFrame(rows, "fetched_at timestamp_ntz, value string"), root)
        assert {r["symbol"]: r["open"] for r in read_landed_bars(spark, root).collect()} == {"AAA": 8.0, "BBB": 1.0}


def test_text_like_a_null_mark_stays(spark, tmp_folder):
    rows = [("\\N",), (None,), ("",), ('a "b"',)]
    frame = spark.createDataFrame(rows, "t string").withColumn("n", F.lit("x"))
    write_csv(frame, f"{tmp_folder}/marks")
    assert {r["t"] for r in read_csv(spark, f"{tmp_folder}/marks", frame.schema).collect()} == {t for t, in rows}
