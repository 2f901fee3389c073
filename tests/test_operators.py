import datetime as dt
import os

from pyspark.sql import functions as F
from shopquant.operators.keyed import merge_documents, pick_per_key, read_keyed, upsert, upsert_table
from shopquant.plans import market


def test_pick_per_key_latest_and_first(spark):
    df = spark.createDataFrame([("k", 1, "a"), ("k", 3, "b"), ("k", 2, "c"), (None, 1, "n"), ("j", 5, "d")],
                               "key string, t int, v string")
    latest = {r.key: r.v for r in pick_per_key(df, ["key"], ["t"]).collect()}
    first = {r.key: r.v for r in pick_per_key(df, ["key"], ["t"], latest=False).collect()}
    assert latest == {"k": "b", None: "n", "j": "d"}
    assert first == {"k": "a", None: "n", "j": "d"}


def test_upsert_twice_is_idempotent(spark, tmp_folder):
    base = spark.createDataFrame([("a", 1), ("b", 2)], "id string, v int")
    batch = spark.createDataFrame([("b", 20), ("b", 30), ("c", 3)], "id string, v int").withColumn("seq", F.col("v"))
    changes = pick_per_key(batch, ["id"], ["seq"]).drop("seq")
    once = upsert(base, changes, ["id"])
    twice = upsert(once, changes, ["id"])
    assert sorted(once.collect()) == sorted(twice.collect()) == [("a", 1), ("b", 30), ("c", 3)]
    root = f"{tmp_folder}/keyed"
    upsert_table(spark, root, changes, ["id"])
    upsert_table(spark, root, changes, ["id"])
    assert sorted(read_keyed(spark, root).collect()) == [("b", 30), ("c", 3)]


def test_partial_document_upsert(spark):
    stored = spark.createDataFrame([("d1", 1.0, 10.0, "x")], "doc_id string, price double, volume double, note string")
    update = spark.createDataFrame([("d1", None, 5.0), ("d2", 2.0, 1.0)], "doc_id string, price double, volume double")
    got = {r.doc_id: r for r in merge_documents(stored, update, "doc_id").collect()}
    assert got["d1"].price is None and got["d1"].volume == 5.0 and got["d1"].note == "x"
    assert got["d2"].price == 2.0 and got["d2"].note is None


def test_rolling_csv_caps_rows_per_file(spark, tmp_folder):
    msgs = spark.createDataFrame(
        [(f"S{i}", dt.datetime(2024, 1, 5, 15, 10), f"S{i},1,2,0.5,1.5,100,2024-01-05T00:00:00.000Z") for i in range(5)],
        "symbol string, fetched_at timestamp_ntz, value string").coalesce(1)
    root = f"{tmp_folder}/rolling"
    market.land_bar_messages(msgs, root, max_rows_per_file=2)
    folder = f"{root}/year=2024/month=1/day=5"
    files = [os.path.join(at, f) for at, _, names in os.walk(folder) for f in names if f.endswith(".csv")]
    assert len(files) == 3
    for f in files:
        with open(f) as h:
            assert h.readline().rstrip("\n") == "Symbol, Open, High, Low, Close, Volume, Trading date"
    assert market.read_landed_bars(spark, root).count() == 5


def test_symbol_file_reads_in_order(spark, tmp_folder):
    from shopquant.plans.market import clean_symbols
    from shopquant.sources.files import read_symbol_file
    path = f"{tmp_folder}/symbols"
    os.makedirs(path)
    with open(f"{path}/list.csv", "w") as h:
        h.write("AAA\nBBB \r\n\nCCC\n")
    got = [r.symbol for r in clean_symbols(read_symbol_file(spark, path)).orderBy("line_no").collect()]
    assert got == ["AAA", "BBB", "CCC"]


def test_pick_per_key_with_a_hot_key(spark):
    """One key holds a third of the rows, spread over many partitions."""
    n = 3000
    df = spark.range(0, n, 1, 12).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("key"),
        (F.col("id") * 7 % 1000).alias("t"), F.col("id").alias("v"))
    latest = {r.key: (r.t, r.v) for r in pick_per_key(df, ["key"], ["t"]).collect()}
    hot = [(i * 7 % 1000, i) for i in range(0, n, 3)]
    assert latest["hot"] == max(hot)
    assert len(latest) == 1 + (n - len(hot))
