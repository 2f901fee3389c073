"""Lookups that read or number only a small part of a table."""

import glob
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shopquant.operators.topk import nth_per_group
from shopquant.plans import reviews

from tests.compare import assert_same


def test_nth_per_group_numbers_one_range_only(spark):
    rng = random.Random(8)
    rows = [(rng.choice(["big", "big", "big", "small", None]), i) for i in rng.sample(range(10_000), 3_000)]
    df = spark.createDataFrame(rows, "kind string, id long")
    groups = {kind: sorted(i for k, i in rows if k == kind) for kind in ("big", "small", None)}
    for n in (0, 299, 700, 1500, 5000):
        found = nth_per_group(df, "kind", "id", n, rows_per_range=100)
        assert dict(map(tuple, found.collect())) == {k: ids[n] for k, ids in groups.items() if n < len(ids)}


def test_one_products_history_reads_few_row_groups(spark, tmp_path):
    store = spark.range(60_000).select(
        F.col("id").cast("string").alias("review_id"),
        F.when(F.col("id") % 4 == 0, F.lit("hot")).otherwise((F.xxhash64("id") % 3000).cast("string")).alias("product_id"),
        F.sha2(F.col("id").cast("string"), 512).alias("review_body"),
        F.timestamp_seconds(F.col("id") * 61).cast("timestamp_ntz").alias("datetime_occured"))
    reviews.write_by_product(store, str(tmp_path / "laid-out"), row_group_bytes=100_000)
    groups = []
    for path in glob.glob(f"{tmp_path}/laid-out/*.parquet"):
        found = pq.ParquetFile(path).metadata
        groups += [found.row_group(i).column(1).statistics for i in range(found.num_row_groups)]
    product = store.where("product_id <> 'hot'").first()["product_id"]
    assert len(groups) > 20
    assert sum(g.min <= product <= g.max for g in groups) <= 2
    laid_out = spark.read.parquet(str(tmp_path / "laid-out"))
    assert laid_out.where(F.col("product_id") == product).count() == store.where(F.col("product_id") == product).count()


def test_popular_product(spark, sf0001):
    assert_same(reviews.run_popular_product_history(spark, sf0001), sf0001, reviews.POPULAR_PRODUCT_HISTORY_SQL)
