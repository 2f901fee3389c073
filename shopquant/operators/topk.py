"""Top-k, globally and per group.

A global top-k is ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: every task keeps its own k best rows and only those
meet in one place, so no full sort happens.  Ranks are numbered after the limit,
over at most k rows.  Per-group top-k uses ``row_number`` over a partitioned
window with a ``<= k`` filter; Spark inserts a per-group limit before the
shuffle, so a huge group still sends only k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from shopquant.session import checkpoint_root


def top_k(df: DataFrame, order: Sequence[Column], k: int, *, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` (ties must be broken by ``order``),
    with their 1-based rank."""
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    # The window below sees at most k rows.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, *,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group under ``order`` with their 1-based rank."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def nth_per_group(df: DataFrame, group: str, order: str, n: int, rows_per_range: int = 1_000_000) -> DataFrame:
    """The row at 0-based position ``n`` of every group, by ``order``; null groups are one group.

    The rows are sorted into ranges of about ``rows_per_range``, and the rows of each
    group and range are counted.  The counts tell which range holds the position, so
    only that part of the group is numbered, however large ``n`` is.  ``order`` should
    tell rows apart; equal rows may come in any order.
    """
    checkpoint_root(df.sparkSession)
    # The checkpoint keeps every row in its range for both passes.
    ranges = df.repartitionByRange(df.count() // rows_per_range + 1, group, order).checkpoint().withColumn(
        "__range", F.spark_partition_id())
    sizes = ranges.groupBy(F.col(group).alias("__group"), F.col("__range").alias("__at")).agg(F.count(F.lit(1)).alias("__size"))
    end = F.sum("__size").over(Window.partitionBy("__group").orderBy("__at"))
    holding = sizes.withColumn("__end", end).where((F.col("__end") > n) & (F.col("__end") - F.col("__size") <= n)).select(
        "__group", "__at", (n - F.col("__end") + F.col("__size") + 1).alias("__nth"))
    part = ranges.join(holding, F.col(group).eqNullSafe(F.col("__group")) & (F.col("__range") == F.col("__at")))
    number = F.row_number().over(Window.partitionBy(group, "__range").orderBy(order))
    return part.withColumn("__number", number).where(F.col("__number") == F.col("__nth")).select(df.columns)
