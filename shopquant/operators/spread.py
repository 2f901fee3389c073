"""Spreading CPU-heavy row work over all cores when the input arrives in few splits.

A small table often sits in one Parquet row group, which Spark reads as one
task; row-wise work such as text scoring then runs on a single core.  When a
batch input has fewer partitions than the session's default parallelism it is
redistributed round-robin first.  A large input already has many more splits
than cores, so this is a no-op there and adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """``df`` redistributed over the default parallelism when it has fewer partitions."""
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
