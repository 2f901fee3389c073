"""Reading the platform's stored tables and topics.

A *data folder* holds one Parquet table per name (``<folder>/<name>.parquet``).
Topics are read as the topic source delivers them: one row per message with the
envelope columns.  In deployment that source is Kafka; offline it is a folder of
Parquet files holding the same envelope, which the file stream source reads.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopquant.schemas import ENVELOPE
from shopquant.session import is_local_path, local_path


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of a data folder."""
    return spark.read.parquet(table_path(folder, name))


def _file_source(path: str) -> tuple[str, str | None]:
    """A file stream source needs a folder: a single file is read as its folder
    restricted to that file name."""
    if is_local_path(path) and os.path.isfile(local_path(path)):
        return os.path.dirname(local_path(path)), os.path.basename(path)
    return path, None


def topic_stream(spark: SparkSession, source: str | Mapping[str, str], *,
                 starting: str = "earliest", max_files_per_trigger: int | None = None,
                 start_marks: str | None = None, present_before: str | None = None) -> DataFrame:
    """A topic as a streaming DataFrame of envelopes.

    ``source`` is either Kafka options (``kafka.bootstrap.servers``, ``subscribe``)
    or a path to Parquet envelope files.  ``starting`` is the position used when
    no checkpoint exists yet (``earliest`` replays the topic, ``latest`` only sees
    new messages); once a checkpoint exists it decides where to resume.

    For a file topic, ``latest`` needs ``start_marks``: a folder where the highest
    offset of every partition present at the first start is saved (one row per
    topic partition).  Later starts reuse the saved marks, so a restart neither
    skips nor replays messages.  With ``present_before``, only messages that arrived
    before that time count as present at the first start.
    """
    if isinstance(source, Mapping):
        reader = spark.readStream.format("kafka").option("startingOffsets", starting)
        for k, v in source.items():
            reader = reader.option(k, v)
        return reader.load()
    folder, name = _file_source(source)
    reader = spark.readStream.schema(ENVELOPE)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(folder)
    if starting == "earliest":
        return stream
    if starting != "latest" or not start_marks:
        raise ValueError("a file topic starts at 'earliest', or at 'latest' with start_marks")
    marks = _start_marks(spark, source, start_marks, present_before)
    # One row per topic partition: a bounded table, joined to the stream by partition.
    joined = stream.join(F.broadcast(marks), on="partition", how="left")
    return joined.where(F.col("__mark").isNull() | (F.col("offset") > F.col("__mark"))).drop("__mark")


def _start_marks(spark: SparkSession, source: str, marks_path: str, present_before: str | None) -> DataFrame:
    from shopquant.session import path_exists
    if not path_exists(spark, f"{marks_path}/_SUCCESS"):
        present = F.lit(True) if present_before is None else F.col("timestamp") < F.lit(present_before).cast("timestamp_ntz")
        (topic_batch(spark, source).where(present).groupBy("partition").agg(F.max("offset").alias("__mark"))
         .write.mode("errorifexists").parquet(marks_path))
    return spark.read.parquet(marks_path)


def topic_batch(spark: SparkSession, source: str | Mapping[str, str]) -> DataFrame:
    """A topic's retained messages as a batch DataFrame of envelopes."""
    if isinstance(source, Mapping):
        reader = spark.read.format("kafka").option("startingOffsets", "earliest")
        for k, v in source.items():
            reader = reader.option(k, v)
        return reader.load()
    return spark.read.schema(ENVELOPE).parquet(source)


def publish(messages: DataFrame, sink: str | Mapping[str, str]) -> None:
    """Publish messages (``topic``, ``key``, ``value`` as text or bytes), unkeyed
    when ``key`` is null: to Kafka when ``sink`` holds Kafka options, which gives
    them their time, else appended to a folder of message files with their
    ``timestamp``, if they have one."""
    value = F.col("value")
    if dict(messages.dtypes)["value"] == "string":
        value = F.encode(value, "UTF-8")
    key = F.col("key") if "key" in messages.columns else F.lit(None).cast("binary")
    if isinstance(sink, Mapping):
        messages.select("topic", key.cast("binary").alias("key"), value.alias("value")).write.format("kafka").options(**sink).save()
    else:
        timed = ["timestamp"] if "timestamp" in messages.columns else []
        messages.select("topic", key.cast("binary").alias("key"), value.alias("value"), *timed).write.mode("append").parquet(sink)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Messages published to a folder, with the value as UTF-8 text."""
    return spark.read.parquet(path).select("topic", "key", F.col("value").cast("string").alias("value"))
