"""Passing blocks of numbers between tasks as rows of a table."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

_TYPES = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string(), "boolean": pa.bool_()}


def ddl(columns: Mapping[str, str]) -> str:
    """The columns' schema for Spark."""
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())


def arrow_schema(columns: Mapping[str, str]) -> pa.Schema:
    """The same schema for Arrow."""
    return pa.schema([(c, pa.list_(_TYPES[kind[6:-1]]) if kind.startswith("array<") else _TYPES[kind])
                      for c, kind in columns.items()])


def to_planes(numbers: np.ndarray) -> bytes:
    """Numbers as all their lowest bytes, then all their second bytes and so on, compressed."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T)
    return numbers.nbytes.to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def from_planes(data: bytes, kind: str) -> np.ndarray:
    size, length = np.dtype(kind).itemsize, int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(memoryview(data)[8:], length, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, length // size).T).reshape(-1).view(kind)


@contextmanager
def small_batches(spark: SparkSession, size: int = 1 << 24) -> Iterator[None]:
    """Jobs run inside pass rows to Python in batches of about ``size`` bytes, where rows are large."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Single rows, since each may hold a whole block."""
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]
