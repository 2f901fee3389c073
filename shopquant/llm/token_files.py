"""Token ids in compressed files, in document order.

A file row is a segment: the ids of consecutive whole documents.  Its ids are cut
into blocks of 128.  A block stores its smallest id once and the differences from
it in a fixed number of bits, chosen so that a set share of them fits; the few
larger ones go to an exception list.  Each segment holds the start of every
block, so single blocks can be read without unpacking the ones before.  Segments
are rows of Parquet files, so Spark commits them once and any store can hold them.

Segment columns: ``part`` and ``first`` (ids of the part before the segment),
``doc_ids``, ``lengths`` (ids per document), ``minima`` (u4 per block), ``widths``
(u1 per block), ``starts`` (u4 per block: its first 8-byte word in ``packed``),
``packed`` (u8 words), ``exceptions`` (u4 positions) and ``exception_values`` (u4).
Numbers are little-endian.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shopquant.llm.encoding import read_bytes, text_encoder, tokenizer_file
from shopquant.session import scratch_path
from shopquant.sources.tables import read_table

BLOCK = 128
FITTING = 0.97              # share of a block's differences that its width must hold
SEGMENT_IDS = 1 << 20       # a segment ends with the document that reaches this many ids


def _shifts(width: int) -> Iterator[tuple[int, int, int]]:
    """For each of 64 packed values: its number, first word, and first bit there."""
    for i in range(64):
        yield i, i * width // 64, i * width % 64


def _pack_words(values: np.ndarray, width: int) -> np.ndarray:
    """64 values of ``width`` bits a column into ``width`` words a column."""
    words = np.zeros((width, values.shape[1]), np.uint64)
    for i, word, bit in _shifts(width):
        words[word] |= values[i] << np.uint64(bit)
        if bit + width > 64:
            words[word + 1] |= values[i] >> np.uint64(64 - bit)
    return words


def _unpack_words(words: np.ndarray, width: int) -> np.ndarray:
    values = np.empty((64, words.shape[1]), np.uint64)
    mask = np.uint64((1 << width) - 1)
    for i, word, bit in _shifts(width):
        value = words[word] >> np.uint64(bit)
        if bit + width > 64:
            value |= words[word + 1] << np.uint64(64 - bit)
        values[i] = value & mask
    return values


def pack_ids(ids: np.ndarray) -> dict[str, bytes]:
    """The block columns of a segment for an array of unsigned 32-bit ids."""
    blocks = -(-len(ids) // BLOCK)
    padded = np.full(blocks * BLOCK, ids[-1] if len(ids) else 0, np.uint32)
    padded[:len(ids)] = ids
    table = padded.reshape(-1, BLOCK)
    minima = table.min(1) if blocks else np.empty(0, np.uint32)
    above = table - minima[:, None]
    nth = int(FITTING * (BLOCK - 1))
    widths = (np.frexp(np.partition(above, nth, 1)[:, nth].astype(np.float64))[1].astype(np.uint8)
              if blocks else np.empty(0, np.uint8))
    large = above >> widths.astype(np.uint32)[:, None] > 0
    large &= widths[:, None] < 32
    exceptions = np.flatnonzero(large).astype("<u4")
    values = above[large].astype("<u4")
    above[large] = 0
    starts = np.concatenate([[0], np.cumsum(2 * widths.astype(np.int64))])
    packed = np.empty(starts[-1], "<u8")
    for width in np.unique(widths[widths > 0]).tolist():
        at = np.flatnonzero(widths == width)
        halves = above[at].astype(np.uint64).reshape(-1, 64).T
        words = _pack_words(np.ascontiguousarray(halves), width).T.reshape(len(at), -1)
        packed[starts[at][:, None] + np.arange(2 * width)] = words
    return {"minima": minima.astype("<u4").tobytes(), "widths": widths.tobytes(),
            "starts": starts[:-1].astype("<u4").tobytes(), "packed": packed.tobytes(),
            "exceptions": exceptions.tobytes(), "exception_values": values.tobytes()}


def unpack_ids(segment: dict[str, bytes], count: int) -> np.ndarray:
    """The first ``count`` ids of a segment, from its block columns."""
    minima, starts, exceptions, values = (np.frombuffer(segment[c], "<u4") for c in (
        "minima", "starts", "exceptions", "exception_values"))
    widths, packed = np.frombuffer(segment["widths"], np.uint8), np.frombuffer(segment["packed"], "<u8")
    above = np.zeros((len(widths), BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        at = np.flatnonzero(widths == width)
        words = packed[starts[at].astype(np.int64)[:, None] + np.arange(2 * width)].reshape(-1, width).T
        above[at] = _unpack_words(np.ascontiguousarray(words), width).T.reshape(len(at), BLOCK)
    above.reshape(-1)[exceptions] = values
    return (above + minima[:, None]).reshape(-1)[:count].astype("<u4")


_BLOCK_COLUMNS = ("minima", "widths", "starts", "packed", "exceptions", "exception_values")


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, *, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 0) -> None:
    """Encode every text, close it with ``end_id``, and write all ids in ascending ``doc_id`` order.

    Null and empty texts are their end id alone.  Null ids come first, and rows
    with equal ids follow each other in any order.  Without documents the files
    have no segments.
    """
    definition = read_bytes(tokenizer_path).decode()
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        part, first = TaskContext.get().partitionId(), 0
        encoder = text_encoder(definition)

        def segment(doc_ids: list[pa.Array], encoded: list[bytes]) -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(encoded), "<u4")
            columns = {"part": part, "first": first, "doc_ids": pa.concat_arrays(doc_ids).to_pylist(),
                       "lengths": [len(e) // 4 for e in encoded], **pack_ids(ids)}
            return pa.RecordBatch.from_pylist([columns], schema=schema)

        schema = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                            ("lengths", pa.list_(pa.int64())), *[(c, pa.binary()) for c in _BLOCK_COLUMNS]])
        doc_ids, encoded, size = [], [], 0
        for batch in batches:
            begin = 0
            for row, ids in enumerate(encoder.encode([t or "" for t in batch.column("text").to_pylist()])):
                encoded.append(ids + end)
                size += len(encoded[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield segment([*doc_ids, batch.column("id").slice(begin, row + 1 - begin)], encoded)
                    first += size
                    doc_ids, encoded, size, begin = [], [], 0, row + 1
            doc_ids.append(batch.column("id").slice(begin))
        if encoded:
            yield segment(doc_ids, encoded)

    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).repartitionByRange(
        "id").sortWithinPartitions("id")
    ordered.mapInArrow(encode, "part int, first long, doc_ids array<long>, lengths array<long>, " + ", ".join(
        f"{c} binary" for c in _BLOCK_COLUMNS)).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents in token files: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids_crc32`` and ``ids``."""
    segments = spark.read.parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zlib
        for batch in batches:
            for row in range(batch.num_rows):
                own = {c: batch.column(c)[row] for c in batch.schema.names}
                lengths = own["lengths"].values.to_numpy()
                ends = np.cumsum(lengths)
                ids = memoryview(unpack_ids({c: own[c].as_py() for c in _BLOCK_COLUMNS}, int(ends[-1])).tobytes())
                cuts = [ids[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), lengths.tolist())]
                columns = [own["doc_ids"].values, pa.array(np.full(len(ends), own["part"].as_py(), np.int32)),
                           pa.array(own["first"].as_py() + ends - lengths), pa.array(lengths),
                           pa.array([zlib.crc32(c) for c in cuts], pa.int64())]
                if with_ids:
                    columns.append(pa.array([bytes(c) for c in cuts], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "part", "start", "n_tokens", "ids_crc32", *["ids"] * with_ids]
    docs = segments.mapInArrow(decode, "doc_id long, part int, start long, n_tokens long, ids_crc32 long"
                               + ", ids binary" * with_ids)
    # One row per written part, so the table stays small.
    sizes = segments.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    joined = docs.join(F.broadcast(bases), "part").withColumn("start", F.col("start") + F.col("base"))
    return joined.select([c for c in names if c != "part"])


def run_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as token files and return each document's place and checksum as read back from them."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), tokenizer_file(tokenizer_dir, "byte_bpe_50k.json"), path)
    return read_token_files(spark, path, with_ids=False)
