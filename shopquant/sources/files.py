"""CSV and TSV dialects of the platform's files.

``EXACT_CSV`` writes text so that it reads back unchanged: fields are quoted
with ``"`` and a quote inside is doubled (so ``\\""`` in review text stays one
field), leading and trailing spaces are kept, an empty string stays empty and a
null is written as two U+FFFF, which no text holds.  Files may hold line breaks inside quoted fields, so
they are read with ``multiLine``; each file is then read by one task, which is
why writers cap the rows per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T

NULL_MARK = "\uffff\uffff"

EXACT_CSV_WRITE = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": NULL_MARK,
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
EXACT_CSV_READ = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": NULL_MARK, "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE", "pathGlobFilter": "*.csv",
}
DEFAULT_MAX_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, *, partition_by: list[str] | None = None,
              mode: str = "errorifexists", max_rows_per_file: int = DEFAULT_MAX_ROWS_PER_FILE) -> None:
    """Write CSV with a header in the exact dialect (no index column).  By default
    the target must not exist yet; nothing already there is removed."""
    w = df.write.mode(mode).options(**EXACT_CSV_WRITE).option("maxRecordsPerFile", max_rows_per_file)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files of a folder (recursively, ``*.csv`` only) written in the exact dialect."""
    return spark.read.schema(schema).options(**EXACT_CSV_READ).csv(path)


def read_symbol_file(spark: SparkSession, path: str) -> DataFrame:
    """A ticker list file (one symbol per line) as ``(line_no, line)`` rows, with
    ``line_no`` ordering the lines of the file (see :func:`read_text_lines`)."""
    return read_text_lines(spark, path).select("line_no", "line")


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file or folder with a header and inferred column types (an extra pass
    over the data; prefer an explicit schema for recurring jobs)."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as ``(file_name, line_no, line)``.

    ``line_no`` increases with the position of the line in its file (the byte
    offset of the file split, then the position inside the split); it orders a
    file's lines but is not dense.  The first line of a file has the smallest
    ``line_no``.  Files are split across tasks like any text source.
    """
    from pyspark.sql import functions as F
    raw = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("__pos"),
        F.col("value").alias("line"))
    return raw.select("file_name", (F.col("__block") * F.lit(1 << 24) + F.col("__pos")).alias("line_no"), "line")
