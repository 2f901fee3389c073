"""Removal of lines that many documents share, such as menus, notices and licences.

Lines are compared by their key: the line without ASCII white space at its ends,
A-Z counted as a-z.  The keys' 64-bit hashes are counted once per document, and
lines whose hash reaches the threshold leave every document.  Only hashes are
exploded and shuffled; texts are joined once with the positions to drop.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shopquant.session import materialized
from shopquant.sources.tables import read_table

SPACE = " \t\n\v\f\r"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other letters as they are."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def drop_common_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                      min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Remove from every text the lines whose key occurs in at least ``min_docs`` rows of ``docs``.

    Keys shorter than ``min_chars`` characters always stay.  Adds ``n_lines`` (before
    dropping) and ``n_dropped``, replacing columns of these names.  A null or
    empty text is one empty line and becomes an empty text.  Every row counts as
    a document, so repeated rows count and are returned as often as they appear.
    """
    digest = F.xxhash64(F.col(text_col))
    empty = F.lit(None).cast("long")
    keys = F.transform(F.split(F.coalesce(lower_ascii(F.col(text_col)), F.lit("")), "\n", -1),
                       lambda line: F.when(F.char_length(F.btrim(line, F.lit(SPACE))) >= min_chars,
                                           F.xxhash64(F.btrim(line, F.lit(SPACE)))).otherwise(empty))
    hashed = materialized(docs.select(F.col(id_col).alias("__id"), digest.alias("__text"), keys.alias("__keys")),
                          "line-hashes")
    common = materialized(
        hashed.select(F.explode(F.array_distinct("__keys")).alias("__key")).where("__key is not null")
        .groupBy("__key").count().where(F.col("count") >= min_docs).select("__key"), "common-lines")
    # Rows alike in id and text share one entry.
    drops = (hashed.select("__id", "__text", F.posexplode("__keys").alias("__at", "__key"))
             .join(common, "__key").groupBy("__id", "__text").agg(F.collect_set("__at").alias("__drop")))
    marked = docs.withColumn("__hash", digest)
    joined = marked.join(drops, marked[id_col].eqNullSafe(drops["__id"]) & (F.col("__hash") == F.col("__text")), "left")
    split = joined.withColumn("__lines", _lines(F.col(text_col)))
    stay = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), "__drop")
    # __lines is used more than once, so Spark splits each text once and not once per line.
    kept = F.when(F.col("__drop").isNull(), F.coalesce(F.col(text_col), F.lit(""))).when(
        F.size("__lines") > 0, F.array_join(F.transform(stay, lambda at: F.get("__lines", at)), "\n"))
    return split.select(*[kept.alias(c) if c == text_col else F.col(c) for c in docs.columns
                          if c not in ("n_lines", "n_dropped")],
                        F.size("__lines").cast("long").alias("n_lines"),
                        F.coalesce(F.size("__drop"), F.lit(0)).cast("long").alias("n_dropped"))


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before and dropped per document, with the remaining text's checksum."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
