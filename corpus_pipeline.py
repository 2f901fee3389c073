"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps; its result
is written as Parquet and read back as the next stage's documents.  All stages but
the last return the columns they were given, whatever their names.  Null texts count
as empty, and rows with equal ids are documents of their own, except that near
duplicates leave only one row of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopquant.llm.decontaminate import drop_contaminated
from shopquant.llm.encoding import tokenizer_file
from shopquant.llm.line_dedup import drop_common_lines
from shopquant.llm.packing import pack_documents
from shopquant.llm.simhash import drop_near_duplicates
from shopquant.llm.toxicity import score_toxicity
from shopquant.session import materialized
from shopquant.sources.tables import read_table


def _set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but the id and text in one, where no result column can replace them."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("__own"))


def _restore(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from what a stage made of its ``_set_aside`` form."""
    return found.select(*[F.col("text") if c == "text" else F.col(f"__own.`{c}`") for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity lexicon, fitted on the folder's labels, doesn't flag."""
    scored = score_toxicity(_set_aside(docs), read_table(spark, data_dir, "labels"))
    return _restore(scored.where(F.col("predicted") == 0), docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share; a null text becomes an empty one."""
    return _restore(drop_common_lines(_set_aside(docs)), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the folder's benchmark."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids in sequences of 2,048."""
    return pack_documents(docs, tokenizer_file(None, "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
