"""Token counts of whole texts under a SentencePiece model.

A text's count is the sum over its pre-tokens (a word with the spaces before it),
since no piece of the model spans the end of a word and a later space.  Counts
are looked up inside the map tasks in two tiers: a compact table of the corpus's
frequent pre-tokens, sent to every worker once, and each worker's own memory of
the rarer ones it has encoded.  Pre-tokens are never shuffled.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shopquant.llm.encoding import read_bytes, tokenizer_file
from shopquant.sources.tables import read_table

FREQUENT = 5_000            # entries of the table sent to the workers
TRACKED = 20_000            # entries of each sketch it is found with
LONGEST_FREQUENT = 32       # characters
MERGE_GROUPS = 64           # sketches merged before the last merge
#: Pre-tokens a worker remembers before it starts anew; about 60 MB.
REMEMBERED = 500_000
SPACE_MARK = "▁"       # stands for a space inside the model's pieces
PRE_TOKEN = re.compile(" +[^ ]*")


class PieceCounter:
    """Counts the tokens of texts with a SentencePiece model given as its file's bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        self._model = SentencePieceProcessor(model_proto=model)
        pieces = map(self._model.id_to_piece, range(self._model.get_piece_size()))
        # Spaces may only start a piece, and stay as they are written.
        self._by_word = (not any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", p) for p in pieces)
                         and len(self._model.encode("a  b")) > len(self._model.encode("a b")) - 1
                         and self._model.encode("  a") != self._model.encode("a"))
        self._known: dict[str, int] = {}

    def lengths(self, pre_tokens: list[str]) -> dict[str, int]:
        """Tokens of each pre-token; its first space is the one the model itself adds to a text."""
        found = self._model.encode([p[1:] for p in pre_tokens], num_threads=1)
        # A lone space is an empty text to the model, so it is counted behind a letter.
        alone = len(self._model.encode("a ")) - len(self._model.encode("a"))
        return {p: len(ids) if len(p) > 1 else alone for p, ids in zip(pre_tokens, found)}

    def count(self, text: str, frequent: dict[str, int]) -> int:
        if not text:
            return 0
        if not self._by_word:
            return len(self._model.encode(text))
        known = self._known
        pre_tokens = PRE_TOKEN.findall(" " + text.replace(SPACE_MARK, " "))
        rare = [p for p in pre_tokens if p not in frequent]
        new = [p for p in rare if p not in known]
        if new:
            if len(known) > REMEMBERED:
                known.clear()
                new = rare
            known.update(self.lengths(list(dict.fromkeys(new))))
        if len(rare) == len(pre_tokens):
            return sum([known[p] for p in rare])
        return sum([frequent[p] for p in pre_tokens if p in frequent]) + sum([known[p] for p in rare])


@lru_cache(maxsize=2)
def piece_counter(model: bytes) -> PieceCounter:
    """One counter per Python worker, kept over its tasks."""
    return PieceCounter(model)


def frequent_words(texts: DataFrame, text_col: str) -> list[str]:
    """The most frequent words over all texts, by mergeable sketches.

    Only sketches of bounded size leave the tasks.  The list speeds counting up
    and has no influence on the counts.
    """
    words = texts.select(F.explode(F.split(text_col, " ")).alias("w")).where(
        F.char_length("w").between(1, LONGEST_FREQUENT))
    sketches = words.groupBy(F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("g")).agg(
        F.expr(f"approx_top_k_accumulate(w, {TRACKED})").alias("s"))
    # Grouped by a constant, since an empty task's sketch could not be merged.
    top = sketches.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(s, {TRACKED}), {FREQUENT})").alias("top"))
    return [r["item"] for row in top.collect() for r in row["top"] or []]


def token_count(text: Column, model: bytes, frequent: dict[str, int]) -> Column:
    """Tokens of a text column; null counts as empty.  ``frequent`` holds known pre-token lengths."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = piece_counter(model)
        return pd.Series([counter.count(t or "", frequent) for t in texts], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, model_file: str, *, text_col: str = "text", limit: int = 4096) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` to every row of ``docs``.

    Begin, end and other special tokens are not counted.  Null and empty texts
    have no bytes and no tokens.  Columns of these names are replaced; all others
    and repeated rows stay.
    """
    model = read_bytes(model_file)
    frequent = PieceCounter(model).lengths([" " + w for w in frequent_words(docs, text_col)
                                            if SPACE_MARK not in w])
    return (docs.withColumn("n_tokens", token_count(F.col(text_col), model, frequent))
            .withColumn("n_bytes", F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def run_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 4,096-token context."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_file(tokenizer_dir, "piece_bpe_32k.model")).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit")
