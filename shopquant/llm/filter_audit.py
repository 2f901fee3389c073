"""What each filter of a chain removes, in every order the filters could run in.

Every document passes or fails each filter.  The documents of a part (such as a
language) are counted by which filters they fail, a table of 2 x 2 x ... cells.
All figures of all orders are contractions of that tensor: at each step, every axis
is taken at "pass", at "fail", or summed over.  So the documents are read once,
whatever the number of orders.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shopquant.session import materialized
from shopquant.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
ALL, PASS, FAIL = (1, 1), (1, 0), (0, 1)
FIGURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def repeats_text(docs: DataFrame, id_col: str, text_col: str, name: str) -> DataFrame:
    """Put whether a row with a smaller id has the same text in the text's place; null and empty texts are the same.

    A row without an id repeats nothing.  Texts are compared by the first 128 bits of
    their SHA-256.  The join is on text and id, so a text with many copies is spread.
    """
    digest = F.substring(F.unhex(F.sha2(F.coalesce(text_col, F.lit("")), 256)), 1, 16)
    marked = materialized(docs.withColumn("__text", digest).drop(text_col), "text-digests")
    first = marked.groupBy("__text").agg(F.min(id_col).alias("__first")).withColumnRenamed("__text", "__same")
    joined = marked.join(first, (F.col("__text") == F.col("__same")) & (F.col(id_col) == F.col("__first")), "left")
    return joined.withColumn(name, F.col("__first").isNull() & F.col(id_col).isNotNull()).drop("__text", "__same", "__first")


def contract(cells: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Sums of the cells that each row of ``sides`` (filter, pass/fail) selects."""
    axes = list(range(cells.ndim))
    operands = [x for axis in axes for x in (sides[:, axis], [cells.ndim, axis])]
    return np.einsum(cells, axes, *operands, [cells.ndim], optimize="greedy")


def audit_orders(counts: np.ndarray, good: np.ndarray, toxic: np.ndarray, names: str) -> pd.DataFrame:
    """All figures of every order and step from the pass/fail tensors of a part's documents."""
    filters = len(names)
    orders = list(permutations(range(filters)))
    steps = [(order, step) for order in orders for step in range(filters)]

    def sides(before: tuple, own: tuple, after: tuple) -> np.ndarray:
        """Which side of each axis counts, by whether the filter runs before, at or after the step."""
        out = np.empty((len(steps), filters, 2), np.int64)
        for row, (order, step) in zip(out, steps):
            row[list(order[:step])], row[order[step]], row[list(order[step + 1:])] = before, own, after
        return out

    removes = sides(PASS, FAIL, ALL)
    removed = contract(counts, removes)
    own = np.array([order[step] for order, step in steps])
    return pd.DataFrame({
        "filter_order": ["".join(names[f] for f in order) for order, _ in steps],
        "step": [step + 1 for _, step in steps],
        "kept": contract(counts, sides(PASS, PASS, ALL)), "removed": removed,
        "redundant": contract(counts, sides(ALL, FAIL, ALL)) - removed,
        "unique_fails": contract(counts, sides(PASS, FAIL, PASS)),
        "good_lost": contract(good, removes), "toxic_lost": contract(toxic, removes),
        "shapley": np.bincount(own, removed, filters).astype(np.int64)[own]})


def audit_filters(docs: DataFrame, failures: dict[str, Column], *, part: Column, good: Column, toxic: Column) -> DataFrame:
    """One row per part, order of the filters and step, with the step's figures.

    ``failures`` maps one-letter filter names to conditions; null counts as passing.
    There are as many orders as permutations, so this is meant for up to seven
    filters.  ``kept`` are the documents left after the step, ``removed`` those it
    takes out, ``redundant`` those failing its filter that an earlier one took,
    ``unique_fails`` those failing no other filter, ``good_lost`` and ``toxic_lost``
    the removed ones where ``good`` or ``toxic`` holds, and ``shapley`` what the
    step's filter removes summed over all orders.  Parts are told apart as text, null
    counting as empty; without documents there are no rows.
    """
    names = "".join(failures)
    shape = (2,) * len(names)
    cell = sum((F.coalesce(failed, F.lit(False)).cast("int") * 2 ** (len(names) - 1 - i)
                for i, failed in enumerate(failures.values())), F.lit(0))
    cells = docs.groupBy(F.coalesce(part.cast("string"), F.lit("")).alias("part"), cell.alias("cell")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(good).alias("good"), F.count_if(toxic).alias("toxic"))

    def audit(own: pd.DataFrame) -> pd.DataFrame:
        tensors = []
        for column in ("n", "good", "toxic"):
            tensor = np.zeros(2 ** len(names), np.int64)
            tensor[own["cell"]] = own[column]
            tensors.append(tensor.reshape(shape))
        found = audit_orders(*tensors, names)
        found.insert(0, "part", own["part"].iloc[0])
        return found

    return cells.groupBy("part").applyInPandas(
        audit, "part string, filter_order string, step int, " + ", ".join(f"{f} long" for f in FIGURES))


def text_failures(text: Column) -> dict[str, Column]:
    """Failure conditions on a text: short, repetitive, many capitals, mark-up signs."""
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    return {"A": F.size(words) < 200,
            "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * F.char_length(F.regexp_replace(text, "[^A-Z]+", "")) > 3 * F.char_length(text),
            "D": text.rlike("[#$%&*|]")}


def run_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit five text filters on every language of the folder's documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    tests = text_failures(F.col("text"))
    # Texts are read once, and only their flags and digests go on.
    flagged = repeats_text(docs.withColumns(tests), "doc_id", "text", "E").join(labels, "doc_id", "left")
    return audit_filters(flagged, {f: F.col(f) for f in "ABCDE"}, part=F.col("lang"), good=F.col("good"), toxic=F.col("toxic"))
