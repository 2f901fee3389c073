"""Near-duplicate documents by 64-bit similarity fingerprints.

A text's fingerprint sets a bit when more than half of its shingle hashes set
it, so texts sharing most shingles differ in few bits.  Two fingerprints link
when they differ in at most ``max_bits`` bits, and documents connected by links
form one group.

Finding the links without comparing all pairs:

* The 64 bits are cut into segments of two bits, and a fingerprint is embedded
  as the vector of its segments' bit counts.  The Manhattan distance of two
  vectors is never more than the number of differing bits.
* The segments are dealt to ``max_bits // 2 + 1`` parts.  Two linked fingerprints
  differ by at most one bit in one of the parts, so there their count vectors lie
  within Manhattan distance one.  Each part is a grid of count vectors; a
  fingerprint is entered in its own cell and in every cell one count above it,
  so each such pair meets in a cell.
* Inside a cell the fingerprints are compared bit by bit.  A cell reports a tree
  of links, not every pair, so a large group of near copies stays small.

Equal fingerprints are folded into one before the search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shopquant.operators.components import connected_components
from shopquant.session import materialized
from shopquant.sources.tables import read_table

HASH_SEED = 42
SEGMENTS = 32            # of two bits each
SMALL_CELL = 32          # up to this size a cell is compared by shifting, above it by search


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The fingerprint of a UTF-8 text as an unsigned number; 0 without words.

    Words are separated by ASCII white space and A-Z counts as a-z.  A text with
    fewer words than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, HASH_SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of a text column, as the signed long with the same bits."""

    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        out = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(out.view(np.int64))

    return signed(text.cast("binary"))


def _cells(fp: Column, max_bits: int) -> Column:
    """The grid cells of a fingerprint: per part its own count vector and those one above."""
    low, ones = F.lit(0x5555555555555555), fp
    high = F.shiftrightunsigned(ones, 1).bitwiseAND(low)
    even = ones.bitwiseAND(low)
    # Two-bit counts of all segments, without a carry between them.
    counts = even.bitwiseXOR(high).bitwiseOR(F.shiftleft(even.bitwiseAND(high), 1))
    parts = max_bits // 2 + 1
    cells = []
    for part in range(parts):
        own = range(part * SEGMENTS // parts, (part + 1) * SEGMENTS // parts)
        mask = sum(3 << 2 * s for s in own)
        vector = counts.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))
        cells.append(F.struct(F.lit(part).alias("part"), vector.alias("cell")))
        for s in own:
            count = F.shiftrightunsigned(counts, 2 * s).bitwiseAND(F.lit(3))
            step = F.when(count == 0, F.lit(1)).when(count == 1, F.lit(3)).cast("long")
            cells.append(F.when(step.isNotNull(), F.struct(
                F.lit(part).alias("part"), vector.bitwiseXOR(F.shiftleft(step, 2 * s)).alias("cell"))))
    return F.filter(F.array(*cells), lambda c: c.isNotNull())


def _tree(members: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected within one cell, each from a member to its group's first."""
    left = members
    while len(left) > 1:
        root, left = left[0], left[1:]
        reach = [root]
        while reach and len(left):
            near = np.bitwise_count(left ^ reach.pop()) <= max_bits
            if near.any():
                found, left = left[near], left[~near]
                reach.extend(found)
                yield found, np.full(len(found), root)


def _links(part: np.ndarray, cell: np.ndarray, fp: np.ndarray, max_bits: int) -> Iterator[pd.DataFrame]:
    """Links within each cell; rows are sorted by cell and every cell is complete."""
    if len(fp) < 2:
        return
    starts = np.flatnonzero(np.r_[True, (cell[1:] != cell[:-1]) | (part[1:] != part[:-1])])
    sizes = np.diff(np.r_[starts, len(fp)])
    found = []
    group = np.repeat(np.arange(len(starts)), sizes)
    small = (sizes[group] > 1) & (sizes[group] <= SMALL_CELL)
    g, f = group[small], fp[small]
    for shift in range(1, SMALL_CELL):
        at = np.flatnonzero(g[shift:] == g[:-shift])
        if not len(at):
            break
        at = at[np.bitwise_count(f[at] ^ f[at + shift]) <= max_bits]
        found.append((f[at], f[at + shift]))
    for i in np.flatnonzero(sizes > SMALL_CELL):
        found.extend(_tree(fp[starts[i]:starts[i] + sizes[i]], max_bits))
    if any(len(x) for x, _ in found):
        yield pd.DataFrame({"a": np.concatenate([x for x, _ in found]).view(np.int64),
                            "b": np.concatenate([y for _, y in found]).view(np.int64)})


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` connecting all fingerprints within ``max_bits`` bits of each other.

    ``prints`` has one row per different fingerprint ``fp``.  A cell returns links
    that connect its members, not all pairs of them.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None         # the last cell of a batch may go on in the next one
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            part, cell, fp = (rows[c].to_numpy() for c in ("part", "cell", "fp"))
            if not len(fp):
                continue
            last = np.flatnonzero((cell != cell[-1]) | (part != part[-1]))
            cut = int(last[-1]) + 1 if len(last) else 0
            yield from _links(part[:cut], cell[:cut], fp[:cut].view(np.uint64), max_bits)
            rest = rows.iloc[cut:]
        if rest is not None:
            yield from _links(*(rest[c].to_numpy() for c in ("part", "cell")),
                              rest["fp"].to_numpy().view(np.uint64), max_bits)

    entries = prints.select("fp", F.explode(_cells(F.col("fp"), max_bits)).alias("at")).select(
        "at.part", "at.cell", "fp")
    return (entries.repartition("part", "cell").sortWithinPartitions("part", "cell")
            .mapInPandas(search, "a long, b long").where("a != b").distinct())


def near_duplicate_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``fp`` (signed long), ``component`` and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the document's own
    included; ``component`` is the group's smallest fingerprint.  Null and empty
    texts have fingerprint 0 and link like any other.  Repeated rows are kept.  A
    null id never names a group; a group with only null ids has a null
    ``component_id``.
    """
    prints = materialized(docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
        fingerprint_column(F.col(text_col), shingle_words).alias("fp")), "fingerprints")
    first = materialized(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprint-firsts")
    groups = connected_components(fingerprint_links(first.select("fp"), max_bits), "a", "b")
    grouped = first.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = materialized(grouped.join(smallest, "component").select("fp", "component", "component_id"),
                         "fingerprint-groups")
    return prints.join(names, "fp").select("doc_id", "text_hash", "fp", "component", "component_id")


def drop_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    A row with a null id stays only if its whole group has none.  Of repeated rows
    and of different rows with one id and text, one stays.
    """
    groups = near_duplicate_groups(docs, id_col=id_col, text_col=text_col,
                                   shingle_words=shingle_words, max_bits=max_bits)
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    keepers = materialized(groups.groupBy("component").agg(F.min(row).alias("row")).select(
        F.col("row.doc_id").alias("__id"), F.col("row.text_hash").alias("__text")), "near-duplicate-keepers")
    marked = docs.withColumn("__hash", F.xxhash64(text_col))
    chosen = marked.join(keepers, marked[id_col].eqNullSafe(keepers["__id"]) & (F.col("__hash") == F.col("__text")),
                         "left_semi")
    rows = groups.join(keepers, groups["doc_id"].eqNullSafe(keepers["__id"]) & (F.col("text_hash") == F.col("__text")),
                       "left_semi").count()
    if rows > keepers.count():              # only repeated rows need to be brought together
        chosen = chosen.dropDuplicates([id_col, "__hash"])
    return chosen.drop("__hash")


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the corpus."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
