"""Documents that contain passages of an evaluation benchmark, small edits included.

A passage of m characters with at most e edits shares at least ``m + 1 - q * (e + 1)``
of its character sequences of length q with the original, and they all lie near one
diagonal of the comparison of document and passage.  So shared sequences are counted
in overlapping bands of diagonals; bands that reach the number are aligned exactly.

Each item is a passage, and so is every part of ``PART`` characters, half a part
apart.  So a document that quotes only some of an item is found too: an exact quote
of one and a half parts always holds a whole part.

The benchmark is sent to the tasks in blocks of bounded size, and every document is
compared with every block where it lies, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shopquant.sources.tables import read_table

Q = 12                      # characters in a sequence
EDITS = 0.05                # edits allowed per character of a passage
PART = 80                   # characters in a part of an item
BLOCK_CHARS = 1_300_000     # characters of benchmark text in a block; its parts hold them twice more
SLICE_CHARS = 1 << 20       # characters hashed at a time
FILTER_BITS = 22
OUTSIDE = 0xFFFFFFFE        # equals no character
MULTIPLIER = 0x9E3779B97F4A7C15
MATCH = "array<struct<item_id: long, first_word: int, n_words: int, edits: int>>"


def fold(text: str) -> str:
    """Text in lower case with single spaces, so layout and capitals count for nothing."""
    return " ".join(text.lower().split())


def _characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def _hashes(chars: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of Q characters."""
    if len(chars) < Q:
        return np.empty(0, np.uint64)
    out, size = chars.astype(np.uint64), 1
    parts = []
    for bit in range(Q.bit_length()):               # runs of 1, 2, 4, ... characters, joined as Q needs
        if Q >> bit & 1:
            parts.append((size, out))
        power = np.uint64(pow(MULTIPLIER, size, 1 << 64))
        out = out[:-size] * power + out[size:] if len(out) > size else out[:0]
        size *= 2
    n, total, done = len(chars) - Q + 1, np.zeros(len(chars) - Q + 1, np.uint64), 0
    for size, part in parts:
        total = total * np.uint64(pow(MULTIPLIER, size, 1 << 64)) + part[done:done + n]
        done += size
    return total ^ (total >> np.uint64(29))


def align(passage: np.ndarray, text: np.ndarray, band: int, begin: int | None = None) -> tuple[int, int]:
    """Fewest edits between ``passage`` and any part of ``text``, and where that part ends.

    With ``begin`` the part must begin at that place.

    Only alignments whose diagonal stays within the first ``band`` places of
    ``text`` are tried.
    """
    size = band + 1
    padded = np.concatenate([text, np.full(max(0, len(passage) + size - len(text)), 0xFFFFFFFF, np.uint32)])
    steps = np.arange(size)
    cost = np.zeros(size, np.int64) if begin is None else np.where(steps < begin, len(passage), steps - begin)
    for i, char in enumerate(passage):
        moved = cost + (padded[i:i + size] != char)
        moved[:-1] = np.minimum(moved[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(moved - steps) + steps
    best = int(cost.argmin())
    return int(cost[best]), min(len(text), len(passage) + best)


class Passages:
    """A block of benchmark items and their parts, indexed by their character sequences."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(i, fold(t)) for i, t in items]
        self.items = [(i, t) for i, t in self.items if len(t) >= Q]
        self.whole = list(range(len(self.items)))       # the item each passage belongs to
        self.offsets = [0] * len(self.items)
        for k, (i, t) in enumerate(self.items[:]):
            for at in [*range(0, len(t) - PART, PART // 2), len(t) - PART] if len(t) > PART else ():
                self.items.append((i, t[at:at + PART]))
                self.whole.append(k)
                self.offsets.append(at)
        sizes = np.array([len(t) for _, t in self.items], np.int64)
        # No more edits than leave one shared sequence.
        self.edits = np.minimum((EDITS * sizes).astype(np.int64), sizes // Q - 1)
        self.shared = sizes + 1 - Q * (self.edits + 1)
        found = [_hashes(_characters(t)) for _, t in self.items]
        hashes = np.concatenate([*found, np.empty(0, np.uint64)])
        owner = np.repeat(np.arange(len(found)), [len(h) for h in found])
        place = np.concatenate([*(np.arange(len(h)) for h in found), np.empty(0, np.int64)]).astype(np.int64)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owner, self.place = hashes[order], owner[order], place[order]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def _shared_places(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``text`` whose sequence some item has, with the sequence's hash."""
        places, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        for at in range(0, len(text), SLICE_CHARS):
            own = _hashes(_characters(text[at:at + SLICE_CHARS + Q - 1]))
            maybe = np.flatnonzero(self.filter[own >> np.uint64(64 - FILTER_BITS)])
            near = np.searchsorted(self.hashes, own[maybe])
            near[near == len(self.hashes)] = 0
            maybe = maybe[self.hashes[near] == own[maybe]]
            places.append(maybe + at)
            hashes.append(own[maybe])
        return np.concatenate(places), np.concatenate(hashes)

    def _bands(self, places: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Items and first diagonals of the bands that hold enough shared sequences."""
        low, high = np.searchsorted(self.hashes, hashes), np.searchsorted(self.hashes, hashes, "right")
        times = high - low
        at = np.repeat(low - np.r_[0, np.cumsum(times)[:-1]], times) + np.arange(times.sum())
        item = self.owner[at]
        diagonal = np.repeat(places, times) - self.place[at]
        # Bands begin every ``edits + 1`` diagonals and are ``2 * edits + 1`` wide, so ``edits + 1`` neighbours share one.
        step = self.edits[item] + 1
        band = diagonal // step
        both = diagonal - band * step < self.edits[item]
        items, bands = np.r_[item, item[both]], np.r_[band, band[both] - 1]
        # A sequence that an item repeats counts once per place in the document.
        rows = np.unique(np.column_stack([items, bands, np.r_[np.repeat(places, times), np.repeat(places, times)[both]]]), axis=0)
        found, counts = np.unique(rows[:, :2], axis=0, return_counts=True)
        for i, b in found[counts >= self.shared[found[:, 0]]]:
            yield int(i), int(b * (self.edits[i] + 1))

    def _best(self, text: str, item: int, diagonals: list[int]) -> tuple[int, int, int] | None:
        """Start, end and edits of the item's closest match, the first of equals."""
        passage = self.items[item][1]
        start = text.find(passage)
        if start >= 0:
            return start, start + len(passage), 0
        best, wide = None, int(self.edits[item])
        own = _characters(passage)
        for first in diagonals:
            begin = first - wide
            if begin < -len(passage):
                continue                            # the band lies wholly before the text
            # Room before the text's start stands for characters of the passage that are missing there.
            room = np.full(max(0, -begin), OUTSIDE, np.uint32)
            part = np.concatenate([room, _characters(text[max(0, begin):max(0, first + len(passage) + 4 * wide + 1)])])
            edits, end = align(own, part, 4 * wide)
            if edits <= wide and (best is None or edits < best[2]):
                # The same alignment from the end finds where the part begins.
                tail = part[max(0, end - len(passage) - wide):end][::-1]
                _, back = align(own[::-1], np.concatenate([np.zeros(wide, np.uint32), tail]), 2 * wide, wide)
                best = max(0, begin + end - (back - wide)), begin + end, edits
        return best

    def _quote(self, text: str, item: int, found: dict[int, list[int]]) -> tuple[int, int, int] | None:
        """Start, end and edits of the longest stretch of the item's parts in ``text``."""
        best: tuple[int, int, int, int] | None = None
        run: tuple[int, int, int, int] | None = None    # start and end in the text, start in the item, edits at most
        last = 0
        for part in sorted(found):
            if not (match := self._best(text, part, found[part])):
                continue
            start, end, edits = match
            at = self.offsets[part]
            if run and part == last + 1 and abs(start - run[0] - (at - run[2])) <= run[3] + edits:
                run = run[0], end, run[2], run[3] + edits
            else:
                run = start, end, at, edits
            last = part
            if best is None or run[1] - run[0] > best[1] - best[0]:
                best = (*run[:3], run[3])
                until = at + PART
        if best is None:
            return None
        start, end, at, most = best
        whole = self.items[item][1]
        room = np.zeros(most, np.uint32)
        edits, _ = align(_characters(whole[at:until]), np.concatenate([room, _characters(text[start:end])]), 2 * most, most)
        # The quote goes on by the whole words that agree on either side.
        left, right = start, end
        while left and at and text[left - 1] == whole[at - 1]:
            left, at = left - 1, at - 1
        while right < len(text) and until < len(whole) and text[right] == whole[until]:
            right, until = right + 1, until + 1
        if at and left < start and (left and text[left - 1] != " " or whole[at - 1] != " "):
            left = text.find(" ", left, start) + 1 or start
        if until < len(whole) and right > end and (text[right:right + 1].strip() or whole[until] != " "):
            right = max(text.rfind(" ", end, right), end)
        return left, right, edits

    def find(self, text: str, places: np.ndarray, hashes: np.ndarray) -> list[dict[str, int]]:
        bands: dict[int, dict[int, list[int]]] = {}
        for passage, first in self._bands(places, hashes):
            bands.setdefault(self.whole[passage], {}).setdefault(passage, []).append(first)
        out = []
        for item, found in bands.items():
            match = self._best(text, item, found.pop(item)) if item in found else None
            if match := match or self._quote(text, item, found):
                start, end, edits = match
                first = text.count(" ", 0, start)
                out.append({"item_id": self.items[item][0], "first_word": first,
                            "n_words": text.count(" ", start, end) + 1, "edits": edits})
        return out

    def search(self, texts: list[str]) -> list[list[dict[str, int]]]:
        """Matches of the block's items in each text."""
        if not self.items:
            return [[] for _ in texts]
        folded = [fold(t) for t in texts]
        out: list[list[dict[str, int]]] = []
        first = 0
        least = int(self.shared.min())
        while first < len(folded):                  # short texts are hashed together
            last, size = first, 0
            while last < len(folded) and (last == first or size + len(folded[last]) < SLICE_CHARS):
                size += len(folded[last]) + 1
                last += 1
            starts = np.cumsum([0, *(len(t) + 1 for t in folded[first:last])])
            places, hashes = self._shared_places("\0".join(folded[first:last]))
            cuts = np.searchsorted(places, starts)
            for k, text in enumerate(folded[first:last]):
                own = slice(cuts[k], cuts[k + 1])
                enough = cuts[k + 1] - cuts[k] >= least
                out.append(self.find(text, places[own] - starts[k], hashes[own]) if enough else [])
            first = last
        return out


def benchmark_blocks(benchmark: DataFrame, *, id_col: str = "item_id", text_col: str = "text") -> Iterator[Passages]:
    """The benchmark's items in blocks of about ``BLOCK_CHARS`` characters, one at a time."""
    items = benchmark.select(F.col(id_col).cast("long").alias("i"), F.col(text_col).alias("t")).where("i is not null and t is not null")
    chars = items.agg(F.coalesce(F.sum(F.char_length("t")), F.lit(0))).first()[0]
    blocks = chars // BLOCK_CHARS + 1
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("i", "t"), F.lit(blocks)) == block).distinct()
        yield Passages([(r["i"], r["t"]) for r in own.sort("i", "t").collect()])


def matches(text: Column, passages: Passages) -> Column:
    """Matches of a block's items in a text column; null texts have none."""

    @F.pandas_udf(MATCH)
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series(passages.search([t or "" for t in texts]), dtype="object")

    return search(text)


def add_matches(docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text", name: str = "matches") -> DataFrame:
    """Add the benchmark passages found in each text as an array of ``(item_id, first_word, n_words, edits)``.

    Words are separated by white space and counted from 0.  Each item is reported
    once per text, where it matches best; if only parts of it do, with their longest
    stretch, which may reach a few characters past the quote, counted as edits.  Items shorter than ``Q`` characters are
    too common to tell anything and match nothing.  Null and empty texts have no
    matches; all rows and other columns of ``docs`` stay.
    """
    found = [matches(F.col(text_col), block) for block in benchmark_blocks(benchmark)]
    return docs.withColumn(name, F.concat(*found))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text") -> DataFrame:
    """The documents that hold no passage of the benchmark."""
    return add_matches(docs, benchmark, text_col=text_col, name="__matches").where(F.size("__matches") == 0).select(
        *[f"`{c}`" for c in docs.columns])


def run_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage and its place."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = add_matches(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("matches").alias("m")).select("doc_id", "m.*")
