"""Packing documents into training sequences of a fixed number of tokens.

Documents become pieces of at most ``capacity`` tokens; only longer documents are
cut.  How the pieces are combined depends on their lengths alone, and there are
at most ``capacity`` different lengths.  So Spark counts the pieces per length,
the plan is found on those counts (a table of bounded size, however large the
corpus), and Spark then gives every piece its place by its number among the
pieces of its length.

The plan is found by bin completion: take the largest piece left, find the sets
of pieces that fill the rest of its sequence, and branch over them, least waste first.
A branch ends when it has wasted more room than a plan better than the best one
known may waste.  The first plan known is a best-fit packing; the search stops
when a plan needs no more sequences than the sum of the lengths demands.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from shopquant.llm.encoding import token_ids, tokenizer_file
from shopquant.session import materialized
from shopquant.sources.tables import read_table

#: Steps the search may take.  They bound the time spent on a better plan than best fit, never what is packed.
SEARCH_STEPS = 2_000_000
#: Fillings of a sequence that the first search branches over.
FILLINGS = 16

Plan = list[tuple[tuple[int, ...], int]]         # lengths in one sequence, and how many sequences like it


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Largest pieces first, each into the fullest sequence that still has room."""
    open_rooms: list[int] = []                   # different rooms left, ascending
    groups: dict[int, Counter] = {}              # room left -> sequences of each kind

    def add(room: int, kind: tuple[int, ...], copies: int) -> None:
        if room not in groups:
            groups[room] = Counter()
            insort(open_rooms, room)
        groups[room][kind] += copies

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(open_rooms, length)
            if at == len(open_rooms):
                room, kind, copies = capacity, (), left
            else:
                room = open_rooms[at]
                kind, copies = groups[room].popitem()
                if not groups[room]:
                    del groups[room], open_rooms[at]
            each = min(room // length, left)
            use = min(copies, left // each)
            add(room - each * length, kind + (length,) * each, use)
            if kind and copies > use:
                add(room, kind, copies - use)
            left -= use * each
    return [(kind, n) for kinds in groups.values() for kind, n in kinds.items()]


def dominated(chosen: tuple[int, ...], free: int, lengths: list[int], counts: dict[int, int], steps: list[int]) -> bool:
    """Whether two of the pieces could give way to one available piece at least as long as both that still fits."""
    used = Counter(chosen)
    steps[0] -= len(used) ** 2
    for x in used:
        for y in used:
            if y > x or y == x and used[x] < 2:
                continue
            at = bisect_left(lengths, x + y)
            if at < len(lengths) and lengths[at] <= x + y + free and counts[lengths[at]] > used[lengths[at]]:
                return True
    return False


def fillings(room: int, lengths: list[int], counts: dict[int, int], waste: int,
             steps: list[int]) -> Iterator[tuple[int, ...]]:
    """Undominated sets of pieces that leave at most ``waste`` of ``room`` free, large pieces first.

    ``lengths`` ascends.  ``steps`` holds the steps left and is counted down.
    """
    stack = [((), room, len(lengths))]
    while stack and steps[0] > 0:
        chosen, free, below = stack.pop()
        steps[0] -= 1 + len(chosen)
        top = bisect_left(lengths, free + 1, 0, below)
        fits = [i for i in (top - 1,) if i >= 0 and counts[lengths[i]] > chosen.count(lengths[i])]
        if not fits and top:                     # the largest that fits is used up: go on below it
            stack.append((chosen, free, top - 1))
            continue
        if not fits:
            if free <= waste and not dominated(chosen, free, lengths, counts, steps):
                yield chosen
            continue
        i = fits[0]
        if free - lengths[i] or chosen:
            stack.append((chosen, free, i))      # later: without this length
        stack.append((chosen + (lengths[i],), free - lengths[i], i + 1))


def attainable(lengths: list[int], capacity: int) -> dict[int, int]:
    """For each length, the sums up to ``capacity`` that it and shorter ones can make, as bits."""
    sums, every = 1, (1 << capacity + 1) - 1
    out = {}
    for x in sorted(lengths):
        step = x
        while step <= capacity:                 # 1, 3, 7, ... copies more
            sums |= sums << step & every
            step *= 2
        out[x] = sums
    return out


def fillings_by_waste(room: int, lengths: list[int], counts: dict[int, int], waste: int,
                      sums: dict[int, int], steps: list[int]) -> Iterator[tuple[int, ...]]:
    """Undominated sets of pieces that leave at most ``waste`` of ``room`` free, least waste first.

    ``sums`` are those :func:`attainable` with the lengths.
    """
    for free in range(min(waste, room) + 1):
        stack = [((), room - free, len(lengths))]
        while stack and steps[0] > 0:
            chosen, left, below = stack.pop()
            steps[0] -= 1
            if not left:
                if not dominated(chosen, free, lengths, counts, steps):
                    yield chosen
                continue
            i = bisect_left(lengths, left + 1, 0, below) - 1
            if i < 0 or not sums[lengths[i]] >> left & 1:
                continue
            stack.append((chosen, left, i))     # later: without this length
            if counts[lengths[i]] > chosen.count(lengths[i]):
                stack.append((chosen + (lengths[i],), left - lengths[i], i + 1))


def complete_bins(counts: dict[int, int], capacity: int, search_steps: int = SEARCH_STEPS) -> Plan:
    """The plan with the fewest sequences the search finds; the fewest possible if it ends by itself."""
    best = best_fit(counts, capacity)
    needed = -(-sum(length * n for length, n in counts.items()) // capacity)
    # The first search tries few fillings and so changes early choices soon; the second leaves none out.
    for every in (False, True):
        if sum(n for _, n in best) == needed:
            break
        best, whole = _search(counts, capacity, best, every, search_steps)
        if whole:
            break
    return best


def _search(counts: dict[int, int], capacity: int, best: Plan, every: bool, most_steps: int) -> tuple[Plan, bool]:
    """A plan with fewer sequences than ``best``, or ``best``, and whether no better one exists.

    Unless ``every`` filling of a sequence is tried, those with the largest pieces are.
    """
    total = sum(length * n for length, n in counts.items())
    needed = -(-total // capacity)
    size = sum(n for _, n in best)
    left = dict(counts)
    lengths = sorted(x for x, n in left.items() if n)
    plan: Plan = []
    wasted = used = 0
    steps = [most_steps]
    sums = attainable(lengths, capacity)
    whole = True

    def branches() -> Iterator[tuple[tuple[int, ...], int]]:
        """Ways to fill the sequence of the largest piece left, as many times at once as pieces allow, then once."""
        nonlocal whole
        largest = lengths[-1]
        allowed = (size - 1) * capacity - total - wasted
        if every:
            found = fillings_by_waste(capacity - largest, lengths, left, allowed, sums, steps)
        else:
            left[largest] -= 1
            first = list(islice(fillings(capacity - largest, lengths, left, allowed, steps), FILLINGS))
            left[largest] += 1
            whole &= len(first) < FILLINGS
            found = iter(sorted(first, key=lambda f: -sum(f)))
        while True:
            left[largest] -= 1
            rest = next(found, None)
            left[largest] += 1
            allowed = (size - 1) * capacity - total - wasted
            if rest is None or capacity - largest - sum(rest) > allowed:
                return
            kind = (largest, *rest)
            free = capacity - sum(kind)
            most = min(left[x] // n for x, n in Counter(kind).items())
            most = min(most, max(1, allowed // free)) if free else most
            for copies in dict.fromkeys((most, 1)):
                yield kind, copies

    def put(kind: tuple[int, ...], copies: int) -> None:
        for x in kind:
            if not left[x]:
                insort(lengths, x)
            left[x] += copies
            if not left[x]:
                lengths.remove(x)

    trail = [branches()]
    while trail and steps[0] > 0:
        step = next(trail[-1], None)
        if step is None:
            trail.pop()
            if plan:
                kind, copies = plan.pop()
                put(kind, copies)
                wasted -= copies * (capacity - sum(kind))
                used -= copies
            continue
        steps[0] -= 1
        kind, copies = step
        free = copies * (capacity - sum(kind))
        if wasted + free > (size - 1) * capacity - total:
            continue
        put(kind, -copies)
        plan.append(step)
        wasted += free
        used += copies
        if lengths:
            trail.append(branches())
            continue
        best, size = list(plan), used
        if size == needed:
            return best, True
        trail.append(iter(()))
    return best, whole and steps[0] > 0


def token_pieces(docs: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = 2048, end_id: int = 0, with_ids: bool = True) -> DataFrame:
    """Cut every document, closed by ``end_id``, into pieces of ``capacity`` tokens; the last may be shorter.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, with
    ``with_ids``, the piece's ids as little-endian unsigned 32-bit numbers.
    """
    end = F.lit(bytearray(end_id.to_bytes(4, "little")))
    encoded = docs.select(F.col(id_col).alias("doc_id"),
                          F.concat(token_ids(F.col(text_col), tokenizer_path), end).alias("ids"))

    def piece(at: Column) -> Column:
        ids = F.substring("ids", at + 1, F.lit(4 * capacity))
        fields = [(at / 4).cast("long").alias("start"), (F.octet_length(ids) / 4).cast("long").alias("length"),
                  F.crc32(ids).alias("ids_crc32")]
        return F.struct(*fields, *[ids.alias("ids")] * with_ids)

    starts = F.sequence(F.lit(0), F.octet_length("ids") - 1, F.lit(4 * capacity))
    return encoded.select("doc_id", F.posexplode(F.transform(starts, piece)).alias("piece", "of")).select(
        "doc_id", "piece", "of.*")


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity`` tokens.

    The pieces of a sequence lie side by side from offset 0.  ``pieces`` is read
    more than once, so pass a stored table.
    """
    spark = pieces.sparkSession
    # At most one row per length, whatever the number of pieces.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    place: dict[int, list[tuple[int, int, int]]] = {x: [] for x in counts}
    taken = dict.fromkeys(counts, 0)
    sequence = 0
    for kind, copies in complete_bins(counts, capacity):
        offset = 0
        for x in kind:
            place[x].append((taken[x], sequence, offset))
            taken[x] += copies
            offset += x
        sequence += copies
    lengths = np.array([x for x, spans in place.items() for _ in spans], np.int64)
    firsts, sequences, offsets = np.array([s for spans in place.values() for s in spans], np.int64).reshape(-1, 3).T
    order = np.lexsort((firsts, lengths))
    lengths, firsts, sequences, offsets = (a[order] for a in (lengths, firsts, sequences, offsets))
    table = np.rec.fromarrays([lengths, firsts], names="length,first")

    @F.pandas_udf("sequence_id long, offset long")
    def places(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        out = np.empty((len(length), 2), np.int64)
        for x in length.unique():
            own = (length == x).to_numpy()
            a, b = np.searchsorted(table.length, [x, x + 1])
            nth = number.to_numpy()[own]
            at = a + np.searchsorted(table.first[a:b], nth, "right") - 1
            out[own] = np.column_stack([sequences[at] + nth - firsts[at], offsets[at]])
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    # Number the pieces of each length: within shares of it, then over the shares' counts.
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("__share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    before = Window.partitionBy("length").orderBy("__share").rowsBetween(Window.unboundedPreceding, -1)
    bases = dealt.groupBy("length", "__share").count().select(
        "length", "__share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__base"))
    inside = Window.partitionBy("length", "__share").orderBy("doc_id", "piece")
    numbered = dealt.withColumn("__n", F.row_number().over(inside) - 1).join(bases, ["length", "__share"])
    placed = numbered.withColumn("__at", places("length", F.col("__n") + F.col("__base")))
    return placed.select(*pieces.columns, "__at.sequence_id", "__at.offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048, end_id: int = 0, with_ids: bool = True) -> DataFrame:
    """Tokenize ``docs`` and pack them into as few sequences of ``capacity`` tokens as the search finds.

    One row per piece.  Null and empty texts are packed as their end token alone.
    Repeated rows are packed as often as they appear.  Other columns are not
    carried along; without documents there are no rows.
    """
    pieces = materialized(token_pieces(docs, tokenizer_path, id_col=id_col, text_col=text_col, capacity=capacity,
                                       end_id=end_id, with_ids=with_ids), "token-pieces")
    return pack(pieces, capacity)


def run_sequence_packing(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens, with checksums of its ids."""
    return pack_documents(read_table(spark, data_dir, "documents"),
                          tokenizer_file(tokenizer_dir, "word_bpe_49k.json"), with_ids=False).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
