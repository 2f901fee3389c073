"""Which tokens of two tokenizers cover the same text, and how often pairs of tokens meet.

Two token sequences of one text are cut wherever a token of both ends at the same
byte.  Each stretch between cuts is a group, written ``a1,a2|b1`` with the ids of
both sides.

Texts are read in byte ranges, so one very long text is shared out over tasks.  A
range yields a fragment: text up to its first certain cut, the groups between its
first and last, and the text after it.  Fragments join associatively, since only the
text where two of them meet has to be encoded, so they are merged as a tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from shopquant.llm.blocks import arrow_schema, ddl, from_planes, one_by_one, small_batches, to_planes
from shopquant.llm.encoding import UNIT, Memory, parted, read_bytes, tokenizer_file
from shopquant.session import materialized, scratch_path
from shopquant.sources.tables import read_table

RANGE_BYTES = 1 << 20
TOGETHER_BYTES = 1 << 21   # texts aligned at a time
MERGED = 16                 # neighbouring fragments merged by one task
REMEMBERED = 250_000        # units whose groups a worker keeps; up to twice as many for a while
BLOCK_LINKS = 1 << 20
WRONG = b"?"                # stands for the groups of a unit that its tokens don't spell


class Fragment(NamedTuple):
    """What is known of a stretch of text: open text, closed groups, open text.

    Without a certain cut all of it is open: ``groups`` is None and ``after`` empty.
    ``whole`` is false once some tokens didn't spell their text.
    """

    before: bytes
    groups: bytes | None = None
    after: bytes = b""
    whole: bool = True


def _byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level token stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Aligner:
    """Groups of the tokens of a byte-level ``tokenizers`` file and a SentencePiece model."""

    def __init__(self, definition: str, model: bytes):
        import os
        os.environ["TOKENIZERS_PARALLELISM"] = "false"     # Spark runs one task per core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self._first = Tokenizer.from_str(definition)
        self._first.encode_special_tokens = True            # their strings in a text are text
        self._second = SentencePieceProcessor(model_proto=model)
        alphabet = _byte_alphabet()
        tokens = map(self._first.id_to_token, range(self._first.get_vocab_size()))
        self.first_bytes = [bytes(map(alphabet.__getitem__, t)) if t and set(t) <= alphabet.keys() else (t or "").encode()
                            for t in tokens]
        ids = range(self._second.get_piece_size())
        pieces = [self._second.id_to_piece(i).replace("▁", " ") for i in ids]
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self._second.is_byte(i) else p.encode() for i, p in zip(ids, pieces)]
        # Units are encoded alone only where no piece goes on over their ends.
        self._by_unit = not any(len(UNIT.findall(p)) > 1 for i, p in zip(ids, pieces) if not self._second.is_byte(i)
                                and not self._second.is_control(i) and not self._second.is_unknown(i))
        self._first_sizes, self._second_sizes = (np.array([*map(len, t)]) for t in (self.first_bytes, self.second_bytes))
        # Every id with what may follow it: more of its side, the other side, another group, another unit.
        self._written = [f"{i}{sign}".encode() for i in range(max(len(self.first_bytes), len(ids))) for sign in ",|;\n"]
        self._memory = Memory(self._align, REMEMBERED)

    def _align(self, units: list[str]) -> list[bytes]:
        """Each unit's groups, or ``WRONG`` if its tokens don't spell it."""
        own = [u.encode("utf-8", "surrogateescape") for u in units]
        firsts = [e.ids for e in self._first.encode_batch_fast(units, add_special_tokens=False)]
        # A letter before a unit keeps the model from adding a space to it; that letter is one piece.
        seconds = [ids[1:] for ids in self._second.encode(["a" + u for u in units], num_threads=1)]
        spelt = [b"".join([self.first_bytes[i] for i in a]) == text == b"".join([self.second_bytes[i] for i in b])
                 for a, b, text in zip(firsts, seconds, own)]
        found = iter(self._write_groups(list(compress(firsts, spelt)), list(compress(seconds, spelt))))
        return [next(found) if right else WRONG for right in spelt]

    def _write_groups(self, firsts: list[list[int]], seconds: list[list[int]]) -> list[bytes]:
        """The groups of units given by their tokens on both sides."""
        if not firsts:
            return []
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (firsts, seconds))
        ends_a, ends_b = np.cumsum(self._first_sizes[a]), np.cumsum(self._second_sizes[b])
        closes_a = ends_b[np.searchsorted(ends_b, ends_a)] == ends_a
        closes_b = ends_a[np.searchsorted(ends_a, ends_b)] == ends_b
        after_a, after_b = np.where(closes_a, 1, 0), np.where(closes_b, 2, 0)
        after_b[np.cumsum([*map(len, seconds)]) - 1] = 3
        # The tokens of one side of a group, then those of the other.
        order = np.argsort(np.concatenate([2 * (np.cumsum(closes_a) - closes_a), 2 * (np.cumsum(closes_b) - closes_b) + 1]), kind="stable")
        written = np.concatenate([4 * a + after_a, 4 * b + after_b])[order]
        return b"".join([self._written[i] for i in written.tolist()]).split(b"\n")[:-1]

    def close_all(self, texts: list[bytes]) -> list[bytes | None]:
        """Groups of stretches of text between two cuts; None where some tokens don't spell their text."""
        decoded = [t.decode("utf-8", "surrogateescape") for t in texts]
        units = [UNIT.findall(t) if self._by_unit else [t] for t in decoded]
        found = self._memory.of(list(chain.from_iterable(units)))
        return [None if WRONG in groups else b";".join(groups) for groups in parted(found, units)]

    def fragment(self, text: bytes) -> Fragment:
        """The fragment of a byte range, which may begin and end inside a character."""
        units = UNIT.findall(text.decode("utf-8", "surrogateescape")) if self._by_unit else []
        if len(units) < 3:
            return Fragment(text)
        groups = self.close_all(["".join(units[1:-1]).encode("utf-8", "surrogateescape")])[0]
        before, after = (u.encode("utf-8", "surrogateescape") for u in (units[0], units[-1]))
        return Fragment(before, groups or b"", after, groups is not None)

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        whole = left.whole and right.whole
        if left.groups is None:
            return Fragment(left.before + right.before, right.groups, right.after, whole)
        if right.groups is None:
            return Fragment(left.before, left.groups, left.after + right.before, whole)
        middle = self.close_all([left.after + right.before])[0] if whole else None
        if middle is None:
            return Fragment(left.before, b"", right.after, False)
        return Fragment(left.before, b";".join(g for g in (left.groups, middle, right.groups) if g), right.after)

    def finish(self, fragment: Fragment) -> bytes | None:
        """All groups of a text from the fragment that covers it."""
        if not fragment.whole:
            return None
        ends = self.close_all([fragment.before, fragment.after])
        return None if None in ends else b";".join(g for g in (ends[0], fragment.groups, ends[1]) if g)


@lru_cache(maxsize=1)
def aligner(definition: str, model: bytes) -> Aligner:
    """One aligner per Python worker, kept over its tasks."""
    return Aligner(definition, model)


def align_texts(docs: DataFrame, first_file: str, second_file: str, *, text_col: str = "text",
                range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every row's columns but the text, with ``row`` (a number of its own) and ``groups``, replacing such columns.

    ``first_file`` is a byte-level ``tokenizers`` file, which gets each text with a
    space before it; ``second_file`` a SentencePiece model, which adds that space
    itself.  Special tokens are neither added nor recognised.  ``groups`` is UTF-8
    text, groups parted by semicolons.  It is null for null and empty texts and where
    either tokenizer's tokens don't spell the text.
    """
    definition, model = read_bytes(first_file).decode(), read_bytes(second_file)
    rows = docs.withColumn("row", F.monotonically_increasing_id())
    others = [c for c in rows.columns if c not in (text_col, "groups")]
    long = F.octet_length(text_col) >= range_bytes
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(definition, model)
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False))
            # New units of several texts are encoded together.
            cuts = np.flatnonzero(np.diff(sizes // TOGETHER_BYTES, prepend=0))
            for at, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                part = batch.slice(at, end - at)
                texts = part.column(text_col).to_pylist()
                found = iter(tool.close_all([b" " + t.encode() for t in texts if t]))
                yield part.select(others).append_column("groups", pa.array([next(found) if t else None for t in texts], pa.binary()))

    short = rows.where(F.coalesce(~long, F.lit(True))).mapInArrow(
        align, ", ".join(f"`{c}` {kinds[c]}" for c in others) + ", groups binary")
    # Row numbers must not change between the texts and their ranges.
    kept = materialized(rows.where(long), "long-texts")
    return short.unionByName(kept.select(others).join(_align_long(kept, definition, model, text_col, range_bytes), "row"))


def _align_long(texts: DataFrame, definition: str, model: bytes, text_col: str, range_bytes: int) -> DataFrame:
    """``row`` and ``groups`` of long texts, whose ranges are aligned in different tasks."""
    columns = "row long, part long, before binary, groups binary, after binary, whole boolean"
    names = ["row", "part", *Fragment._fields]

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column("row"), batch.column(text_col)):
                data = b" " + text.as_py().encode()
                for part, at in enumerate(range(0, len(data), range_bytes)):
                    yield pa.RecordBatch.from_pydict({"row": [row.as_py()], "part": [part], "data": [data[at:at + range_bytes]]})

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(definition, model)
        for batch in batches:
            for row, part, data in zip(*batch.columns):
                found = [[row.as_py()], [part.as_py()], *([v] for v in tool.fragment(data.as_py()))]
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(found, kinds)], names)

    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.bool_()]

    def merge(group: pa.Table) -> pa.Table:
        tool = aligner(definition, model)
        first, *rest = sorted(group.to_pylist(), key=lambda r: r["part"])
        joined = Fragment(*(first[c] for c in Fragment._fields))
        for own in rest:
            joined = tool.join(joined, Fragment(*(own[c] for c in Fragment._fields)))
        return pa.table([pa.array([v], t) for v, t in zip([first["row"], first["part"] // MERGED, *joined], kinds)], names)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(definition, model)
        for batch in batches:
            for own in batch.to_pylist():
                groups = tool.finish(Fragment(*(own[c] for c in Fragment._fields)))
                yield pa.RecordBatch.from_arrays([pa.array([own["row"]], pa.int64()), pa.array([groups], pa.binary())], ["row", "groups"])

    pieces = texts.select("row", text_col).mapInArrow(ranges, "row long, part long, data binary").repartition("row", "part")
    tree = materialized(pieces.mapInArrow(fragments, columns), "text-fragments")
    while (tree.agg(F.max("part")).first()[0] or 0) > 0:
        tree = materialized(tree.groupBy("row", F.floor(F.col("part") / MERGED).alias("__at")).applyInArrow(merge, columns),
                            "text-fragments")
    return tree.mapInArrow(finish, "row long, groups binary")


class LinkReader:
    """Splits groups into their links: pairs of one token of each side whose bytes overlap."""

    def __init__(self, first_bytes: list[bytes], second_bytes: list[bytes]):
        self._first, self._second = [*map(len, first_bytes)], [*map(len, second_bytes)]

    def links(self, group: bytes) -> tuple[int, int, list[int]]:
        """Tokens on both sides, and each link as ``first id << 32 | second id``."""
        a, b = (list(map(int, side.split(b","))) for side in group.split(b"|"))
        found, at_a, at_b, end_a, end_b = [], 0, 0, self._first[a[0]], self._second[b[0]]
        while True:
            found.append(a[at_a] << 32 | b[at_b])
            # The token that ends first gives way to the next of its side, both where they end together.
            step_a, step_b = end_a <= end_b, end_b <= end_a
            at_a, at_b = at_a + step_a, at_b + step_b
            if at_a == len(a) or at_b == len(b):
                return len(a), len(b), found
            end_a += step_a and self._first[a[at_a]]
            end_b += step_b and self._second[b[at_b]]


_LINKS = {"block": "long", "ids": "array<string>", "n_a": "array<long>", "n_b": "array<long>", "n_groups": "array<long>",
          "n_links": "array<long>", "sha256": "array<string>", "links": "binary", "pairs": "array<long>", "times": "array<long>"}


def _link_blocks(aligned: DataFrame, reader: LinkReader, block_links: int) -> DataFrame:
    """Blocks of texts with their links, as numbers of pairs in the block's list of different pairs."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        block, ids, texts, size = TaskContext.get().partitionId() << 33, [], [], 0

        def finished() -> pa.RecordBatch:
            numbers: dict[bytes, int] = {}
            found = [np.fromiter((numbers.setdefault(g, len(numbers)) for g in t.split(b";")), np.int64) if t else
                     np.empty(0, np.int64) for t in texts]
            n_a, n_b, links = zip(*map(reader.links, numbers)) if numbers else ((), (), ())
            each = np.array([*map(len, links)], np.int64)
            pairs, own = np.unique(np.fromiter((x for found in links for x in found), np.int64), return_inverse=True)
            groups, sizes = np.concatenate(found), np.array([*map(len, found)])
            # The links of all groups in turn, each group's from its place in ``own``.
            first, times = (np.cumsum(each) - each)[groups], each[groups]
            at = np.repeat(first - (np.cumsum(times) - times), times) + np.arange(times.sum())
            ends = np.cumsum(sizes)

            def per_text(values: np.ndarray) -> np.ndarray:
                total = np.concatenate([[0], np.cumsum(values)])
                return total[ends] - total[ends - sizes]

            columns = {
                "block": [block], "ids": [ids], "n_a": [per_text(np.array(n_a, np.int64)[groups])],
                "n_b": [per_text(np.array(n_b, np.int64)[groups])], "n_groups": [sizes], "n_links": [per_text(times)],
                "sha256": [[hashlib.sha256(t).hexdigest() if t else "" for t in texts]],
                "links": [to_planes(own[at].astype("<u4"))], "pairs": [pairs], "times": [np.bincount(own[at], minlength=len(pairs))]}
            return pa.RecordBatch.from_pydict(columns, arrow_schema(_LINKS))

        for batch in batches:
            for name, groups in zip(batch.column("id"), batch.column("groups")):
                ids.append(name.as_py())
                texts.append(groups.as_py() or b"")
                size += texts[-1].count(b";") + 1
                if size >= block_links:
                    yield finished()
                    block, ids, texts, size = block + 1, [], [], 0
        if ids:
            yield finished()

    return aligned.mapInArrow(read, ddl(_LINKS))


def count_links(aligned: DataFrame, first_file: str, second_file: str, *, id_col: str = "doc_id",
                block_links: int = BLOCK_LINKS) -> DataFrame:
    """Figures of every row's ``groups``, as ``align_texts`` gives them for the same files.

    A link is a token of either side whose bytes overlap, and its count is how many
    links of all texts join the same two ids.  Returns the id, ``n_a`` and ``n_b``
    (tokens), ``n_groups``, ``n_links``, ``n_best`` (links whose count no other pair
    with the same second id exceeds), ``count_sum`` (the counts of all links) and
    ``groups_sha256``.  Rows without groups have zeros and an empty string.
    """
    named = aligned.select(F.col(id_col).cast("string").alias("id"), "groups")
    # The tasks that read links need the tokens' lengths only, not the tokenizers.
    tool = aligner(read_bytes(first_file).decode(), read_bytes(second_file))
    with small_batches(aligned.sparkSession):
        blocks = materialized(_link_blocks(named, LinkReader(tool.first_bytes, tool.second_bytes), block_links), "token-links")
    pairs = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("at", "own")).select(
        "block", "at", F.col("own.pairs").alias("pair"), F.col("own.times").alias("times"))
    totals = materialized(pairs.groupBy("pair").agg(F.sum("times").alias("total")), "pair-counts")
    second = F.col("pair").bitwiseAND(0xFFFFFFFF)
    # One row per id of the second vocabulary.
    best = totals.groupBy(second.alias("__second")).agg(F.max("total").alias("__best"))
    ranked = totals.join(F.broadcast(best), second == F.col("__second")).select(
        "pair", "total", (F.col("total") == F.col("__best")).alias("best"))
    answers = pairs.drop("times").join(ranked, "pair").groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("at", "total", "best"))).alias("answers")).select(
        "block", F.col("answers.total").alias("totals"), F.col("answers.best").alias("best"))
    kept = ["n_a", "n_b", "n_groups", "n_links"]

    def figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in one_by_one(batches):
            links, sizes = from_planes(row["links"], "<u4"), np.array(row["n_links"], np.int64)
            ends = np.cumsum(sizes)
            sums = {}
            for name, values in (("n_best", row["best"]), ("count_sum", row["totals"])):
                total = np.concatenate([[0], np.cumsum(np.array(values or [], np.int64)[links])])
                sums[name] = total[ends] - total[ends - sizes]
            yield pa.RecordBatch.from_pydict({"id": row["ids"], **{c: row[c] for c in kept}, **sums,
                                              "groups_sha256": row["sha256"]}, arrow_schema(columns))

    columns = {"id": "string"} | dict.fromkeys([*kept, "n_best", "count_sum"], "long") | {"groups_sha256": "string"}
    return blocks.drop("pairs", "times").join(answers, "block", "left").mapInArrow(figures, ddl(columns)).select(
        F.col("id").cast(aligned.schema[id_col].dataType).alias(id_col), *[c for c in columns if c != "id"])


def run_token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align every document's tokens of the byte-level and the SentencePiece vocabulary and count their links."""
    files = [tokenizer_file(tokenizer_dir, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    # Stored in between, so that a task runs one Python worker at a time.
    path = scratch_path(spark, "token-groups")
    align_texts(docs, *files).write.option("compression", "zstd").parquet(path)
    return count_links(spark.read.parquet(path), *files)
