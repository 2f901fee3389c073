"""Log-probabilities of texts under an n-gram model of the corpus.

The model is kept as n-gram tries, one for each block of texts, holding the n-grams
of that block with their probabilities in the whole corpus.  So no task needs the
whole model, and a frequent n-gram travels once per block, not once per occurrence:

1. Texts are cut into blocks of ``BLOCK_TOKENS`` tokens.
2. Every block sends the hashes and counts of its different n-grams, spread evenly
   over shards by hash; the shards answer with the counts of the whole corpus.
3. Every block fills its trie with smoothed probabilities and looks its texts up.

A trie's levels are flat arrays that are searched where they lie: a rising sequence
of pointers to each n-gram's first successor, a rising sequence of successors, each
numbered among the words that follow its shorter context, and 16-bit codes of
log-probabilities.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shopquant.llm.blocks import arrow_schema, ddl, from_planes, one_by_one, small_batches, to_planes
from shopquant.llm.elias_fano import MonotoneSequence
from shopquant.session import materialized
from shopquant.sources.tables import read_table

ORDER = 3
BLOCK_TOKENS = 1 << 20
SHARD_TOKENS = 1 << 21      # tokens whose n-grams one shard counts
#: How many occurrences the shorter context's probability counts for, at each level from the second.
WEIGHTS = (3000.0, 2.0)
SLICE = 1 << 22             # bytes split into words at a time
SEARCHED = 1 << 17          # n-grams searched for at a time
SPACE = re.compile(rb"[\x20\x09-\x0D]")
END = b" "                  # stands for the end of a text; no word holds a space
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_slices(text: str) -> Iterator[list[bytes]]:
    """The words of a text, A-Z as a-z, in lists of bounded size, and then the end."""
    data, at = text.encode(), 0
    while at < len(data):
        cut = SPACE.search(data, at + SLICE)
        end = cut.start() if cut else len(data)
        yield data[at:end].lower().split()
        at = end
    yield [END]


class TokenBlock:
    """Texts, or pieces of long ones, as numbers of words in a vocabulary of hashes.

    A later piece of a text starts with ``context`` tokens of the piece before it.
    """

    def __init__(self, words: np.ndarray, hashes: np.ndarray, lengths: np.ndarray, context: np.ndarray, learn: np.ndarray):
        self.words, self.hashes = words.astype(np.int32), hashes
        self.starts = np.cumsum(lengths) - lengths
        self.depth = np.arange(len(words), dtype=np.int32) - np.repeat(self.starts.astype(np.int32), lengths)
        self.own = self.depth >= np.repeat(context, lengths)
        self.learn = self.own & np.repeat(learn, lengths)


class Level:
    """The n-grams of one length, ordered by their context and by their last word's place among its successors."""

    def __init__(self, pointers: MonotoneSequence, successors: MonotoneSequence):
        self.successors = successors
        self.first = pointers.all().astype(np.int32)
        # Successors rise over all contexts: each context's numbers go on from the last one before.
        last = successors.all()
        self.base = np.where(self.first > 0, np.append(last, 0)[self.first - 1] + 1, 0)

    def find(self, context: np.ndarray, place: np.ndarray) -> np.ndarray:
        found = np.empty(len(context), np.int32)
        for at in range(0, len(context), SEARCHED):
            part = slice(at, at + SEARCHED)
            found[part] = self.successors.successor(self.base[context[part]] + place[part])
        return found


class NgramTrie:
    """All n-grams of a block, up to ``order`` words.

    A block has fewer than 2**31 tokens, so that places in it take 32 bits.
    """

    def __init__(self, block: TokenBlock, order: int):
        words = len(block.hashes)
        self.levels: list[Level] = []
        self.counts = [np.bincount(block.words[block.learn], minlength=words).astype(np.int32)]
        self.hashes = [block.hashes]
        self.context, self.shorter = [np.zeros(words, np.int32)], [np.zeros(words, np.int32)]
        last_word = np.arange(words, dtype=np.int32)
        self._block = block
        # Each token's n-gram of every length but the last, and its number among its shorter context's successors.
        self._nodes, self._places = [block.words], block.words
        for length in range(2, order + 1):
            if length > 2:
                self._descend()
            at = np.flatnonzero(block.depth >= length - 1)
            width = int(self._places[at].max(initial=0)) + 1
            keys = self._nodes[-1][at - 1].astype(np.int64)
            keys *= width
            keys += self._places[at]
            keys <<= 1
            keys |= block.learn[at]
            del at
            keys.sort()
            learnt = (keys & 1).astype(np.int32)
            keys >>= 1
            new = np.flatnonzero(np.diff(keys, prepend=-1))
            context, place = np.divmod(keys[new], width)
            self.counts.append(np.add.reduceat(learnt, new) if len(new) else learnt)
            del keys, learnt, new
            sizes = np.bincount(context, minlength=len(self.counts[-2]))
            first = np.cumsum(sizes) - sizes
            used = np.flatnonzero(sizes)
            spans = np.zeros(len(sizes), np.int64)
            spans[used] = place[(first + sizes)[used] - 1] + 1
            base = np.cumsum(spans) - spans
            shorter = place if length == 2 else self.levels[-1].first[self.shorter[-1][context]] + place
            last_word = last_word[shorter]
            self.context.append(context.astype(np.int32))
            self.shorter.append(shorter.astype(np.int32))
            self.hashes.append((self.hashes[-1][context] ^ np.uint64(length)) * MULTIPLIER + block.hashes[last_word])
            self.levels.append(Level(MonotoneSequence.of(first), MonotoneSequence.of(base[context] + place)))

    def _descend(self) -> None:
        """Find each token's n-gram of the next length from those one word shorter."""
        length = len(self._nodes) + 1
        level, at = self.levels[length - 2], np.flatnonzero(self._block.depth >= length - 1)
        contexts = self._nodes[-1][at - 1]
        nodes, places = np.zeros(len(self._places), np.int32), np.zeros(len(self._places), np.int32)
        nodes[at] = level.find(contexts, self._places[at])
        places[at] = nodes[at] - level.first[contexts]
        self._nodes.append(nodes)
        self._places = places

    def keys(self, bits: int) -> np.ndarray:
        """A hash of every n-gram, level by level; the lowest bit marks single words."""
        keys = np.concatenate(self.hashes)
        keys ^= keys >> np.uint64(32)
        keys *= MULTIPLIER
        keys ^= keys >> np.uint64(29)
        keys >>= np.uint64(65 - bits)
        keys <<= np.uint64(1)
        keys[:len(self.hashes[0])] |= np.uint64(1)
        return keys.view(np.int64)

    def score(self, counts: np.ndarray, total: int, types: int, weights: tuple[float, ...]) -> np.ndarray:
        """Each token's log10 probability after the words before it, from corpus counts in the order of ``keys``."""
        block, level_counts = self._block, np.split(counts, np.cumsum([len(h) for h in self.hashes])[:-1])
        chance = (level_counts[0] + 1) / (total + types + 1)
        codes = [Codes(chance)]
        for k, weight in enumerate(weights[:len(self.levels)], 1):
            chance = (level_counts[k] + weight * chance[self.shorter[k]]) / (level_counts[k - 1][self.context[k]] + weight)
            codes.append(Codes(chance))
        while len(self._nodes) <= len(self.levels):
            self._descend()
        out = codes[0].log10(block.words)
        for length, (nodes, own) in enumerate(zip(self._nodes[1:], codes[1:]), 2):
            at = np.flatnonzero(block.depth >= length - 1)
            out[at] = own.log10(nodes[at])
        return out


class Codes:
    """Log10 probabilities in 16 bits each."""

    def __init__(self, chance: np.ndarray):
        logs = np.log10(chance)
        self.low = float(logs.min(initial=0))
        self.step = -self.low / 65535 or 1.0
        self.codes = np.rint((logs - self.low) / self.step).astype(np.uint16)

    def log10(self, at: np.ndarray) -> np.ndarray:
        return self.codes[at] * self.step + self.low


_BLOCK = {"block": "long", "docs": "array<long>", "ids": "array<string>", "lengths": "array<long>",
          "context": "array<long>", "learn": "array<boolean>", "n_tokens": "long", "n_learn": "long",
          "words": "binary", "hashes": "binary"}


class BlockWriter:
    """Collects the tokens of texts into rows of ``_BLOCK``."""

    def __init__(self, first_block: int, order: int, block_tokens: int):
        self._block, self._before, self._limit = first_block, order - 1, block_tokens
        self._clear()

    def _clear(self) -> None:
        self._vocabulary: defaultdict[bytes, int] = defaultdict(count().__next__)
        self._tokens: list[np.ndarray] = []
        self._pieces: list[tuple[int, str, int, int, bool]] = []
        self._size = 0

    def _add_words(self, words: list[bytes]) -> None:
        self._tokens.append(np.fromiter(map(self._vocabulary.__getitem__, words), "<u4", len(words)))
        self._size += len(words)

    def add(self, doc: int, name: str, learn: bool, text: str) -> Iterator[dict]:
        """Take in a text; yields each block that it fills."""
        first, context, last = self._size, 0, []
        for words in word_slices(text):
            for at in range(0, len(words), self._limit):
                if self._size >= self._limit:
                    # The text goes on in the next block, after the words that its next tokens depend on.
                    if self._size > first:
                        self._pieces.append((doc, name, self._size - first, context, learn))
                    yield self.finish()
                    self._add_words(last)
                    first, context = 0, len(last)
                part = words[at:at + self._limit]
                self._add_words(part)
                last = [*last, *part[-self._before:]][-self._before:] if self._before else []
        self._pieces.append((doc, name, self._size - first, context, learn))

    def finish(self) -> dict:
        import xxhash
        docs, names, lengths, context, learn = zip(*self._pieces)
        row = {"block": self._block, "docs": docs, "ids": names, "lengths": lengths, "context": context, "learn": learn,
               "n_tokens": self._size, "n_learn": sum((n - c) * own for n, c, own in zip(lengths, context, learn)),
               "words": to_planes(np.concatenate(self._tokens)),
               "hashes": np.array([xxhash.xxh3_64_intdigest(w) for w in self._vocabulary], "<u8").tobytes()}
        self._block += 1
        self._clear()
        return row

    def rest(self) -> Iterator[dict]:
        if self._pieces:
            yield self.finish()


def _read_block(row: dict) -> TokenBlock:
    lengths, context, learn = (np.array(row[c]) for c in ("lengths", "context", "learn"))
    return TokenBlock(from_planes(row["words"], "<u4"), np.frombuffer(row["hashes"], "<u8"), lengths, context, learn)


def token_blocks(docs: DataFrame, order: int, block_tokens: int) -> DataFrame:
    """The texts of ``docs`` (``doc``, ``id``, ``learn``, ``text``) in blocks."""
    schema = arrow_schema(_BLOCK)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        writer = BlockWriter(TaskContext.get().partitionId() << 33, order, block_tokens)
        for batch in batches:
            for columns in zip(*(batch.column(c) for c in ("doc", "id", "learn", "text"))):
                for row in writer.add(*(c.as_py() for c in columns)):
                    yield pa.RecordBatch.from_pylist([row], schema)
        for row in writer.rest():
            yield pa.RecordBatch.from_pylist([row], schema)

    return docs.mapInArrow(cut, ddl(_BLOCK))


def _in_shards(keys: np.ndarray, bits: int, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``keys``, and where each shard's begin in it."""
    order = np.argsort(keys)
    shard = (keys[order] >> max(0, bits - 24)) * shards >> min(bits, 24)
    return order, np.searchsorted(shard, np.arange(shards + 1))


def corpus_counts(blocks: DataFrame, order: int, bits: int, shards: int) -> DataFrame:
    """For each block and shard, the corpus counts of the block's n-grams there, in the order of their keys.

    ``types`` is the number of different learnt words that the shard counted, given in one row of each shard.
    """
    def own_counts(row: dict) -> tuple[np.ndarray, np.ndarray]:
        trie = NgramTrie(_read_block(row), order)
        return trie.keys(bits), np.concatenate(trie.counts)

    def questions(row: dict) -> Iterator[pa.RecordBatch]:
        keys, counts = own_counts(row)
        by_key, cuts = _in_shards(keys, bits, shards)
        for shard in np.flatnonzero(np.diff(cuts)).tolist():
            own = by_key[cuts[shard]:cuts[shard + 1]]
            low = int(keys[own[0]])
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int64()), "block": pa.array([row["block"]], pa.int64()),
                "low": pa.array([low], pa.int64()),
                "keys": pa.array([MonotoneSequence.of(keys[own] - low).to_bytes()], pa.binary()),
                "counts": pa.array([to_planes(counts[own].astype("<u4"))], pa.binary())})

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A block's arrays are let go before the next block is read.
        for row in one_by_one(batches):
            yield from questions(row)

    def answer(group: pa.Table) -> pa.Table:
        sequences = [MonotoneSequence.from_bytes(k.as_py()) for k in group["keys"]]
        sizes = [s.count for s in sequences]
        keys = np.concatenate([s.all() + low.as_py() for s, low in zip(sequences, group["low"])])
        del sequences
        by_key = np.argsort(keys)
        keys = keys[by_key]
        new = np.flatnonzero(np.diff(keys, prepend=-1))
        single = keys[new] & 1 == 1
        del keys
        counts = np.concatenate([from_planes(c.as_py(), "<u4") for c in group["counts"]])
        sums = np.add.reduceat(counts[by_key], new, dtype="<i8")
        types = int((single & (sums > 0)).sum())
        totals = np.empty(len(counts), "<i8")
        totals[by_key] = np.repeat(sums, np.diff(new, append=len(counts)))
        del by_key, new, counts, sums
        return pa.table({"block": group["block"], "shard": group["shard"],
                         "types": pa.array([types] + [0] * (len(sizes) - 1), pa.int64()),
                         "counts": pa.array([to_planes(t) for t in np.split(totals, np.cumsum(sizes)[:-1])], pa.binary())})

    asked = blocks.select(*_BLOCK).mapInArrow(ask, "shard long, block long, low long, keys binary, counts binary")
    return asked.groupBy("shard").applyInArrow(answer, "block long, shard long, types long, counts binary")


def score_texts(docs: DataFrame, learn: Column, *, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER,
                weights: tuple[float, ...] = WEIGHTS, block_tokens: int = BLOCK_TOKENS,
                shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Log10 probability of every text under the n-gram model of the rows where ``learn`` holds.

    Tokens are the words between ASCII white space, A-Z read as a-z, and one end of
    text.  An n-gram's probability is its share among the continuations of its
    context, smoothed by ``weights`` occurrences shared out as after the shorter
    context; single words are smoothed by one occurrence each.

    Returns one row per row of ``docs``: the id, ``learnt``, ``n_tokens``, ``n_known``
    (tokens that occur in the learnt texts), ``train_tokens`` (tokens of the learnt
    texts), ``base_score`` (from single words alone) and ``score``.  A null or empty
    text is its end alone; where ``learn`` is null a row isn't learnt from.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("doc"), F.col(id_col).cast("string").alias("id"),
                       F.coalesce(learn, F.lit(False)).alias("learn"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    blocks = materialized(token_blocks(rows, order, block_tokens), "token-blocks")
    tokens, learnt = blocks.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("n_learn"), F.lit(0))).first()
    shards = min(tokens // shard_tokens + 1, 1 << 24)
    bits = min(56, (order * tokens).bit_length() + 22)      # two n-grams share a key once in millions
    with small_batches(docs.sparkSession):
        counted = materialized(corpus_counts(blocks, order, bits, shards), "ngram-counts")
    types = counted.agg(F.coalesce(F.sum("types"), F.lit(0))).first()[0]
    answers = counted.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("shard", "counts"))).alias("answers"))

    def scored(row: dict) -> pa.RecordBatch:
        block = _read_block(row)
        trie = NgramTrie(block, order)
        by_key = _in_shards(trie.keys(bits), bits, shards)[0]
        counts = np.empty(len(by_key), np.int64)
        counts[by_key] = np.concatenate([from_planes(a["counts"], "<i8") for a in row["answers"]])
        del by_key

        def per_text(values: np.ndarray, kind: type) -> np.ndarray:
            return np.add.reduceat(values, block.starts, dtype=kind)

        known = counts[:len(block.hashes)]
        return pa.RecordBatch.from_pydict({
            "doc": pa.array(row["docs"], pa.int64()), "id": pa.array(row["ids"], pa.string()),
            "learnt": pa.array(row["learn"], pa.bool_()), "n_tokens": per_text(block.own, np.int64),
            "n_known": per_text(block.own & (known > 0)[block.words], np.int64),
            "base_score": per_text(np.log10((known + 1) / (learnt + types + 1))[block.words] * block.own, np.float64),
            "score": per_text(trie.score(counts, learnt, types, weights) * block.own, np.float64)})

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # As above, only one block's arrays are held at a time.
        for row in one_by_one(batches):
            yield scored(row)

    pieces = blocks.join(answers, "block").mapInArrow(
        score, "doc long, id string, learnt boolean, n_tokens long, n_known long, base_score double, score double")
    with small_batches(docs.sparkSession):
        pieces = materialized(pieces, "text-scores")
    return pieces.groupBy("doc", "id", "learnt").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]).select(
        F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "learnt", "n_tokens", "n_known",
        F.lit(learnt).cast("long").alias("train_tokens"), "base_score", "score")


def run_text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model of six sevenths of them; the rest are held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    return score_texts(docs, ~held_out).withColumn("held_out", ~F.col("learnt")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
