"""Packing plans against exhaustive search, and whole packings of small texts."""

import os
import random
import zlib
from functools import lru_cache

import numpy as np

from shopquant.llm.packing import best_fit, complete_bins, pack_documents

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fewest(sizes, capacity):
    """Fewest bins by trying every placement."""
    @lru_cache(None)
    def place(i, rooms):
        if i == len(sizes):
            return len(rooms)
        options = [place(i + 1, tuple(sorted((*rooms[:k], r - sizes[i], *rooms[k + 1:]))))
                   for k, r in enumerate(rooms) if r >= sizes[i]]
        return min([*options, place(i + 1, tuple(sorted((*rooms, capacity - sizes[i]))))])
    return place(0, ())


def pieces_in(plan):
    return sorted(x for kind, n in plan for x in kind * n)


def test_plans_need_the_fewest_sequences():
    rng = random.Random(3)
    for _ in range(60):
        sizes = sorted((rng.randint(2, 20) for _ in range(rng.randint(1, 9))), reverse=True)
        counts = {x: sizes.count(x) for x in sizes}
        plan = complete_bins(counts, 20)
        assert pieces_in(plan) == sorted(sizes)
        assert all(sum(kind) <= 20 for kind, _ in plan)
        assert sum(n for _, n in plan) == fewest(tuple(sizes), 20)


def test_later_fillings_are_tried():
    rng = random.Random(0)
    counts = {rng.randint(100, 1000): rng.randint(1, 10) for _ in range(60)}
    plan = complete_bins(counts, 2048)
    assert pieces_in(plan) == sorted(x for x, n in counts.items() for _ in range(n))
    assert sum(n for _, n in plan) == -(-sum(x * n for x, n in counts.items()) // 2048)


def test_search_ends_on_many_lengths():
    rng = random.Random(5)
    counts = {x: rng.randint(1, 60) for x in range(3, 1400)}
    plan = complete_bins(counts, 2048)
    assert pieces_in(plan) == sorted(x for x, n in counts.items() for _ in range(n))
    assert sum(n for _, n in plan) <= sum(n for _, n in best_fit(counts, 2048))


def test_pieces_lie_side_by_side(spark):
    from tokenizers import Tokenizer
    texts = [None, "", "one two", "one two", "It's  LONG!!\n" * 50, "x" * 3000, "<|endoftext|> é ß"]
    docs = spark.createDataFrame([(i if i else None, t, "en") for i, t in enumerate(texts)],
                                 "doc_id long, text string, length string")
    rows = pack_documents(docs, WORDS, capacity=32).collect()
    tokenizer = Tokenizer.from_file(WORDS)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == (i or None)), key=lambda r: r["piece"])
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist() == ids
        assert [r["start"] for r in own] == list(range(0, len(ids), 32))
        assert all(r["ids_crc32"] == zlib.crc32(r["ids"]) for r in own)
    for sequence in {r["sequence_id"] for r in rows}:
        spans = sorted((r["offset"], r["length"]) for r in rows if r["sequence_id"] == sequence)
        assert [a for a, _ in spans] == [sum(n for _, n in spans[:k]) for k in range(len(spans))]
        assert sum(n for _, n in spans) <= 32


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), WORDS).count() == 0
