"""Text scores against the same probabilities worked out from plain counts."""

import math
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from shopquant.llm.elias_fano import LARGEST, MonotoneSequence
from shopquant.llm.language_model import NgramTrie, TokenBlock, score_texts

WEIGHTS = (3.0, 2.0)


def plain_scores(rows, order=3):
    """Learnt rows' counts, then ``(id, tokens, known tokens, base score, score)`` of every row."""
    texts = [((text or "").encode().lower().split() + [None], learn) for _, text, learn in rows]
    grams = Counter(tuple(t[i:i + n]) for t, learn in texts if learn
                    for n in range(1, order + 1) for i in range(len(t) - n + 1))
    total = sum(n for g, n in grams.items() if len(g) == 1)
    types = sum(len(g) == 1 for g in grams)

    def chance(gram):
        if len(gram) == 1:
            return (grams[gram] + 1) / (total + types + 1)
        weight = WEIGHTS[len(gram) - 2]
        return (grams[gram] + weight * chance(gram[1:])) / (grams[gram[:-1]] + weight)

    for (name, _, _), (t, _) in zip(rows, texts):
        yield (name, len(t), sum(grams[(w,)] > 0 for w in t), total, sum(math.log10(chance((w,))) for w in t),
               sum(math.log10(chance(tuple(t[max(0, i + 1 - order):i + 1]))) for i in range(len(t))))


ROWS = [
    (1, "The cat sat on the mat. The cat sat still.", True),
    (2, "the CAT sat on\tthe dog\nthe cat", False),
    (3, None, True),
    (4, "", False),
    (5, "  \n ", True),
    (6, "İstanbul   the cat ÄÖ äö", True),
    (6, "a repeated id", True),
    (7, "the cat sat on the mat", None),
    (8, "a b c " * 40, True),
    (8, "a b c " * 40, True),
    (None, "no id the cat", True),
]


@pytest.mark.parametrize("block_tokens, shard_tokens, order", [(1000, 1000, 3), (7, 5, 3), (1, 1, 3), (7, 5, 2), (4, 9, 1)])
def test_scores_equal_plain_counts(spark, block_tokens, shard_tokens, order):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, learn boolean").withColumn("score", F.lit("own"))
    found = score_texts(docs, F.col("learn"), order=order, weights=WEIGHTS, block_tokens=block_tokens,
                        shard_tokens=shard_tokens).collect()
    def in_order(r):
        return r[0] or 0, *r[1:]
    got = sorted(((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in found), key=in_order)
    expected = sorted(plain_scores(ROWS, order), key=in_order)
    assert [g[:4] for g in got] == [e[:4] for e in expected]
    assert [g[4] for g in got] == pytest.approx([e[4] for e in expected], rel=1e-9)
    # Each probability is kept in 16 bits.
    assert all(abs(g[5] - e[5]) <= 1e-4 * g[1] for g, e in zip(got, expected))


def test_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_texts(docs, F.lit(True)).collect() == []


def test_a_block_takes_few_bytes_a_token():
    """An executor holds a block for each core, so the arrays of one must stay small."""
    size, random = 1 << 19, np.random.default_rng(1)
    words = (random.zipf(1.3, size) % 50_000).astype("<u4")
    hashes = random.integers(0, 1 << 63, 50_000).astype("<u8")
    tracemalloc.start()
    try:
        block = TokenBlock(words, hashes, np.array([size]), np.array([0]), np.array([True]))
        trie = NgramTrie(block, 3)
        counts = np.concatenate(trie.counts)
        assert len(trie.keys(50)) == len(counts)
        trie.score(counts, size, 50_000, WEIGHTS)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 150 * size


def test_context_helps_on_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = score_texts(docs, F.col("doc_id") % 5 != 0).where("not learnt")
    base, score = held_out.agg(F.sum("base_score"), F.sum("score")).first()
    assert score > 0.95 * base      # both are negative


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 20), st.integers(0, LARGEST)), max_size=200), st.integers(0, LARGEST))
def test_sequence_keeps_and_finds_numbers(numbers, other):
    numbers = np.sort(np.array(numbers, np.int64))
    kept = MonotoneSequence.from_bytes(MonotoneSequence.of(numbers).to_bytes())
    assert kept.all().tolist() == numbers.tolist()
    wanted = np.array([n for n in [*numbers, *(numbers // 2), other] if len(numbers) and n <= numbers[-1]], np.int64)
    assert kept.successor(wanted).tolist() == np.searchsorted(numbers, wanted).tolist()
