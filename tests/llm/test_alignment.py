"""Token alignment against comparing both tokenizers' output on whole texts."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pytest

from shopquant.llm.alignment import Aligner, align_texts, count_links

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def tool():
    with open(FILES[0]) as first, open(FILES[1], "rb") as second:
        return Aligner(first.read(), second.read())


def plain_tokens(tool, text):
    """Ids and bytes of both sides, or None where they don't spell the text."""
    own = (" " + (text or "")).encode()
    first = tool._first.encode(own.decode(), add_special_tokens=False).ids
    second = tool._second.encode(text or "")
    sides = [(first, [tool.first_bytes[i] for i in first]), (second, [tool.second_bytes[i] for i in second])]
    return sides if text and all(b"".join(spelt) == own for _, spelt in sides) else None


def plain_groups(sides):
    ends = [list(accumulate(map(len, spelt))) for _, spelt in sides]
    out, begins = [], [0, 0]
    for end in sorted(set(ends[0]) & set(ends[1])):
        stops = [e.index(end) + 1 for e in ends]
        out.append("|".join(",".join(map(str, ids[b:s])) for (ids, _), b, s in zip(sides, begins, stops)))
        begins = stops
    return ";".join(out)


def plain_links(sides):
    spans = [[(end - len(t), end, i) for i, t, end in zip(ids, spelt, accumulate(map(len, spelt)))] for ids, spelt in sides]
    return [(a, b) for from_a, to_a, a in spans[0] for from_b, to_b, b in spans[1] if from_a < to_b and from_b < to_a]


LETTERS = [*"ab'stz  .,;!?\n\t()\"1²½é_", "́", "\xa0", "　", "क", "़", "İ", "<s>", "<|endoftext|>", "▁", "<0x0A>",
           "the", "ing", " of", "\x1c", "\x85", "\r\n", "😀", "漢", "\0", "'s", "​"]


def random_text(rng, most):
    return "".join(rng.choice(LETTERS) for _ in range(rng.randint(1, most)))


def test_fragments_join_in_any_order(tool):
    rng = random.Random(1)
    for _ in range(4000):
        text = random_text(rng, 25)
        data = b" " + text.encode()
        cuts = sorted(rng.sample(range(1, len(data)), min(len(data) - 1, rng.randint(1, 5))))
        parts = [tool.fragment(data[a:b]) for a, b in zip([0, *cuts], [*cuts, len(data)])]
        while len(parts) > 1:
            at = rng.randrange(len(parts) - 1)
            parts[at:at + 2] = [tool.join(parts[at], parts[at + 1])]
        sides = plain_tokens(tool, text)
        assert tool.finish(parts[0]) == tool.close_all([data])[0] == (plain_groups(sides).encode() if sides else None), text


@pytest.mark.parametrize("range_bytes, block_links", [(1 << 20, 1 << 20), (9, 10)])
def test_figures_equal_plain_alignment(spark, tool, range_bytes, block_links):
    rng = random.Random(2)
    texts = [None, "", " ", "one", "The alignment of tokenizers, twice.\nThe alignment of tokenizers, twice.", "▁ is no space",
             "nospaces" * 40, *(random_text(rng, 60) for _ in range(40)), "a word " * 80]
    rows = [(i, t, "own") for i, t in enumerate(texts)] + [(None, "no id", "own"), (3, "one", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string").repartition(3)
    found = count_links(align_texts(docs, *FILES, range_bytes=range_bytes), *FILES, block_links=block_links).collect()
    sides = [plain_tokens(tool, t) for _, t, _ in rows]
    links = [plain_links(s) if s else [] for s in sides]
    counts = Counter(pair for own in links for pair in own)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    expected = []
    for (doc, _, _), own, pairs in zip(rows, sides, links):
        groups = plain_groups(own) if own else ""
        expected.append((doc, len(own[0][0]) if own else 0, len(own[1][0]) if own else 0, len(groups.split(";")) if own else 0,
                         len(pairs), sum(counts[p] == best[p[1]] for p in pairs), sum(counts[p] for p in pairs),
                         hashlib.sha256(groups.encode()).hexdigest() if own else ""))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert count_links(align_texts(docs, *FILES), *FILES).collect() == []
