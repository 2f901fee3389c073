"""Benchmark quotes against plain edit distance, and token ids against the tokenizer library."""

import os
import random

import numpy as np
import pytest

from shopquant.llm.decontaminate import Passages, fold
from shopquant.llm.encoding import TextEncoder

WORDS = "alpha beta gamma delta river stone mountain of the in to light water seven eleven quick brown".split()


def fewest_edits(passage, text):
    """Edits between the passage and the part of the text nearest to it."""
    row, letters, steps = np.zeros(len(text) + 1, int), np.array([ord(c) for c in text]), np.arange(len(text) + 1)
    for i, char in enumerate(passage, 1):
        new = np.full(len(row), i)
        new[1:] = np.minimum(row[1:] + 1, row[:-1] + (letters != ord(char)))
        row = np.minimum.accumulate(new - steps) + steps
    return row.min()


def test_every_quote_within_the_allowed_edits_is_found():
    rng = random.Random(3)

    def words(most):
        return " ".join(rng.choice(WORDS) for _ in range(rng.randint(0, most)))

    near = 0
    for _ in range(800):
        item = "start " + words(60) + " the end of it"
        passages = Passages([(7, item)])
        quote = list(item[rng.choice([0, rng.randint(0, 12)]):len(item) - rng.choice([0, rng.randint(0, 12)])])
        for _ in range(rng.randint(0, 5)):
            at = rng.randrange(len(quote))
            quote[at:at + rng.randint(0, 1)] = rng.choice(["", "x"])
        text = fold(f"{words(rng.choice([0, 1, 30]))} {''.join(quote)} {words(rng.choice([0, 1, 30]))}")
        if fewest_edits(passages.items[0][1], text) <= passages.edits[0]:
            near += 1
            assert passages.search([text])[0], (item, text)
    assert near > 200


def test_texts_that_begin_or_end_inside_an_item():
    item = " ".join(f"word{i}" for i in range(40))
    passages = Passages([(7, item)])
    for cut in range(len(item)):
        for text in (item[cut:], item[:cut], "other words " + item[cut:], item[:cut] + " other words"):
            # An exact quote of one and a half parts holds a whole part.
            assert passages.search([fold(text)])[0] or len(text) < 120 + len("other words "), text


LETTERS = [*"abAB'stzİı  .,;!?\n\t()\"1²½éÉ<|>Σσ=_$", "́", "̇", "̸", "\xa0", "　", "क", "क़", "़", "İ",
           "<|ENDOFTEXT|>", "<|endoftext|>", "the", "ing", " of", "\x1c", "\x85", "\r\n", "😀", "漢", "\0", "'s", "'S", "​",
           "ǅ", "K", "Å", "ß", "ﬁ", "שּׁ", "ཀྵ"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_are_those_of_the_library_in_any_order(name):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path) as f:
        encoder = TextEncoder(f.read())
    rng = random.Random(5)
    texts = ["", "İstanbul, İ.", "İstanbul ve Ankara şehir", "şehir", *(
        "".join(rng.choice(LETTERS) for _ in range(rng.randint(1, 14))) for _ in range(20_000))]
    wanted = Tokenizer.from_file(path).encode_batch_fast(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [e.ids for e in wanted]
