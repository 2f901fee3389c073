"""Token ids of whole texts, encoded in the Spark tasks.

Words repeat, so a text is cut into units and each different unit is encoded once and
remembered.  The cuts lie where the tokenizer itself always cuts, so the ids are
those of the whole text.  Texts holding a special token's string are encoded in one go.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, compress, islice, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, functions as F

#: Units a worker remembers before it sets them aside; up to twice as many for a while, about 150 MB.
REMEMBERED = 500_000
TOGETHER_CHARS = 1 << 21    # texts whose new units are encoded together
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
MARKS = re.escape("!\"#$%&'()*+,./:;<=>?@[]^`{|}~") + "\n"
#: Letters that neither case folding nor normalisation turns into several characters.
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f\u0400-\u0481"
# A unit ends before a space that follows no white space, or before a mark that follows a letter.
# The byte of a character cut at the start of a piece of text may be white space.
UNIT = re.compile(rf"(?s:.)(?:[^ {MARKS}]+|(?<=[\s\udc80-\udcff]) |(?<![{LETTERS}])[{MARKS}])*")
#: The same without white space, for tokenizers that drop it.
WORD = re.compile(rf"[^{SPACE}](?:[^{SPACE}{MARKS}]+|(?<![{LETTERS}])[{MARKS[:-1]}])*")
#: The type of the first pre-tokenizer of files whose tokens never span a word and the white space after it.
WORD_SPLITTERS = ("ByteLevel", "Split")


def tokenizer_file(folder: str | None, name: str) -> str:
    """Path of a vocabulary file in ``folder``, or in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_bytes(path: str) -> bytes:
    """A vocabulary file's content, read where the job starts and sent along with its tasks."""
    with open(path, "rb") as f:
        return f.read()


class Memory:
    """What ``work`` found for the pieces met lately.

    At ``limit`` pieces the store is set aside, and at the next time it goes; pieces
    asked for in between are taken over, so those in use stay.
    """

    def __init__(self, work: Callable[[list[str]], Iterable], limit: int):
        self._work, self._limit = work, limit
        self._known: dict = {}
        self._aside: dict = {}

    def of(self, pieces: list[str]) -> list:
        """What was found for each of ``pieces``, which is never None."""
        found = list(map(self._known.get, pieces))
        missing = [at for at, own in enumerate(found) if own is None]
        if missing:
            if len(self._known) > self._limit:
                self._aside, self._known = self._known, {}
            known, aside = self._known, self._aside
            new = {pieces[at] for at in missing}
            known.update([(p, aside[p]) for p in new if p in aside])
            new = [p for p in new if p not in known]
            known.update(zip(new, self._work(new)))
            for at in missing:
                found[at] = known[pieces[at]]
        return found


def parted(values: list, parts: list[list]) -> Iterator[list]:
    """``values`` in as many lists as ``parts`` and of their lengths."""
    rest = iter(values)
    return (list(islice(rest, len(part))) for part in parts)


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file given as its JSON text."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"     # Spark runs one task per core
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(definition)
        parsed = json.loads(definition)
        self._special = [t["content"] for t in parsed["added_tokens"]]
        first = parsed["pre_tokenizer"] or {}
        first = first.get("pretokenizers", [first])[0]
        self._by_unit = first.get("type") in WORD_SPLITTERS and not first.get("add_prefix_space")
        # Where the file folds capitals and drops white space, words that differ only there are one.
        self._folds = any(n["type"] == "Lowercase" for n in (parsed["normalizer"] or {}).get("normalizers", []))
        # Tokens that end a word, or begin one with a space: they tell the words of one text apart.
        suffix = parsed["model"].get("end_of_word_suffix")
        tokens = map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size()))
        self._bounds = np.array([(t or "").endswith(suffix) if suffix else (t or "").startswith("\u0120") for t in tokens])
        self._after = 1 if suffix else 0
        self._plain = re.compile(f"[{LETTERS}]+" if self._folds else f" [{LETTERS}]+")
        self._memory = Memory(self._learn, REMEMBERED)

    def _learn(self, units: list[str]) -> Iterator[bytes]:
        """Ids of new units, those of plain letters encoded as one text."""
        if not self._by_unit:
            return iter(self._encode(units))
        plain = [self._plain.fullmatch(u) is not None for u in units]
        ids = np.frombuffer(self._encode([(" " if self._folds else "").join(compress(units, plain))])[0], "<u4")
        cuts = (4 * (np.flatnonzero(self._bounds[ids]) + self._after)).tolist()
        cuts = [0, *cuts] if self._after else [*cuts, 4 * len(ids)]
        data = ids.tobytes()
        words = (data[a:b] for a, b in pairwise(cuts))
        others = iter(self._encode([u for u, is_plain in zip(units, plain) if not is_plain]))
        return (next(words if is_plain else others) for is_plain in plain)

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _units(self, text: str) -> list[str]:
        if not self._by_unit or any(s in text for s in self._special):
            return [text]
        if not self._folds:
            return UNIT.findall(text)
        # Only A-Z are folded here; the file's own rules do the rest.
        folded = text.encode().lower().decode()
        return [text] if any(s in folded for s in self._special) else WORD.findall(folded)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        at = 0
        while at < len(texts):
            units, size = [], 0
            while at < len(texts) and size < TOGETHER_CHARS:
                units.append(self._units(texts[at]))
                size, at = size + len(texts[at]), at + 1
            found = self._memory.of(list(chain.from_iterable(units)))
            yield from map(b"".join, parted(found, units))


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    """One encoder per Python worker, kept over its tasks."""
    return TextEncoder(definition)


def token_ids(text: Column, tokenizer_path: str) -> Column:
    """Ids of a text column as little-endian unsigned 32-bit numbers; null counts as empty."""
    definition = read_bytes(tokenizer_path).decode()

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        encoder = text_encoder(definition)
        return pd.Series(list(encoder.encode([t or "" for t in texts])), dtype="object")

    return encode(text)
