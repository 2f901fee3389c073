"""Toxicity of texts by a weighted lexicon.

Texts are folded first, so look-alike letters, accents, capitals and digits in
place of letters don't hide a word.  The lexicon holds whole words and word
beginnings.  It starts from a few plain insults and learns the rest, in whatever
languages the corpus has, from labelled documents: each entry's weight is how much
likelier it is in toxic than in other documents.  One Aho-Corasick pass over a
text finds all entries; a word counts once, with its heaviest entry, and not at
all inside an exception phrase.  The sum, eased by the text's length, is turned
into a probability by a curve fitted on the same labelled documents.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shopquant.sources.tables import read_table

#: Labelled documents the lexicon and the curve are fitted on, at most.
LEARNED_FROM = 10_000
CANDIDATES = 5_000          # learned entries considered, those in most toxic documents first
LEAST_EVIDENCE = 12.0       # an entry's share of toxic documents has a chance of exp(-12) at most if it tells nothing
LEAST_WEIGHT = 3.0          # natural logarithm of how much likelier it is in toxic documents
STEMS = range(4, 9)         # letters in a word beginning
SEED_WEIGHT = 4.0
FLAGGED = 0.3
FLUSHED_AT = 200_000        # entries a task counts before it hands them on

#: Insults known without labels.
INSULTS = ("asshole", "bastard", "bitch", "clown", "disgusting", "dumbass", "idiot", "imbecile", "loser", "moron",
           "pathetic", "retard", "scum", "scumbag", "stupid", "subhuman", "trash", "worthless")
#: Phrases in which an insult is none.
EXCEPTIONS = ("class clown", "clown car", "clown fish", "disgusting smell", "disgusting taste", "keep it simple stupid",
              "sore loser", "stupid mistake", "take out the trash", "trash bag", "trash bin", "trash can",
              "trash collection", "trash folder")

#: Letters of other alphabets that look like Latin ones, and digits and signs written for letters.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "ё": "e", "і": "i", "ї": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p",
    "с": "c", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o",
    "ρ": "p", "τ": "t", "υ": "u", "χ": "x"}
FOR_LETTERS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}


def _fold_table() -> dict[int, str]:
    """Folding of single characters: to a plain lower-case letter, or a space for ASCII signs."""
    table = {code: " " for code in range(128) if not chr(code).isalnum()}
    for code in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00), *range(0xFF21, 0xFF5B)]:
        plain = unicodedata.normalize("NFKD", chr(code))[0].lower()
        if plain.isascii() and plain.isalpha():
            table[code] = plain
    for letter, plain in LOOK_ALIKES.items():
        table[ord(letter)] = table[ord(letter.upper())] = plain
    return table | {ord(sign): letter for sign, letter in FOR_LETTERS.items()}


FOLD = _fold_table()


def fold(text: str) -> str:
    """``text`` in plain lower-case letters, with a space at both ends."""
    return f" {text.translate(FOLD).lower()} "


@dataclass
class Lexicon:
    """Entries with their weights; an entry starts with a space, and whole words end with one."""

    weights: dict[str, float] = field(default_factory=lambda: {f" {w} ": SEED_WEIGHT for w in INSULTS})
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 1.0
    offset: float = -3.0

    def __hash__(self) -> int:
        return hash((tuple(self.weights.items()), self.exceptions))


@lru_cache(maxsize=2)
def _matcher(lexicon: Lexicon):
    import ahocorasick
    found = ahocorasick.Automaton()
    for entry, weight in lexicon.weights.items():
        found.add_word(entry, (len(entry), weight))
    for phrase in lexicon.exceptions:
        found.add_word(f" {phrase} ", (len(phrase) + 2, 0.0))
    found.make_automaton()
    return found


def toxic_weight(text: str, matcher) -> float:
    """Weight of the lexicon's words in ``text`` for its length; ``matcher`` comes from :func:`_matcher`."""
    folded = fold(text)
    words: dict[int, float] = {}
    excepted: list[tuple[int, int]] = []
    for end, (size, weight) in matcher.iter(folded):
        start = end + 1 - size
        if weight:
            words[start] = max(weight, words.get(start, 0.0))
        else:
            excepted.append((start, end))
    for start, end in excepted:
        for at in [at for at in words if start <= at < end]:
            del words[at]
    return sum(words.values()) / math.log(10 + folded.count(" ")) if words else 0.0


def _entries(text: str) -> set[str]:
    """The words of a text and their beginnings, as lexicon entries."""
    words = set(fold(text).split())
    return {f" {w} " for w in words if len(w) > 2} | {f" {w[:n]}" for w in words for n in STEMS if len(w) >= n}


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents per word and word beginning, toxic and other ones apart; an entry may come in several rows."""
    counts = {0: Counter(), 1: Counter()}

    def flush() -> pd.DataFrame:
        entries = list(counts[0].keys() | counts[1].keys())
        out = pd.DataFrame({"entry": entries, "toxic": [counts[1][e] for e in entries],
                            "other": [counts[0][e] for e in entries]})
        counts[0].clear()
        counts[1].clear()
        return out

    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            counts[int(toxic)].update(_entries(text or ""))
            if len(counts[0]) + len(counts[1]) > FLUSHED_AT:
                yield flush()
    if counts[0] or counts[1]:
        yield flush()


def _evidence(lib, toxic, other, usual: float):
    """How far an entry's share of toxic documents lies from the usual one: minus the logarithm of its chance.

    ``lib`` offers the logarithm: Spark's functions for columns, numpy for arrays.
    """
    share = toxic / (toxic + other)
    return toxic * lib.log(share / usual) + other * lib.log((1 - share + 1e-12) / (1 - usual))


def _explaining(toxic_docs: DataFrame, candidates: list, usual: float) -> dict[str, float]:
    """The candidates that explain toxic documents no others explain.

    Copies of one toxic document make all its words look telling.  So entries are
    taken one by one, the one with most evidence first, and a document counts a
    quarter once an entry explains it, and no more after two.
    """
    entries = [r["entry"] for r in candidates]
    number = {e: i for i, e in enumerate(entries)}

    @F.pandas_udf("array<int>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([[number[e] for e in _entries(t or "") if e in number] for t in texts], dtype="object")

    rows = [r[0] for r in toxic_docs.select(found("text")).collect()]       # of a bounded sample
    doc = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    entry = np.array([i for r in rows for i in r], np.int64)
    other = np.array([r["other"] for r in candidates], float)
    explained, open_, chosen = np.zeros(len(rows), int), np.ones(len(entries), bool), {}
    while open_.any():
        counts = np.bincount(entry, np.array([1.0, 0.25, 0.0])[np.minimum(explained, 2)][doc], len(entries))
        telling = np.where(open_ & (counts > 0), _evidence(np, np.maximum(counts, 1e-9), other, usual), 0.0)
        best = int(telling.argmax())
        if telling[best] < LEAST_EVIDENCE:
            break
        chosen[entries[best]] = candidates[best]["weight"]
        explained[doc[entry == best]] += 1
        # Longer and shorter forms of the entry say the same again.
        open_ &= [not (e.startswith(entries[best]) or entries[best].startswith(e)) for e in entries]
    return chosen


def learn_lexicon(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> Lexicon:
    """Fit the lexicon and its curve on labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  At most ``LEARNED_FROM`` of them
    are used, chosen by a hash of their id.  Without toxic examples the lexicon
    is the plain insults with a fixed curve.
    """
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LEARNED_FROM))
    # A bounded sample, so the documents stay where they lie.
    sample = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), "doc_id").select("text", "toxic")
    lexicon = Lexicon()
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not other:
        return lexicon
    counted = sample.mapInPandas(_features, "entry string, toxic long, other long").groupBy("entry").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("other") + 0.5) / (other + 1))
    candidates = counted.where("toxic > 0").withColumn("weight", weight).where(
        (F.col("weight") >= LEAST_WEIGHT) & (_evidence(F, F.col("toxic"), F.col("other"), toxic / (toxic + other)) >= LEAST_EVIDENCE)
    ).orderBy(F.desc("toxic"), "other", "entry").limit(CANDIDATES).collect()
    if candidates:
        lexicon.weights.update(_explaining(sample.where("toxic = 1"), candidates, toxic / (toxic + other)))
    points = sample.select(_weight_column(F.col("text"), lexicon).alias("x"), "toxic").groupBy("x", "toxic").count()
    lexicon.slope, lexicon.offset = _fit_curve(np.array(
        [(r["x"], r["toxic"], r["count"]) for r in points.collect()], float))
    return lexicon


def _fit_curve(points: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through ``(weight, label, count)`` rows, lightly held back."""
    x, y, n = points.T
    held = 0.01 * n.sum() / 1000 + 0.1
    slope, offset = 0.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30)))
        w = n * p * (1 - p)
        gradient = np.array([(n * (y - p) * x).sum() - held * slope, (n * (y - p)).sum() - held * offset])
        curve = np.array([[(w * x * x).sum() + held, (w * x).sum()], [(w * x).sum(), w.sum() + held]])
        step = np.linalg.solve(curve, gradient)
        slope, offset = slope + step[0], offset + step[1]
        if abs(step).max() < 1e-8:
            break
    return float(max(slope, 0.0)), float(offset)


def _weight_column(text: Column, lexicon: Lexicon) -> Column:
    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        matcher = _matcher(lexicon)
        return pd.Series([toxic_weight(t or "", matcher) for t in texts], dtype="float64")

    return weigh(text)


def toxicity_score(text: Column, lexicon: Lexicon) -> Column:
    """Probability from 0 to 1 that a text is toxic; null texts count as empty."""
    return 1 / (1 + F.exp(-(lexicon.slope * _weight_column(text, lexicon) + lexicon.offset)))


def is_held_out(doc_id: Column) -> Column:
    """The quarter of documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``held_out``, ``score`` and ``predicted`` to every row of ``docs``, replacing columns of these names.

    Labels of held-out documents are not used.  Null and empty texts get the score
    of a text without any word of the lexicon.
    """
    lexicon = learn_lexicon(docs, labels.where(~is_held_out(F.col("doc_id"))), id_col=id_col, text_col=text_col)
    return docs.withColumns({"held_out": is_held_out(F.col(id_col)), "score": toxicity_score(F.col(text_col), lexicon)}
                            ).withColumn("predicted", (F.col("score") >= FLAGGED).cast("int"))


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_toxicity(docs, read_table(spark, data_dir, "labels")).select("doc_id", "held_out", "score", "predicted")
