"""Text quality from many weak rules.

Every rule looks at one trait of a text and votes good, bad, or abstains.  How
often each rule is right is not known and not assumed: expectation-maximisation
finds it from where the rules agree, and a text's score is the probability of
being good given all its votes.  The votes of all documents are first counted by
combination, of which there are at most three to the number of rules.

Everything is built from Spark SQL functions and texts are never shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shopquant.session import materialized
from shopquant.sources.tables import read_table

SPACE = " \t\n\v\f\r"
BETWEEN_WORDS = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED = 50           # per cent of the words

#: Trait, the value up to which it speaks for a text, and the value from which it speaks against it.
#: Where the second is smaller, high values are the good ones.
RULES = (
    ("symbols per word", "n_symbols / n_words", 0.03, 0.1),
    ("share of letters", "n_letters / word_chars", 0.93, 0.88),
    ("share of capitals", "n_capitals / word_chars", 0.15, 0.3),
    ("exclamation marks per word", "n_exclamations / n_words", 0.03, 0.15),
    ("share of repeated words", "n_repeat_words / n_words", 0.15, 0.4),
    ("share of different words", "n_different / sqrt(n_words)", 3.0, 1.5),
    ("share of repeated lines", "n_dup_lines / n_lines", 0.1, 0.7),
    ("characters per word", "abs(word_chars / n_words - 6)", 2.5, 5.0),
)
ROUNDS = 100                # at most; the estimates settle long before
SETTLED = 1e-4
#: Start values and, as a share of the documents, the weight they keep.  Rules hardly ever speak against a good text, and
#: each sees only one kind of bad one.  From there the estimates settle where any clear fault makes a text bad.
AGAINST = {"good": 0.002, "bad": 0.2}
WEIGHT = 0.01


def text_traits(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts the rules use; a null text counts as empty.

    ``n_repeat_words`` is the number of words inside any three-word window that
    occurs at least twice in the text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, BETWEEN_WORDS), lambda w: w != "")
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(SPACE)) != "")

    def others(pattern: str) -> Column:
        return F.char_length(F.regexp_replace(text, pattern, "")).cast("long")

    split = docs.withColumns({
        "__words": words, "__lines": lines, "n_symbols": others(f"[^{SYMBOLS}]+"),
        "n_letters": others(r"\P{L}+"), "n_capitals": others(r"\P{Lu}+"), "n_exclamations": others("[^!]+")})
    # An array that an expression uses twice is built once per row, not once per element.
    windows = F.when(F.size("__words") >= 3, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("__words") - 3, F.lit(0))),
        lambda i: F.xxhash64(*[F.get("__words", i + d) for d in range(3)])))
    counted = split.withColumns({
        "n_words": F.size("__words").cast("long"), "word_chars": F.char_length(F.array_join("__words", "")).cast("long"),
        "n_different": F.size(F.array_distinct("__words")), "n_lines": F.size("__lines"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "__windows": windows}).drop("__words", "__lines")
    # The high bits of a window's hash and, below them, its place: equal windows become neighbours when sorted.
    bits = F.length(F.bin(F.size("__windows").cast("long")))
    repeats = F.size(F.array_distinct("__windows")) < F.size("__windows")
    ordered = counted.withColumn("__bits", bits).withColumn("__sorted", F.when(repeats, F.sort_array(F.transform(
        "__windows", lambda h, i: _tagged(h, i)))))
    return ordered.withColumn("n_repeat_words", F.when(F.size("__sorted") > 0, _covered()).otherwise(0).cast("long")
                              ).drop("__windows", "__sorted", "__bits")


def _tagged(digest: Column, place: Column) -> Column:
    return F.call_function("shiftleft", digest, F.col("__bits")).bitwiseOR(place.cast("long"))


def _covered() -> Column:
    """Words under the repeated windows in ``__sorted``, each counted once."""

    def same(x: Column, i: Column) -> Column:
        return F.coalesce(F.call_function("shiftrightunsigned", x.bitwiseXOR(F.get("__sorted", i)), F.col("__bits")) == 0,
                          F.lit(False))

    mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("__bits")) - 1
    places = F.sort_array(F.transform(F.filter("__sorted", lambda x, i: same(x, i - 1) | same(x, i + 1)),
                                      lambda x: x.bitwiseAND(mask)))
    start = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("words"))
    return F.aggregate(places, start, lambda s, at: F.struct(
        at.alias("last"), (s["words"] + F.least(F.lit(3).cast("long"), at - s["last"])).alias("words")),
        lambda s: s["words"])


def rule_votes() -> list[Column]:
    """Votes ``v0``, ``v1``, ... of the rules: 1 for good, -1 for bad, 0 for no opinion or an empty text."""
    votes = []
    for i, (_, trait, good, bad) in enumerate(RULES):
        value = F.when(F.col("n_words") > 0, F.expr(trait))
        fine, poor = (value <= good, value >= bad) if good < bad else (value >= good, value <= bad)
        votes.append(F.when(fine, 1).when(poor, -1).otherwise(0).cast("tinyint").alias(f"v{i}"))
    return votes


def _odds(model: dict[str, float]) -> Column:
    """Logarithm of the odds that a text with votes ``v0``, ``v1``, ... is good."""
    total = F.lit(math.log(model["prior"] / (1 - model["prior"])))
    for i in range(len(RULES)):
        good, bad = model[f"good{i}"], model[f"bad{i}"]
        vote = F.col(f"v{i}")
        total = total + F.when(vote == -1, math.log(good / bad)).when(vote == 1, math.log((1 - good) / (1 - bad))).otherwise(0.0)
    return total


def _chance(odds: Column) -> Column:
    return 1 / (1 + F.exp(-odds))


def fit_rules(votes: DataFrame) -> dict[str, float]:
    """How many texts are good, and how often each rule speaks against good and bad ones.

    ``votes`` has one row per combination of votes and its ``count``.
    """
    model = {"prior": 0.8} | {f"{kind}{i}": share for i in range(len(RULES)) for kind, share in AGAINST.items()}
    for _ in range(ROUNDS):
        good = F.col("count") * _chance(_odds(model))
        parts = {"good": good, "bad": F.col("count") - good}
        sums = [F.sum(F.when(F.col(f"v{i}") == vote, part).otherwise(0.0)).alias(f"{kind}{i}_{vote + 1}")
                for i in range(len(RULES)) for kind, part in parts.items() for vote in (-1, 1)]
        row = votes.agg(F.sum(good).alias("good"), F.sum("count").alias("all"), *sums).first()
        if not row["all"]:
            return model
        weight = WEIGHT * row["all"]
        new = {"prior": (row["good"] + 0.8 * weight) / (row["all"] + weight)}
        for i in range(len(RULES)):
            for kind, share in AGAINST.items():
                against, in_favour = row[f"{kind}{i}_0"], row[f"{kind}{i}_2"]
                new[f"{kind}{i}"] = (against + share * weight) / (against + in_favour + weight)
        moved = max(abs(new[k] - model[k]) for k in model)
        model = new
        if moved < SETTLED:
            break
    return model


def score_quality(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the counts of :func:`text_traits`, ``base_failed``, ``quality`` and ``kept``.

    ``base_failed`` marks texts of under 50 words or with more than half of their
    words repeated.  ``quality`` is the probability of a good text, and ``kept`` asks
    for at least one half and a passed base.  Empty and null texts fail the base.
    """
    traits = text_traits(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("__text")), "__text").drop("__text")
    stored = materialized(traits.select("*", *rule_votes()), "text-traits")
    names = [f"v{i}" for i in range(len(RULES))]
    model = fit_rules(materialized(stored.groupBy(*names).count(), "rule-votes"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return stored.withColumn("base_failed", failed).withColumn("quality", _chance(_odds(model))).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)).drop(*names)


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, base rules and verdict for every document."""
    return score_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
