"""Credentials and random keys in texts.

Three patterns find assigned passwords and tokens, access key ids and long hex
strings.  A battery of randomness tests adds keys of no known form: a run of 20 or
more key characters holding letters and digits is a candidate.  Its encoding (hex,
base 32, 36, 62 or 64) is inferred from its characters, and three tests ask whether
it looks drawn at random from that alphabet: chi-squared for even use of the
characters, the number of runs of low and high ones, and the correlation of
neighbours.  Their p-values are combined.  Long strings give the tests more power
than short ones, so among candidates of similar length those too regular to be
random are rejected with a controlled rate of false rejections; the rest are keys.

Everything is built from Spark SQL functions and texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shopquant.session import materialized
from shopquant.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
CANDIDATE = "[A-Za-z0-9+/_-]{20,}={0,2}"
ASSIGN_CHARS = 12           # of the assigned value
FALSE_REJECTIONS = 0.05     # accepted share of random keys among the rejected candidates
BANDS = (32, 64)            # lengths at which a new class of candidates begins
BINS_PER_DECADE = 8         # p-values are ranked by their logarithm in bins
MARK = "\x01"

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Encodings from the narrowest alphabet to the widest; the first that a string fits is its own.
ENCODINGS = (("^[0-9a-f]+$", DIGITS + "abcdef"), ("^[0-9A-F]+$", DIGITS + "ABCDEF"), ("^[A-Z2-7]+$", UPPER + "234567"),
             ("^[0-9a-z]+$", DIGITS + LOWER), ("^[0-9A-Za-z]+$", UPPER + LOWER + DIGITS))
WIDEST = UPPER + LOWER + DIGITS + "+/"


def _matches(text: Column, pattern: str, keep: Callable[[Column], Column], kind: str, with_text: bool = False) -> Column:
    """Matches that pass ``keep`` as an array of ``(start, kind, end)``, in characters from 0, end exclusive.

    The matches are set between marks, which no pattern can match, and the text
    is cut there: every second part is a match.
    """
    parts = F.split(F.regexp_replace(text, pattern, f"{MARK}$0{MARK}"), MARK, -1)
    fields = "start int, kind int, end int" + ", word string" * with_text
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("match"),
                     F.array().cast(f"array<struct<{fields.replace(' int', ':int').replace(' string', ':string')}>>").alias("found"))

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.char_length(part)
        span = F.struct(state["at"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
                        *[part.alias("word")] * with_text)
        return F.struct(end.alias("at"), (~state["match"]).alias("match"),
                        F.when(state["match"] & keep(part), F.concat(state["found"], F.array(span)))
                        .otherwise(state["found"]).alias("found"))

    return F.aggregate(parts, start, step, lambda state: state["found"])


def _upper_tail(z: Column) -> Column:
    """Chance of a standard normal value above ``z``, by a logistic approximation."""
    z = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _random_p(word: Column) -> Column:
    """Combined p-value of the tests: small if ``word`` is too regular for a random key."""
    plain = F.translate(F.rtrim(word, F.lit("=")), "-_", "+/")
    alphabet = F.lit(WIDEST)
    for pattern, letters in reversed(ENCODINGS):
        alphabet = F.when(plain.rlike(pattern), F.lit(letters)).otherwise(alphabet)
    # One struct holds what the tests share, so it is worked out once.
    codes = F.transform(F.split(plain, ""), lambda c: (F.position(c, alphabet) - 1).cast("double"))
    size = F.char_length(alphabet).cast("double")
    shared = F.array(F.struct(codes.alias("v"), size.alias("a")))

    def tests(s: Column) -> Column:
        v, a = s["v"], s["a"]
        n = F.size(v).cast("double")
        squares = F.aggregate(F.array_distinct(v), F.lit(0.0), lambda t, x: t + F.pow(
            n - F.size(F.array_remove(v, x)), F.lit(2.0)))
        df = a - 1
        chi = a / n * squares - n
        spread = 2 / (9 * df)
        even = _upper_tail((F.pow(F.greatest(chi, F.lit(0.0)) / df, F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread))
        mean = (a - 1) / 2
        zero = F.struct(F.lit(None).cast("double").alias("last"), F.lit(1.0).alias("runs"), F.lit(0.0).alias("high"),
                        F.lit(0.0).alias("product"))
        walk = F.aggregate(v, zero, lambda t, x: F.struct(
            x.alias("last"),
            (t["runs"] + F.coalesce(((t["last"] > mean) != (x > mean)).cast("double"), F.lit(0.0))).alias("runs"),
            (t["high"] + (x > mean).cast("double")).alias("high"),
            (t["product"] + F.coalesce((t["last"] - mean) * (x - mean), F.lit(0.0))).alias("product")))
        both = F.array(walk)
        ends = F.transform(both, lambda w: F.struct(
            (2 * w["high"] * (n - w["high"]) / n + 1).alias("expected"), w["runs"].alias("runs"),
            (w["product"] / (F.sqrt(n - 1) * (a * a - 1) / 12)).alias("serial")))
        p = F.transform(ends, lambda e: F.array(
            even,
            2 * _upper_tail(F.abs(e["runs"] - e["expected"]) / F.sqrt(F.greatest(
                (e["expected"] - 1) * (e["expected"] - 2) / (n - 1), F.lit(0.25)))),
            2 * _upper_tail(F.abs(e["serial"]))))
        # Fisher's method: the sum of three logarithms has a closed tail.
        half = F.aggregate(F.get(p, F.lit(0)), F.lit(0.0), lambda t, x: t - F.log(F.least(x, F.lit(1.0))))
        return F.exp(-half) * (1 + half + half * half / 2)

    return F.get(F.transform(shared, tests), F.lit(0))


def _band(chars: Column) -> Column:
    return sum(((chars >= b).cast("int") for b in BANDS), F.lit(0))


def _rejected_up_to(found: DataFrame) -> dict[int, int]:
    """Per length class the smallest logarithm bin still rejected (step-up over ranked p-values)."""
    bins = found.select(F.explode("keys").alias("k")).groupBy("k.band", "k.bin").count()
    # At most a few hundred rows: classes times bins.
    out: dict[int, int] = {}
    by_band: dict[int, list[tuple[int, int]]] = {}
    for r in bins.collect():
        by_band.setdefault(r["band"], []).append((r["bin"], r["count"]))
    for band, rows in by_band.items():
        total, rank = sum(n for _, n in rows), 0
        for at, n in sorted(rows, reverse=True):
            rank += n
            if 10 ** (-at / BINS_PER_DECADE) <= FALSE_REJECTIONS * rank / total:
                out[band] = at
    return out


def find_secrets(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``base`` and ``spans``.

    ``base`` holds the spans of the three patterns and ``spans`` those and the
    random keys, each ``(start, kind, end)`` with the kind's number in ``KINDS``,
    by start and kind.  A null text is empty and has no spans.
    """
    text = F.translate(F.coalesce(F.col(text_col), F.lit("")), MARK, "\x02")
    base = F.concat(
        _matches(text, ASSIGN, lambda m: F.char_length(F.regexp_extract(m, ASSIGN, 2)) >= ASSIGN_CHARS, "assign"),
        _matches(text, ACCESS, lambda m: F.lit(True), "access"), _matches(text, HEX, lambda m: F.lit(True), "hex"))
    words = _matches(text, CANDIDATE, lambda m: m.rlike("[0-9]") & m.rlike("[A-Za-z]"), "random", with_text=True)

    def key(m: Column) -> Column:
        bin_ = F.floor(-F.log10(F.greatest(_random_p(m["word"]), F.lit(1e-30))) * BINS_PER_DECADE).cast("int")
        return F.struct(m["start"].alias("start"), m["kind"].alias("kind"), m["end"].alias("end"),
                        _band(m["end"] - m["start"]).alias("band"), bin_.alias("bin"))

    found = materialized(docs.select(F.col(id_col).alias("doc_id"), F.array_sort(base).alias("base"),
                                     F.transform(words, key).alias("keys")), "secret-spans")
    limits = _rejected_up_to(found)

    def random(k: Column) -> Column:
        limit = F.lit(None).cast("int")
        for band, at in limits.items():
            limit = F.when(k["band"] == band, F.lit(at)).otherwise(limit)
        return F.coalesce(k["bin"] < limit, F.lit(True))

    keys = F.transform(F.filter("keys", random), lambda k: F.struct(
        k["start"].alias("start"), k["kind"].alias("kind"), k["end"].alias("end")))
    return found.select("doc_id", "base", F.array_sort(F.concat("base", keys)).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _of_kind(kind: int) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a checksum of their places, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    counts = [F.size(F.filter("base", _of_kind(i))).cast("long").alias(f"n_{KINDS[i]}") for i in range(3)]
    return found.select("doc_id", *counts, F.sha2(span_text(F.col("base")), 256).alias("base_sha256"),
                        span_text(F.col("spans")).alias("spans"))
