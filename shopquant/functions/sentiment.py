"""Lexicon-based review sentiment, computed entirely with Spark array expressions.

The method follows the rule-based scorer of Hutto and Gilbert ("VADER", ICWSM
2014) in a reduced form, with the word valences supplied as a table:

1. The text is split on white space; leading and trailing punctuation is
   stripped from each token; tokens shorter than two characters are dropped.
2. A token's valence is the lexicon value of its lower-cased form.  Unknown
   tokens score 0 and take no further rules.
3. An all-capitals token, in text whose tokens are not all capitals, gains
   ``CAPS_BOOST`` in magnitude.
4. Walking back over the three previous tokens (nearest first): an intensifier
   raises the magnitude by ``BOOSTER_STEP`` (a dampener lowers it), scaled by
   ``DISTANCE_SCALE``; each negation multiplies the valence by ``NEGATION_FACTOR``.
5. With ``but`` present, valences before its first occurrence are halved and
   those after it multiplied by 1.5.
6. The valences are summed.  A nonzero sum gains emphasis for ``!`` and ``?``.
7. The score is ``s / sqrt(s^2 + ALPHA)``, rounded to four decimals.

No row leaves the JVM: tokenization uses ``split``/``transform``/``filter``,
the lexicon becomes a constant hash table folded into the plan, and the sum
is an ``aggregate``.  That keeps scoring a narrow, shuffle-free projection that works
the same on a batch table and on an append-mode stream.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, functions as F

# Words that raise a following valence's magnitude.
INTENSIFIERS = ["very", "really", "extremely", "so", "incredibly"]
# Words that lower a following valence's magnitude.
DAMPENERS = ["slightly", "barely", "somewhat"]
# Words that flip and damp a following valence.
NEGATIONS = ["not", "never", "no", "isn't", "don't", "wasn't"]

CAPS_BOOST = 0.733
BOOSTER_STEP = 0.293
DISTANCE_SCALE = (1.0, 0.95, 0.9)      # intensifier 1, 2 or 3 tokens earlier
NEGATION_FACTOR = -0.74
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
EXCLAIM_STEP, EXCLAIM_MAX = 0.292, 4
QUESTION_STEP, QUESTION_HEAVY = 0.18, 0.96
ALPHA = 15.0

# The lexicon is folded into the plan as a constant hash table of this many
# words at most; a larger word list is joined instead (see add_sentiment).
MAX_INLINE_LEXICON = 50_000

WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]+"
EDGE_PUNCTUATION = r"^\p{Punct}+|\p{Punct}+$"


class Lexicon:
    """A (token, valence) table folded into the plan as a constant hash table.

    Tokens are spread over ``buckets`` maps by Spark's own ``hash`` of the token,
    so a lookup is one hash, one array index and a scan of a bucket holding
    about one entry - instead of a scan of the whole word list.
    """

    def __init__(self, pairs: dict[str, float], buckets: dict[int, dict[str, float]], size: int):
        self.pairs = pairs
        self.size = size
        table = [buckets.get(i, {}) for i in range(size)]
        self._table = F.from_json(F.lit(json.dumps(table)), "array<map<string,double>>")

    def _bucket(self, w: Column) -> Column:
        return F.element_at(self._table, F.pmod(F.hash(w), F.lit(self.size)) + 1)

    def valence(self, w: Column) -> Column:
        """The word's valence, null when it is not in the lexicon."""
        return F.try_element_at(self._bucket(w), w)

    def contains(self, w: Column) -> Column:
        return F.coalesce(F.map_contains_key(self._bucket(w), w), F.lit(False))


def lexicon_map(lexicon: DataFrame | dict[str, float] | Iterable[tuple[str, float]] | Lexicon) -> Lexicon:
    """Build a :class:`Lexicon` from a (token, valence) table, a dict or pairs.

    A lexicon is a word list, small by nature; its size is checked before it is
    brought to the driver, and Spark computes the bucket of every token.
    """
    if isinstance(lexicon, Lexicon):
        return lexicon
    if isinstance(lexicon, DataFrame):
        spark = lexicon.sparkSession
        n = lexicon.count()
        if n > MAX_INLINE_LEXICON:
            raise ValueError(f"lexicon has {n} entries; at most {MAX_INLINE_LEXICON} are inlined; "
                             "add_sentiment joins larger word lists")
        frame = lexicon.select("token", "valence")
    else:
        from pyspark.sql import SparkSession
        spark = SparkSession.getActiveSession()
        pairs = list(lexicon.items()) if isinstance(lexicon, dict) else list(lexicon)
        frame = spark.createDataFrame(pairs or [("", 0.0)], "token string, valence double")
        if not pairs:
            frame = frame.limit(0)
        n = len(pairs)
    size = 1
    while size < max(n, 1):
        size *= 2
    rows = frame.where(F.col("token").isNotNull() & F.col("valence").isNotNull()).select(
        "token", "valence", F.pmod(F.hash("token"), F.lit(size)).alias("b")).collect()
    buckets: dict[int, dict[str, float]] = {}
    for r in rows:
        buckets.setdefault(r["b"], {})[r["token"]] = float(r["valence"])
    return Lexicon({r["token"]: float(r["valence"]) for r in rows}, buckets, size)


def tokens(text: Column) -> Column:
    """Tokens of a text: white-space split, edge punctuation stripped, length >= 2."""
    raw = F.split(text, WHITE_SPACE)
    stripped = F.transform(raw, lambda t: F.regexp_replace(t, EDGE_PUNCTUATION, ""))
    return F.filter(stripped, lambda t: F.char_length(t) >= 2)


def _is_caps(t: Column) -> Column:
    return (t == F.upper(t)) & (t != F.lower(t))


def _count_char(text: Column, ch: str) -> Column:
    return F.char_length(text) - F.char_length(F.replace(text, F.lit(ch), F.lit("")))


def _shifted(arr: Column, n: Column, d: int) -> Column:
    """``arr`` moved ``d`` places right (null-filled), same length: element i is arr[i-d]."""
    return F.slice(F.concat(F.array_repeat(F.lit(None).cast("string"), d), arr), 1, n)


def _token_valence(x: Column, caps_differ: Column) -> Column:
    """Valence of one token after the caps, intensifier and negation rules.

    ``x`` holds the lexicon value ``v`` (null for unknown tokens), the caps flag
    and the three previous lower-cased tokens ``p1``..``p3``.  Only lambda
    variables are referenced, so the expression is evaluated once per token.
    """
    up, down, neg = (F.array(*[F.lit(w) for w in ws]) for ws in (INTENSIFIERS, DAMPENERS, NEGATIONS))
    v = x["v"]
    start = F.when(x["caps"] & caps_differ,
                   F.when(v > 0, v + CAPS_BOOST).otherwise(v - CAPS_BOOST)).otherwise(v)
    previous = F.array(*[F.struct(x[f"p{d}"].alias("w"), F.lit(scale).alias("s"))
                         for d, scale in enumerate(DISTANCE_SCALE, start=1)])

    def modify(acc: Column, q: Column) -> Column:
        w = q["w"]
        step = (F.when(F.array_contains(up, w), F.lit(BOOSTER_STEP))
                .when(F.array_contains(down, w), F.lit(-BOOSTER_STEP))
                .otherwise(F.lit(0.0)))
        boosted = acc + F.when(w.isNotNull(), F.when(acc < 0, -step).otherwise(step) * q["s"]).otherwise(0.0)
        return F.when(F.coalesce(F.array_contains(neg, w), F.lit(False)), boosted * NEGATION_FACTOR
                      ).otherwise(boosted)

    return F.aggregate(previous, start, modify)


def _total(vals: Column, caps: Column, low: Column, n: Column) -> Column:
    """Sum of token valences, with the ``but`` rule applied by position.

    Unknown tokens score 0 and take no rules, so only lexicon words (with their
    position and the three tokens before them) enter the rule aggregate.
    """
    items = F.arrays_zip(vals.alias("v"), caps.alias("caps"), *[_shifted(low, n, d).alias(f"p{d}")
                                                                  for d in (1, 2, 3)],
                         F.sequence(F.lit(1), F.greatest(n, F.lit(1))).alias("i"))
    known = F.filter(items, lambda x: x["v"].isNotNull())
    caps_count = F.size(F.filter(caps, lambda c: c))
    zero = F.struct(F.lit(0.0).alias("total"),
                    F.array_position(low, "but").cast("int").alias("but"),
                    ((caps_count > 0) & (caps_count < n)).alias("cd"))

    def merge(acc: Column, x: Column) -> Column:
        i = x["i"]
        but = acc["but"]
        factor = (F.when(but == 0, F.lit(1.0)).when(i < but, F.lit(BEFORE_BUT))
                  .when(i > but, F.lit(AFTER_BUT)).otherwise(F.lit(1.0)))
        add = _token_valence(x, acc["cd"]) * factor
        return F.struct((acc["total"] + add).alias("total"), but.alias("but"), acc["cd"].alias("cd"))

    return F.aggregate(known, zero, merge, lambda acc: acc["total"])


def _compound(total: Column, bangs: Column, quests: Column) -> Column:
    emphasis = bangs * EXCLAIM_STEP + (F.when(quests > 3, F.lit(QUESTION_HEAVY))
                                       .when(quests > 1, quests * QUESTION_STEP)
                                       .otherwise(F.lit(0.0)))
    s = (F.when(total > 0, total + emphasis)
         .when(total < 0, total - emphasis)
         .otherwise(F.lit(0.0)))
    return F.round(s / F.sqrt(s * s + F.lit(ALPHA)), 4)


def sentiment_score(text: Column, lexicon: Lexicon) -> Column:
    """The compound sentiment score of a text in [-1, 1], four decimals, as one
    Column.  :func:`add_sentiment` computes the same value in stages, which lets
    Spark evaluate each intermediate array once; prefer it for large tables."""
    toks = tokens(text)
    low = F.transform(toks, lambda t: F.lower(t))
    vals = F.transform(low, lexicon_map(lexicon).valence)
    caps = F.transform(toks, _is_caps)
    total = _total(vals, caps, low, F.size(toks))
    return _compound(total, F.least(_count_char(text, "!"), F.lit(EXCLAIM_MAX)), _count_char(text, "?"))


def _modifier_code(w: Column) -> Column:
    """1 for an intensifier, -1 for a dampener, 0 otherwise; plus 10 for a negation."""
    return (F.when(F.array_contains(F.array(*[F.lit(x) for x in INTENSIFIERS]), w), F.lit(1))
            .when(F.array_contains(F.array(*[F.lit(x) for x in DAMPENERS]), w), F.lit(-1))
            .otherwise(F.lit(0))
            + F.when(F.array_contains(F.array(*[F.lit(x) for x in NEGATIONS]), w), F.lit(10)).otherwise(F.lit(0)))


def _total_by_position(vals: str, caps: str, mods: str, low: str, n: str) -> Column:
    """:func:`_total` over staged array columns, visiting only lexicon words.

    ``mods`` holds each token's modifier code (see :func:`_modifier_code`), so
    the rules read small integers by position instead of comparing words.  The
    lambdas read the staged columns by position; since every staged column is
    referenced more than once, Spark keeps them as materialized columns of the
    previous projection, so each array is built once per row.
    """
    v_arr, c_arr, m_arr, l_arr = F.col(vals), F.col(caps), F.col(mods), F.col(low)
    positions = F.filter(F.sequence(F.lit(1), F.greatest(F.col(n), F.lit(1))),
                         lambda i: (i <= F.col(n)) & F.try_element_at(v_arr, i).isNotNull())
    caps_count = F.size(F.filter(c_arr, lambda c: c))
    zero = F.struct(F.lit(0.0).alias("total"), F.array_position(l_arr, "but").cast("int").alias("but"),
                    ((caps_count > 0) & (caps_count < F.col(n))).alias("cd"))

    def merge(acc: Column, i: Column) -> Column:
        v0 = F.element_at(v_arr, i)
        start = F.when(F.element_at(c_arr, i) & acc["cd"],
                       F.when(v0 > 0, v0 + CAPS_BOOST).otherwise(v0 - CAPS_BOOST)).otherwise(v0)
        previous = F.array(*[F.struct(F.when(i > d, F.element_at(m_arr, F.greatest(i - d, F.lit(1))))
                                      .otherwise(F.lit(0)).alias("m"), F.lit(scale).alias("s"))
                             for d, scale in enumerate(DISTANCE_SCALE, start=1)])

        def modify(v: Column, q: Column) -> Column:
            boost = (q["m"] % 10).cast("double") * BOOSTER_STEP     # -1, 0 or 1 steps
            boosted = v + F.when(v < 0, -boost).otherwise(boost) * q["s"]
            return F.when(q["m"] >= 9, boosted * NEGATION_FACTOR).otherwise(boosted)

        but = acc["but"]
        factor = (F.when(but == 0, F.lit(1.0)).when(i < but, F.lit(BEFORE_BUT))
                  .when(i > but, F.lit(AFTER_BUT)).otherwise(F.lit(1.0)))
        add = F.aggregate(previous, start, modify) * factor
        return F.struct((acc["total"] + add).alias("total"), but.alias("but"), acc["cd"].alias("cd"))

    return F.aggregate(positions, zero, merge, lambda acc: acc["total"])


def add_sentiment(df: DataFrame, lexicon: DataFrame | Lexicon, *, text: Column | None = None,
                  out: str = "scores", inline: bool | None = None) -> DataFrame:
    """Add a sentiment column scored from ``text`` (default: headline and body).

    The work is split into projections (text, tokens, per-token arrays, score)
    so each array is computed once per row; the rule aggregate then visits only
    the positions of lexicon words.

    A lexicon of up to ``MAX_INLINE_LEXICON`` words is folded into the plan
    (no shuffle at all).  A larger one - or ``inline=False`` - is joined
    instead: tokens are exploded with their position, joined to the lexicon
    (adaptive execution broadcasts it only when it is small enough), and the
    valences of each row are gathered back by a row id.
    """
    from shopquant.functions.text import review_text
    if inline is None:
        inline = not (isinstance(lexicon, DataFrame) and lexicon.count() > MAX_INLINE_LEXICON)
    t = text if text is not None else review_text()
    staged = (df.withColumn("__st", t)
              .withColumn("__sk", tokens(F.col("__st")))
              .withColumn("__sb", F.least(_count_char(F.col("__st"), "!"), F.lit(EXCLAIM_MAX)))
              .withColumn("__sq", _count_char(F.col("__st"), "?"))
              .withColumn("__sl", F.transform("__sk", lambda w: F.lower(w)))
              .withColumn("__sn", F.size("__sk")))
    staged = (staged.withColumn("__sc", F.transform(
                  "__sk", lambda w, i: (w != F.element_at(F.col("__sl"), i + 1)) & (w == F.upper(w))))
              .withColumn("__sm", F.transform("__sl", _modifier_code)))
    if inline:
        lex = lexicon_map(lexicon)
        staged = staged.withColumn("__sv", F.transform("__sl", lex.valence))
    else:
        staged = _joined_valences(staged, lexicon)
    total = _total_by_position("__sv", "__sc", "__sm", "__sl", "__sn")
    return (staged.withColumn(out, _compound(total, F.col("__sb"), F.col("__sq")))
            .drop("__st", "__sk", "__sb", "__sq", "__sl", "__sc", "__sv", "__sm", "__sn", "__rid"))


def _joined_valences(staged: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per-token valences (``__sv``) from a join with a lexicon table of any size.

    The input is checkpointed first, so the row ids stay the same in both
    branches even if a task is recomputed.
    """
    from shopquant.session import checkpoint_root
    checkpoint_root(staged.sparkSession)
    tagged = staged.withColumn("__rid", F.monotonically_increasing_id()).checkpoint()
    words = tagged.select("__rid", F.posexplode("__sl").alias("__pos", "token"))
    hits = words.join(lexicon.select("token", "valence").where(F.col("valence").isNotNull()), on="token")
    per_row = hits.groupBy("__rid").agg(
        F.map_from_entries(F.collect_list(F.struct((F.col("__pos") + 1).alias("k"),
                                                   F.col("valence").alias("v")))).alias("__vm"))
    joined = tagged.join(per_row, on="__rid", how="left")
    vals = F.transform(F.sequence(F.lit(1), F.greatest(F.col("__sn"), F.lit(1))),
                       lambda i: F.when(F.col("__vm").isNotNull(), F.try_element_at(F.col("__vm"), i)))
    return joined.withColumn("__sv", F.slice(vals, 1, F.col("__sn"))).drop("__vm")


def add_custom_sentiment(df: DataFrame, scorer, *, text: Column | None = None, out: str = "scores") -> DataFrame:
    """Score with a caller's own scorer: a function from a pandas Series of texts to
    a Series of floats, run as an Arrow-batched pandas UDF (for models that have
    no Spark expression form; the built-in scorer needs no Python)."""
    from shopquant.functions.text import review_text
    udf = F.pandas_udf(scorer, "double")
    return df.withColumn(out, udf(text if text is not None else review_text()))
