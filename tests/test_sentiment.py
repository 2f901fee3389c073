"""Sentiment scoring against hand-computed cases and a plain-Python scorer."""

import math
import re
import string

import pytest
from pyspark.sql import functions as F

from shopquant.functions.sentiment import add_sentiment, lexicon_map, sentiment_score
from shopquant.plans import reviews

UP = {"very", "really", "extremely", "so", "incredibly"}
DOWN = {"slightly", "barely", "somewhat"}
NEG = {"not", "never", "no", "isn't", "don't", "wasn't"}


def py_tokens(text):
    out = []
    for raw in re.split(r"[\s\x1c-\x1f]+", text):
        t = raw.strip(string.punctuation)
        if len(t) >= 2:
            out.append(t)
    return out


def py_score(text, lex):
    toks = py_tokens(text)
    low = [t.lower() for t in toks]
    caps = [t.isupper() for t in toks]
    caps_differ = 0 < sum(caps) < len(toks)
    but = low.index("but") + 1 if "but" in low else 0
    total = 0.0
    for i, w in enumerate(low):
        if w not in lex:
            continue
        v = lex[w]
        if caps[i] and caps_differ:
            v = v + 0.733 if v > 0 else v - 0.733
        for d, scale in ((1, 1.0), (2, 0.95), (3, 0.9)):
            if i - d < 0:
                continue
            p = low[i - d]
            step = 0.293 if p in UP else (-0.293 if p in DOWN else 0.0)
            v += (-step if v < 0 else step) * scale
            if p in NEG:
                v *= -0.74
        pos = i + 1
        if but:
            v *= 0.5 if pos < but else (1.5 if pos > but else 1.0)
        total += v
    bangs = min(text.count("!"), 4)
    q = text.count("?")
    emph = bangs * 0.292 + (0.96 if q > 3 else (q * 0.18 if q > 1 else 0.0))
    if total > 0:
        total += emph
    elif total < 0:
        total -= emph
    return total / math.sqrt(total * total + 15)


@pytest.mark.parametrize("text,want", [("good", 0.4404), ("not good", -0.3412), ("", 0.0)])
def test_hand_computed(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(sentiment_score(F.col("t"), lexicon_map({"good": 1.9}))).first()[0]
    assert got == want


def test_rules_against_python(spark):
    lex = {"good": 1.9, "bad": -2.5, "love": 3.2, "hate": -2.7, "crisp": 0.0}
    texts = ["very good but bad!!", "The GOOD, the BAD??", "I don't really love it", "never so bad???",
             "slightly good", "GOOD GOOD", "not not good", "crisp CRISP food", "hate it but love it but no",
             "a b good", "...good...", "good!!!!!!", "bad?", "extremely   bad\tand\nnot good", "BUT good"]
    df = spark.createDataFrame([(t,) for t in texts + ["", "!!", "a"]], "t string")
    got = {r.t: r.scores for r in add_sentiment(df, lexicon_map(lex), text=F.col("t")).collect()}
    for t in texts + ["", "!!", "a"]:
        assert got[t] == pytest.approx(round(py_score(t, lex), 4), abs=1e-4), t


def test_store_scores_match_python(spark, sf0001):
    store = spark.read.parquet(f"{sf0001}/review_store.parquet")
    lexdf = spark.read.parquet(f"{sf0001}/sentiment_lexicon.parquet")
    lex = {r.token: r.valence for r in lexdf.collect()}
    got = reviews.review_sentiment_score(store, lexdf).toPandas().set_index("review_id")["scores"]
    for r in store.select("review_id", "review_headline", "review_body").collect():
        text = f"{r.review_headline or ''}: {r.review_body or ''}"
        assert got[r.review_id] == pytest.approx(py_score(text, lex), abs=1.01e-4)
        assert -1 <= got[r.review_id] <= 1


def test_token_hits_match_python(spark, sf0001):
    store = spark.read.parquet(f"{sf0001}/review_store.parquet")
    lexdf = spark.read.parquet(f"{sf0001}/sentiment_lexicon.parquet")
    got = {r.token: (r.hits, r.reviews) for r in reviews.lexicon_token_hits(store, lexdf).collect()}
    want = {r.token: [0, 0] for r in lexdf.collect()}
    for r in store.select("review_headline", "review_body").collect():
        low = [t.lower() for t in py_tokens(f"{r.review_headline or ''}: {r.review_body or ''}")]
        for t in low:
            if t in want:
                want[t][0] += 1
        for t in set(low):
            if t in want:
                want[t][1] += 1
    assert got == {k: tuple(v) for k, v in want.items()}


def test_custom_scorer_runs_batched(spark):
    import pandas as pd

    def exclaim_share(s: pd.Series) -> pd.Series:
        return s.str.count("!") / s.str.len().clip(lower=1)

    df = spark.createDataFrame([("a!", "b"), (None, None)], "review_headline string, review_body string")
    from shopquant.functions.sentiment import add_custom_sentiment
    got = [r.scores for r in add_custom_sentiment(df, exclaim_share).collect()]
    assert got == [pytest.approx(1 / 5), 0.0]


def test_joined_lexicon_equals_inlined(spark, sf0001):
    store = spark.read.parquet(f"{sf0001}/review_store.parquet").select("review_id", "review_headline", "review_body")
    lexdf = spark.read.parquet(f"{sf0001}/sentiment_lexicon.parquet")
    inlined = add_sentiment(store, lexdf, inline=True).select("review_id", "scores")
    joined = add_sentiment(store, lexdf, inline=False).select("review_id", "scores")
    assert joined.count() == inlined.count()
    assert joined.exceptAll(inlined).count() == 0


def test_token_hits_join_path_equals_inline(spark, sf0001, monkeypatch):
    from shopquant.plans import reviews as r
    store = spark.read.parquet(f"{sf0001}/review_store.parquet")
    lexdf = spark.read.parquet(f"{sf0001}/sentiment_lexicon.parquet")
    inline = r.lexicon_token_hits(store, lexdf)
    monkeypatch.setattr(r, "MAX_INLINE_LEXICON", 0)
    joined = r.lexicon_token_hits(store, lexdf)
    assert joined.exceptAll(inline).count() == 0 and inline.exceptAll(joined).count() == 0
