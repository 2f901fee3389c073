"""Property checks with generated inputs (one Spark job per property)."""

import string

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from shopquant.functions.codecs import encode_csv_line, split_csv_line, csv_field
from shopquant.functions.parse import parse_decimal
from shopquant.functions.sentiment import add_sentiment, lexicon_map
from tests.test_sentiment import py_score

WORDS = ["good", "bad", "love", "hate", "not", "very", "slightly", "but", "never", "so", "meh", "GOOD", "BAD"]
LEX = {"good": 1.9, "bad": -2.5, "love": 3.2, "hate": -2.7}
texts = st.lists(st.lists(st.sampled_from(WORDS + ["!", "?", "...", "isn't"]), max_size=12).map(" ".join),
                 min_size=1, max_size=40)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_scores_bounded_and_match_python(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    for r in add_sentiment(df, lexicon_map(LEX), text=F.col("t")).collect():
        assert -1.0 <= r.scores <= 1.0
        assert abs(r.scores - py_score(r.t, LEX)) <= 1.01e-4


numbers = st.floats(allow_nan=False, allow_infinity=False, width=64) | st.none()


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.text(alphabet=string.ascii_uppercase, min_size=1, max_size=4), numbers, numbers),
                min_size=1, max_size=30))
def test_csv_line_round_trip(spark, rows):
    df = spark.createDataFrame(rows, "symbol string, a double, b double")
    line = df.select("symbol", "a", "b", encode_csv_line(F.col("symbol"), F.col("a"), F.col("b")).alias("v"))
    f = split_csv_line(F.col("v"))
    back = line.select("symbol", "a", "b", csv_field(f, 1).alias("s2"), parse_decimal(csv_field(f, 2)).alias("a2"),
                       parse_decimal(csv_field(f, 3)).alias("b2"))
    for r in back.collect():
        assert r.s2 == r.symbol and r.a2 == r.a and r.b2 == r.b
