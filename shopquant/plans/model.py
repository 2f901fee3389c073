"""Review polarity: learn whether a review is positive from its text.

A review is positive when rated four or five stars.  The model is a Spark ML
pipeline - tokenizer, hashed term frequencies, IDF weighting, logistic
regression - trained on rated reviews, so fitting and scoring are distributed
like any other job.  A deterministic hash of the review id holds out a share
of rated reviews for evaluation; unrated reviews (rating null or NaN) are
scored with the fitted model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from shopquant.functions.ids import seeded_hash
from shopquant.functions.parse import nan_to_null
from shopquant.functions.text import review_text
from shopquant.operators.spread import spread
from shopquant.session import use_utc
from shopquant.sources.tables import read_table

HOLDOUT_SEED = "polarity-holdout"
NUM_FEATURES = 1 << 18


def labelled(store: DataFrame) -> DataFrame:
    """Reviews with their text, a label (1.0 when rated 4 or 5, null when unrated)
    and a deterministic train/hold-out flag."""
    rating = nan_to_null(F.col("star_rating"))
    return store.select(
        "review_id", review_text().alias("text"),
        F.when(rating.isNotNull(), (rating >= 4).cast("double")).alias("label"),
        ((seeded_hash(HOLDOUT_SEED, F.col("review_id")) % 5) == 0).alias("held_out"))


def polarity_pipeline(reg: float = 0.01, iterations: int = 50) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}']+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=iterations),
    ])


def fit_polarity(store: DataFrame) -> tuple[PipelineModel, float]:
    """Fit on rated, non-held-out reviews; return the model and the hold-out AUC."""
    data = spread(labelled(store).where(F.col("label").isNotNull()))
    train = data.where(~F.col("held_out"))
    test = data.where(F.col("held_out"))
    model = polarity_pipeline().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    return model, auc


def score_unrated(model: PipelineModel, store: DataFrame) -> DataFrame:
    """Probability that each unrated review is positive, and the predicted class."""
    unrated = labelled(store).where(F.col("label").isNull())
    scored = model.transform(unrated)
    return scored.select("review_id",
                         vector_to_array("probability")[1].alias("positive_probability"),
                         (F.col("prediction") == 1.0).alias("predicted_positive"))


def run_review_polarity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    store = read_table(spark, data_dir, "review_store")
    model, _ = fit_polarity(store)
    return score_unrated(model, store)
