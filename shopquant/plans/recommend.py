"""Product recommendations from star ratings.

Users and products get a few hidden traits each, fitted so that their match gives
the ratings known (alternating least squares).  The match of a user with any other
product is the rating to expect, and the best ten a user hasn't rated are recommended.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shopquant.operators.dense import dense_ids
from shopquant.session import materialized, scratch_path, use_utc
from shopquant.sources.tables import read_table

TRAITS = 5
HELD_BACK = 0.1             # how strongly traits are drawn to zero
ROUNDS = 12
MIDDLE = 3.0                # expected where nothing at all is known


def usable_ratings(reviews: DataFrame) -> DataFrame:
    """Reviews with a user, a product, a time and one to five stars."""
    return reviews.where("user_id is not null and product_id is not null and datetime_occured is not null"
                         " and star_rating between 1 and 5")


class Tastes:
    """What the ratings up to some day tell about users and products; a repeated rating counts by its mean."""

    def __init__(self, ratings: DataFrame):
        pairs = materialized(ratings.groupBy("user_id", "product_id").agg(F.avg("star_rating").alias("stars")), "rated-pairs")
        self.usual = pairs.agg(F.avg("stars")).first()[0]
        means = {key: pairs.groupBy(f"{key}_id").agg(F.avg("stars").alias(f"{key}_mean"), F.count("*").alias(f"{key}_pairs"))
                 for key in ("user", "product")}
        self.users, self.products = (materialized(dense_ids(m, key), f"{key}-numbers") for key, m in means.items())
        self.pairs = pairs.join(self.users, "user_id").join(self.products, "product_id").select("user", "product", "stars")
        self.model: ALSModel | None = None
        if self.usual is not None:
            self.model = ALS(userCol="user", itemCol="product", ratingCol="stars", rank=TRAITS, regParam=HELD_BACK,
                             maxIter=ROUNDS, checkpointInterval=5, seed=1).fit(self.pairs)

    def expected_ratings(self, rows: DataFrame) -> DataFrame:
        """Add ``expected_rating``, from 1 to 5, to rows with a ``user_id`` and a ``product_id``.

        For a new user or product, it is the usual rating moved by how far the known
        one of the two lies from it.
        """
        known = rows.join(self.users, "user_id", "left").join(self.products, "product_id", "left").fillna(-1, ["user", "product"])
        usual = F.lit(MIDDLE if self.usual is None else self.usual)
        expected = usual + F.coalesce(F.col("user_mean") - usual, F.lit(0.0)) + F.coalesce(F.col("product_mean") - usual, F.lit(0.0))
        if self.model:
            known = self.model.transform(known)             # NaN where either is new
            expected = F.nanvl(F.col("prediction").cast("double"), expected)
        return known.select(*rows.columns, F.greatest(F.lit(1.0), F.least(F.lit(5.0), expected)).alias("expected_rating"))

    def recommendations(self, number: int = 10) -> DataFrame:
        """The ``number`` products with the highest expected rating that each user hasn't rated.

        A user with n ratings needs at most n more candidates, so users are served in
        groups by their number of ratings, each four times the one before.
        """
        schema = "user_id string, rank int, product_id string, expected_rating double"
        if not self.model:
            return self.pairs.sparkSession.createDataFrame([], schema)
        most = self.users.agg(F.max("user_pairs")).first()[0]
        found, low, high = None, 0, 16
        while low < most:
            group = self.users.where((F.col("user_pairs") > low) & (F.col("user_pairs") <= high)).select("user")
            best = self.model.recommendForUserSubset(group, number + min(high, most))
            found = best if found is None else found.unionByName(best)
            low, high = high, 4 * high
        new = found.select("user", F.explode("recommendations").alias("r")).select("user", "r.product", "r.rating").join(
            self.pairs, ["user", "product"], "left_anti")
        rank = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("rating"), "product"))
        top = new.withColumn("rank", rank).where(F.col("rank") <= number)
        stars = F.greatest(F.lit(1.0), F.least(F.lit(5.0), F.col("rating").cast("double")))
        return top.join(self.users, "user").join(self.products, "product").select(
            "user_id", "rank", "product_id", stars.alias("expected_rating"))


def recommend_products(reviews: DataFrame, out: str, as_of: str = "2024-05-21 00:00:00") -> DataFrame:
    """Write every user's ten recommendations to ``out`` and return what later reviews were expected to say.

    Tastes are learned from reviews before ``as_of``.  Of later ones only the user and
    the product are used, so their stars can test the expectation.
    """
    ratings = usable_ratings(reviews)
    early = F.col("datetime_occured") < F.lit(as_of).cast("timestamp_ntz")
    tastes = Tastes(ratings.where(early))
    tastes.recommendations().write.parquet(out)
    return tastes.expected_ratings(ratings.where(~early).select("review_id", "user_id", "product_id"))


def run_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected ratings of the reviews since 21 May, with recommendations written beside them."""
    use_utc(spark)
    return recommend_products(read_table(spark, data_dir, "rated_reviews"), scratch_path(spark, "recommendations"))
