"""Recommendations: held-out accuracy, new users and products, and products already rated."""

import random

from pyspark.sql import functions as F

from shopquant.plans.recommend import Tastes, recommend_products, usable_ratings

SCHEMA = "review_id string, user_id string, product_id string, star_rating double, datetime_occured timestamp_ntz"


def tastes_of_two_kinds(spark, n=4000):
    """Made-up ratings: even users like even products, odd ones odd products."""
    rng = random.Random(4)
    rows = []
    for i in range(n):
        user, product = rng.randrange(60), rng.randrange(40)
        stars = (5.0 if (user + product) % 2 == 0 else 2.0) - (rng.random() < 0.2)
        rows.append((str(i), f"u{user}", f"p{product}", stars, "2024-05-01" if i % 4 else "2024-05-25"))
    rows += [("new user", "nobody", "p1", 3.0, "2024-05-25"), ("new both", "nobody", "nothing", 3.0, "2024-05-25"),
             ("no user", None, "p1", 3.0, "2024-05-25"), ("no stars", "u1", "p1", float("nan"), "2024-05-01")]
    return spark.createDataFrame(rows, SCHEMA.replace("timestamp_ntz", "string")).withColumn(
        "datetime_occured", F.col("datetime_occured").cast("timestamp_ntz"))


def test_later_reviews_are_foreseen(spark, tmp_folder):
    reviews = tastes_of_two_kinds(spark)
    found = recommend_products(reviews, f"{tmp_folder}/recommended")
    rows = found.join(reviews.select("review_id", "star_rating"), "review_id").collect()
    assert len(rows) == 1002
    assert all(1 <= r["expected_rating"] <= 5 for r in rows)
    errors = [(r["expected_rating"] - r["star_rating"]) ** 2 for r in rows]
    assert (sum(errors) / len(errors)) ** 0.5 < 0.6            # a product's mean is wrong by 1.5
    best = spark.read.parquet(f"{tmp_folder}/recommended")
    assert best.groupBy("user_id").count().where("count > 10").count() == 0
    early = reviews.where("datetime_occured < '2024-05-21'")
    assert best.join(early, ["user_id", "product_id"]).where("star_rating >= 1 and not isnan(star_rating)").count() == 0


def test_users_get_the_best_of_all_unrated_products(spark):
    tastes = Tastes(usable_ratings(tastes_of_two_kinds(spark, 900)))
    got = {}
    for r in tastes.recommendations(3).orderBy("user_id", "rank").collect():
        got.setdefault(r["user_id"], []).append(r["expected_rating"])
    every = tastes.users.select("user_id").join(tastes.products.select("product_id"), F.lit(True))
    rated = tastes.pairs.join(tastes.users, "user").join(tastes.products, "product").select("user_id", "product_id")
    want = {}
    for r in tastes.expected_ratings(every.join(rated, ["user_id", "product_id"], "left_anti")).collect():
        want.setdefault(r["user_id"], []).append(r["expected_rating"])
    assert got.keys() == want.keys()
    for user, ratings in want.items():
        assert [round(x, 4) for x in got[user]] == [round(x, 4) for x in sorted(ratings, reverse=True)[:3]]


def test_without_ratings(spark, tmp_folder):
    reviews = tastes_of_two_kinds(spark, 8).where("datetime_occured > '2024-05-21'")
    rows = recommend_products(reviews, f"{tmp_folder}/nothing-recommended").collect()
    assert rows and {r["expected_rating"] for r in rows} == {3.0}
    assert spark.read.parquet(f"{tmp_folder}/nothing-recommended").count() == 0
