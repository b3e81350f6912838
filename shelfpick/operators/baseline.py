"""Baseline for evaluating factor models: the global mean rating plus a user bias and a book bias."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpick.functions.least_squares import Offsets
from shelfpick.operators.alternating import CHECKPOINT_INTERVAL
from shelfpick.operators.joins import lookup_join
from shelfpick.operators.rating_matrix import RatingMatrix
from shelfpick.sources.scratch import materialize


def fit_biases(
    ratings: DataFrame, iterations: int = 10, damping: float = 10.0
) -> DataFrame:
    """Alternately fit book and user biases, regularizing each as if it had `damping` extra average ratings."""
    global_mean = F.lit(ratings.select(F.avg("rating")).first()[0]).cast("double")
    # Use each user's first interaction id as a surrogate key: it is unique and cheaper to join on than a string.
    user_keys = materialize(
        ratings.groupBy("user_id").agg(F.min("interaction_id").alias("user")), "users"
    )
    residuals = lookup_join(ratings, user_keys, "user_id").select(
        "user",
        F.col("book_id").alias("book"),
        (F.col("rating") - global_mean).alias("rating"),
    )
    with RatingMatrix(residuals) as matrix:
        user_biases = matrix.owners("user").withColumn("features", F.array(F.lit(0.0)))
        for iteration in range(1, iterations + 1):
            book_biases = matrix.solve("book", user_biases, Offsets(damping))
            if iteration == iterations or iteration % CHECKPOINT_INTERVAL == 0:
                book_biases = materialize(book_biases, "offsets")
            user_biases = matrix.solve("user", book_biases, Offsets(damping))
        user_biases = materialize(
            user_biases.join(user_keys.toDF("name", "id"), "id"), "offsets"
        )
    return (
        user_biases.selectExpr(
            "'user' AS side", "name AS id", "n_ratings", "features[0] AS bias"
        )
        .union(
            book_biases.selectExpr("'book'", "string(id)", "n_ratings", "features[0]")
        )
        .withColumn("overall_mean", global_mean)
    )
