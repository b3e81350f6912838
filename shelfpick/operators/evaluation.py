"""Rating prediction and error metrics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpick.functions.vectors import dot
from shelfpick.operators.joins import lookup_join
from shelfpick.operators.ratings import USER_BOOK_KEY, is_complete_event
from shelfpick.settings import validate_cold_start
from shelfpick.sources.models import FactorModel
from shelfpick.sources.scratch import materialize_if_large

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def rmse(error: str = "error") -> Column:
    """Return an aggregate expression for the root mean square of the non-null errors."""
    return F.expr(f"sqrt(avg(({error}) * ({error}))) AS rmse")


def predict(
    pairs: DataFrame,
    model: FactorModel,
    cold_start: str | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add `prediction`, `cold_user` and `cold_book` to user-book pairs keyed by `model.user_col` and `book_id`.

    Rows missing either vector get a null prediction under the `nan` cold-start strategy and are removed under
    `drop`; the default is the strategy saved with the model. See `lookup_join` for `like`.
    """
    strategy = cold_start or model.cold_start
    validate_cold_start(strategy)
    how = "inner" if strategy == "drop" else "left"
    like = pairs if like is None else like
    with_user_vectors = lookup_join(
        pairs, model.user_vectors("user_vector"), model.user_col, how, like
    )
    return lookup_join(
        with_user_vectors, model.book_vectors("book_vector"), "book_id", how, like
    ).select(
        *pairs.columns,
        dot("user_vector", "book_vector", model.rank).alias("prediction"),
        F.isnull("user_vector").alias("cold_user"),
        F.isnull("book_vector").alias("cold_book"),
    )


def predict_shelved(
    events: DataFrame, model: FactorModel, cold_start: str | None = None
) -> DataFrame:
    """Predict a rating for each distinct user-book pair in the event log, whether read or not."""
    return predict(
        events.select(*USER_BOOK_KEY).dropna().distinct(),
        model,
        cold_start,
        like=events,
    )


def with_errors(
    ratings: DataFrame, model: FactorModel, cold_start: str = "nan"
) -> DataFrame:
    """Add the `predict` columns and `error`, the unclipped prediction minus the rating."""
    return predict(ratings, model, cold_start).withColumn(
        "error", F.expr("prediction - rating")
    )


def overall_error(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Return one row with the counts of scored and dropped ratings and the RMSE on the scored ones."""
    return with_errors(ratings, model).agg(
        F.count("error").alias("n_scored"),
        F.expr("count_if(error IS NULL) AS n_dropped"),
        rmse(),
    )


def compute_rmse_change(
    ratings: DataFrame, old_model: FactorModel, new_model: FactorModel
) -> DataFrame:
    """Compare cold-start rates and RMSE in one row. `new_model` must cover all users and books of `old_model`.

    For comparability, both RMSEs use the ratings `old_model` can score; `rmse_gained` covers newly scorable ones.
    """
    baseline = with_errors(ratings, old_model).select(
        *ratings.columns, F.col("error").alias("earlier_error")
    )
    return predict(baseline, new_model, "nan", like=ratings).agg(
        F.count("*").alias("n_test"),
        F.expr("avg(int(earlier_error IS NULL)) AS cold_share_before"),
        F.expr("avg(int(prediction IS NULL)) AS cold_share_after"),
        rmse("earlier_error").alias("rmse_before"),
        rmse("if(earlier_error IS NULL, NULL, prediction - rating)").alias(
            "rmse_after"
        ),
        rmse("if(earlier_error IS NULL, prediction - rating, NULL)").alias(
            "rmse_gained"
        ),
    )


def error_by_activity(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Aggregate errors by the order of magnitude (1, 10, 100, ...) of the user and book rating counts."""
    scored = with_errors(ratings, model, "drop")
    for key, band_col in zip(USER_BOOK_KEY, ("user_band", "book_band")):
        # Counting digits is exact at powers of ten, where a logarithm may have rounding error.
        bands = ratings.groupBy(key).agg(
            F.expr(f"bigint(rpad('1', length(string(count(*))), '0')) AS {band_col}")
        )
        scored = lookup_join(
            scored, materialize_if_large(bands, band_col), key, like=ratings
        )
    return scored.groupBy("user_band", "book_band").agg(
        F.count("*").alias("n_scored"), rmse(), F.avg("error").alias("mean_error")
    )


def error_quantiles(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Estimate the p50, p90 and p99 absolute error per rating value using mergeable sketches."""
    return (
        with_errors(ratings, model, "drop")
        .groupBy("rating")
        .agg(
            F.count("*").alias("n_scored"),
            F.percentile_approx(
                F.abs("error"), [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .selectExpr(
            "rating",
            "n_scored",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )


def compute_coverage(
    events: DataFrame, model: FactorModel, id_map: DataFrame
) -> DataFrame:
    """Count rows, users and books by outcome: `scorable`, or the first reason an event cannot be scored."""
    model_users = model.users.selectExpr("id AS hdfs_user_id", "true AS has_user")
    users = id_map.join(model_users, "hdfs_user_id", "left")
    books = model.books.selectExpr("id AS book_id", "true AS has_book")
    outcome = (
        F.when(~is_complete_event(), "incomplete")
        .when(~F.col("is_read"), "unread")
        .when(F.isnull("hdfs_user_id"), "unmapped")
        .when(F.isnull("has_user") & F.isnull("has_book"), "cold_both")
        .when(F.isnull("has_user"), "cold_user")
        .when(F.isnull("has_book"), "cold_book")
        .otherwise("scorable")
    )
    return (
        lookup_join(
            lookup_join(events, users, "user_id", "left"),
            books,
            "book_id",
            "left",
            like=events,
        )
        .groupBy(outcome.alias("outcome"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("book_id").alias("n_books"),
        )
    )


def compare_models(
    ratings: DataFrame, models: list[FactorModel], id_map: DataFrame
) -> tuple[int, list[float | None]]:
    """Count the ratings that every model can score and compute each model's RMSE on them in a single pass."""
    user_vectors = [
        model.user_vectors(f"user_{index}") for index, model in enumerate(models)
    ]
    book_vectors = [
        model.book_vectors(f"book_{index}") for index, model in enumerate(models)
    ]
    common_users = reduce(
        lambda left, right: left.join(right, "hdfs_user_id"), user_vectors, id_map
    )
    common_books = reduce(lambda left, right: left.join(right, "book_id"), book_vectors)
    common_ratings = lookup_join(
        lookup_join(ratings, common_users, "user_id"),
        common_books,
        "book_id",
        like=ratings,
    )
    errors = {
        f"error_{index}": dot(f"user_{index}", f"book_{index}", model.rank)
        - F.col("rating")
        for index, model in enumerate(models)
    }
    n_common, *rmses = (
        common_ratings.withColumns(errors).agg(F.count("*"), *map(rmse, errors)).first()
    )
    return n_common, rmses
