"""Plans for training, tuning, maintaining and evaluating models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpick.functions.least_squares import LeastSquares
from shelfpick.functions.vectors import explode_vector
from shelfpick.jobs import maintenance, releases, training
from shelfpick.jobs.evaluation import (
    evaluate_extra_ratings,
    evaluate_holdout,
    evaluate_last_days,
)
from shelfpick.jobs.loading import harvest_request_ratings
from shelfpick.operators import evaluation
from shelfpick.operators.alternating import trace_training
from shelfpick.operators.baseline import fit_biases
from shelfpick.operators.ratings import extract_ratings, map_user_ids
from shelfpick.operators.training import as_triples
from shelfpick.plans.workspace import Workspace
from shelfpick.session import create_local_df
from shelfpick.sources.models import FactorModel
from shelfpick.sources.registry import ModelRegistry

_EXCHANGED_MODELS_SCHEMA = (
    "model_id bigint, side string, id bigint, exported boolean, features array<float>, factor_rank int, "
    "user_col string, item_col string, cold_start string"
)


def _union_factors(model: FactorModel) -> DataFrame:
    users = model.users.withColumn("side", F.lit("user"))
    books = model.books.withColumn("side", F.lit("book"))
    return users.unionByName(books).select("side", "id", "n_ratings", "features")


def model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the export with default hyperparameters and return its saved factors."""
    ws = Workspace(spark, data_dir)
    input_paths = ws.as_text_files("interaction_lines"), ws.id_map_as_csv()
    return _union_factors(
        training.train_model(spark, *input_paths, ws.out("model"), ws.out("quarantine"))
    )


def model_tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated RMSE of each combination in the default grid; refit and save the best model."""
    ws = Workspace(spark, data_dir)
    input_paths = ws.as_text_files("interaction_lines"), ws.id_map_as_csv()
    return training.tune_model(
        spark, *input_paths, ws.out("model"), ws.out("quarantine")
    )


def implicit_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an implicit-feedback model on shelving events alone and return its saved factors."""
    ws = Workspace(spark, data_dir)
    model = training.train_implicit_model(
        spark, ws.path("interactions"), ws.path("user_ids"), ws.out("model")
    )
    return _union_factors(model).withColumnRenamed("n_ratings", "n_pairs")


def model_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the interaction log, warm-starting from the live book factors, and return one row per weight."""
    ws = Workspace(spark, data_dir)
    input_paths = ws.path("interactions"), ws.path("user_ids"), data_dir
    model = training.warm_start_model(
        spark, *input_paths, ws.out("model"), ws.out("progress")
    )
    return _union_factors(model).select("side", "id", explode_vector("features"))


def training_convergence(
    spark: SparkSession, data_dir: str, reg_param: float = 0.1
) -> DataFrame:
    """Return the loss and training RMSE after each iteration until convergence."""
    ws = Workspace(spark, data_dir)
    ratings = as_triples(map_user_ids(extract_ratings(ws.log), ws.id_map))
    return trace_training(
        ratings, ws.model.books, LeastSquares(ws.model.rank, reg_param)
    )


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline for factor models: the global mean plus user and book biases."""
    return fit_biases(extract_ratings(Workspace(spark, data_dir).log))


def user_factors_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit user factors to the interaction log in a copy of the live model and return one row per weight."""
    ws = Workspace(spark, data_dir)
    users = maintenance.refresh_users(
        spark, ws.path("interactions"), ws.path("user_ids"), data_dir, ws.out("model")
    )
    return users.select(
        F.col("id").alias("hdfs_user_id"), explode_vector("features"), "outcome"
    )


def new_book_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new books to a copy of the live model and return their factors, one row per weight."""
    ws = Workspace(spark, data_dir)
    books = maintenance.add_new_books(
        spark, ws.path("interactions"), ws.path("user_ids"), data_dir, ws.out("model")
    )
    return books.select(
        F.col("id").alias("book_id"), explode_vector("features"), "n_ratings"
    )


def saved_model_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each saved model's factors against its metadata."""
    return ModelRegistry(spark, data_dir).check()


def saved_model_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's RMSE on the ratings that all loadable models can score, and publish the best."""
    ws = Workspace(spark, data_dir)
    input_paths = ws.path("interactions"), ws.path("user_ids"), data_dir
    return maintenance.promote_best_model(spark, *input_paths, ws.out("serving"))


def model_folder_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each loadable model through Spark ML's format; return reloaded factors and unexportable IDs."""
    ws = Workspace(spark, data_dir)
    result = create_local_df(spark, [], _EXCHANGED_MODELS_SCHEMA)
    exported = releases.export_saved_models(
        spark, data_dir, ws.out("models"), ws.out("set-aside")
    )
    for model_id, (model, skipped_factors) in exported.items():
        vectors = (
            skipped_factors.selectExpr(
                "side", "id", "false AS exported", "NULL AS features"
            )
            .union(model.users.selectExpr("'user'", "id", "true", "features"))
            .union(model.books.selectExpr("'book'", "id", "true", "features"))
        )
        metadata = map(F.lit, (model.rank, *model.column_names, model.cold_start))
        result = result.union(vectors.select(F.lit(model_id), "*", *metadata))
    return result


def incremental_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the live model extended with the log's new users and books; return every user's recommendations."""
    ws = Workspace(spark, data_dir)
    input_paths = ws.path("interactions"), ws.path("user_ids"), data_dir
    return releases.release_increment(spark, *input_paths, ws.out("releases"))


def holdout_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's ratings with predictions and RMSE for a random 20% holdout set."""
    ws = Workspace(spark, data_dir)
    output_paths = ws.out("predictions"), ws.out("metrics"), ws.out("quarantine")
    return evaluate_holdout(spark, ws.path("interaction_lines"), *output_paths)


def time_split_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions and RMSE for the last four weeks of ratings after training on all earlier ratings."""
    ws = Workspace(spark, data_dir)
    return evaluate_last_days(
        spark, ws.path("interactions"), ws.out("predictions"), ws.out("metrics")
    )


def harvest_retrain_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout cold-start rate and RMSE when training with and without ratings extracted from requests."""
    ws = Workspace(spark, data_dir)
    log_path = ws.path("interactions")
    id_map_path = ws.path("user_ids")
    ratings_path = ws.out("harvest")
    harvest_request_ratings(
        spark,
        ws.path("request_messages"),
        log_path,
        id_map_path,
        ratings_path,
        ws.out("bad-messages"),
    )
    return evaluate_extra_ratings(
        spark,
        log_path,
        ratings_path,
        id_map_path,
        ws.out("metrics"),
        ws.out("bad-lines"),
    )


def predict_ratings(
    spark: SparkSession, data_dir: str, cold_start: str = "nan"
) -> DataFrame:
    """Score each shelved user-book pair with the live model; `cold_start` keeps (`nan`) or drops unscored pairs."""
    ws = Workspace(spark, data_dir)
    return evaluation.predict_shelved(ws.log, ws.model_by_text_id, cold_start)


def model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's RMSE on all ratings that it can score."""
    ws = Workspace(spark, data_dir)
    return evaluation.overall_error(extract_ratings(ws.log), ws.model_by_text_id)


def error_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's prediction error, bucketed by user and book rating counts."""
    ws = Workspace(spark, data_dir)
    return evaluation.error_by_activity(extract_ratings(ws.log), ws.model_by_text_id)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the live model's prediction error for each star rating."""
    ws = Workspace(spark, data_dir)
    return evaluation.error_quantiles(extract_ratings(ws.log), ws.model_by_text_id)


def model_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many interactions are excluded by invalid fields, the read filter, a stale ID map or cold start."""
    ws = Workspace(spark, data_dir)
    return evaluation.compute_coverage(ws.log, ws.model, ws.id_map)
