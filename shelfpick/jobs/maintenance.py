"""Jobs that update a model between full training runs and select the saved model to serve."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpick.functions.least_squares import LeastSquares
from shelfpick.jobs.loading import log_ratings
from shelfpick.operators.alternating import fit_one_side
from shelfpick.operators.evaluation import compare_models
from shelfpick.operators.joins import lookup_join
from shelfpick.operators.ratings import extract_ratings, map_user_ids
from shelfpick.operators.training import as_triples
from shelfpick.session import create_local_df
from shelfpick.settings import FitSettings
from shelfpick.sources.id_maps import read_id_map
from shelfpick.sources.models import load_model, save_model
from shelfpick.sources.registry import ModelRegistry
from shelfpick.sources.scratch import cleans_scratch
from shelfpick.sources.tables import read_event_log


@cleans_scratch
def refresh_users(
    spark: SparkSession,
    log_path: str,
    id_map_path: str,
    model_path: str,
    output_path: str,
    reg_param: float = FitSettings.reg_param,
) -> DataFrame:
    """Refit user vectors on the log with the book vectors fixed, upsert them into the model and publish it.

    `output_path` may equal `model_path`. Returns the saved user vectors with their `outcome`:
    `inserted`, `updated`, or `kept` for users without a usable rating.
    """
    model = load_model(spark, model_path)
    ratings = as_triples(log_ratings(spark, log_path, id_map_path))
    refitted_users = fit_one_side(
        ratings, "user", model.books, LeastSquares(model.rank, reg_param)
    )
    joined_df = model.users.join(
        refitted_users.selectExpr("id", "features AS refitted"), "id", "full"
    )
    outcome = (
        F.when(F.isnull("refitted"), "kept")
        .when(F.isnull("features"), "inserted")
        .otherwise("updated")
    )
    users = joined_df.select(
        "id",
        F.coalesce("refitted", "features").alias("features"),
        outcome.alias("outcome"),
    )
    save_model(replace(model, users=users), output_path, replace=True)
    return load_model(spark, output_path, ("outcome string",)).users


@cleans_scratch
def add_new_books(
    spark: SparkSession,
    log_path: str,
    id_map_path: str,
    model_path: str,
    output_path: str,
    reg_param: float = FitSettings.reg_param,
) -> DataFrame:
    """Fit vectors for books missing from the model using known users' ratings, append them and publish the model.

    `output_path` may equal `model_path`. Returns the newly saved vectors with their `n_ratings`.
    """
    model = load_model(spark, model_path)
    new_book_ratings = lookup_join(
        extract_ratings(read_event_log(spark, log_path)),
        model.book_vectors(),
        "book_id",
        "left_anti",
    )
    ratings = as_triples(
        map_user_ids(new_book_ratings, read_id_map(spark, id_map_path))
    )
    new_books = fit_one_side(
        ratings, "book", model.users, LeastSquares(model.rank, reg_param)
    )
    books = model.books.unionByName(new_books, allowMissingColumns=True)
    save_model(replace(model, books=books), output_path, replace=True)
    return load_model(spark, output_path, ("n_ratings bigint",)).books.filter(
        "n_ratings IS NOT NULL"
    )


@cleans_scratch
def promote_best_model(
    spark: SparkSession,
    log_path: str,
    id_map_path: str,
    registry_path: str,
    serving_path: str,
) -> DataFrame:
    """Evaluate the loadable saved models on the ratings they all cover, and publish the best one for serving.

    Returns one row per saved model. Ties go to the lowest id. If no model has a valid RMSE, nothing is published.
    """
    registry = ModelRegistry(spark, registry_path)
    entries = registry.entries()
    models = {
        entry.model_id: registry.load(entry) for entry in registry.loadable(entries)
    }
    n_common, rmse_by_model = 0, {}
    if models:
        ratings = extract_ratings(read_event_log(spark, log_path))
        id_map = read_id_map(spark, id_map_path)
        n_common, rmses = compare_models(ratings, list(models.values()), id_map)
        rmse_by_model = {
            model_id: rmse
            for model_id, rmse in zip(models, rmses)
            if rmse is not None and not math.isnan(rmse)
        }
    best_model_id = min(
        rmse_by_model,
        key=lambda model_id: (rmse_by_model[model_id], model_id),
        default=None,
    )
    if best_model_id is not None:
        save_model(models[best_model_id], serving_path, replace=True)
    report = [
        (
            model_id,
            n_common if model_id in models else 0,
            rmse_by_model.get(model_id),
            model_id == best_model_id,
        )
        for model_id in (entry.model_id for entry in entries)
    ]
    return create_local_df(
        spark, report, "model_id bigint, n_scored bigint, rmse double, is_best boolean"
    )
