"""Jobs that publish a model as an incremental release or export it in Spark ML format."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpick.functions.least_squares import LeastSquares
from shelfpick.operators.alternating import fit_one_side
from shelfpick.operators.candidates import CandidateSelector
from shelfpick.operators.joins import lookup_join
from shelfpick.operators.numbering import next_available_id, assign_new_user_ids
from shelfpick.operators.ratings import extract_ratings, map_user_ids
from shelfpick.operators.training import as_triples
from shelfpick.settings import LIST_LENGTH, FitSettings
from shelfpick.sources.id_maps import read_id_map
from shelfpick.sources.models import FactorModel, load_model, write_model
from shelfpick.sources.registry import ModelRegistry
from shelfpick.sources.scratch import cleans_scratch, materialize
from shelfpick.sources.spark_ml_models import save_for_spark_ml
from shelfpick.sources.tables import read_event_log
from shelfpick.sources.versions import current_path, next_version, replace_table

_LISTS = "candidates"


def _extend_factors(
    side: str,
    factors: DataFrame,
    other_factors: DataFrame,
    ratings: DataFrame,
    solver: LeastSquares,
) -> DataFrame:
    """Return `factors` plus a fitted vector, flagged `is_new`, for each new id with a rating matching `other_factors`."""
    unmatched_ratings = lookup_join(
        ratings, factors.select(F.col("id").alias(side)), side, "left_anti"
    )
    new_factors = fit_one_side(
        unmatched_ratings, side, other_factors, solver
    ).selectExpr("id", "features", "true AS is_new")
    return new_factors.union(factors.selectExpr("id", "features", "false"))


@cleans_scratch
def release_increment(
    spark: SparkSession,
    log_path: str,
    id_map_path: str,
    model_path: str,
    releases_path: str,
    reg_param: float = FitSettings.reg_param,
    n: int = LIST_LENGTH,
) -> DataFrame:
    """Add the log's new users and books to the model without retraining, and return the new candidate lists.

    Existing ids and vectors are unchanged. New users are fitted against the existing books, then new books
    against all users. The id map, model and `candidates` are published as one release for serving.
    """
    model = load_model(spark, model_path)
    id_map = read_id_map(spark, id_map_path)
    events = extract_ratings(read_event_log(spark, log_path))
    solver = LeastSquares(model.rank, reg_param)
    # Reserve the model's ids too, so a new user never inherits the vector of a user removed from the id map.
    used_ids = id_map.select("hdfs_user_id").union(model.users.select("id"))
    id_map = id_map.unionByName(
        assign_new_user_ids(events, id_map, next_available_id(used_ids))
    )
    ratings = materialize(as_triples(map_user_ids(events, id_map)), "ratings")
    users = _extend_factors("user", model.users, model.books, ratings, solver)
    model = dataclasses.replace(
        model,
        users=users,
        books=_extend_factors("book", model.books, users, ratings, solver),
    )

    mapped_users = id_map.join(
        users.withColumnRenamed("id", "hdfs_user_id"), "hdfs_user_id"
    )
    selector = CandidateSelector(model, n)
    scored_df = selector.search.top(
        selector.spread_users(mapped_users), "book_ids", "scores", vector="features"
    )
    candidates = scored_df.selectExpr(
        "user_id",
        "hdfs_user_id",
        "is_new",
        f"{model.books.count()}L AS n_books",
        "book_ids",
        "get(scores, 0) AS best_score",
        "try_element_at(scores, -1) AS last_score",
    )
    with next_version(spark, releases_path) as staging_path:
        write_model(model, staging_path, id_map)
        candidates.write.parquet(f"{staging_path}/{_LISTS}")
    return spark.read.schema(candidates.schema).parquet(
        f"{current_path(spark, releases_path)}/{_LISTS}"
    )


def _export_model(
    model: FactorModel, target_path: str, set_aside_path: str, replace: bool
) -> tuple[FactorModel, DataFrame]:
    overflow_df = save_for_spark_ml(model, target_path, replace=replace)
    return load_model(overflow_df.sparkSession, target_path), replace_table(
        overflow_df, set_aside_path
    )


def export_model(
    spark: SparkSession,
    model_path: str,
    target_path: str,
    set_aside_path: str,
    replace: bool = False,
) -> tuple[FactorModel, DataFrame]:
    """Export a model for Spark ML's `ALSModel.load`, writing ids that exceed 32 bits to an overflow table.

    Fails if the target exists unless `replace` is set, in which case the old directory is kept next to the new
    one under a hidden name. Returns the reloaded model and the overflow table.
    """
    return _export_model(
        load_model(spark, model_path), target_path, set_aside_path, replace
    )


def export_saved_models(
    spark: SparkSession,
    registry_path: str,
    target_path: str,
    set_aside_path: str,
    replace: bool = False,
) -> dict[int, tuple[FactorModel, DataFrame]]:
    """Run `export-model` for every loadable saved model, writing to one subdirectory per model id."""
    registry = ModelRegistry(spark, registry_path)
    models = {
        entry.model_id: registry.load(entry)
        for entry in registry.loadable(registry.entries())
    }
    return {
        model_id: _export_model(
            model, f"{target_path}/{model_id}", f"{set_aside_path}/{model_id}", replace
        )
        for model_id, model in models.items()
    }
