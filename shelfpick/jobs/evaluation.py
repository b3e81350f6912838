"""Offline evaluation of training settings and rankers on held-out ratings.

Jobs that take a `predictions_path` write one row per rating there, and a single row with `rmse`, `n_test`,
`n_scored` and `cold_share` to `metrics_path`. They return the predictions with the RMSE added to every row.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpick.functions.scalars import timestamp_ntz_literal
from shelfpick.jobs.loading import export_ratings, log_ratings
from shelfpick.operators import ranker_comparison
from shelfpick.operators.candidates import CandidateSelector
from shelfpick.operators.evaluation import compute_rmse_change, predict, rmse
from shelfpick.operators.joins import lookup_join
from shelfpick.operators.numbering import number_by_first_appearance
from shelfpick.operators.ranking import train_ranker
from shelfpick.operators.ratings import (
    USER_BOOK_KEY,
    is_held_out,
    extract_ratings,
    map_user_ids,
)
from shelfpick.operators.training import fit_ratings
from shelfpick.settings import LIST_LENGTH, FitSettings
from shelfpick.sources.exports import (
    SHELF_LAYOUT,
    read_numbered_lines,
    parse_and_quarantine_lines,
)
from shelfpick.sources.id_maps import read_id_map
from shelfpick.sources.models import load_model
from shelfpick.sources.registry import ModelRegistry
from shelfpick.sources.scratch import cleans_scratch, materialize
from shelfpick.sources.tables import read_event_log
from shelfpick.sources.versions import replace_table


def _publish_metrics(predictions: DataFrame, metrics_path: str) -> DataFrame:
    metrics = predictions.agg(
        rmse("prediction - rating"),
        F.count("*").alias("n_test"),
        F.count("prediction").alias("n_scored"),
        F.expr("avg(int(prediction IS NULL)) AS cold_share"),
    )
    return replace_table(metrics, metrics_path)


@cleans_scratch
def evaluate_holdout(
    spark: SparkSession,
    export_path: str,
    predictions_path: str,
    metrics_path: str,
    quarantine_path: str,
    settings: FitSettings = FitSettings(),
) -> DataFrame:
    """Assign user ids in order of first rating, train on a random 80% of an export and predict the rest."""
    read_entries = parse_and_quarantine_lines(
        read_numbered_lines(spark, export_path), SHELF_LAYOUT, quarantine_path
    ).filter("is_read")
    id_map = number_by_first_appearance(read_entries, "line_no").selectExpr(
        "user_id", "user_no AS hdfs_user_id"
    )
    ratings = map_user_ids(read_entries, id_map).select(
        "line_no",
        "hdfs_user_id",
        "book_id",
        "rating",
        is_held_out("line_no", seed=settings.seed).alias("held_out"),
    )
    ratings = materialize(ratings, "split")
    train_df = ratings.filter("NOT held_out")
    predictions = predict(
        ratings.filter("held_out"), fit_ratings(train_df, settings), cold_start="nan"
    )
    output_df = train_df.unionByName(
        predictions.drop("cold_user", "cold_book"), allowMissingColumns=True
    )
    output_df = replace_table(
        output_df.withColumnRenamed("hdfs_user_id", "user_no"), predictions_path
    )
    return output_df.withColumn(
        "rmse",
        _publish_metrics(output_df.filter("held_out"), metrics_path)
        .select("rmse")
        .scalar(),
    )


@cleans_scratch
def evaluate_last_days(
    spark: SparkSession,
    log_path: str,
    predictions_path: str,
    metrics_path: str,
    test_days: int = 28,
    settings: FitSettings = FitSettings(),
) -> DataFrame:
    """Mimic production with a time-based split: train on older ratings and predict the log's last `test_days` days."""
    ratings = materialize(
        extract_ratings(read_event_log(spark, log_path))
        .filter("updated_at IS NOT NULL")
        .distinct(),
        "ratings",
    )
    max_updated_at = timestamp_ntz_literal(
        ratings.select(F.max("updated_at")).first()[0]
    )
    is_recent = F.col("updated_at") > max_updated_at - timedelta(days=test_days)
    # This model is never saved, so each user's lowest interaction id can serve as a surrogate key.
    id_map = ratings.groupBy("user_id").agg(
        F.min("interaction_id").alias("hdfs_user_id")
    )
    ratings = materialize(
        map_user_ids(ratings, materialize(id_map, "numbers")), "numbered"
    )
    predictions = predict(
        ratings.filter(is_recent),
        fit_ratings(ratings.filter(~is_recent), settings),
        cold_start="nan",
    )
    output_df = predictions.selectExpr(
        "interaction_id", "rating", "cold_user OR cold_book AS is_cold", "prediction"
    )
    output_df = replace_table(output_df, predictions_path)
    return output_df.withColumn(
        "rmse", _publish_metrics(output_df, metrics_path).select("rmse").scalar()
    )


@cleans_scratch
def evaluate_extra_ratings(
    spark: SparkSession,
    log_path: str,
    export_path: str,
    id_map_path: str,
    metrics_path: str,
    quarantine_path: str,
    settings: FitSettings = FitSettings(),
) -> DataFrame:
    """Measure the RMSE change from adding an export, such as ratings collected from requests, to the training data.

    Holds out 20% of the log's user-book pairs and removes them from the export too. One model is trained on the
    rest of the log and another on that plus the export's `n_extra` ratings. Both are scored on the holdout set.
    """
    join_keys = ["hdfs_user_id", "book_id"]
    base_ratings = materialize(log_ratings(spark, log_path, id_map_path), "ratings")
    held_out = is_held_out(*join_keys, seed=settings.seed)
    test_df = base_ratings.filter(held_out)
    train_df = base_ratings.filter(~held_out)
    extra_df = export_ratings(spark, export_path, id_map_path, quarantine_path)
    extra_df = materialize(
        lookup_join(
            extra_df, test_df.select(*join_keys).distinct(), join_keys, "left_anti"
        ),
        "extra",
    )
    rmse_change = compute_rmse_change(
        test_df,
        fit_ratings(train_df, settings),
        fit_ratings(train_df.unionByName(extra_df), settings),
    )
    return replace_table(
        rmse_change.select(
            F.lit(extra_df.count()).cast("bigint").alias("n_extra"), "*"
        ),
        metrics_path,
    )


@cleans_scratch
def compare_rankers(
    spark: SparkSession,
    log_path: str,
    id_map_path: str,
    model_path: str,
    registry_path: str,
    hidden_path: str,
    n: int = LIST_LENGTH,
    with_trained: bool = False,
) -> DataFrame:
    """Hold out each user's last liked book and compare its rank under candidate order, popularity and each saved model.

    The held-out pairs are written to `hidden_path` so that other rankers can exclude them from training.
    If `with_trained` is set, the second-stage ranker is also trained without them and evaluated.
    """
    events = read_event_log(spark, log_path)
    id_map = read_id_map(spark, id_map_path)
    selector = CandidateSelector(load_model(spark, model_path), n)
    registry = ModelRegistry(spark, registry_path)
    holdout_df = replace_table(
        ranker_comparison.hold_out_last_likes(events, id_map, selector.model),
        hidden_path,
    )
    scorers = {
        str(entry.model_id): ranker_comparison.make_model_scorer(registry.load(entry))
        for entry in registry.entries()
    }
    scorers["popularity"] = ranker_comparison.make_popularity_scorer(events, holdout_df)
    if with_trained:
        ranker = train_ranker(
            lookup_join(events, holdout_df, USER_BOOK_KEY, "left_anti"),
            id_map,
            selector,
        )
        scorers["trained"] = ranker_comparison.make_ranker_scorer(ranker)
    return ranker_comparison.evaluate_rankers(holdout_df, selector, scorers)
