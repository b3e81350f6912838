"""Plans for assigning IDs and for loading, merging and profiling shelves and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpick.jobs import id_maps, loading, shelf_state
from shelfpick.operators import components, numbering, ratings
from shelfpick.plans.workspace import Workspace


def user_id_map_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign contiguous IDs to the export's users and return the ID map read back from CSV."""
    ws = Workspace(spark, data_dir)
    return id_maps.build_id_map(
        spark,
        ws.as_text_files("interaction_lines"),
        ws.out("map"),
        ws.out("quarantine"),
    )


def user_id_map_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the export's new users to the ID map and return it with each user's previous ID."""
    ws = Workspace(spark, data_dir)
    export_path = ws.as_text_files("interaction_lines")
    extended_id_map = id_maps.extend_id_map(
        spark, export_path, ws.id_map_as_csv(), ws.out("quarantine")
    )
    return numbering.with_old_ids(extended_id_map, ws.id_map)


def user_factors_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey the model and return the old ID, new ID and migrated factors of each user in the interaction log."""
    ws = Workspace(spark, data_dir)
    input_paths = ws.path("interactions"), ws.path("user_ids"), data_dir
    model, id_map = id_maps.rekey_model(spark, *input_paths, ws.out("release"))
    return (
        numbering.with_old_ids(id_map, ws.id_map)
        .join(model.user_vectors("features"), "hdfs_user_id", "left")
        .selectExpr("user_id", "old_id", "hdfs_user_id AS new_id", "features")
    )


def first_seen_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential IDs to users in order of their first read interaction."""
    user_ids = numbering.number_by_first_appearance(
        Workspace(spark, data_dir).log.filter("is_read"), "interaction_id"
    )
    return user_ids.withColumnRenamed("interaction_id", "first_interaction_id")


def book_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign contiguous indices to books that have been read or are in the model."""
    ws = Workspace(spark, data_dir)
    return numbering.assign_book_positions(ws.log, ws.model.books)


def interaction_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export and label each parsed or quarantined line as `read`, `unread` or `rejected`."""
    ws = Workspace(spark, data_dir)
    lines = loading.load_export(
        spark, ws.as_text_files("interaction_lines"), ws.out("shelves")
    )
    status = (
        F.when(F.isnotnull("reason"), "rejected")
        .when(F.col("is_read"), "read")
        .otherwise("unread")
    )
    return lines.select(
        status.alias("status"), "user_id", "book_id", "rating", "bad_line", "reason"
    )


def review_ratings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ratings from the review export."""
    ws = Workspace(spark, data_dir)
    return loading.load_reviews(
        spark, ws.as_text_files("review_lines"), ws.out("ratings"), ws.out("quarantine")
    )


def training_ratings_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ratings table with numeric user IDs that both training and tuning use."""
    ws = Workspace(spark, data_dir)
    export_path = ws.as_text_files("interaction_lines")
    return loading.build_training_ratings(
        spark, export_path, ws.id_map_as_csv(), ws.out("ratings"), ws.out("quarantine")
    )


def shelf_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export into the shelf state built from the log; label each row `inserted`, `updated` or `kept`."""
    ws = Workspace(spark, data_dir)
    shelf_state.build_shelf_state(spark, ws.path("interactions"), ws.out("state"))
    return shelf_state.apply_export(
        spark, ws.path("interaction_lines"), ws.out("state"), ws.out("quarantine")
    )


def ratings_merge_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge shelf and review ratings into one rating per user and book, flagging conflicts."""
    ws = Workspace(spark, data_dir)
    input_paths = ws.path("interactions"), ws.path("review_lines")
    return loading.merge_review_ratings(
        spark, *input_paths, ws.out("ratings"), ws.out("quarantine")
    )


def ratings_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic holdout and fold labels to each rating."""
    ws = Workspace(spark, data_dir)
    return loading.split_ratings(spark, ws.path("interactions"), ws.out("split"))


def book_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of each book's training ratings."""
    return ratings.profile_books(Workspace(spark, data_dir).log)


def approx_matrix_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly growth of the rating matrix."""
    return ratings.compute_matrix_growth(Workspace(spark, data_dir).log)


def rating_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's connected component in the rating graph; model scores are meaningless across components."""
    return components.find_rating_components(
        ratings.extract_ratings(Workspace(spark, data_dir).log)
    )
