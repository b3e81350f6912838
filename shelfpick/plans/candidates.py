"""Plans for generating and evaluating recommendation candidates for requests, users and books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfpick.functions.vectors import explode_vector
from shelfpick.jobs import selection
from shelfpick.jobs.evaluation import compare_rankers
from shelfpick.jobs.loading import decode_request_archive, harvest_request_ratings
from shelfpick.operators import (
    candidates,
    co_reading,
    foldin,
    list_quality,
    reasons,
    similarity,
)
from shelfpick.plans.workspace import Workspace
from shelfpick.session import create_local_df
from shelfpick.sources.registry import ModelRegistry

SAMPLE_USER_ID = 2123

_CHURN_SCHEMA = (
    "hdfs_user_id bigint, model_id bigint, n_kept int, n_added int, same_first boolean"
)


def request_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode archived request messages and return both valid and quarantined records."""
    ws = Workspace(spark, data_dir)
    return decode_request_archive(
        spark, ws.path("request_messages"), ws.out("requests")
    ).selectExpr(
        "message_id",
        "request_key",
        "reason IS NULL AS is_valid",
        "hdfs_user_id",
        "array_size(history) AS n_entries",
        "filter(history, entry -> entry.id IS NOT NULL AND entry.rating IS NOT NULL).id AS book_ids",
    )


def request_ratings_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ratings in archived request histories that are missing from the interaction log."""
    ws = Workspace(spark, data_dir)
    input_paths = (
        ws.path("request_messages"),
        ws.path("interactions"),
        ws.path("user_ids"),
    )
    return harvest_request_ratings(
        spark, *input_paths, ws.out("harvest"), ws.out("quarantine")
    )


def request_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's route and how many of its history entries the model can use."""
    ws = Workspace(spark, data_dir)
    requests = ws.requests.selectExpr(
        "request_id",
        "hdfs_user_id",
        "history",
        "coalesce(array_size(history), 0) AS n_entries",
    )
    return foldin.route_requests(requests, ws.model, fold_known=True).selectExpr(
        "request_id",
        "route",
        "n_entries",
        "int(n_books) AS n_used",
        "int(n_unknown_books) AS n_unknown_books",
    )


def foldin_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fold-in vector from each request's history and return one row per dimension."""
    ws = Workspace(spark, data_dir)
    vectors = foldin.fold_in_histories(
        ws.requests.select("request_id", "history"), ws.model
    )
    return vectors.select("request_id", explode_vector("foldin"))


def sample_user_candidates(
    spark: SparkSession, data_dir: str, user: int = SAMPLE_USER_ID
) -> DataFrame:
    """Return the live model's top-scoring books for one user."""
    return selection.list_for_user(spark, data_dir, user)


def known_user_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored candidates for each distinct known user in the requests."""
    ws = Workspace(spark, data_dir)
    return candidates.explode_recommendations(
        ws.selector.for_users(ws.table("batch_requests"), "scores")
    )


def candidates_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked, scored candidates for every request, using stored user factors or fold-in."""
    ws = Workspace(spark, data_dir)
    recs = selection.answer_requests(
        spark, ws.path("batch_requests"), data_dir, ws.out("candidates")
    )
    return candidates.explode_recommendations(recs, keep_empty=True).select(
        "request_id", "place", "route", "book_id", "score"
    )


def candidate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank each request's candidates with a second-stage ranker trained on the interaction log."""
    ws = Workspace(spark, data_dir)
    input_paths = (
        ws.path("batch_requests"),
        ws.path("interactions"),
        ws.path("user_ids"),
        data_dir,
    )
    recs = selection.rank_candidates(spark, *input_paths, ws.out("ranked"))
    return recs.select(
        "*", F.posexplode("book_ids").alias("position", "book_id")
    ).selectExpr(
        "request_id",
        "position + 1 AS place",
        "route",
        "book_id",
        "probabilities[position] AS probability",
        "selection_places[position] AS selection_place",
    )


def ranking_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count top-k hits on liked books held out from the ranker, before and after reranking."""
    ws = Workspace(spark, data_dir)
    return list_quality.evaluate_ranking_gain(ws.log, ws.id_map, ws.selector)


def ranker_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare selection, popularity and each saved model by top-k hits on each user's held-out last liked book."""
    ws = Workspace(spark, data_dir)
    return compare_rankers(
        spark,
        ws.path("interactions"),
        ws.path("user_ids"),
        data_dir,
        data_dir,
        ws.out("hidden"),
    )


def candidate_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each fold-in candidate with the book in the user's history that contributes most to its score."""
    ws = Workspace(spark, data_dir)
    return reasons.explain_foldin_lists(ws.requests, ws.selector)


def all_user_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute recommendations for every user in the live model."""
    ws = Workspace(spark, data_dir)
    return selection.export_all_lists(
        spark, data_dir, ws.path("user_ids"), ws.out("lists")
    )


def export_to_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new ID map and model from the export, then recommend books for every user with ratings."""
    ws = Workspace(spark, data_dir)
    return selection.run_whole_chain(
        spark, ws.as_text_files("interaction_lines"), ws.out("chain")
    ).selectExpr(
        "user_id",
        "hdfs_user_id",
        "n_ratings",
        "array_size(book_ids) AS n_candidates",
        "book_ids",
        "scores",
    )


def approx_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate top-k books for each user by scoring only a relevant subset of the catalogue."""
    recs = candidates.recommend_approximate(Workspace(spark, data_dir).model)
    return recs.selectExpr(
        "hdfs_user_id", "array_size(book_ids) AS n_candidates", "book_ids"
    )


def unread_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-scoring unread books for every user in the model."""
    ws = Workspace(spark, data_dir)
    return candidates.recommend_unread(ws.log, ws.id_map, ws.model)


def cold_user_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fold-in recommendations for cold-start users, who have logged ratings but are not in the live model."""
    ws = Workspace(spark, data_dir)
    return candidates.recommend_for_cold_users(ws.log, ws.id_map, ws.selector)


def fallback_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most-read books for requests that neither the model nor fold-in can serve."""
    ws = Workspace(spark, data_dir)
    return candidates.recommend_popular_fallback(ws.requests, ws.log, ws.model)


def book_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each book, return the top users by predicted rating, excluding those who have read it."""
    ws = Workspace(spark, data_dir)
    return candidates.recommend_users_for_books(ws.log, ws.id_map, ws.model)


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's ten nearest neighbours by cosine similarity of their factors."""
    model = Workspace(spark, data_dir).model
    return similarity.find_nearest_neighbours(
        model.users, model.rank
    ).withColumnRenamed("id", "hdfs_user_id")


def approx_similar_users(
    spark: SparkSession, data_dir: str, recall: float = 0.93
) -> DataFrame:
    """Find ten approximate nearest neighbours per user, targeting the given `recall` of the exact top ten."""
    model = Workspace(spark, data_dir).model
    return similarity.find_nearest_neighbours(
        model.users, model.rank, recall=recall
    ).withColumnRenamed("id", "hdfs_user_id")


def similar_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each book's ten nearest neighbours by cosine similarity of their factors."""
    model = Workspace(spark, data_dir).model
    return similarity.find_nearest_neighbours(
        model.books, model.rank
    ).withColumnRenamed("id", "book_id")


def similar_user_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate candidates for unknown users from the ratings of the most similar known users."""
    ws = Workspace(spark, data_dir)
    return similarity.recommend_from_neighbours(
        ws.requests, ws.log, ws.id_map, ws.model
    )


def co_read_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten books that share the most readers with each book, including books not in the model."""
    return co_reading.find_co_read_books(Workspace(spark, data_dir).log)


def candidate_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall and NDCG of each user's candidates against their liked books."""
    ws = Workspace(spark, data_dir)
    return list_quality.recall_of_liked_books(ws.log, ws.id_map, ws.selector)


def foldin_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between fold-in and stored-factor recommendations for known users."""
    ws = Workspace(spark, data_dir)
    return list_quality.evaluate_foldin_agreement(ws.requests, ws.selector)


def catalogue_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each book's recommendation count with its reader count."""
    ws = Workspace(spark, data_dir)
    return list_quality.compute_book_exposure(ws.log, ws.selector)


def candidate_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user candidate churn under the latest loadable saved model; return no rows if there is none."""
    registry = ModelRegistry(spark, data_dir)
    loadable_entries = registry.loadable(registry.entries())
    if not loadable_entries:
        return create_local_df(spark, [], _CHURN_SCHEMA)
    latest_entry = loadable_entries[-1]
    churn = list_quality.compute_recommendation_churn(
        Workspace(spark, data_dir).selector,
        candidates.CandidateSelector(registry.load(latest_entry)),
    )
    return churn.withColumn("model_id", F.lit(latest_entry.model_id)).to(
        StructType.fromDDL(_CHURN_SCHEMA)
    )


def served_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day, the books read soon after a request and how many were among its candidates."""
    ws = Workspace(spark, data_dir)
    return list_quality.daily_hit_rate(ws.requests, ws.log, ws.id_map, ws.selector)
