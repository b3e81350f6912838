"""Tests that every plan with an exact expected result matches its reference SQL query."""

import pytest

from shelfpick.plans import (
    candidates,
    candidates_sql,
    models,
    models_sql,
    preparation,
    preparation_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql, mark_exhaustive_except, settings

SQL_BY_PLAN = {
    preparation.first_seen_user_ids: preparation_sql.FIRST_SEEN_USER_IDS,
    preparation.book_positions: preparation_sql.BOOK_POSITIONS,
    preparation.review_ratings_load: preparation_sql.REVIEW_RATINGS,
    preparation.training_ratings_build: preparation_sql.TRAINING_RATINGS,
    preparation.shelf_state_upsert: preparation_sql.UPSERTED_SHELF_STATE,
    preparation.ratings_merge_reviews: preparation_sql.MERGED_RATINGS,
    preparation.book_rating_profile: preparation_sql.BOOK_RATING_PROFILE,
    models.predict_ratings: models_sql.PREDICTED_RATINGS,
    models.model_rmse: models_sql.MODEL_RMSE,
    models.error_by_activity: models_sql.ERROR_BY_ACTIVITY,
    models.model_coverage_report: models_sql.MODEL_COVERAGE,
    models.saved_model_check: models_sql.SAVED_MODEL_CHECK,
    models.saved_model_promote: models_sql.SAVED_MODEL_COMPARISON,
    models.model_folder_exchange: models_sql.EXCHANGED_MODELS,
    models.bias_baseline: models_sql.BIAS_BASELINE,
    candidates.request_decode: candidates_sql.DECODED_REQUESTS,
    candidates.request_ratings_harvest: candidates_sql.UNLOGGED_REQUEST_RATINGS,
    candidates.candidate_reasons: candidates_sql.CANDIDATE_REASONS,
    candidates.ranker_compare: candidates_sql.RANKER_COMPARISON,
    candidates.request_routes: candidates_sql.REQUEST_ROUTES,
    candidates.foldin_vectors: candidates_sql.FOLDIN_VECTORS,
    candidates.sample_user_candidates: candidates_sql.SAMPLE_USER_CANDIDATES,
    candidates.known_user_candidates: candidates_sql.KNOWN_USER_CANDIDATES,
    candidates.candidates_batch: candidates_sql.BATCH_CANDIDATES,
    candidates.all_user_candidates: candidates_sql.ALL_USER_CANDIDATES,
    candidates.unread_candidates: candidates_sql.UNREAD_CANDIDATES,
    candidates.book_audience: candidates_sql.BOOK_AUDIENCES,
    candidates.cold_user_candidates: candidates_sql.COLD_USER_CANDIDATES,
    candidates.fallback_candidates: candidates_sql.FALLBACK_CANDIDATES,
    candidates.similar_users: candidates_sql.SIMILAR_USERS,
    candidates.similar_books: candidates_sql.SIMILAR_BOOKS,
    candidates.similar_user_candidates: candidates_sql.SIMILAR_USER_CANDIDATES,
    candidates.co_read_books: candidates_sql.CO_READ_BOOKS,
    candidates.candidate_recall: candidates_sql.CANDIDATE_RECALL,
    candidates.foldin_agreement: candidates_sql.FOLDIN_AGREEMENT,
    candidates.catalogue_exposure: candidates_sql.CATALOGUE_EXPOSURE,
    candidates.candidate_churn: candidates_sql.CANDIDATE_CHURN,
    candidates.served_hit_rate: candidates_sql.SERVED_HIT_RATE,
    streams.candidates_serve_stream: streams_sql.SERVED_CANDIDATES,
    streams.stream_reply_publish: streams_sql.PUBLISHED_REPLIES,
    streams.stream_latest_candidates: streams_sql.LATEST_CANDIDATES,
    streams.stream_model_switch: streams_sql.CANDIDATES_ACROSS_MODELS,
    streams.stream_request_counts: streams_sql.HOURLY_REQUEST_COUNTS,
    streams.stream_rmse_monitor: streams_sql.WINDOW_ERRORS,
    streams.stream_current_ratings: streams_sql.CURRENT_RATINGS,
    streams.stream_foldin_vectors: streams_sql.CURRENT_FOLDIN_VECTORS,
    streams.topic_to_file: streams_sql.DRAINED_LINES,
    streams.topic_mirror: streams_sql.MIRRORED_RECORDS,
}

HUGE_PATH_QUERIES = [
    "error_by_activity",
    "similar_books",
    "book_audience",
    "candidates_serve_stream",
]

parametrize_plans = pytest.mark.parametrize(
    "plan", SQL_BY_PLAN, ids=lambda plan: plan.__name__
)


@parametrize_plans
def test_matches_sql_on_sample_data(spark, sample_dir, plan):
    assert_matches_sql(plan(spark, sample_dir), SQL_BY_PLAN[plan], sample_dir)


@parametrize_plans
def test_matches_sql_on_edge_case_data(spark, awkward_dir, plan):
    # Timestamps are timezone-naive, so a session time zone with a DST change in the data's range must not affect results.
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_matches_sql(plan(spark, awkward_dir), SQL_BY_PLAN[plan], awkward_dir)


@pytest.mark.parametrize(
    "plan",
    mark_exhaustive_except(
        {plan.__name__: plan for plan in SQL_BY_PLAN}, HUGE_PATH_QUERIES
    ),
)
def test_matches_sql_on_large_scale_code_paths(spark, as_if_huge, awkward_dir, plan):
    assert_matches_sql(plan(spark, awkward_dir), SQL_BY_PLAN[plan], awkward_dir)
