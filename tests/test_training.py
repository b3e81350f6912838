"""Tests for model training, retraining and persistence."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from shelfpick.jobs import maintenance
from shelfpick.plans import models, preparation_sql
from shelfpick.session import create_local_df
from shelfpick.settings import FitSettings
from shelfpick.sources.models import load_model
from shelfpick.sources.tables import table_path
from tests import brute_force
from tests.support import collect_sorted_rows, settings, sql_rows

RATINGS_SCHEMA = "hdfs_user_id bigint, book_id bigint, rating double"
SHELVED_RATINGS_SQL = """
SELECT DISTINCT hdfs_user_id, book_id, 1::DOUBLE FROM interactions JOIN user_ids USING (user_id)
WHERE book_id IS NOT NULL
"""


def split_vectors_by_side(rows):
    return [
        brute_force.as_vectors(
            (row.id, row.features) for row in rows if row.side == side
        )
        for side in ("user", "book")
    ]


def collect_model_vectors(model):
    return [
        brute_force.as_vectors(factors_df.select("id", "features").collect())
        for factors_df in (model.users, model.books)
    ]


def weights_to_vectors(weights_df, id_col):
    vectors = defaultdict(list)
    for entity_id, _, weight in collect_sorted_rows(
        weights_df, id_col, "dim", "weight"
    ):
        vectors[entity_id].append(weight)
    return vectors


def count_ratings_by_user_and_book(ratings):
    return Counter(
        key for user, book, _ in ratings for key in (("user", user), ("book", book))
    )


def get_log_input_paths(data_dir):
    return (
        table_path(data_dir, "interactions"),
        table_path(data_dir, "user_ids"),
        data_dir,
    )


def test_explicit_model_converges(spark, each_dir):
    ratings = sql_rows(preparation_sql.TRAINING_RATINGS, each_dir)
    rows = models.model_train(spark, each_dir).collect()
    assert {
        (row.side, row.id): row.n_ratings for row in rows
    } == count_ratings_by_user_and_book(ratings)
    assert {len(row.features) for row in rows} == {10}
    brute_force.assert_converged(ratings, *split_vectors_by_side(rows))


def test_implicit_model_converges(spark, each_dir):
    pairs = sql_rows(SHELVED_RATINGS_SQL, each_dir)
    rows = models.implicit_model_train(spark, each_dir).collect()
    assert {
        (row.side, row.id): row.n_pairs for row in rows
    } == count_ratings_by_user_and_book(pairs)
    brute_force.assert_converged(pairs, *split_vectors_by_side(rows), confidence=10)


def test_warm_start_matches_brute_force(spark, awkward_dir):
    initial_factors = brute_force.read_stored_vectors(awkward_dir, "book_factors")
    expected = brute_force.run_als_iterations(
        brute_force.read_log_ratings(awkward_dir), initial_factors, 1.0, 10
    )
    weights_df = models.model_warm_start(spark, awkward_dir)
    for side, vectors in zip(("user", "book"), expected):
        brute_force.assert_vectors_close(
            weights_to_vectors(weights_df.filter(f"side = '{side}'"), "id"), vectors
        )


def test_training_history_matches_brute_force_and_stops_at_convergence(
    spark, sample_dir
):
    ratings = brute_force.read_log_ratings(sample_dir)
    books = brute_force.read_stored_vectors(sample_dir, "book_factors")
    expected = []
    while len(expected) < 20 and (
        len(expected) < 2 or expected[-1][1] < 0.999 * expected[-2][1]
    ):
        users, books = brute_force.run_als_iterations(ratings, books, 0.1)
        metrics = brute_force.loss(ratings, users, books, 0.1), brute_force.rmse(
            ratings, users, books
        )
        expected.append((len(expected) + 1, *metrics))
    assert collect_sorted_rows(models.training_convergence(spark, sample_dir)) == [
        pytest.approx(row) for row in expected
    ]


def test_refreshed_user_factors_match_brute_force(spark, at_both_scales, awkward_dir):
    users, books = (
        brute_force.read_stored_vectors(awkward_dir, table)
        for table in ("user_factors", "book_factors")
    )
    ratings = [
        row for row in brute_force.read_log_ratings(awkward_dir) if row[1] in books
    ]
    refitted_users = brute_force.solve_least_squares(ratings, books, 1.0)
    weights_df = models.user_factors_refresh(spark, awkward_dir)
    brute_force.assert_vectors_close(
        weights_to_vectors(weights_df, "hdfs_user_id"), users | refitted_users
    )
    outcomes = dict.fromkeys(users, "kept") | {
        user: "updated" if user in users else "inserted" for user in refitted_users
    }
    assert dict(collect_sorted_rows(weights_df, "hdfs_user_id", "outcome")) == outcomes
    assert set(outcomes.values()) == {"kept", "updated", "inserted"}


def test_in_place_user_refresh_is_idempotent(spark, awkward_dir, at):
    log_path, id_map_path, model_path = get_log_input_paths(awkward_dir)
    first_df = maintenance.refresh_users(
        spark, log_path, id_map_path, model_path, at("model")
    )
    second_df = maintenance.refresh_users(
        spark, log_path, id_map_path, at("model"), at("model")
    )
    assert collect_sorted_rows(first_df, "id", "features") == collect_sorted_rows(
        second_df, "id", "features"
    )


def test_appended_book_factors_match_brute_force(
    spark, at_both_scales, awkward_dir, at
):
    users, books = (
        brute_force.read_stored_vectors(awkward_dir, table)
        for table in ("user_factors", "book_factors")
    )
    ratings = [
        row
        for row in brute_force.read_log_ratings(awkward_dir)
        if row[0] in users and row[1] not in books
    ]
    added_df = maintenance.add_new_books(
        spark, *get_log_input_paths(awkward_dir), at("model")
    )
    assert dict(collect_sorted_rows(added_df, "id", "n_ratings")) == Counter(
        book for _, book, _ in ratings
    )
    saved_users, saved_books = collect_model_vectors(load_model(spark, at("model")))
    brute_force.assert_vectors_close(saved_users, users)
    fitted_books = brute_force.solve_least_squares(
        brute_force.transpose_ratings(ratings), users, 1.0
    )
    brute_force.assert_vectors_close(saved_books, books | fitted_books)


def test_loads_model_saved_by_spark_ml(spark, at):
    ratings_df = create_local_df(
        spark,
        [(1, 10, 5.0), (1, 11, 1.0), (2, 10, 4.0)],
        "user int, item int, rating double",
    )
    als_model = ALS(
        rank=3, maxIter=1, numUserBlocks=1, numItemBlocks=1, coldStartStrategy="drop"
    ).fit(ratings_df)
    als_model.save(at("model"))
    model = load_model(spark, at("model"))
    assert (model.rank, model.cold_start) == (3, "drop")
    assert (collect_sorted_rows(model.users), collect_sorted_rows(model.books)) == (
        collect_sorted_rows(als_model.userFactors),
        collect_sorted_rows(als_model.itemFactors),
    )


@pytest.mark.parametrize(
    "wrong", [{"rank": 0}, {"max_iter": 0}, {"reg_param": 0}, {"cold_start": "keep"}]
)
def test_invalid_fit_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        FitSettings(**wrong)
