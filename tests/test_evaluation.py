"""Tests for held-out accuracy: hyperparameter tuning, offline evaluation and error quantiles."""

import json
import math
import random
from collections import defaultdict
from datetime import timedelta
from itertools import product
from statistics import fmean

import pytest

from shelfpick.jobs.evaluation import evaluate_extra_ratings, evaluate_last_days
from shelfpick.operators.evaluation import compute_rmse_change
from shelfpick.operators.tuning import (
    Trial,
    select_best_trial,
    cross_validate,
    assign_folds,
)
from shelfpick.plans import candidates_sql, models, preparation_sql
from shelfpick.plans.shared_sql import ERRORS_CTES, RATINGS_CTES
from shelfpick.session import RATINGS_PER_TASK, create_local_df
from shelfpick.settings import FitSettings, TuningGrid
from shelfpick.sources.tables import table_path
from shelfpick.sources.versions import read_current_version
from tests import brute_force
from tests.support import (
    add_text_file,
    total_bytes_written,
    make_model,
    collect_sorted_rows,
    settings,
    sql_rows,
    stages_run,
)


def compute_expected_rmse(rows):
    return math.sqrt(
        fmean(
            (row.prediction - row.rating) ** 2
            for row in rows
            if row.prediction is not None
        )
    )


@pytest.mark.parametrize("ratings_per_task", [10, 10**6], ids=["split", "whole"])
def test_no_leakage_between_jointly_trained_folds(spark, ratings_per_task):
    rating_by_fold = [1.0, 2.0, 6.0]
    rows = [
        (user, book, rating_by_fold[fold], fold, 1)
        for user, book, fold in product(range(8), range(8), range(3))
    ]
    folds_df = create_local_df(
        spark,
        rows,
        "hdfs_user_id bigint, book_id bigint, rating double, fold int, n int",
    )
    grid = TuningGrid(ranks=(1, 2), max_iters=(2,), reg_params=(1e-4,))
    with settings(spark, {RATINGS_PER_TASK.key: ratings_per_task}):
        trials = cross_validate(folds_df, grid)
    # Each fold is predicted as the mean of the other two. With no cold-start pairs, both policies have an RMSE.
    assert [trial.fold_rmse for trial in trials] == [
        pytest.approx((3, 1.5, 4.5), abs=0.05)
    ] * 4


def test_tuning_does_not_shuffle_a_vector_per_rating(spark):
    ratings = spark.range(60_000).selectExpr(
        "id div 60 AS hdfs_user_id", "id % 60 AS book_id", "sin(id) AS rating"
    )
    grid = TuningGrid(ranks=(10,), max_iters=(4,), reg_params=(0.1, 0.2, 0.3, 0.4))
    folds_df = assign_folds(ratings, grid)
    bytes_per_vector = 3 * 4 * 10 * 8
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), stages_run(
        spark
    ) as stages:
        cross_validate(folds_df, grid)
    assert total_bytes_written(stages) < 60_000 * bytes_per_vector / 2


def test_sequential_and_joint_fold_training_give_same_rmse(spark):
    columns = (
        "id % 40 AS hdfs_user_id",
        "bigint(exp(id % 101 / 20)) AS book_id",
        "double(id % 7) AS rating",
    )
    grid = TuningGrid(ranks=(2, 3), max_iters=(2,), reg_params=(0.1,))
    folds_df = assign_folds(spark.range(300).selectExpr(*columns), grid)
    joint_trials = cross_validate(folds_df, grid)
    with settings(
        spark, {RATINGS_PER_TASK.key: 250 // spark.sparkContext.defaultParallelism + 1}
    ):
        sequential_trials = cross_validate(folds_df, grid)
    assert [trial.settings for trial in sequential_trials] == [
        trial.settings for trial in joint_trials
    ]
    assert [trial.fold_rmse for trial in sequential_trials] == [
        pytest.approx(trial.fold_rmse) for trial in joint_trials
    ]
    assert select_best_trial(sequential_trials)


def test_trial_with_undefined_mean_rmse_is_never_selected():
    undefined_rmse_trial = Trial(FitSettings(cold_start="nan"), (0.1, None, 0.1))
    high_rmse_trial = Trial(FitSettings(), (9.0, 9.0, 9.0))
    assert select_best_trial([undefined_rmse_trial, high_rmse_trial]) is high_rmse_trial
    assert select_best_trial([undefined_rmse_trial]) is None


def test_duplicate_ratings_are_split_evenly_across_folds(spark):
    duplicates = spark.range(3000).selectExpr(
        "1L AS hdfs_user_id", "1L AS book_id", "5D AS rating"
    )
    fold_sizes = dict(
        assign_folds(duplicates, TuningGrid()).groupBy("fold").sum("n").collect()
    )
    assert fold_sizes == {0: 1000, 1: 1000, 2: 1000}


def test_folds_are_balanced_and_independent_of_partitioning(spark):
    ratings = spark.range(3000).selectExpr(
        "id % 50 AS hdfs_user_id", "id % 41 AS book_id", "5D AS rating"
    )
    folds_df = assign_folds(ratings, TuningGrid())
    assert collect_sorted_rows(folds_df) == collect_sorted_rows(
        assign_folds(ratings.repartition(5, "book_id"), TuningGrid())
    )
    fold_sizes = [size for _, size in folds_df.groupBy("fold").sum("n").collect()]
    assert sum(fold_sizes) == 3000 and fold_sizes == pytest.approx([1000] * 3, abs=100)


def test_tuning_and_time_split_plans_cover_all_ratings(spark, awkward_dir):
    trials = models.model_tune(spark, awkward_dir).collect()
    assert [trial.n_ratings for trial in trials] == [
        len(sql_rows(preparation_sql.TRAINING_RATINGS, awkward_dir))
    ] * 16
    assert sum(trial.is_best for trial in trials) == 1
    # This log spans four days, so all of it is held out and nothing can be predicted.
    expected_sql = f"WITH {RATINGS_CTES} SELECT DISTINCT interaction_id, true FROM ratings WHERE updated_at IS NOT NULL ORDER BY 1"
    predictions = models.time_split_evaluate(spark, awkward_dir)
    assert collect_sorted_rows(predictions, "interaction_id", "is_cold") == sql_rows(
        expected_sql, awkward_dir
    )


def test_models_are_compared_on_ratings_scored_by_both(spark, at_both_scales):
    model_before = make_model(spark, {1: [1.0]}, {10: [3.0]})
    model_after = make_model(spark, {1: [1.0], 2: [2.0]}, {10: [4.0]})
    rows = [(1, 10, 5.0), (1, 10, 5.0), (2, 10, 5.0), (1, 11, 5.0)]
    ratings = create_local_df(
        spark, rows, "hdfs_user_id bigint, book_id bigint, rating double"
    )
    assert collect_sorted_rows(
        compute_rmse_change(ratings, model_before, model_after)
    ) == [(4, 0.5, 0.25, 2.0, 1.0, 3.0)]


def test_export_duplicating_the_log_does_not_leak_held_out_ratings(
    spark, sample_dir, at
):
    log_ratings = sql_rows(
        f"WITH {RATINGS_CTES} SELECT user_id, book_id, rating FROM ratings", sample_dir
    )
    lines = [
        json.dumps(dict(user_id=user, book_id=book, is_read=True, rating=rating))
        for user, book, rating in log_ratings
    ]
    log_path = table_path(sample_dir, "interactions")
    id_map_path = table_path(sample_dir, "user_ids")
    output_paths = (at("metrics"), at("rejected"))
    fit_settings = FitSettings(max_iter=2)
    [metrics] = evaluate_extra_ratings(
        spark,
        log_path,
        add_text_file(at("export"), lines),
        id_map_path,
        *output_paths,
        fit_settings,
    ).collect()
    assert (
        0
        < metrics.n_test
        == len(brute_force.read_log_ratings(sample_dir)) - metrics.n_extra
    )
    assert (metrics.cold_share_after, metrics.rmse_gained) == (
        metrics.cold_share_before,
        None,
    )
    # Regularization scales with the number of ratings, so duplicating every rating gives the same model.
    assert metrics.rmse_after == pytest.approx(metrics.rmse_before, rel=1e-4)


def test_ratings_from_requests_reduce_cold_start_rate(spark, sample_dir):
    [metrics] = models.harvest_retrain_gain(spark, sample_dir).collect()
    assert metrics.n_extra == len(
        sql_rows(candidates_sql.UNLOGGED_REQUEST_RATINGS, sample_dir)
    )
    assert metrics.cold_share_after < metrics.cold_share_before


def test_holdout_evaluation(spark, larger_sample_dir):
    rows = sorted(models.holdout_evaluate(spark, larger_sample_dir).collect())
    user_indices = {}
    assert [row[:4] for row in rows] == [
        (line_no, user_indices.setdefault(user, len(user_indices)), book, rating)
        for line_no, user, book, rating in brute_force.read_export_ratings(
            larger_sample_dir
        )
    ]
    train_ratings, test_ratings = (
        [row[1:4] for row in rows if row.held_out == held_out]
        for held_out in (False, True)
    )
    assert 0.17 <= len(test_ratings) / len(rows) <= 0.23
    user_factors, book_factors = brute_force.fit(train_ratings)
    for row in rows:
        assert (row.prediction is not None) == (
            row.held_out and row.user_no in user_factors and row.book_id in book_factors
        )
    assert [pytest.approx(compute_expected_rmse(rows))] == list(
        {row.rmse for row in rows}
    )
    assert rows[0].rmse == pytest.approx(
        brute_force.rmse(test_ratings, user_factors, book_factors), rel=0.1
    )


def test_evaluation_on_the_last_four_weeks(spark, larger_sample_dir, at):
    ratings_sql = "SELECT DISTINCT user_id, book_id, rating, interaction_id, updated_at FROM ratings"
    ratings = sorted(
        sql_rows(
            f"WITH {RATINGS_CTES} {ratings_sql} WHERE updated_at IS NOT NULL",
            larger_sample_dir,
        )
    )
    cutoff = max(row[4] for row in ratings) - timedelta(days=28)
    user_factors, book_factors = brute_force.fit(
        [row[:3] for row in ratings if row[4] <= cutoff]
    )
    test_ratings = {row[3]: row[:3] for row in ratings if row[4] > cutoff}

    log_path = table_path(larger_sample_dir, "interactions")
    rows = evaluate_last_days(
        spark, log_path, at("predictions"), at("metrics")
    ).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (interaction_id, rating, user not in user_factors or book not in book_factors)
        for interaction_id, (user, book, rating) in test_ratings.items()
    )
    assert all(row.is_cold == (row.prediction is None) for row in rows)
    [metrics] = read_current_version(spark, at("metrics")).collect()
    assert {row.rmse for row in rows} == {metrics.rmse}
    assert (metrics.rmse, metrics.cold_share) == pytest.approx(
        (compute_expected_rmse(rows), fmean(row.is_cold for row in rows))
    )
    assert metrics.rmse == pytest.approx(
        brute_force.rmse(test_ratings.values(), user_factors, book_factors), rel=0.1
    )


def test_error_quantiles_are_within_half_percent_rank_error(spark, larger_sample_dir):
    errors = defaultdict(list)
    query = f"WITH {ERRORS_CTES} SELECT rating, abs(error) FROM errors WHERE error IS NOT NULL ORDER BY 2"
    for rating, error in sql_rows(query, larger_sample_dir):
        errors[rating].append(error)
    rows = models.approx_error_quantiles(spark, larger_sample_dir).collect()
    assert {row.rating: row.n_scored for row in rows} == {
        rating: len(values) for rating, values in errors.items()
    }
    for rating, n, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = min(math.ceil((quantile + 0.005) * n) + 1, n)
            assert (
                errors[rating][min_rank - 1] - 1e-12
                <= estimate
                <= errors[rating][max_rank - 1] + 1e-12
            )


def test_drop_policy_removes_exactly_the_unscored_pairs(spark, awkward_dir):
    nan_policy_df, drop_policy_df = (
        models.predict_ratings(spark, awkward_dir, policy) for policy in ("nan", "drop")
    )
    assert (
        collect_sorted_rows(drop_policy_df)
        == collect_sorted_rows(nan_policy_df.filter("prediction IS NOT NULL"))
        != collect_sorted_rows(nan_policy_df)
    )
