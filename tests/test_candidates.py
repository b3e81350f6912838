"""Tests for candidate selection on hand-computed cases, approximate selection, ranking and the end-to-end pipeline."""

import math
from statistics import fmean

import numpy as np
import pytest

from shelfpick.functions.cells import l2_normalize
from shelfpick.jobs.evaluation import compare_rankers
from shelfpick.operators.candidates import (
    CandidateSelector,
    recommend_approximate,
    score_catalogue,
)
from shelfpick.operators.ranking import Ranker, rank_requests, train_ranker
from shelfpick.operators.ratings import (
    USER_BOOK_KEY,
    is_held_out,
    get_liked_pairs,
    extract_ratings,
    map_user_ids,
)
from shelfpick.operators.similarity import (
    find_nearest_neighbours,
    recommend_from_neighbours,
)
from shelfpick.plans import candidates, candidates_sql
from shelfpick.plans.workspace import Workspace
from shelfpick.session import BROADCAST_BYTES, create_local_df
from shelfpick.settings import SEED
from shelfpick.sources.models import load_model
from shelfpick.sources.tables import HISTORY_TYPE, SHELF_EVENTS_SCHEMA
from shelfpick.sources.versions import read_current_version
from tests import brute_force
from tests.support import (
    FACTORS_SCHEMA,
    add_parquet_file,
    assert_matches_sql,
    make_model,
    collect_sorted_rows,
    settings,
)

REQUESTS_SCHEMA = f"request_id bigint, hdfs_user_id bigint, history {HISTORY_TYPE}"
BOOKS = {1: [1.0, 0.0], 2: [0.0, 1.0], 3: [1.0, 1.0], 4: [-1.0, 0.0]}
USERS = {7: [0.0, 2.0], 8: [0.0, 0.0]}


def as_matrix(vectors):
    ids = sorted(vectors)
    return np.array(ids), np.array([vectors[key] for key in ids])


def test_selects_route_and_candidates_for_each_request_type(spark, at_both_scales):
    cases = [
        (7, [(1, 5.0)], "known", [2, 3, 1]),
        (7, None, "known", [2, 3, 1]),
        (8, [], "known", [1, 2, 3]),
        (9, [(1, 5.0), (2, 4.0)], "foldin", [3, 1, 2]),
        (
            None,
            [(1, 5.0), (2, 4.0), (1, 1.0), None, (1, math.nan), (None, 3.0)],
            "foldin",
            [3, 2, 1],
        ),
        (9, [], "no_signal", []),
        (9, None, "no_signal", []),
        (9, [(99, 5.0)], "no_signal", []),
        (9, [(1, 5.0), (1, 0.0)], "no_signal", []),
        (9, [(1, 2.0), (4, 2.0)], "no_signal", []),
    ]
    requests = create_local_df(
        spark,
        [(request_id, *case[:2]) for request_id, case in enumerate(cases)],
        REQUESTS_SCHEMA,
    )
    responses = CandidateSelector(make_model(spark, USERS, BOOKS), 3).answer(requests)
    assert collect_sorted_rows(responses, "request_id", "route", "book_ids") == [
        (i, *case[2:]) for i, case in enumerate(cases)
    ]


@pytest.mark.parametrize(
    "history, scores", [([(1, 5.0), (2, 4.0)], [5, 4, 9, -5]), ([], [0, 0, 0, 0])]
)
def test_scores_catalogue_for_single_history(spark, history, scores):
    ratings = create_local_df(spark, history, "book_id bigint, rating double")
    scored = score_catalogue(ratings, make_model(spark, USERS, BOOKS))
    assert collect_sorted_rows(scored) == [
        (book, book in dict(history), score) for book, score in zip(BOOKS, scores)
    ]


def assert_high_recall(rows, data_dir, n):
    user_factors = brute_force.read_stored_vectors(data_dir, "user_factors")
    book_ids, book_factors = as_matrix(
        brute_force.read_stored_vectors(data_dir, "book_factors")
    )
    assert sorted(row.hdfs_user_id for row in rows) == sorted(user_factors)
    recalls = []
    for row in rows:
        scores = dict(
            zip(book_ids, (book_factors * user_factors[row.hdfs_user_id]).sum(axis=1))
        )
        assert len(set(row.book_ids)) == n
        assert row.book_ids == sorted(
            row.book_ids, key=lambda book: (-scores[book], book)
        )
        threshold = sorted(scores.values())[-n]
        recalls.append(fmean(scores[book] >= threshold for book in row.book_ids))
    assert fmean(recalls) >= 0.9 and min(recalls) >= 0.5


def test_approximate_candidates_have_high_recall(spark, larger_sample_dir):
    assert_high_recall(
        candidates.approx_candidates(spark, larger_sample_dir).collect(),
        larger_sample_dir,
        1000,
    )


def test_approximate_results_match_with_and_without_broadcast(spark, sample_dir):
    model = load_model(spark, sample_dir)

    def collect_results():
        neighbours = find_nearest_neighbours(model.books, model.rank, recall=0.9)
        return sorted(recommend_approximate(model, 200).collect()), collect_sorted_rows(
            neighbours.drop("cosine")
        )

    broadcast_results = collect_results()
    with settings(spark, {BROADCAST_BYTES.key: 0}):
        assert collect_results() == broadcast_results
    assert_high_recall(broadcast_results[0], sample_dir, 200)


def test_recall_stays_high_with_outlier_users_and_duplicate_book_vectors(spark, at):
    rng = np.random.default_rng(2)
    books = rng.normal(size=(6000, 10))
    users = rng.normal(2, 0.3, (600, 10))
    books[::3], users[:12] = books[0], 50 * rng.normal(size=(12, 10))
    for name, vectors in (("user_factors", users), ("book_factors", books)):
        add_parquet_file(
            at(f"{name}.parquet"), enumerate(vectors.tolist()), FACTORS_SCHEMA
        )
    assert_high_recall(
        recommend_approximate(load_model(spark, at("")), 100).collect(), at(""), 100
    )


def test_approximate_neighbours_have_high_recall(
    spark, at_both_scales, larger_sample_dir
):
    user_factors = brute_force.read_stored_vectors(larger_sample_dir, "user_factors")
    ids, vectors = as_matrix(
        {user: vector for user, vector in user_factors.items() if vector.any()}
    )
    cosines = l2_normalize(vectors) @ l2_normalize(vectors).T
    np.fill_diagonal(cosines, -np.inf)

    result = (
        candidates.approx_similar_users(spark, larger_sample_dir)
        .orderBy("hdfs_user_id", "place")
        .toArrow()
    )
    users, ranks, neighbours, actual_cosines = (
        column.to_numpy().reshape(len(ids), 10) for column in result.columns
    )
    assert (users == ids[:, None]).all() and (ranks == np.arange(1, 11)).all()
    assert all(len(set(row)) == 10 for row in neighbours)
    np.testing.assert_allclose(
        actual_cosines,
        np.take_along_axis(cosines, np.searchsorted(ids, neighbours), axis=1),
    )
    assert (np.diff(actual_cosines, axis=1) <= 0).all()
    assert (
        actual_cosines >= np.sort(cosines, axis=1)[:, -10, None] - 1e-6
    ).mean() >= 0.85


def test_ranker_orders_by_predicted_probability(spark, at_both_scales):
    coefficients = [(1, 0.0, 3.0), (2, 1.0, 0.0), (3, 2.0, 0.0), (4, 0.0, 9.0)]
    ranker = Ranker(
        create_local_df(
            spark, coefficients, "book_id bigint, slope double, prior double"
        ),
        -1.0,
    )
    requests = create_local_df(spark, [(1, 7, None), (2, 9, [])], REQUESTS_SCHEMA)
    [ranked] = rank_requests(
        requests, CandidateSelector(make_model(spark, USERS, BOOKS), 3), ranker
    ).collect()
    assert (ranked.request_id, ranked.book_ids, ranked.selection_places) == (
        1,
        [1, 3, 2],
        [3, 2, 1],
    )
    logits = [3 - math.log(3), 2 - math.log(2), 1]
    assert ranked.probabilities == pytest.approx(
        [1 / (1 + math.exp(-logit)) for logit in logits]
    )


def test_ranker_without_training_examples_preserves_order(spark):
    selector = CandidateSelector(make_model(spark, USERS, BOOKS), 3)
    id_map = create_local_df(spark, [("a", 7)], "user_id string, hdfs_user_id bigint")
    ranker = train_ranker(
        create_local_df(spark, [], SHELF_EVENTS_SCHEMA), id_map, selector
    )
    assert rank_requests(
        create_local_df(spark, [(1, 7, None)], REQUESTS_SCHEMA), selector, ranker
    ).first().book_ids == [2, 3, 1]


def test_ranking_improves_dcg_on_held_out_likes(spark, larger_sample_dir):
    workspace = Workspace(spark, larger_sample_dir)
    holdout_filter = is_held_out(*USER_BOOK_KEY, seed=99)
    ranker = train_ranker(
        workspace.log.filter(~holdout_filter), workspace.id_map, workspace.selector
    )
    liked_pairs = set(
        get_liked_pairs(
            map_user_ids(
                extract_ratings(workspace.log.filter(holdout_filter)), workspace.id_map
            ),
            "hdfs_user_id",
        ).collect()
    )
    requests = workspace.model.users.selectExpr(
        "id AS request_id", "id AS hdfs_user_id", f"NULL::{HISTORY_TYPE} AS history"
    )
    dcg_before = dcg_after = 0
    for row in rank_requests(requests, workspace.selector, ranker).collect():
        assert sorted(row.selection_places) == list(range(1, 1001))
        for rank, (book, selection_rank) in enumerate(
            zip(row.book_ids, row.selection_places), 1
        ):
            if (row.hdfs_user_id, book) in liked_pairs:
                dcg_before += 1 / math.log2(selection_rank + 1)
                dcg_after += 1 / math.log2(rank + 1)
    assert dcg_after > 1.2 * dcg_before


def test_ranking_only_reorders_the_selected_books(spark, awkward_dir):
    ranked = candidates.candidate_ranking(spark, awkward_dir)
    selection_sql = f"SELECT request_id, place, route, book_id FROM ({candidates_sql.BATCH_CANDIDATES}) WHERE place > 0"
    selection_df = ranked.selectExpr(
        "request_id", "selection_place AS place", "route", "book_id"
    )
    assert_matches_sql(selection_df, selection_sql, awkward_dir)
    sort_keys = [
        (request_id, -probability)
        for request_id, _, probability in collect_sorted_rows(
            ranked, "request_id", "place", "probability"
        )
    ]
    assert sort_keys == sorted(sort_keys)


def test_ranking_gain_counts_held_out_likes(spark, larger_sample_dir):
    workspace = Workspace(spark, larger_sample_dir)
    held_out = map_user_ids(
        extract_ratings(
            workspace.log.filter(is_held_out(*USER_BOOK_KEY, seed=SEED + 1))
        ),
        workspace.id_map,
    )
    candidates_by_user = dict(workspace.selector.for_users().collect())
    liked_pairs = [
        (user, book)
        for user, book in get_liked_pairs(held_out, "hdfs_user_id").collect()
        if user in candidates_by_user
    ]
    report = sorted(candidates.ranking_gain(spark, larger_sample_dir).collect())
    assert [row[:3] for row in report] == [
        (
            cutoff,
            len(liked_pairs),
            sum(
                book in candidates_by_user[user][:cutoff] for user, book in liked_pairs
            ),
        )
        for cutoff in (1, 10, 100, 1000)
    ]
    assert report[1].n_by_ranking > report[1].n_by_selection
    assert report[3].n_by_ranking == report[3].n_by_selection


def test_pipeline_returns_all_rated_books_for_small_catalogue(spark, awkward_dir):
    ratings = brute_force.read_export_ratings(awkward_dir)
    rows = candidates.export_to_candidates(spark, awkward_dir).collect()
    books = sorted({book for _, _, book, _ in ratings})
    assert sorted(row.user_id for row in rows) == sorted(
        {user for _, user, _, _ in ratings}
    )
    assert all(
        (row.n_candidates, sorted(row.book_ids)) == (len(books), books) for row in rows
    )


@pytest.mark.parametrize("n", [3, 8])
def test_preaggregating_large_shelves_preserves_neighbour_votes(spark, awkward_dir, n):
    workspace = Workspace(spark, awkward_dir)
    top_n_sql = f"FROM ({candidates_sql.SIMILAR_USER_CANDIDATES}) WHERE place <= {n}"
    assert_matches_sql(
        recommend_from_neighbours(
            workspace.requests, workspace.log, workspace.id_map, workspace.model, n
        ),
        top_n_sql,
        awkward_dir,
    )


def test_negative_sampling_approximates_training_on_all_rows(spark, larger_sample_dir):
    workspace = Workspace(spark, larger_sample_dir)
    selector = CandidateSelector(workspace.model, 200)
    requests = workspace.requests.drop("requested_at")
    rankers = [
        train_ranker(workspace.log, workspace.id_map, selector, negative_stride=stride)
        for stride in (1, 10)
    ]
    full_probs, sampled_probs = (
        rank_requests(requests, selector, ranker).toArrow()["probabilities"]
        for ranker in rankers
    )
    assert rankers[0].place_weight != rankers[1].place_weight
    assert np.mean(sampled_probs.to_pylist()) == pytest.approx(
        np.mean(full_probs.to_pylist()), rel=0.2
    )


def test_trained_ranker_is_evaluated_on_held_out_pairs(spark, larger_sample_dir, at):
    workspace = Workspace(spark, larger_sample_dir)
    input_paths = (
        workspace.path("interactions"),
        workspace.path("user_ids"),
        larger_sample_dir,
        larger_sample_dir,
    )
    report = {
        row[:2]: row
        for row in compare_rankers(
            spark, *input_paths, at("hidden"), with_trained=True
        ).collect()
    }
    assert report["trained", 10].gain > 0 == report["trained", 1000].gain
    assert (
        report["trained", 1].n_hidden
        == read_current_version(spark, at("hidden")).count()
    )
