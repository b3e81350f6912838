"""Single-machine reference implementations of model training, used to verify the Spark jobs.

Ratings are lists of (user, book, rating) tuples and vectors are dictionaries keyed by id.
"""

import math
from collections import defaultdict

import numpy as np

from shelfpick.plans.shared_sql import RATINGS_CTES, parsed_lines_ctes
from tests.support import sql_rows


def read_log_ratings(data_dir):
    query = f"WITH {RATINGS_CTES} SELECT hdfs_user_id, book_id, rating FROM ratings JOIN user_ids USING (user_id)"
    return sql_rows(query, data_dir)


def read_export_ratings(data_dir):
    """Return the export's ratings as (line_no, user_id, book_id, rating), ordered by line number."""
    query = "SELECT line_no, user_id, book_id, rating FROM rated_lines WHERE is_read ORDER BY line_no"
    return sql_rows(f"WITH {parsed_lines_ctes('interaction_lines')} {query}", data_dir)


def read_stored_vectors(data_dir, table):
    return as_vectors(sql_rows(f"SELECT id, features FROM {table}", data_dir))


def as_vectors(rows):
    return {row[0]: np.array(row[1], float) for row in rows}


def transpose_ratings(ratings):
    return [(book, user, rating) for user, book, rating in ratings]


def solve_least_squares(ratings, fixed_factors, reg_param, confidence=None):
    """Solve for the vector of each id in the first column of `ratings`. Missing fixed factors are treated as zeros."""
    fixed_matrix = np.array(list(fixed_factors.values()))
    rank = fixed_matrix.shape[1]
    observations_by_id = defaultdict(list)
    vectors = {}
    for entity_id, fixed_id, rating in ratings:
        observations_by_id[entity_id].append(
            (fixed_factors.get(fixed_id, np.zeros(rank)), rating)
        )
    global_gram = fixed_matrix.T @ fixed_matrix
    for entity_id, observations in observations_by_id.items():
        features, targets = map(np.array, zip(*observations))
        gram = features.T @ features
        rhs = features.T @ targets
        if confidence:
            gram = global_gram + (confidence - 1) * gram
            rhs = confidence * rhs
        vectors[entity_id] = np.linalg.solve(
            gram + reg_param * len(observations) * np.eye(rank), rhs
        )
    return vectors


def run_als_iterations(ratings, books, reg_param, iterations=1, confidence=None):
    for _ in range(iterations):
        users = solve_least_squares(ratings, books, reg_param, confidence)
        books = solve_least_squares(
            transpose_ratings(ratings), users, reg_param, confidence
        )
    return users, books


def fit(ratings, rank=10, iterations=10, reg_param=1.0):
    rng = np.random.default_rng(5)
    initial_factors = {
        book: rng.normal(size=rank) / math.sqrt(rank) for _, book, _ in ratings
    }
    return run_als_iterations(ratings, initial_factors, reg_param, iterations)


def loss(ratings, users, books, reg_param, confidence=None):
    user_matrix, book_matrix = (
        np.array([factors[row[i]] for row in ratings])
        for i, factors in enumerate((users, books))
    )
    scores = (user_matrix * book_matrix).sum(axis=1)
    targets = np.array([row[2] for row in ratings])
    penalty = reg_param * ((user_matrix**2).sum() + (book_matrix**2).sum())
    if not confidence:
        return ((scores - targets) ** 2).sum() + penalty
    all_scores = np.array(list(users.values())) @ np.array(list(books.values())).T
    return (
        confidence * ((scores - 1) ** 2).sum()
        + (all_scores**2).sum()
        - (scores**2).sum()
        + penalty
    )


def rmse(ratings, users, books):
    errors = [
        users[user] @ books[book] - rating
        for user, book, rating in ratings
        if user in users and book in books
    ]
    return math.sqrt(np.mean(np.square(errors)))


def assert_converged(ratings, users, books, reg_param=1.0, confidence=None):
    """Assert the loss is below the all-zero baseline and one more iteration, from either side, reduces it by under 1%."""
    current_loss = loss(ratings, users, books, reg_param, confidence)
    assert current_loss < (confidence or 1) * sum(rating**2 for _, _, rating in ratings)
    for rows, fixed_factors in ((ratings, books), (transpose_ratings(ratings), users)):
        next_factors = run_als_iterations(rows, fixed_factors, reg_param, 1, confidence)
        assert loss(rows, *next_factors, reg_param, confidence) > 0.99 * current_loss


def assert_vectors_close(actual, expected):
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[key] for key in expected], list(expected.values()), rtol=1e-7, atol=1e-9
    )
