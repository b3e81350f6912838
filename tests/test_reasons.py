"""Tests for the I/O cost of generating candidate explanations."""

import numpy as np

from shelfpick.operators.candidates import CandidateSelector
from shelfpick.operators.reasons import explain_foldin_lists
from tests.support import total_bytes_written, make_model, stages_run


def test_candidates_are_explained_without_being_shuffled_or_written(spark):
    book_factors = dict(
        enumerate(np.random.default_rng(0).uniform(1, 2, (1000, 2)).tolist())
    )
    selector = CandidateSelector(make_model(spark, {-1: [1.0, 1.0]}, book_factors))
    requests = spark.range(100).selectExpr(
        "id AS request_id", "id AS hdfs_user_id", "array(struct(id, 5D AS rating))"
    )
    with stages_run(spark) as stages:
        explanations = explain_foldin_lists(
            requests.toDF("request_id", "hdfs_user_id", "history"), selector
        ).toArrow()
    pairs = zip(
        explanations["request_id"].to_pylist(), explanations["book_id"].to_pylist()
    )
    assert explanations["reason_id"].to_pylist() == [
        None if book == rated_book else rated_book for rated_book, book in pairs
    ]
    assert len(explanations) == 100 * 1000
    assert total_bytes_written(stages) < 2 * len(explanations)
