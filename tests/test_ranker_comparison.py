"""Tests for the I/O cost of comparing multiple rankers."""

import numpy as np

from shelfpick.operators.candidates import CandidateSelector
from shelfpick.operators.ranker_comparison import make_model_scorer, evaluate_rankers
from tests.support import total_bytes_written, make_model, stages_run


def test_candidate_lists_are_shuffled_once_regardless_of_ranker_count(spark):
    vectors = np.random.default_rng(0).normal(size=(2, 500, 3)).tolist()
    model = make_model(spark, *(dict(enumerate(factors)) for factors in vectors))
    held_out = spark.range(500).selectExpr("id AS hdfs_user_id", "id AS book_id")
    with stages_run(spark) as stages:
        report = evaluate_rankers(
            held_out,
            CandidateSelector(model),
            dict.fromkeys("abc", make_model_scorer(model)),
        ).collect()
    assert {row.gain for row in report} == {0}
    assert [row.n_hits for row in report if row.cutoff == 1000] == [500] * 4
    assert total_bytes_written(stages) < 500 * 500 * 16
