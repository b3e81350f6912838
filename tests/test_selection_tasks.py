"""Tests for partitioning of candidate selection across all users."""

from shelfpick.operators import candidates
from shelfpick.session import get_parallelism
from tests.support import make_model, collect_sorted_rows


def test_partition_count_scales_with_model_size(spark, monkeypatch):
    n_users = 4 * get_parallelism(spark)
    model = make_model(
        spark,
        dict.fromkeys(range(n_users), [1.0]),
        {book: [float(book)] for book in range(10)},
    )
    monkeypatch.setattr(candidates, "_PAIRS_PER_TASK", 20)
    candidates_df = candidates.CandidateSelector(model, 2).for_users()
    assert candidates_df.rdd.getNumPartitions() >= n_users * 10 / 20
    assert collect_sorted_rows(candidates_df) == [
        (user, [9, 8]) for user in range(n_users)
    ]
