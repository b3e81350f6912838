"""Tests that plans handle empty input tables without errors or spurious rows."""

import pytest

from shelfpick.plans.catalogue import PLANS
from shelfpick.sources.tables import SCHEMAS
from tests.awkward_data import write_edge_case_data
from tests.support import assert_matches_sql, mark_exhaustive_except
from tests.test_plans_match_sql import SQL_BY_PLAN

MAIN_PLANS = [
    "user_id_map_build",
    "model_train",
    "model_rmse",
    "candidates_batch",
    "candidates_serve_stream",
]
SUMMARY_ROW_COUNTS = {
    "model_rmse": 1,
    "harvest_retrain_gain": 1,
    "model_tune": 16,
    "ranker_compare": 8,
}


@pytest.fixture(scope="module")
def empty_dir(session, tmp_path_factory):
    return write_edge_case_data(
        tmp_path_factory.mktemp("empty"),
        emptied=[*SCHEMAS, "user_factors", "book_factors"],
    )


@pytest.mark.parametrize("plan", mark_exhaustive_except(PLANS, MAIN_PLANS))
def test_all_tables_empty(spark, empty_dir, plan):
    assert len(plan(spark, empty_dir).collect()) == SUMMARY_ROW_COUNTS.get(
        plan.__name__, 0
    )


@pytest.mark.exhaustive
@pytest.mark.parametrize("emptied", ["user_factors", "book_factors"])
def test_one_factor_table_empty(spark, at, emptied):
    data_dir = write_edge_case_data(at("data"), [emptied])
    for name in (
        "candidates_batch",
        "all_user_candidates",
        "book_audience",
        "similar_user_candidates",
    ):
        assert_matches_sql(
            PLANS[name](spark, data_dir), SQL_BY_PLAN[PLANS[name]], data_dir
        )
    assert PLANS["candidate_ranking"](spark, data_dir).isEmpty() == (
        emptied == "book_factors"
    )
    assert (
        PLANS["approx_candidates"](spark, data_dir).filter("n_candidates > 0").isEmpty()
    )
