"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from shelfpick.plans import candidates, models, preparation
from shelfpick.sources.exports import SHELF_LAYOUT, parse_lines
from shelfpick.sources.tables import read_table
from tests.support import physical_plan


def get_plan_operators(df):
    """Return the operator names in the physical plan, children before parents."""
    return re.findall(r"^\(\d+\) (\w+)", physical_plan(df), re.MULTILINE)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = physical_plan(preparation.book_rating_profile(spark, sample_dir))
    assert "EqualTo(is_read,true)" in plan
    assert (
        "ReadSchema: struct<user_id:string,book_id:bigint,is_read:boolean,rating:double>"
        in plan
    )


def test_each_line_is_parsed_once(spark, sample_dir):
    plan = physical_plan(
        parse_lines(read_table(spark, sample_dir, "interaction_lines"), SHELF_LAYOUT)
    )
    assert plan.count("StructField(rating,") == 1


def test_join_with_small_model_does_not_shuffle_ratings(spark, sample_dir):
    operators = get_plan_operators(models.model_rmse(spark, sample_dir))
    assert "Exchange" not in operators[: operators.index("HashAggregate")]


@pytest.mark.parametrize(
    "plan",
    [
        candidates.known_user_candidates,
        candidates.unread_candidates,
        candidates.foldin_agreement,
    ],
    ids=lambda plan: plan.__name__,
)
def test_candidate_lists_avoid_cross_join_and_shuffle(spark, sample_dir, plan):
    operators = get_plan_operators(plan(spark, sample_dir))
    assert {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    }.isdisjoint(operators)
    assert "Exchange" not in operators[operators.index("MapInArrow") :]
