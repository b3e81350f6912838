"""Tests that skew-aware joins and aggregations match their standard equivalents and keep partitions small."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shelfpick.operators import joins
from shelfpick.operators.joins import (
    asof_join,
    collect_in_chunks,
    latest_per_key,
    lookup_join,
    prefilter_by_keys,
)
from shelfpick.plans.models import error_by_activity
from shelfpick.session import create_local_df
from tests.support import physical_plan, collect_sorted_rows, settings


@pytest.fixture
def facts(spark):
    """Skewed fact table: half the rows are identical and a sixth have null keys. Keys are int; the lookup's are bigint."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 != 0 THEN id % 500 END"
    return spark.range(0, 30_000, 1, 32).selectExpr(
        f"int({key_expr}) AS key", "if(id % 2 = 0, 0, id) AS value"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(400).selectExpr("id AS key", "-id AS found")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(as_if_huge, facts, lookup, how):
    salted = lookup_join(facts, lookup, "key", how)
    assert "_salt" in physical_plan(salted)
    assert Counter(salted.collect()) == Counter(
        facts.join(lookup, "key", how).collect()
    )


def test_hot_key_is_spread_across_partitions(spark, as_if_huge, facts, lookup):
    with settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 32}
    ):
        partition_sizes = (
            lookup_join(facts, lookup, "key", "left")
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert partition_sizes.select(F.max("count")).first()[0] < 30_000 / 6


def test_lookup_is_broadcast_only_within_the_threshold(spark, facts, lookup):
    for threshold, expect_broadcast in (("4k", True), ("3KB", False), ("-1", False)):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            assert (
                "SortMergeJoin" not in physical_plan(lookup_join(facts, lookup, "key"))
            ) == expect_broadcast


def test_wide_rows_are_not_broadcast_despite_small_file_size(facts, lookup):
    assert "SortMergeJoin" not in physical_plan(
        lookup_join(facts, lookup, "key", width=10)
    )
    assert "SortMergeJoin" in physical_plan(
        lookup_join(facts, lookup, "key", width=10**6)
    )


def test_facts_are_sampled_once_per_join_key(
    spark, as_if_huge, awkward_dir, monkeypatch
):
    original_sample_keys = joins._sample_keys
    calls = []
    monkeypatch.setattr(
        joins,
        "_sample_keys",
        lambda *args: calls.append(args) or original_sample_keys(*args),
    )
    error_by_activity(spark, awkward_dir)
    assert len(calls) == 2


def test_large_groups_are_collected_in_chunks(spark, at_both_scales):
    df = spark.range(1200).selectExpr("if(id < 1000, -1, id % 7) AS key", "id")
    chunks = collect_in_chunks(df, "key", F.col("id"), "ids", size=100).collect()
    assert sorted(
        (key, item) for key, items in chunks for item in items
    ) == collect_sorted_rows(df)
    assert len(chunks) == 10 + 7 and max(len(items) for _, items in chunks) < 150


def test_prefilter_keeps_only_matching_keys(spark, at_both_scales, lookup):
    keys_df = create_local_df(spark, [(3,), (3,), (999,), (None,)], "key bigint")
    assert collect_sorted_rows(prefilter_by_keys(lookup, keys_df, "key")) == [(3, -3)]


def test_latest_per_key_treats_null_time_as_oldest(spark):
    rows = [
        ("a", None, 9, "x"),
        ("a", 1, 1, "y"),
        ("a", 1, 2, None),
        ("b", None, 1, "z"),
        ("b", None, 2, "w"),
    ]
    df = create_local_df(
        spark, rows, "key string, time int, position int, value string"
    )
    assert set(latest_per_key(df, ["key"], ["time", "position"]).collect()) == {
        rows[2],
        rows[4],
    }


@pytest.mark.parametrize("slot_minutes", [1, 7, 500])
def test_asof_join_equals_brute_force(spark, slot_minutes):
    choice = random.Random(3).choice
    tolerance = timedelta(minutes=6)
    timestamps = [
        datetime(1969, 12, 31, 23) + timedelta(minutes=minute) for minute in range(120)
    ] + [None]
    left_rows, right_rows = (
        [
            (row_id, choice([1, 1, 1, 2, None]), choice(timestamps))
            for row_id in range(n)
        ]
        for n in (400, 60)
    )
    expected = []
    for left_id, left_key, left_ts in left_rows:
        prior_matches = [
            (right_ts, right_id)
            for right_id, right_key, right_ts in right_rows
            if left_key
            and right_key == left_key
            and left_ts
            and right_ts
            and right_ts <= left_ts
        ]
        if prior_matches and left_ts - max(prior_matches)[0] <= tolerance:
            expected.append((left_id, max(prior_matches)[1]))
    dfs = (
        create_local_df(spark, rows, f"{id_col} int, key int, time timestamp_ntz")
        for id_col, rows in (("event", left_rows), ("mark", right_rows))
    )
    joined = asof_join(
        *dfs, "key", "time", "mark", tolerance, timedelta(minutes=slot_minutes)
    )
    assert collect_sorted_rows(joined, "event", "mark") == expected
