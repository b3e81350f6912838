"""Tests for assigning numeric user IDs and persisting the ID map."""

import pytest
from pyspark.sql import functions as F

from shelfpick.jobs.id_maps import build_id_map, extend_id_map
from shelfpick.operators.numbering import number_rows
from shelfpick.plans import preparation, streams
from shelfpick.plans.shared_sql import parsed_lines_ctes
from shelfpick.session import create_local_df
from shelfpick.sources.id_maps import read_id_map, replace_id_map
from shelfpick.sources.tables import ID_MAP_SCHEMA
from shelfpick.sources.versions import current_version, read_current_version
from tests.support import add_text_file, collect_sorted_rows, settings, sql_rows

EXPORT_USERS_SQL = f"WITH {parsed_lines_ctes('interaction_lines')} SELECT DISTINCT user_id FROM lines WHERE user_id IS NOT NULL"
LOG_USERS_SQL = "SELECT DISTINCT user_id FROM interactions WHERE user_id IS NOT NULL"


def users(query, data_dir):
    return {user for user, in sql_rows(query, data_dir)}


def test_row_numbers_are_contiguous_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered = number_rows(spark.range(1000), [F.desc("id")], "number", start=5)
    assert len(numbered.inputFiles()) > 1
    assert collect_sorted_rows(numbered) == [
        (value, 1004 - value) for value in range(1000)
    ]


def test_edge_case_ids_round_trip_through_csv(spark, at, at_both_scales):
    ids = [
        "",
        " ",
        " a ",
        "a,b",
        '"',
        '""',
        'a"b',
        "\\",
        'a\\"',
        "#a",
        "a\nb",
        "a\rb",
        "a\r\nb",
        "\ufeffa",
        "a\0",
    ]
    rows = [
        (user, numeric_id)
        for numeric_id, user in enumerate([*ids, "null", "user_id", "ぬ", "x" * 50_000])
    ]
    assert collect_sorted_rows(
        replace_id_map(create_local_df(spark, rows, ID_MAP_SCHEMA), at("map"))
    ) == sorted(rows)


@pytest.mark.parametrize("line_end", ["", "\r"])
def test_reads_id_map_from_unversioned_csv_directory(
    spark, at, at_both_scales, line_end
):
    add_text_file(
        at("map"),
        [line + line_end for line in ("user_id,hdfs_user_id", "abc,0", '"d,e",1')],
    )
    assert collect_sorted_rows(read_id_map(spark, at("map"))) == [
        ("abc", 0),
        ("d,e", 1),
    ]


@pytest.mark.parametrize(
    "last_id, is_split", [("last", True), ("a\nb", False), ('"\r"', False)]
)
def test_large_csv_file_is_split_unless_an_id_contains_a_line_break(
    spark, at, as_if_huge, last_id, is_split
):
    edge_case_ids = [
        "",
        " ",
        " a ",
        "a,b",
        '"',
        '""',
        "\\",
        'a\\"',
        "#a",
        "﻿a",
        "\0",
        "null",
        "user_id",
        "ぬ",
        "x" * 9000,
    ]
    rows = [
        (user, numeric_id)
        for numeric_id, user in enumerate(
            [*edge_case_ids, *map(str, range(2000)), last_id]
        )
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        id_map = replace_id_map(
            create_local_df(spark, rows, ID_MAP_SCHEMA).coalesce(1), at("map")
        )
        assert len(id_map.inputFiles()) == 1
        assert (
            id_map.select(F.spark_partition_id()).distinct().count() > 1
        ) == is_split
        assert collect_sorted_rows(id_map) == sorted(rows)


def test_new_map_has_contiguous_ids(spark, each_dir):
    id_map = collect_sorted_rows(preparation.user_id_map_build(spark, each_dir))
    assert [user for user, _ in id_map] == sorted(users(EXPORT_USERS_SQL, each_dir))
    assert sorted(numeric_id for _, numeric_id in id_map) == list(range(len(id_map)))


def test_rebuilding_replaces_map_and_quarantine(spark, at):
    build_id_map(
        spark,
        add_text_file(at("first"), ['{"user_id":"a"}', "old"]),
        at("map"),
        at("quarantine"),
    )
    build_id_map(
        spark,
        add_text_file(at("second"), ['{"user_id":"b","is_read":7}', "new"]),
        at("map"),
        at("quarantine"),
    )
    assert collect_sorted_rows(read_id_map(spark, at("map"))) == [("b", 0)]
    assert collect_sorted_rows(
        read_current_version(spark, at("quarantine")), "bad_line"
    ) == [("new",)]


@pytest.mark.parametrize(
    "plan, named",
    [
        (preparation.user_id_map_extend, EXPORT_USERS_SQL),
        (streams.stream_user_ids, LOG_USERS_SQL),
    ],
    ids=["export", "log"],
)
def test_new_user_ids_start_after_existing_max(spark, each_dir, plan, named):
    existing_map = dict(
        sql_rows("SELECT user_id, hdfs_user_id FROM user_ids", each_dir)
    )
    rows = plan(spark, each_dir).collect()
    assert sorted(row.user_id for row in rows) == sorted(
        users(named, each_dir) | set(existing_map)
    )
    assert {
        user: numeric_id for user, old_id, numeric_id in rows if old_id == numeric_id
    } == existing_map
    new_ids = sorted(numeric_id for _, old_id, numeric_id in rows if old_id is None)
    assert (
        new_ids
        == [
            max(existing_map.values()) + 1 + offset
            for offset in range(len(rows) - len(existing_map))
        ]
        != []
    )


def test_extending_starts_at_zero_and_is_idempotent(spark, at):
    replace_id_map(create_local_df(spark, [], ID_MAP_SCHEMA), at("map"))
    export_path = add_text_file(
        at("export"), ['{"user_id":"b"}', '{"user_id":"a"}', '{"user_id":"b"}']
    )
    for _ in range(2):
        assert collect_sorted_rows(
            extend_id_map(spark, export_path, at("map"), at("quarantine"))
        ) == [("a", 0), ("b", 1)]
        assert current_version(spark, at("map")) == 2


def test_user_factors_are_rekeyed_to_rebuilt_map(spark, each_dir):
    rekeyed = preparation.user_factors_rekey(spark, each_dir).collect()
    joins = (
        "LEFT JOIN user_ids USING (user_id) LEFT JOIN user_factors ON id = hdfs_user_id"
    )
    expected = sql_rows(
        f"SELECT user_id, hdfs_user_id, features FROM ({LOG_USERS_SQL}) {joins}",
        each_dir,
    )
    assert sorted((row.user_id, row.old_id, row.features) for row in rekeyed) == sorted(
        expected
    )
    assert sorted(row.new_id for row in rekeyed) == list(range(len(expected)))
