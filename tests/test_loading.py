"""Tests for export and message parsing, rating splits and matrix size estimates. Malformed inputs are synthetic."""

import json
import math
from datetime import datetime

import pytest
from shelfpick.operators.ratings import assign_splits
from shelfpick.plans import preparation
from shelfpick.plans.shared_sql import RATINGS_CTES, parsed_lines_ctes
from shelfpick.plans.workspace import Workspace
from shelfpick.session import create_local_df
from shelfpick.sources.exports import (
    DATED_SHELF_LAYOUT,
    USER_LAYOUT,
    parse_lines,
    read_lines,
    read_numbered_lines,
)
from shelfpick.sources.messages import decode_requests
from shelfpick.sources.tables import (
    NUMBERED_LINES_SCHEMA,
    REQUEST_MESSAGES_SCHEMA,
    read_table,
)
from tests.support import (
    add_parquet_file,
    add_text_file,
    assert_matches_sql,
    collect_sorted_rows,
    settings,
    sql_rows,
)

VALID_RECORD = {"user_id": "a", "book_id": "007", "is_read": True, "rating": 0}


def parse_and_collect(spark, lines, layout):
    df = create_local_df(spark, enumerate(lines), "line_no int, raw_line string")
    return sorted(parse_lines(df, layout).collect())


def test_every_line_is_loaded_or_rejected(spark, each_dir):
    expected_sql = f"""
    WITH {parsed_lines_ctes("interaction_lines")}, valid AS (FROM rated_lines WHERE is_read IS NOT NULL)
    SELECT if(is_read, 'read', 'unread') AS status, user_id, book_id, rating, NULL AS bad_line, false AS reason
    FROM valid
    UNION ALL SELECT 'rejected', NULL, NULL, NULL, raw_line, true FROM lines ANTI JOIN valid USING (line_no)
    """
    loaded = preparation.interaction_lines_load(spark, each_dir)
    assert_matches_sql(
        loaded.withColumn("reason", loaded.reason.isNotNull()), expected_sql, each_dir
    )


def test_only_json_strings_are_accepted_as_user_ids(spark):
    values = [
        "7",
        "-1.5e3",
        "1e999",
        "12345678901234567890123456789012",
        "true",
        "null",
        "[1]",
        '{"a":"b"}',
    ]
    lines = [
        f'{{"user_id":{text}}}'
        for value in values
        for text in (value, json.dumps(value))
    ]
    user_ids = [row.user_id for row in parse_and_collect(spark, lines, USER_LAYOUT)]
    assert (user_ids[::2], user_ids[1::2]) == ([None] * len(values), values)


def test_extra_fields_and_whitespace_are_ignored(spark):
    extra_fields = {
        "note": "x" * 100_000,
        "shelf": {"user_id": "b"},
        "USER_ID": "c",
        "whole": False,
        "broken": "",
        "body": 1,
    }
    [row] = parse_and_collect(
        spark, [f" \t{json.dumps(VALID_RECORD | extra_fields)} "], DATED_SHELF_LAYOUT
    )
    assert row == (0, "a", 7, True, 0.0, None, None, None)


def test_dates_are_parsed_to_utc_or_null(spark):
    dates = {
        "2024-03-01T10:00:00-07:00": datetime(2024, 3, 1, 17),
        "2024-03-01T01:00:00.25+0530": datetime(2024, 2, 29, 19, 30, 0, 250_000),
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
        "2024-03-01T10:00+02:00": datetime(2024, 3, 1, 8),
        "2024-03-01T10:00Z": datetime(2024, 3, 1, 10),
        "20240301T100000Z": datetime(2024, 3, 1, 10),
        "20240301T10-03": datetime(2024, 3, 1, 13),
        "2024-03-10 02:30:00,5": datetime(2024, 3, 10, 2, 30, 0, 500_000),
        "2024-03-01": datetime(2024, 3, 1),
        "2024-03-01T10:00:00Z or so": None,
        "2024-03": None,
        "2024-02-30T10:00:00Z": None,
        "2024-03-01T25:00:00Z": None,
        "now": None,
        2024: None,
    }
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        rows = parse_and_collect(
            spark,
            [json.dumps(VALID_RECORD | {"date_updated": text}) for text in dates],
            DATED_SHELF_LAYOUT,
        )
    assert [(row.updated_at, row.reason) for row in rows] == [
        (timestamp, None) for timestamp in dates.values()
    ]


def test_lines_are_numbered_in_order_across_files_and_splits(spark, at):
    lines = [f"line {line_no}" for line_no in range(900)]
    for filename, file_lines in (
        ("b.txt", lines[100:800]),
        ("a.txt", lines[:100]),
        ("c.txt", lines[800:]),
    ):
        add_text_file(at("export"), file_lines, filename)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 1500,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        numbered = collect_sorted_rows(read_numbered_lines(spark, at("export")))
    assert [line for _, line in numbered] == lines and len(dict(numbered)) == len(lines)


def test_split_assignment_is_independent_of_partitioning_and_other_rows(
    spark, sample_dir
):
    interactions = read_table(spark, sample_dir, "interactions")
    subset = set(
        assign_splits(interactions.filter("rating > 3").repartition(5)).collect()
    )
    assert subset and subset < set(assign_splits(interactions).collect())


def test_approx_matrix_size_is_within_five_percent(spark, larger_sample_dir):
    expected_sql = f"""
    WITH {RATINGS_CTES}, dated AS (SELECT *, date_trunc('month', updated_at)::DATE AS month FROM ratings)
    SELECT month_start, count(*), count(DISTINCT user_id), count(DISTINCT book_id), count(DISTINCT (user_id, book_id))
    FROM (SELECT DISTINCT month AS month_start FROM dated) JOIN dated ON month <= month_start
    GROUP BY month_start ORDER BY month_start
    """
    estimates = collect_sorted_rows(
        preparation.approx_matrix_size(spark, larger_sample_dir)
    )
    for estimate, exact in zip(
        estimates, sql_rows(expected_sql, larger_sample_dir), strict=True
    ):
        assert estimate[:2] == exact[:2] and estimate[2:] == pytest.approx(
            exact[2:], rel=0.05
        )


def test_type_mismatch_in_history_entry_does_not_affect_other_entries(spark):
    entries = {
        r'{"id":4,"rating":2,"n":1,"n":"\"\\"}': (4, 2.0),
        '{"id":"5","rating":1}': (None, 1.0),
        '{"id":6.0,"rating":"1"}': (None, None),
        r'"{\"id\":7,\u0022rating\u0022:1}"': (None, None),
        '[{"id":8,"rating":1}]': (None, None),
        '{"id":9223372036854775807,"rating":0.1}': (2**63 - 1, 0.1),
    }
    payload = f'{{"userId":1,"history":[{",".join(entries)}]}}'.encode()
    [request] = decode_requests(
        create_local_df(spark, [(0, None, payload, None)], REQUEST_MESSAGES_SCHEMA)
    ).collect()
    assert request.history == list(entries.values())


def test_first_line_preserves_leading_byte_order_mark(spark, at):
    add_parquet_file(
        at("interaction_lines.parquet"),
        enumerate(["\ufeffa", "\ufeffb"]),
        NUMBERED_LINES_SCHEMA,
    )
    export_dir = Workspace(spark, at("")).as_text_files("interaction_lines")
    assert collect_sorted_rows(read_lines(spark, export_dir)) == [
        ("\ufeffa",),
        ("\ufeffb",),
    ]
