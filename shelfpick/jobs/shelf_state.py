"""The table of current shelf entries, built once from the log and then updated incrementally from exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpick.operators.joins import latest_per_key
from shelfpick.operators.ratings import USER_BOOK_KEY, is_complete_event, latest_events
from shelfpick.sources.exports import (
    DATED_SHELF_LAYOUT,
    read_numbered_lines,
    parse_and_quarantine_lines,
)
from shelfpick.sources.keyed_table import CHANGE_NO, KeyedTable
from shelfpick.sources.scratch import cleans_scratch
from shelfpick.sources.tables import read_event_log

_ENTRY_SCHEMA = "user_id string, book_id bigint, is_read boolean, rating double, updated_at timestamp_ntz"
_VERSION_ORDER_COLS = ["updated_at", CHANGE_NO]


def get_shelf_state_table(spark: SparkSession, state_path: str) -> KeyedTable:
    """Return the table holding the latest entry per user and book. Timestamp ties go to the most recent upsert."""
    return KeyedTable(
        spark,
        state_path,
        _ENTRY_SCHEMA,
        lambda df: latest_per_key(df, USER_BOOK_KEY, _VERSION_ORDER_COLS),
    )


def build_shelf_state(spark: SparkSession, log_path: str, state_path: str) -> DataFrame:
    """Upsert the log's latest complete event for each user-book pair into the state table."""
    state = get_shelf_state_table(spark, state_path)
    state.upsert(
        latest_events(read_event_log(spark, log_path).filter(is_complete_event()))
    )
    return state.read()


def _with_outcomes(state: KeyedTable) -> DataFrame:
    latest_version = F.max(F.struct(*_VERSION_ORDER_COLS, "is_read", "rating")).alias(
        "winner"
    )
    outcome = (
        F.when(F.col("winner")[CHANGE_NO] < state.last_change, "kept")
        .when(F.col("stored_since") < state.last_change, "updated")
        .otherwise("inserted")
    )
    entries = (
        state.unmerged()
        .groupBy(F.hash(*USER_BOOK_KEY), *USER_BOOK_KEY)
        .agg(latest_version, F.min(CHANGE_NO).alias("stored_since"))
    )
    return entries.select(
        *USER_BOOK_KEY,
        "winner.is_read",
        "winner.rating",
        "winner.updated_at",
        outcome.alias("outcome"),
    )


@cleans_scratch
def apply_export(
    spark: SparkSession, export_path: str, state_path: str, quarantine_path: str
) -> DataFrame:
    """Upsert an export into the state table. Older records never overwrite newer ones.

    The upsert's cost scales with the export size, not the table size. Returns the full state with this upsert's
    `outcome` for each entry: `inserted`, `updated` (even if the values are unchanged) or `kept`.
    """
    state = get_shelf_state_table(spark, state_path)
    updates = parse_and_quarantine_lines(
        read_numbered_lines(spark, export_path), DATED_SHELF_LAYOUT, quarantine_path
    )
    state.upsert(latest_per_key(updates, USER_BOOK_KEY, ["updated_at", "line_no"]))
    return _with_outcomes(state)
