"""Tables maintained incrementally from the shelf event stream.

Updates either keep a maximum or insert a missing key, so late data, duplicates and batch boundaries do not
affect the result, and the stored tables are the only state. Each batch reads only the buckets containing its users.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfpick.operators.foldin import fold_in
from shelfpick.operators.joins import latest_per_key, lookup_join
from shelfpick.operators.numbering import next_available_id, assign_new_user_ids
from shelfpick.operators.ratings import (
    is_complete_event,
    latest_events,
    extract_ratings,
)
from shelfpick.session import run_concurrently
from shelfpick.settings import TriggerSettings
from shelfpick.sources.id_maps import read_id_map
from shelfpick.sources.keyed_table import CHANGE_NO, KeyedTable
from shelfpick.sources.models import FactorModel, load_model
from shelfpick.sources.tables import ID_MAP_SCHEMA, SHELF_EVENTS_SCHEMA
from shelfpick.streaming.batches import quarantine_rows, start_stream
from shelfpick.streaming.snapshots import Snapshot
from shelfpick.streaming.topics import read_file_stream

_FOLDIN_VECTORS_SCHEMA = "user_id string, foldin array<double>, n_books bigint"


def _latest_events_table(
    spark: SparkSession, path: str, lookup_key: str = ""
) -> KeyedTable:
    return KeyedTable(spark, path, SHELF_EVENTS_SCHEMA, latest_events, lookup_key)


def read_current_ratings(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the ratings of (user, book) pairs whose latest event marks the book as read."""
    ratings = _latest_events_table(spark, table_path).read().filter("is_read")
    return ratings.select(
        "user_id", "book_id", "interaction_id", "rating", "updated_at"
    )


def keep_current_ratings(
    spark: SparkSession,
    log_path: str,
    table_path: str,
    work_path: str,
    pace: TriggerSettings = TriggerSettings(),
) -> StreamingQuery:
    """Merge inserts, updates and deletes into the current ratings table and quarantine incomplete events.

    A delete is stored as a tombstone (an unread entry), so a late-arriving older rating cannot undo it.
    """
    table = _latest_events_table(spark, table_path)

    def upsert_events(events: DataFrame, batch_id: str) -> None:
        run_concurrently(
            spark,
            lambda: table.upsert(
                latest_events(events.filter(is_complete_event())), batch_id
            ),
            lambda: quarantine_rows(
                events.filter(~is_complete_event()), work_path, batch_id
            ),
        )

    return start_stream(
        read_file_stream(spark, log_path, SHELF_EVENTS_SCHEMA, pace),
        work_path,
        pace,
        upsert_events,
        stateful=False,
    )


def append_only_id_map_table(spark: SparkSession, table_path: str) -> KeyedTable:
    """Return the id map table. It is append-only, so rows from its directories need no merging."""
    return KeyedTable(spark, table_path, ID_MAP_SCHEMA, lambda df: df, "user_id")


def number_arriving_users(
    spark: SparkSession,
    log_path: str,
    id_map_path: str,
    table_path: str,
    work_path: str,
    pace: TriggerSettings = TriggerSettings(),
) -> StreamingQuery:
    """Assign the next available numeric id to each new user, continuing from the map at `id_map_path`."""
    table = append_only_id_map_table(spark, table_path)
    if not table.last_change:
        table.upsert(read_id_map(spark, id_map_path), "start")
    next_id = next_available_id(table.read())

    def append_new_users(events: DataFrame, batch_id: str) -> None:
        nonlocal next_id
        table.upsert(
            assign_new_user_ids(events, table.look_up(events), next_id), batch_id
        )
        next_id = next_available_id(
            table.unmerged().filter(F.col(CHANGE_NO) == table.last_change),
            if_empty=next_id,
        )

    users = read_file_stream(spark, log_path, "user_id string", pace)
    return start_stream(users, work_path, pace, append_new_users, stateful=False)


def foldin_vectors_table(spark: SparkSession, table_path: str) -> KeyedTable:
    """Return the table of `foldin` vectors and their book counts (`n_books`), one row per reader of a modelled book."""
    return KeyedTable(
        spark,
        table_path,
        _FOLDIN_VECTORS_SCHEMA,
        lambda df: latest_per_key(df, ["user_id"], [CHANGE_NO]),
    )


def keep_foldin_vectors(
    spark: SparkSession,
    log_path: str,
    model_path: str,
    table_path: str,
    work_path: str,
    pace: TriggerSettings = TriggerSettings(),
) -> StreamingQuery:
    """Maintain each user's fold-in vector from their latest rating of each book in the model.

    Vectors for the users in a batch are recomputed from their stored ratings, so rounding errors do
    not accumulate. A new model requires a new `table_path` and `work_path`.
    """
    model = load_model(spark, model_path)
    books_snapshot = Snapshot(model.books)
    vectors_table = foldin_vectors_table(spark, table_path)
    histories_table = _latest_events_table(spark, f"{work_path}/histories", "user_id")

    def prune_model(df: DataFrame) -> FactorModel:
        return replace(model, books=books_snapshot.around(df, "book_id"))

    def update_vectors(ratings: DataFrame, batch_id: str) -> None:
        matched_ratings = lookup_join(
            ratings, prune_model(ratings).book_vectors(), "book_id", "left_semi"
        )
        histories_table.upsert(latest_events(matched_ratings), batch_id)
        updated_histories = histories_table.look_up(matched_ratings)
        vectors_table.upsert(
            fold_in(updated_histories, prune_model(updated_histories), ["user_id"]),
            batch_id,
        )

    events = read_file_stream(spark, log_path, SHELF_EVENTS_SCHEMA, pace)
    return start_stream(
        extract_ratings(events), work_path, pace, update_vectors, stateful=False
    )
