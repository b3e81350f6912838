"""Streaming jobs that serve recommendations for the request topic.

Every job processes each message once, even if it is late or redelivered, and writes invalid messages
to `<work_path>/quarantine`. Micro-batches go through the same code as batch requests,
using a model snapshot that is created once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfpick.functions.scalars import timestamp_ntz_literal
from shelfpick.session import run_concurrently, get_field_names
from shelfpick.settings import LIST_LENGTH, REPLY_TOPIC, TriggerSettings
from shelfpick.sources.keyed_table import CHANGE_NO, KeyedTable
from shelfpick.sources.messages import (
    decode_requests,
    encode_reply,
    filter_invalid_requests,
    filter_valid_requests,
)
from shelfpick.sources.models import load_model
from shelfpick.sources.registry import ModelRegistry
from shelfpick.streaming.batches import (
    append_idempotently,
    quarantine_rows,
    read_appended_batches,
    start_stream,
)
from shelfpick.streaming.snapshots import SnapshotSelector
from shelfpick.streaming.topics import deduplicate_messages, publish, request_messages

_RESPONSES_SCHEMA = (
    "message_id bigint, sent_at timestamp_ntz, request_key string, hdfs_user_id bigint, route string, "
    "book_ids array<bigint>, model_id bigint"
)
_LATEST_RESPONSES_SCHEMA = (
    "hdfs_user_id bigint, n_requests bigint, message_id bigint, sent_at timestamp_ntz, route string, "
    "book_ids array<bigint>"
)
_MAX_CACHED_MODELS = 4


def start_request_stream(
    spark: SparkSession,
    source: str,
    work_path: str,
    pace: TriggerSettings,
    handler: Callable[[DataFrame, str], None],
) -> StreamingQuery:
    """Start a stream that calls `handler` with each micro-batch's deduplicated valid requests and batch id."""

    def process_batch(decoded_requests: DataFrame, batch_id: str) -> None:
        run_concurrently(
            spark,
            lambda: handler(filter_valid_requests(decoded_requests), batch_id),
            lambda: quarantine_rows(
                filter_invalid_requests(decoded_requests), work_path, batch_id
            ),
        )

    messages = deduplicate_messages(
        request_messages(spark, source, pace), [source], "message_id"
    )
    return start_stream(
        decode_requests(messages), work_path, pace, process_batch, stateful=True
    )


def read_responses(spark: SparkSession, answers_path: str) -> DataFrame:
    """Read the responses written so far. `model_id` is null for jobs that serve one fixed model."""
    return read_appended_batches(spark, answers_path, _RESPONSES_SCHEMA)


def serve_requests(
    spark: SparkSession,
    source: str,
    model_path: str,
    answers_path: str,
    work_path: str,
    n: int = LIST_LENGTH,
    pace: TriggerSettings = TriggerSettings(),
) -> StreamingQuery:
    """Append `n` candidates per request to a table, using the model loaded at startup."""
    selector = SnapshotSelector(load_model(spark, model_path), n)

    def write_responses(requests: DataFrame, batch_id: str) -> None:
        append_idempotently(selector.answer(requests), answers_path, batch_id)

    return start_request_stream(spark, source, work_path, pace, write_responses)


def publish_replies(
    spark: SparkSession,
    source: str,
    model_path: str,
    target: str,
    work_path: str,
    topic: str = REPLY_TOPIC,
    n: int = LIST_LENGTH,
    pace: TriggerSettings = TriggerSettings(),
) -> StreamingQuery:
    """Publish each request's candidates as a message with the request's key."""
    selector = SnapshotSelector(load_model(spark, model_path), n)
    field_names = get_field_names(spark)

    def publish_batch(requests: DataFrame, batch_id: str) -> None:
        replies = selector.answer(requests).select(
            "message_id",
            F.lit(topic).alias("topic"),
            F.col("request_key").cast("binary").alias("msg_key"),
            encode_reply(F.col("hdfs_user_id"), F.col("book_ids"), field_names)
            .cast("binary")
            .alias("msg_value"),
        )
        publish(replies, target, batch_id)

    return start_request_stream(spark, source, work_path, pace, publish_batch)


def _merge_latest_per_user(rows: DataFrame) -> DataFrame:
    """Sum `n_requests` per user and take the remaining columns from the most recently sent request."""
    value_cols = [
        name
        for name in rows.columns
        if name not in ("hdfs_user_id", "n_requests", CHANGE_NO)
    ]
    return (
        rows.groupBy("hdfs_user_id")
        .agg(
            F.sum("n_requests").alias("n_requests"),
            F.max_by(F.struct(*value_cols), F.struct("sent_at", "message_id")).alias(
                "latest"
            ),
        )
        .select("hdfs_user_id", "n_requests", "latest.*")
    )


def latest_responses_table(spark: SparkSession, table_path: str) -> KeyedTable:
    """Return the table holding each user's request count and the response to their latest request."""
    return KeyedTable(
        spark, table_path, _LATEST_RESPONSES_SCHEMA, _merge_latest_per_user
    )


def keep_latest_answers(
    spark: SparkSession,
    source: str,
    model_path: str,
    table_path: str,
    work_path: str,
    n: int = LIST_LENGTH,
    pace: TriggerSettings = TriggerSettings(),
) -> StreamingQuery:
    """Upsert each user's most recent candidates into a lookup table. A late request never replaces a newer one."""
    selector = SnapshotSelector(load_model(spark, model_path), n)
    table = latest_responses_table(spark, table_path)

    def upsert_responses(requests: DataFrame, batch_id: str) -> None:
        table.upsert(
            selector.answer(
                _merge_latest_per_user(requests.withColumn("n_requests", F.lit(1)))
            ),
            batch_id,
        )

    return start_request_stream(spark, source, work_path, pace, upsert_responses)


def serve_from_registry(
    spark: SparkSession,
    source: str,
    registry_path: str,
    answers_path: str,
    work_path: str,
    n: int = LIST_LENGTH,
    pace: TriggerSettings = TriggerSettings(),
) -> StreamingQuery:
    """Serve each request with the latest loadable model as of the request's `sent_at`.

    The registry is polled before every micro-batch and each new model is validated once, so
    models change without a restart and an invalid one is never served. A request that predates all
    models gets an empty list.
    """
    registry = ModelRegistry(spark, registry_path)
    validation_cache: dict[Row, bool] = {}

    @lru_cache(_MAX_CACHED_MODELS)
    def get_selector(entry: Row) -> SnapshotSelector:
        return SnapshotSelector(registry.load(entry), n)

    def list_loadable_models() -> list[Row]:
        entries = registry.entries()
        new_entries = [entry for entry in entries if entry not in validation_cache]
        valid_entries = registry.loadable(new_entries)
        validation_cache.update(
            {entry: entry in valid_entries for entry in new_entries}
        )
        return [entry for entry in entries if validation_cache[entry]]

    def write_responses(requests: DataFrame, batch_id: str) -> None:
        models = list_loadable_models()
        model_id_exprs = [
            F.when(
                F.col("sent_at") >= timestamp_ntz_literal(entry.saved_at),
                entry.model_id,
            )
            for entry in models
        ]
        requests = requests.withColumn(
            "model_id",
            F.coalesce(*reversed(model_id_exprs), F.lit(None)).cast("bigint"),
        )
        used_model_ids = {
            row.model_id for row in requests.select("model_id").distinct().collect()
        }
        response_dfs = [
            get_selector(entry).answer(
                requests.filter(F.col("model_id") == entry.model_id)
            )
            for entry in models
            if entry.model_id in used_model_ids
        ]
        unmatched_df = requests.filter("model_id IS NULL").drop("history")
        fallback_df = unmatched_df.selectExpr(
            "*", "'no_model' AS route", "cast(array() AS array<bigint>) AS book_ids"
        )
        append_idempotently(
            reduce(DataFrame.unionByName, response_dfs, fallback_df),
            answers_path,
            batch_id,
        )

    return start_request_stream(spark, source, work_path, pace, write_responses)
