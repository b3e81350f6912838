"""Explicit schemas for the input tables. Input schemas are never inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHELF_EVENTS_SCHEMA = "interaction_id bigint, user_id string, book_id bigint, is_read boolean, rating double, updated_at timestamp_ntz"
NUMBERED_LINES_SCHEMA = "line_no bigint, raw_line string"
ID_MAP_SCHEMA = "user_id string, hdfs_user_id bigint"
MODEL_LIST_SCHEMA = (
    "model_id bigint, saved_at timestamp_ntz, factor_rank int, "
    "param_map struct<user_col: string, item_col: string, cold_start: string>"
)
MODEL_VECTORS_SCHEMA = "model_id bigint, id bigint, features array<float>"
HISTORY_TYPE = "array<struct<id: bigint, rating: double>>"
REQUESTS_SCHEMA = f"request_id bigint, hdfs_user_id bigint, history {HISTORY_TYPE}, requested_at timestamp_ntz"
REQUEST_MESSAGES_SCHEMA = (
    "message_id bigint, msg_key binary, msg_value binary, sent_at timestamp_ntz"
)
TOPIC_RECORDS_SCHEMA = "record_id bigint, cluster_name string, topic string, msg_key binary, msg_value binary, sent_at timestamp_ntz"

SCHEMAS = {
    "interactions": SHELF_EVENTS_SCHEMA,
    "interaction_lines": NUMBERED_LINES_SCHEMA,
    "review_lines": NUMBERED_LINES_SCHEMA,
    "user_ids": ID_MAP_SCHEMA,
    "saved_models": MODEL_LIST_SCHEMA,
    "saved_user_factors": MODEL_VECTORS_SCHEMA,
    "saved_book_factors": MODEL_VECTORS_SCHEMA,
    "batch_requests": REQUESTS_SCHEMA,
    "request_messages": REQUEST_MESSAGES_SCHEMA,
    "topic_records": TOPIC_RECORDS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named table from `data_dir` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the shelf event log."""
    return spark.read.schema(SHELF_EVENTS_SCHEMA).parquet(path)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of requests, deduplicated by `request_id`."""
    return (
        spark.read.schema(REQUESTS_SCHEMA).parquet(path).dropDuplicates(["request_id"])
    )
