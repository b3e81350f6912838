"""Windowed metrics that stay exact no matter how late data arrives.

The only stateful operation is deduplication. Each micro-batch is aggregated into additive metrics per
window, which the output table sums, so no watermark is needed to close a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfpick.operators.evaluation import with_errors
from shelfpick.operators.joins import lookup_join
from shelfpick.operators.ratings import extract_ratings
from shelfpick.settings import TriggerSettings
from shelfpick.sources.id_maps import read_id_map
from shelfpick.sources.keyed_table import CHANGE_NO, KeyedTable
from shelfpick.sources.messages import decode_requests
from shelfpick.sources.models import load_model
from shelfpick.sources.tables import SHELF_EVENTS_SCHEMA
from shelfpick.streaming.batches import deduplicate_stream, start_stream
from shelfpick.streaming.snapshots import ModelSnapshot, Snapshot
from shelfpick.streaming.topics import read_file_stream, request_messages

_REQUEST_COUNTS_SCHEMA = "hour_start timestamp_ntz, n_known bigint, n_unknown bigint, n_invalid bigint, n_no_key bigint, n_users bigint"
_ERROR_SUMS_SCHEMA = (
    "window_start date, n_scored bigint, n_cold bigint, squared_error double"
)


def _sum_by_key(rows: DataFrame) -> DataFrame:
    """Group by the first column and sum the rest, ignoring `CHANGE_NO`."""
    key_col, *metric_cols = (name for name in rows.columns if name != CHANGE_NO)
    return rows.groupBy(key_col).agg(*(F.sum(name).alias(name) for name in metric_cols))


def request_counts_table(spark: SparkSession, table_path: str) -> KeyedTable:
    """Open the table of hourly counts: known-user, unknown-user, invalid and null-key messages, and distinct users."""
    return KeyedTable(spark, table_path, _REQUEST_COUNTS_SCHEMA, _sum_by_key)


def count_requests(
    spark: SparkSession,
    source: str,
    model_path: str,
    table_path: str,
    work_path: str,
    pace: TriggerSettings = TriggerSettings(),
) -> StreamingQuery:
    """Start a query that incrementally updates the hourly counts for the request topic."""
    table = request_counts_table(spark, table_path)
    user_snapshot = Snapshot(load_model(spark, model_path).users.select("id"))
    # Unpivot each message into a message id row and a user id row, so one deduplication gives both distinct counts.
    unpivoted_df = (
        decode_requests(request_messages(spark, source, pace))
        .select(
            F.window("sent_at", "1 hour")["start"].alias("hour_start"),
            "message_id",
            "hdfs_user_id",
            F.isnull("msg_key").alias("no_key"),
        )
        .selectExpr(
            "*",
            "stack(2, true, message_id, false, hdfs_user_id) AS (is_message, sighted)",
        )
    )

    def upsert_counts(rows: DataFrame, batch_name: str) -> None:
        user_counts = rows.groupBy("hour_start", "hdfs_user_id").agg(
            F.expr("count_if(is_message) AS messages"),
            F.expr("count_if(is_message AND no_key) AS no_key"),
            F.expr("count_if(NOT is_message AND hdfs_user_id IS NOT NULL) AS is_new"),
        )
        known_users = user_snapshot.around(rows, "hdfs_user_id").selectExpr(
            "id AS hdfs_user_id", "true AS known"
        )
        metrics = lookup_join(
            user_counts, known_users, "hdfs_user_id", "left"
        ).selectExpr(
            "hour_start",
            "if(known, messages, 0) AS n_known",
            "if(known IS NULL AND hdfs_user_id IS NOT NULL, messages, 0) AS n_unknown",
            "if(hdfs_user_id IS NULL, messages, 0) AS n_invalid",
            "no_key AS n_no_key",
            "is_new AS n_users",
        )
        table.upsert(_sum_by_key(metrics), batch_name)

    deduplicated_df = deduplicate_stream(
        unpivoted_df, "hour_start", "is_message", "sighted"
    )
    return start_stream(deduplicated_df, work_path, pace, upsert_counts, stateful=True)


def _error_sums_table(spark: SparkSession, table_path: str) -> KeyedTable:
    return KeyedTable(spark, table_path, _ERROR_SUMS_SCHEMA, _sum_by_key)


def read_window_errors(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the scored and cold-start rating counts and the model's RMSE for each window."""
    sums = _error_sums_table(spark, table_path).read()
    return sums.withColumn(
        "rmse", F.expr("sqrt(try_divide(squared_error, n_scored))")
    ).drop("squared_error")


def monitor_errors(
    spark: SparkSession,
    log_path: str,
    id_map_path: str,
    model_path: str,
    table_path: str,
    work_path: str,
    window_days: int = 7,
    pace: TriggerSettings = TriggerSettings(),
) -> StreamingQuery:
    """Track model error and cold-start rate over sliding windows starting each midnight, to show when to retrain."""
    table = _error_sums_table(spark, table_path)
    model = ModelSnapshot(
        load_model(spark, model_path).under_text_ids(read_id_map(spark, id_map_path))
    )
    ratings = extract_ratings(
        read_file_stream(spark, log_path, SHELF_EVENTS_SCHEMA, pace)
    ).filter("updated_at IS NOT NULL")

    def upsert_error_sums(rows: DataFrame, batch_name: str) -> None:
        # Aggregate by day before exploding into windows, to avoid duplicating every rating for each window.
        daily_sums = (
            with_errors(rows, model.around(rows, rows))
            .groupBy(F.to_date("updated_at").alias("day"))
            .agg(
                F.count("error").alias("n_scored"),
                F.expr("count_if(error IS NULL) AS n_cold"),
                F.expr("sum(error * error) AS squared_error"),
            )
        )
        window_start = F.explode(
            F.sequence(F.date_sub("day", window_days - 1), "day")
        ).alias("window_start")
        table.upsert(
            _sum_by_key(
                daily_sums.select(window_start, "n_scored", "n_cold", "squared_error")
            ),
            batch_name,
        )

    return start_stream(
        deduplicate_stream(ratings, "interaction_id"),
        work_path,
        pace,
        upsert_error_sums,
        stateful=True,
    )
