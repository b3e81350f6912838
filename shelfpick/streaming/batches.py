"""Micro-batch stream processing with exactly-once output.

On restart, Spark replays the last batch with the same rows. Outputs are published atomically under
the batch name and skipped if they already exist, so no data is lost or duplicated.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfpick.session import cached, create_local_df, get_parallelism
from shelfpick.settings import TriggerSettings
from shelfpick.sources import files
from shelfpick.sources.scratch import scratch_scope

# Deduplication has no watermark, so its state grows without bound and needs to be stored on disk.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _first_occurrence_mask(*keys: pa.Array) -> pa.Array:
    key_names = [f"key_{index}" for index in range(len(keys))]
    row_indices = np.arange(len(keys[0]))
    groups = pa.table([*keys, row_indices], [*key_names, "row"]).group_by(
        key_names, use_threads=False
    )
    return pa.array(np.isin(row_indices, groups.aggregate([("row", "min")])["row_min"]))


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Keep the first row for each key, no matter how late or how often duplicates arrive.

    Unlike in a batch query, `dropDuplicates` on a stream shuffles every duplicate, so a hot key would overload
    one task. To limit skew, rows are first deduplicated within each Arrow batch; only the keys are sent to Python.
    """
    is_first = F.arrow_udf(_first_occurrence_mask, "boolean").asNondeterministic()
    return stream.filter(is_first(*keys)).dropDuplicates(list(keys))


def start_stream(
    stream: DataFrame,
    work_path: str,
    settings: TriggerSettings,
    handler: Callable[[DataFrame, str], None],
    *,
    stateful: bool,
) -> StreamingQuery:
    """Start a query that calls `handler` with each micro-batch and its name, checkpointing under `work_path`.

    Batches of a `stateful` stream are cached and fully consumed first, because Spark only commits
    state for rows that were read, and `handler` may skip its writes.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # Use one fair scheduler pool per query, so long jobs in one stream do not block another.
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", query_id)
        with scratch_scope(spark), cached(batch_df) if stateful else nullcontext():
            if not stateful or batch_df.count():
                handler(batch_df, f"batch-{batch_id:010d}-{query_id}")

    trigger = (
        {"availableNow": True}
        if settings.drain
        else {"processingTime": settings.interval}
    )
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    defaults = _STATE_STORE_DEFAULTS | {
        "spark.sql.shuffle.partitions": str(get_parallelism(spark))
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    # The query copies the session config when it starts, so the defaults can be unset afterwards.
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        return writer.start(checkpointLocation=f"{work_path}/checkpoint")
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails or the wait is interrupted, stop the others."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def append_idempotently(
    df: DataFrame, output_dir: str, batch_name: str, file_format: str = "parquet"
) -> None:
    """Append a batch to `output_dir`, unless it has already been written."""
    spark = df.sparkSession
    path = f"{output_dir}/{batch_name}"
    if not files.exists(spark, path):
        with files.publishing(spark, path) as staging_path:
            df.write.mode("append").format(file_format).save(staging_path)


def quarantine_rows(invalid_df: DataFrame, work_path: str, batch_name: str) -> None:
    """Write a batch's invalid rows, if any, to the quarantine directory."""
    if not invalid_df.isEmpty():
        append_idempotently(invalid_df, f"{work_path}/quarantine", batch_name)


def read_appended_batches(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read all batches appended to `path` so far."""
    if not files.exists(spark, path):
        return create_local_df(spark, [], schema)
    return spark.read.load(path, file_format, schema, recursiveFileLookup=True)
