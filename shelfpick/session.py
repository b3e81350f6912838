"""Spark session setup, configuration and execution helpers."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfpick.settings import FieldNames

# Below this row count, a task's scheduling overhead exceeds its run time.
_MIN_ROWS_PER_TASK = 30_000
# Per-row overhead of a broadcast table, excluding the values.
_ROW_BYTES = 48

_FIELD_NAMES_PREFIX = "spark.shelfpick.names."
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class ConfigurableLimit:
    """A size limit that the session config can override. It affects how work is partitioned, not the results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Target number of ratings per training task.
RATINGS_PER_TASK = ConfigurableLimit(
    "spark.shelfpick.training.ratingsPerTask", 2_000_000
)
# Broadcast threshold for ids and vectors whose row count is known.
BROADCAST_BYTES = ConfigurableLimit("spark.shelfpick.broadcastBytes", 64 << 20)
# Desired number of target vectors per cell in a large search.
SEARCH_CELL_SIZE = ConfigurableLimit("spark.shelfpick.search.cellSize", 4096)
# Rows per bucket in the models and tables that streams use for key lookups.
BUCKET_ROWS = ConfigurableLimit("spark.shelfpick.streaming.bucketRows", 200_000)


def build_session(app_name: str = "shelfpick") -> SparkSession:
    """A session for the command line. Master, memory and `spark.checkpoint.dir` come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.scheduler.mode", "FAIR")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def get_field_names(spark: SparkSession) -> FieldNames:
    """Return the field names configured for the session."""
    return FieldNames(
        **{
            setting: spark.conf.get(_FIELD_NAMES_PREFIX + setting, default)
            for setting, default in asdict(FieldNames()).items()
        }
    )


def with_field_names(spark: SparkSession, field_names: FieldNames) -> SparkSession:
    """Return a new session with the same config and the given field names. The original session is unchanged."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    overrides = {
        key: value
        for key, value in spark.conf.getAll.items()
        if initial_conf.get(key) != value
    }
    for key, value in (
        overrides
        | {
            _FIELD_NAMES_PREFIX + setting: name
            for setting, name in asdict(field_names).items()
        }
    ).items():
        session.conf.set(key, value)
    return session


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for a compute-heavy stage: the shuffle partition count if set, at least one per core."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions or 0))


def estimate_task_count(
    spark: SparkSession, n_rows: int, max_rows_per_task: int, concurrent_jobs: int = 1
) -> int:
    """Estimate the number of tasks needed to stay within `max_rows_per_task` and use the job's share of the cores."""
    cores_per_job = -(-spark.sparkContext.defaultParallelism // concurrent_jobs)
    return max(
        1,
        min(cores_per_job, n_rows // _MIN_ROWS_PER_TASK),
        -(-n_rows // max_rows_per_task),
    )


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size setting such as `10MB` in bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp])?b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def estimate_input_bytes(frame: DataFrame) -> int:
    """Estimate a DataFrame's total input size without executing it. Unknown sizes yield a very large value.

    Spark estimates a join's size as the product of its input sizes, which makes two small tables look large.
    """
    leaf_nodes = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaf_nodes.apply(index).stats().sizeInBytes()
        for index in range(leaf_nodes.size())
    )


def is_small(frame: DataFrame) -> bool:
    """Whether all that a DataFrame is made from is known to be within `spark.sql.autoBroadcastJoinThreshold`."""
    return estimate_input_bytes(frame) <= _get_conf_bytes(
        frame.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work, unless it already spans a split per core."""
    spark = scan.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_splits = estimate_input_bytes(scan) / _get_conf_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    )
    return scan if n_splits >= n_cores else scan.repartition(n_cores)


def fits_broadcast(spark: SparkSession, n_rows: int, vector_size: int) -> bool:
    """Return whether `n_rows` rows, each with an id and `vector_size` numbers, fit under the broadcast threshold."""
    return n_rows * (_ROW_BYTES + 8 * vector_size) < BROADCAST_BYTES.of(spark)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Converting through Arrow avoids a Python task on every use."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Like `create_local_df`, but embed string and integer rows as a single literal in the query plan."""
    column_names = StructType.fromDDL(schema).names
    records_json = json.dumps(
        [dict(zip(column_names, row, strict=True)) for row in rows]
    )
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(records_json), f"array<struct<{schema}>>"))
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], object], at_once: int | None = None
) -> list:
    """Run independent Spark actions concurrently, wait for all of them to finish and return their results."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(at_once or len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, wrap_target(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, clean up shuffle files as each action finishes instead of on driver garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
