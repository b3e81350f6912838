"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfpick.session import is_small
from shelfpick.sources.files import publishing, temporary_folder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfpick-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/shelfpick-{sc.applicationId}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path. It is cleaned up only if there is an enclosing `scratch_scope`."""
    return f"{_scope.get() or _get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to a scratch table."""
    return _write_and_read(df, new_scratch_path(df.sparkSession, label))


def materialize_if_large(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` unless its inputs are small. Materializing also gives the join planner an accurate size."""
    return df if is_small(df) else materialize(df, label)


@contextmanager
def _use_scratch_folder(folder: str | None) -> Iterator[None]:
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit."""
    with temporary_folder(
        spark, _get_scratch_root(spark), "scope"
    ) as folder, _use_scratch_folder(folder):
        yield


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark, label)
    with scratch_scope(spark):
        return _write_and_read(compute(), path)


def publish_table(
    spark: SparkSession, compute: Callable[[], DataFrame], path: str
) -> None:
    """Publish the result of `compute` to `path` and delete its scratch tables. Fail fast if `path` exists."""
    with publishing(spark, path) as staging_path, scratch_scope(spark):
        compute().write.mode("append").parquet(staging_path)


def unscoped_scratch() -> AbstractContextManager[None]:
    """Suspend all scratch scopes, for tables that must outlive the enclosing scope."""
    return _use_scratch_folder(None)


def cleans_scratch(job: Callable) -> Callable:
    """Decorate a job to run in its own scratch scope. Its return value must depend only on published outputs."""

    @functools.wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs):
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper
