"""File operations on any file system that Spark supports, using the Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, such as a model's metadata."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a randomly named directory under `parent` and delete it when the block exits.

    This is the only place where the library deletes anything.
    """
    temp_dir = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def publishing(
    spark: SparkSession, path: str, *, supersede: bool = False
) -> Iterator[str]:
    """Atomically publish a directory at `path`.

    The block writes to a staging directory that Spark's readers ignore, and a single rename commits it. Like
    Spark's streaming checkpoints, this requires a file system with atomic renames. With `supersede`,
    an existing directory is moved to a hidden sibling path just before the commit and retained there.
    """
    fs, target = _resolve_hadoop_path(spark, path)
    if fs.exists(target) and not supersede:
        raise FileExistsError(path)
    parent = fs.makeQualified(target).getParent().toString()
    with temporary_folder(spark, parent, "_draft") as staging_dir:
        yield staging_dir
        _, source = _resolve_hadoop_path(spark, staging_dir)
        if supersede and fs.exists(target):
            fs.rename(
                target,
                _resolve_hadoop_path(
                    spark, f"{parent}/_earlier-{target.getName()}-{uuid.uuid4().hex}"
                )[1],
            )
        renamed = not fs.exists(target) and fs.rename(source, target)
        # If a concurrent writer commits first, Hadoop nests our staging directory in the target, where it stays hidden.
        if not renamed or exists(spark, f"{path}/{source.getName()}"):
            raise FileExistsError(f"{path} was published by another writer")
