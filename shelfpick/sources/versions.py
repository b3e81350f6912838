"""Versioned outputs that a rerun can safely replace.

Each run publishes the next numbered subdirectory, and readers use the latest. Unlike overwriting in
place, an interrupted run leaves the previous output intact, and a job can read the output it is replacing.
"""

from __future__ import annotations

import re
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfpick.sources.files import list_child_names, publishing


def version_path(root: str, version: int) -> str:
    """Return a version's directory. Version 0 is the root itself, so unversioned directories can also be read."""
    return f"{root}/v{version:08d}" if version else root


def current_version(spark: SparkSession, root: str) -> int:
    names = list_child_names(spark, root)
    return max(
        (int(name[1:]) for name in names if re.fullmatch(r"v\d{8}", name)), default=0
    )


def current_path(spark: SparkSession, root: str) -> str:
    return version_path(root, current_version(spark, root))


def next_version(spark: SparkSession, root: str) -> AbstractContextManager[str]:
    """Provide a staging directory that is published as the next version if the block exits without an error."""
    return publishing(spark, version_path(root, current_version(spark, root) + 1))


def replace_table(
    df: DataFrame,
    root: str,
    partition_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Publish `df` as the next version of a Parquet table and read it back."""
    with next_version(df.sparkSession, root) as staging_path:
        df.write.parquet(
            staging_path,
            mode="append",
            partitionBy=partition_by,
            compression=compression,
        )
    return read_current_version(df.sparkSession, root, df.schema).select(*df.columns)


def read_current_version(
    spark: SparkSession, root: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the current version of a table written by a batch job."""
    return spark.read.load(current_path(spark, root), "parquet", schema)
