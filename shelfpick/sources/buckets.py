"""Tables hash-bucketed by key, so that key lookups read only the matching bucket directories."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfpick.session import BUCKET_ROWS, create_local_df
from shelfpick.sources.files import list_child_names

_MAX_BUCKETS = 1 << 16
_BUCKET_PREFIX = "bucket="


def _hash_bucket(key: str, n_buckets: int) -> Column:
    """Return the key's bucket id. The key is hashed as a string so that integer width does not affect the result."""
    return F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(n_buckets))


def write_buckets(rows: DataFrame, key: str, path: str) -> None:
    """Count the rows and write them to partitions like `bucket=5of64`, or directly to `path` if one bucket suffices."""
    n_buckets = min(
        1 << (rows.count() // BUCKET_ROWS.of(rows.sparkSession)).bit_length(),
        _MAX_BUCKETS,
    )
    if n_buckets == 1:
        rows.write.parquet(path, mode="append")
    else:
        bucketed = rows.withColumn(
            "bucket", F.concat(_hash_bucket(key, n_buckets), F.lit(f"of{n_buckets}"))
        )
        bucketed.hint("rebalance", "bucket").write.parquet(
            path, mode="append", partitionBy="bucket"
        )


class BucketPruner:
    """Prunes bucketed reads by a DataFrame's keys. Only distinct bucket ids are collected, lazily and at most once."""

    def __init__(self, rows: DataFrame, key: str):
        self._rows, self._key = rows, key

    @cached_property
    def _slots(self) -> list[int]:
        return [
            slot
            for (slot,) in self._rows.select(_hash_bucket(self._key, _MAX_BUCKETS))
            .distinct()
            .collect()
        ]

    def read(self, path: str, schema: StructType) -> DataFrame:
        """Read only the buckets that may contain the keys from a table written by `write_buckets`."""
        spark = self._rows.sparkSession
        scan_paths = [path]
        if existing_buckets := {
            name
            for name in list_child_names(spark, path)
            if name.startswith(_BUCKET_PREFIX)
        }:
            n_buckets = int(min(existing_buckets).partition("of")[2])
            required_buckets = {
                f"{_BUCKET_PREFIX}{slot % n_buckets}of{n_buckets}"
                for slot in self._slots
            }
            scan_paths = [
                f"{path}/{name}" for name in sorted(existing_buckets & required_buckets)
            ]
        return (
            spark.read.schema(schema).parquet(*scan_paths)
            if scan_paths
            else create_local_df(spark, [], schema.toDDL())
        )
