"""A merge-on-read Parquet table that supports upserts without a full rewrite."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpick.operators.joins import prefilter_by_keys
from shelfpick.session import cached, create_local_df
from shelfpick.sources.buckets import BucketPruner, write_buckets
from shelfpick.sources.files import list_child_names, publishing

CHANGE_NO = "change_no"

_FAN_IN = 8


class _Segment(NamedTuple):
    """A directory containing upserts `first` through `last`; `name` identifies the last upsert."""

    first: int
    last: int
    name: str

    @classmethod
    def parse(cls, dir_name: str) -> _Segment | None:
        match = re.fullmatch(r"(\d{10})-(\d{10})-(.+)", dir_name)
        return match and cls(int(match[1]), int(match[2]), match[3])

    def __str__(self) -> str:
        return f"{self.first:010d}-{self.last:010d}-{self.name}"


class KeyedTable:
    """A table that writes one segment per upsert and merges segments on read.

    `merge` reduces rows to one per key and must be associative; it can use the `CHANGE_NO` column to
    order rows by recency. Segments are compacted every 8 upserts, then every 64 and so on, which keeps
    the number of live segments low and write amplification logarithmic. Only one writer at a time is
    supported. If `lookup_key` is set, large segments are bucketed by that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        lookup_key: str = "",
    ):
        self._spark = spark
        self._path = path
        self._merge = merge
        self._lookup_key = lookup_key
        self._empty = create_local_df(spark, [], schema)
        self._live: list[_Segment] = []
        segments = filter(None, map(_Segment.parse, list_child_names(spark, path)))
        for segment in sorted(
            segments, key=lambda segment: (segment.last, -segment.first)
        ):
            self._adopt(segment)

    @property
    def last_change(self) -> int:
        """The `CHANGE_NO` of the latest upsert; 0 before the first."""
        return self._live[-1].last if self._live else 0

    def unmerged(self) -> DataFrame:
        """Return the stored rows with their `CHANGE_NO`. Rows from the latest upsert are always uncompacted."""
        return self._stack(self._live)

    def read(self) -> DataFrame:
        """Return the merged table, with one row per key."""
        return self._merged(self.unmerged())

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the merged rows for the lookup keys in `keys_df`, reading only the matching buckets."""
        stored_df = self._stack(self._live, BucketPruner(keys_df, self._lookup_key))
        return self._merged(prefilter_by_keys(stored_df, keys_df, self._lookup_key))

    def upsert(self, df: DataFrame, name: str | None = None) -> None:
        """Atomically upsert `df`, which must have at most one row per key. No-op if `name` matches the last upsert."""
        if self._live and self._live[-1].name == name:
            return
        self._compact()
        self._publish(
            df,
            _Segment(
                self.last_change + 1, self.last_change + 1, name or uuid.uuid4().hex
            ),
        )

    def _compact(self) -> None:
        span = 1
        while self._live and self.last_change % (span * _FAN_IN) == 0:
            span *= _FAN_IN
        to_compact = [
            segment for segment in self._live if segment.last > self.last_change - span
        ]
        if len(to_compact) > 1:
            self._publish(
                self._merge(self._stack(to_compact)),
                to_compact[-1]._replace(first=to_compact[0].first),
            )

    def _publish(self, df: DataFrame, segment: _Segment) -> None:
        df = df.select(*self._empty.columns)
        with publishing(self._spark, f"{self._path}/{segment}") as staging_path:
            if self._lookup_key:
                with cached(df):
                    write_buckets(df, self._lookup_key, staging_path)
            else:
                df.write.mode("append").parquet(staging_path)
        self._adopt(segment)

    def _adopt(self, segment: _Segment) -> None:
        self._live = [
            existing for existing in self._live if existing.last < segment.first
        ] + [segment]

    def _merged(self, df: DataFrame) -> DataFrame:
        return (self._merge(df) if len(self._live) > 1 else df).select(
            *self._empty.columns
        )

    def _stack(
        self, segments: list[_Segment], pruner: BucketPruner | None = None
    ) -> DataFrame:
        def read_segment(segment: _Segment) -> DataFrame:
            path = f"{self._path}/{segment}"
            schema = self._empty.schema
            df = (
                pruner.read(path, schema)
                if pruner
                else self._spark.read.schema(schema).parquet(path)
            )
            return df.select(*schema.names, F.lit(segment.last))

        return reduce(
            DataFrame.union,
            map(read_segment, segments),
            self._empty.withColumn(CHANGE_NO, F.lit(0)),
        )
