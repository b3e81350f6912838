"""Assign consecutive ids to users and books without a single-partition sort."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpick.session import create_literal_df
from shelfpick.sources.scratch import materialize

# `monotonically_increasing_id` stores the row index in this many low bits and the partition id in the upper bits.
POSITION_BITS = 33


def number_rows(
    df: DataFrame, order_by: list[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers beginning at `start`. `order_by` must define a total order.

    Range partitions are sorted in parallel and materialized, which fixes their sampled boundaries.
    Only one row count per partition is collected, to compute the partition offsets.
    """
    sorted_rows = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        sorted_rows.withColumn("_position", F.monotonically_increasing_id()), "numbered"
    )
    indexed = indexed.withColumn("_range", F.shiftright("_position", POSITION_BITS))
    partition_sizes = dict(sorted(indexed.groupBy("_range").count().collect()))
    start_ids = accumulate(partition_sizes.values(), initial=start)
    offsets = [
        (partition_id, start_id - (partition_id << POSITION_BITS))
        for partition_id, start_id in zip(partition_sizes, start_ids)
    ]
    offsets = create_literal_df(
        df.sparkSession, offsets, "_range bigint, _shift bigint"
    )
    with_offsets = indexed.join(F.broadcast(offsets), "_range")
    return with_offsets.select(
        *df.columns, (F.col("_position") + F.col("_shift")).alias(output_col)
    )


def _distinct_users(df: DataFrame) -> DataFrame:
    return df.select("user_id").dropna().distinct()


def build_user_id_map(df: DataFrame) -> DataFrame:
    """Build a new id map for the users in `df`. The mapping is deterministic for a given set of users."""
    return number_rows(_distinct_users(df), ["user_id"], "hdfs_user_id")


def next_available_id(id_map: DataFrame, if_empty: int = 0) -> int:
    """Return the largest mapped id plus one. Gaps are not reused, as a saved model may hold vectors for those ids."""
    return id_map.selectExpr(f"coalesce(max(hdfs_user_id) + 1, {if_empty:d})").first()[
        0
    ]


def assign_new_user_ids(
    df: DataFrame, existing_users: DataFrame, start: int
) -> DataFrame:
    """Return id map entries, numbered from `start`, for the users in `df` that are not in `existing_users`."""
    return number_rows(
        _distinct_users(df).join(existing_users, "user_id", "left_anti"),
        ["user_id"],
        "hdfs_user_id",
        start,
    )


def number_by_first_appearance(df: DataFrame, position_col: str) -> DataFrame:
    """Return each user's minimum `position_col` and a sequential `user_no` assigned in that order."""
    first_positions = (
        df.dropna(subset=["user_id"])
        .groupBy("user_id")
        .agg(F.min(position_col).alias(position_col))
    )
    return number_rows(first_positions, [position_col], "user_no")


def with_old_ids(id_map: DataFrame, old_map: DataFrame) -> DataFrame:
    """Add each user's id from `old_map` as `old_id`, or null if they were not mapped."""
    old_ids = old_map.withColumnRenamed("hdfs_user_id", "old_id")
    return id_map.join(old_ids, "user_id", "left").select(
        "user_id", "old_id", "hdfs_user_id"
    )


def assign_book_positions(events: DataFrame, model_books: DataFrame) -> DataFrame:
    """Assign consecutive positional ids to all books that were read or are in the model, with model books first."""
    read_books = events.filter("is_read AND book_id IS NOT NULL").selectExpr(
        "book_id", "true AS from_log"
    )
    books = (
        read_books.union(model_books.selectExpr("id", "false"))
        .groupBy("book_id")
        .agg(
            F.bool_or("from_log").alias("was_read"),
            F.bool_or(~F.col("from_log")).alias("in_model"),
        )
    )
    return number_rows(books, [F.desc("in_model"), "book_id"], "positional_id").select(
        "book_id",
        "positional_id",
        "was_read",
        "in_model",
        model_books.select(F.count("*")).scalar().alias("n_model_books"),
    )
