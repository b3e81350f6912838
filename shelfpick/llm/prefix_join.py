"""A sort-merge range join that matches strings to their prefixes, using only DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpick.sources.scratch import materialize


def prefix_join(
    df: DataFrame, key: Column, salt_col: str, prefixes: DataFrame
) -> DataFrame:
    """Left join `df` to `prefixes` where `key` starts with `prefix`, adding a `match` struct (null if unmatched).

    Strings that share a prefix form an interval in sort order, and these intervals nest. Interval
    endpoints and input rows are sorted together, and a sweep line tracks the stack of open intervals:
    the running sum of pushes and pops is its depth, and each slot holds the interval last pushed there.

    The sweep runs over equal-sized range partitions, each seeded with the intervals open at its start.
    Rows with equal keys are split by `salt_col`, so a skewed key is spread over multiple partitions.
    Neither side is broadcast. Prefixes must be distinct, and keys and prefixes must be non-null.
    """
    sort_cols = ["key", F.desc("step")]
    matches = prefixes.select(F.struct("*").alias("match"))
    push_exprs = ["match", "CAST(match.prefix AS binary) AS key", "1 AS step"]
    # UTF-8 never contains the byte FF, so this key sorts immediately after all strings with the prefix.
    pop_exprs = [
        "match",
        "concat(CAST(match.prefix AS binary), X'FF') AS key",
        "-1 AS step",
    ]
    events = df.select(
        F.struct("*").alias("row"),
        key.cast("binary").alias("key"),
        F.lit(0).alias("step"),
    )
    events = events.unionByName(
        matches.selectExpr(*push_exprs).union(matches.selectExpr(*pop_exprs)),
        allowMissingColumns=True,
    )
    # Range partition boundaries are sampled, so materialize the result to keep them stable.
    partitioned = events.repartitionByRange(
        *sort_cols, F.col("row")[salt_col]
    ).withColumn("range_no", F.spark_partition_id())
    partitioned = materialize(partitioned, "ranges")
    open_intervals = (
        partitioned.filter("step != 0")
        .groupBy("match")
        .agg(F.min("range_no").alias("pushed"), F.max("range_no").alias("popped"))
        .filter("pushed < popped")
        .selectExpr(*push_exprs, "explode(sequence(pushed + 1, popped)) AS range_no")
    )
    running_window = Window.orderBy(*sort_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        partitioned.unionByName(open_intervals, allowMissingColumns=True)
        .withColumn("depth", F.sum("step").over(running_window.partitionBy("range_no")))
        .filter("step >= 0")
        # A push writes the top stack slot. An input row reads every slot, or the null slot 0 if the stack is empty.
        .withColumn(
            "slot",
            F.expr("explode(sequence(if(step = 1, depth, least(depth, 1)), depth))"),
        )
        .withColumn(
            "match",
            F.last("match", ignorenulls=True).over(
                running_window.partitionBy("range_no", "slot")
            ),
        )
        .filter("step = 0")
        .select("row.*", "match")
    )
