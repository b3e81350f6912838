"""Joins and aggregations that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpick.functions.scalars import epoch_micros
from shelfpick.session import (
    fits_broadcast,
    estimate_input_bytes,
    is_small,
    create_literal_df,
    get_parallelism,
)
from shelfpick.sources.scratch import materialize_if_large

CHUNK_SIZE = 4096

_SAMPLE_STRIDE = 100
# Prefiltering a lookup costs two extra passes over the facts, which pays off above this many lookup bytes per fact.
_PREFILTER_BYTES = 1000

# Sampled join key statistics, cached per DataFrame until it is garbage collected.
_samples: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()


def _key_hash(lookup: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys using the lookup's types, so both sides match even if their integer widths differ."""
    return F.xxhash64(
        *(
            F.col(key).try_cast(lookup.schema[key].dataType.simpleString())
            for key in keys
        )
    )


def _sample_keys(
    facts: DataFrame, key_hash: Column
) -> tuple[int, list[tuple[int, int]]]:
    """Return the estimated row count and a (hash, salt bucket count) pair for each key too large for one task.

    The number of hot keys is bounded by the number of tasks. The sample only affects
    partitioning, not the join result.
    """
    n_tasks = get_parallelism(facts.sparkSession)
    sample = facts.select(key_hash.alias("key")).sample(1 / _SAMPLE_STRIDE, seed=0)
    counts = dict(
        sample.rollup("key").count().orderBy(F.desc("count"), "key").take(n_tasks + 1)
    )
    total = counts.pop(None, 0)
    hot_keys = [
        (key, 2 * n_tasks * count // total)
        for key, count in counts.items()
        if count * n_tasks >= total
    ]
    return total * _SAMPLE_STRIDE, hot_keys


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    how: str = "inner",
    like: DataFrame | None = None,
    width: int = 0,
) -> DataFrame:
    """Join a fact table with a lookup table that has few rows per key and is no larger than its inputs.

    A lookup known to be small is broadcast. A large one is prefiltered to the keys in use if the fact
    table is small, as in a micro-batch. Hot keys are then salted across several tasks, and only
    those keys' lookup rows are replicated.

    `how` is `inner`, `left`, `left_semi` or `left_anti`. If `facts` is expensive to compute, pass a cheaper
    DataFrame containing all its keys as `like`; it is sampled once per join key, and the result is cached.
    For lookups with long arrays, which compress too well to estimate from file size, pass `width` in values per row.
    """
    spark = facts.sparkSession
    keys = [on] if isinstance(on, str) else on
    too_wide = width and not fits_broadcast(spark, lookup.count(), width)
    if is_small(lookup) and not too_wide:
        return facts.join(F.broadcast(lookup), keys, how)

    def join(left: DataFrame, right: DataFrame, *extra_keys: str) -> DataFrame:
        return left.join(
            right.hint("merge") if too_wide else right, [*keys, *extra_keys], how
        ).drop(*extra_keys)

    like = facts if like is None else like
    key_hash = _key_hash(lookup, keys)
    stats_cache = _samples.setdefault(like, {})
    cache_key = (str(key_hash), get_parallelism(spark))
    if cache_key not in stats_cache:
        stats_cache[cache_key] = _sample_keys(like, key_hash)
    n_facts, hot_keys = stats_cache[cache_key]
    if fits_broadcast(
        spark, n_facts, 0
    ) and n_facts * _PREFILTER_BYTES < estimate_input_bytes(lookup):
        lookup = prefilter_by_keys(lookup, like, *keys)
    if not hot_keys:
        return join(facts, lookup)
    salt_buckets = F.broadcast(
        create_literal_df(spark, hot_keys, "_key bigint, _parts int")
    )

    def with_salt(rows: DataFrame, salt_expr: str) -> DataFrame:
        with_buckets = (
            rows.withColumn("_key", key_hash)
            .join(salt_buckets, "_key", "left")
            .fillna({"_parts": 1})
        )
        return with_buckets.select(*rows.columns, F.expr(salt_expr).alias("_salt"))

    # Salting by input partition id spreads even exact duplicates and is stable across task retries.
    salted = with_salt(facts, "spark_partition_id() % _parts")
    return join(salted, with_salt(lookup, "explode(sequence(0, _parts - 1))"), "_salt")


def broadcast_if_small(df: DataFrame, width: int) -> DataFrame:
    """Count the rows, each an id plus `width` values, and add a broadcast hint if they fit the broadcast limit."""
    return F.broadcast(df) if fits_broadcast(df.sparkSession, df.count(), width) else df


def prefilter_by_keys(df: DataFrame, rows: DataFrame, *keys: str) -> DataFrame:
    """Filter a large DataFrame to the keys in `rows`; 64-bit hash collisions may cause false positives.

    If there are few enough distinct keys to broadcast, `df` is not shuffled.
    """
    key_hash = _key_hash(df, keys)
    distinct_hashes = broadcast_if_small(
        rows.select(key_hash.alias("_wanted")).distinct(), 0
    )
    return df.join(distinct_hashes, key_hash == F.col("_wanted"), "left_semi")


def collect_in_chunks(
    rows: DataFrame, key: str, item: Column, output_col: str, size: int = CHUNK_SIZE
) -> DataFrame:
    """Collect each key's distinct items into arrays of up to roughly `size`; large keys span multiple rows."""
    items = rows.select(key, item.alias("_item"))
    large_keys = (
        items.groupBy(key)
        .agg(F.ceil(F.count("*") / size).alias("_chunks"))
        .filter("_chunks > 1")
    )
    chunk_id = F.coalesce(F.pmod(F.xxhash64("_item"), "_chunks"), F.lit(0)).alias(
        "_chunk"
    )
    chunks = lookup_join(
        items, materialize_if_large(large_keys, "large-keys"), key, "left"
    ).groupBy(key, chunk_id)
    return chunks.agg(F.collect_list("_item").alias(output_col)).drop("_chunk")


def top_n_per_group(
    rows: DataFrame,
    partition_by: list[Column | str],
    order_by: list[Column | str],
    n: int,
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `place`.

    Spark also applies the limit before the shuffle, up to `spark.sql.optimizer.windowGroupLimitThreshold`,
    so a large group is never shuffled in full to one task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)


def latest_per_key(rows: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Return each key's last row by `order_by`, nulls first. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in rows.columns if name not in keys + order_by]
    # Spark uses a sort-based aggregate here, and a leading hash short-circuits nearly every key comparison.
    latest = rows.groupBy(F.hash(*keys), *keys).agg(
        F.max(F.struct(*order_by, *value_cols)).alias("_row")
    )
    return latest.select(*keys, "_row.*").select(*rows.columns)


def asof_join(
    events: DataFrame,
    marks: DataFrame,
    key: str,
    time_col: str,
    id_col: str,
    tolerance: timedelta,
    bucket_duration: timedelta = timedelta(seconds=10),
) -> DataFrame:
    """Add to each event the `id_col` of the latest `marks` row with the same key, at most `tolerance` earlier.

    Equal timestamps match, ties go to the higher id, and unmatched events are dropped. Each key's
    timeline has one row per distinct timestamp and is split into time buckets that are sorted independently.
    A table with one row per bucket forward-fills the latest `marks` row across buckets. The timestamp
    resolution therefore bounds the rows per window partition, even for hot keys.
    """
    microsecond = timedelta(microseconds=1)
    time_micros = epoch_micros(F.col(time_col))
    right_rows = marks.select(
        key, time_col, F.struct(time_micros.alias("_at"), id_col).alias("_mark")
    )
    timeline = materialize_if_large(
        events.select(key, time_col)
        .unionByName(right_rows, allowMissingColumns=True)
        .dropna(subset=[key, time_col])
        .groupBy(key, time_col)
        .agg(
            F.max("_mark").alias("_mark"),
            F.bool_or(F.isnull("_mark")).alias("_has_event"),
        )
        .withColumns(
            {
                "_at": time_micros,
                "_slot": F.floor(time_micros / (bucket_duration // microsecond)),
            }
        ),
        "timeline",
    )
    prior_buckets_window = (
        Window.partitionBy(key)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    forward_filled = (
        timeline.groupBy(key, "_slot")
        .agg(F.max("_mark").alias("_mark"))
        .select(key, "_slot", F.max("_mark").over(prior_buckets_window).alias("_mark"))
        .filter(
            F.col("_mark._at") + tolerance // microsecond
            >= F.col("_slot") * (bucket_duration // microsecond)
        )
    )
    running_window = Window.partitionBy(key, "_slot").orderBy(F.asc_nulls_first("_at"))
    matches = (
        timeline.unionByName(forward_filled, allowMissingColumns=True)
        .withColumn("_latest", F.max("_mark").over(running_window))
        .filter(
            F.col("_has_event")
            & (F.col("_at") - F.col("_latest._at") <= tolerance // microsecond)
        )
        .select(key, time_col, F.col("_latest")[id_col].alias(id_col))
    )
    return lookup_join(events, matches, [key, time_col]).select(*events.columns, id_col)
