"""A blocked Bloom filter for finding hashes that may be duplicated in a table.

Each hash maps to one 64-bit word and sets one bit in each of the word's four 16-bit groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpick.functions.arrays import flatten_lists, to_lists
from shelfpick.session import BROADCAST_BYTES

# This load factor gives a false positive rate of about 0.1%.
_HASHES_PER_WORD = 2
_WORDS_PER_SHARD = 1 << 18
_BATCHES_PER_CHUNK = 100
_BIT_GROUP_INDICES = np.arange(4, dtype=np.uint64)[:, None]


def _bit_masks(hashes: np.ndarray) -> np.ndarray:
    """Return a mask with four bits set for each hash, derived from its top 16 bits. The low bits select the word."""
    bit_offsets = hashes.view(np.uint64) >> (48 + 4 * _BIT_GROUP_INDICES) & 15
    return np.bitwise_or.reduce(np.uint64(1) << (16 * _BIT_GROUP_INDICES + bit_offsets))


def _keep_at_most_two_copies(hashes: np.ndarray) -> np.ndarray:
    distinct_hashes, counts = np.unique(hashes, return_counts=True)
    return np.concatenate((distinct_hashes, distinct_hashes[counts > 1]))


def _group_hashes_by_shard(
    batches: Iterator[pa.RecordBatch], n_words: int
) -> Iterator[pa.RecordBatch]:
    """Group hashes by filter shard. Two copies are enough to detect a duplicate, so extras are dropped before the shuffle."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        hashes = _keep_at_most_two_copies(
            pa.Table.from_batches(chunk)["hash"].to_numpy()
        )
        shard_ids = hashes % n_words // _WORDS_PER_SHARD
        shards, counts = np.unique(shard_ids, return_counts=True)
        yield pa.record_batch(
            {"shard": shards, "hashes": to_lists(hashes[np.argsort(shard_ids)], counts)}
        )


def _build_duplicate_filter(shard: pa.Table, n_words: int) -> pa.Table:
    """Insert a shard's hashes into `seen_bits`, recording bits that were already set in `duplicate_bits`."""
    hashes = _keep_at_most_two_copies(flatten_lists(shard["hashes"]))
    words = hashes % n_words % _WORDS_PER_SHARD
    masks = _bit_masks(hashes)
    seen_bits, duplicate_bits = np.zeros((2, _WORDS_PER_SHARD), np.uint64)
    while len(words):
        distinct_words, first_indices = np.unique(words, return_index=True)
        duplicate_bits[distinct_words] |= (
            seen_bits[distinct_words] & masks[first_indices]
        )
        seen_bits[distinct_words] |= masks[first_indices]
        words = np.delete(words, first_indices)
        masks = np.delete(masks, first_indices)
    # Drop words with an all-zero 16-bit group, since they cannot match any hash.
    active_words = np.flatnonzero(
        np.all(duplicate_bits >> (16 * _BIT_GROUP_INDICES) & 0xFFFF, axis=0)
    )
    return pa.table(
        {
            "word": active_words + shard["shard"][0].as_py() * _WORDS_PER_SHARD,
            "bits": duplicate_bits[active_words].view(np.int64),
        }
    )


def build_maybe_duplicate_condition(df: DataFrame, key: Column) -> Column:
    """Scan `df` and return a predicate that matches every row with a duplicate `key`, plus a few false positives.

    The filter is built in shards and sized from the row count. Only bits that were set more than once are
    broadcast, folded to fit within `spark.shelfpick.broadcastBytes`. Folding raises the false positive
    rate but never causes false negatives.
    """
    spark, key_hash = df.sparkSession, F.xxhash64(key)
    n_words = 1 << (df.count() // _HASHES_PER_WORD).bit_length()
    n_folded_words = min(n_words, 1 << (BROADCAST_BYTES.of(spark) // 16).bit_length())
    active_words = (
        df.select(key_hash.alias("hash"))
        .mapInArrow(
            partial(_group_hashes_by_shard, n_words=n_words),
            "shard bigint, hashes array<bigint>",
        )
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _build_duplicate_filter(shard, n_words),
            "word bigint, bits bigint",
        )
        .groupBy((F.col("word") % n_folded_words).alias("word"))
        .agg(F.bit_or("bits").alias("bits"))
        .toArrow()
    )
    folded_filter = np.zeros(n_folded_words, np.uint64)
    folded_filter[active_words["word"].to_numpy()] = (
        active_words["bits"].to_numpy().view(np.uint64)
    )
    broadcast_filter = spark.sparkContext.broadcast(folded_filter)

    def might_contain(hashes):
        hashes = hashes.to_numpy()
        masks = _bit_masks(hashes)
        return pa.array(
            broadcast_filter.value[hashes % n_folded_words] & masks == masks
        )

    return F.arrow_udf(might_contain, "boolean")(key_hash)
