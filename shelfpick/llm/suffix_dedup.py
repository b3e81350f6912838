"""Exact substring deduplication with suffix arrays (Lee et al., 2022), sharded so no task holds the whole corpus.

1. Pack documents into compressed *blocks* and split them into chunks based on their anchors.
2. Shuffle only the chunk keys, and prune chunks whose key occurs just once in the corpus.
3. Shard the remaining chunks by key. Each shard deduplicates identical chunks and adds the rest to a
   leveled suffix array index in batches, earliest first. All matches are based on byte comparison.
4. Join the repeated spans back to their blocks and remove them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfpick.functions.arrays import (
    flatten_lists,
    list_lengths,
    run_start_offsets,
    to_lists,
)
from shelfpick.llm.anchors import iter_chunks, rolling_hashes
from shelfpick.llm.suffix_levels import LeveledSuffixIndex
from shelfpick.llm.texts import (
    from_byte_buffer,
    select_id_and_text,
    to_byte_buffer,
    rebatch_by_bytes,
)
from shelfpick.session import get_parallelism
from shelfpick.sources.scratch import materialize

_CHUNK_SCHEMA = "key bigint, doc_id bigint, block_id bigint, start int, copies array<int>, text binary"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
# Keys are much smaller than chunks, so key counting needs fewer buckets than there are shards.
_SHARDS_PER_BUCKET = 4
_GROUPS_PER_TASK = 3


@dataclass(frozen=True)
class _Block:
    """Whole documents concatenated in ascending id order, plus the two list columns joined to the block."""

    block_id: int
    doc_ids: pa.Array
    offsets: np.ndarray
    text: bytes
    joined: tuple[np.ndarray, ...]

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.text, np.uint8)


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, block_bytes):
        batch = batch.sort_by("doc_id")
        data, offsets = to_byte_buffer(batch["text"])
        doc_ids = pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"])
        yield pa.record_batch(
            {
                "doc_ids": doc_ids,
                "offsets": [offsets],
                "packed": [zstandard.compress(data)],
            }
        )


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch], *joined_cols: str
) -> Iterator[_Block]:
    for batch in batches:
        for row in range(len(batch)):
            offsets, *lists = (
                flatten_lists(batch[name][row : row + 1])
                for name in ("offsets", *joined_cols)
            )
            text = zstandard.decompress(batch["packed"][row].as_buffer())
            yield _Block(
                batch["block_id"][row].as_py(),
                batch["doc_ids"][row].values,
                offsets,
                text,
                tuple(lists),
            )


def _collect_lists_by(
    group_col: str, group_ids: np.ndarray, **values: np.ndarray
) -> pa.RecordBatch:
    """Collect values into one row of lists per group, which is much cheaper to shuffle than one row per value."""
    order = np.argsort(group_ids, kind="stable")
    unique_ids, counts = np.unique(group_ids, return_counts=True)
    return pa.record_batch(
        {group_col: unique_ids}
        | {key: to_lists(column[order], counts) for key, column in values.items()}
    )


def _repartition_and_group(df: DataFrame, group_col: str, n_groups: int) -> GroupedData:
    """Repartition evenly and group by `group_col`. Assumes similarly sized groups numbered from 0."""
    n_partitions = min(
        n_groups, max(get_parallelism(df.sparkSession), n_groups // _GROUPS_PER_TASK)
    )
    return (
        df.withColumn(group_col, F.col(group_col).cast("int"))
        .repartitionById(n_partitions, group_col)
        .groupBy(group_col)
    )


def _join_block_lists(blocks: DataFrame, block_lists: DataFrame) -> DataFrame:
    """Left join each block to its lists, concatenated across shards. List sizes are bounded by the block size."""
    list_cols = block_lists.drop("block_id").columns
    aggregated = block_lists.groupBy("block_id").agg(
        F.collect_list(F.struct(*list_cols)).alias("rows")
    )
    flattened = aggregated.select(
        "block_id", *(F.flatten(F.col("rows")[name]).alias(name) for name in list_cols)
    )
    return blocks.join(flattened, "block_id", "left")


def _enumerate_windows(
    starts: np.ndarray, ends: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunk index and start position of every sliding window in the given chunks."""
    counts = ends - starts - window + 1
    chunk_idx = np.repeat(np.arange(len(starts), dtype=np.int32), counts)
    return (
        chunk_idx,
        np.arange(len(chunk_idx), dtype=np.int32)
        + (starts - run_start_offsets(counts)).astype(np.int32)[chunk_idx],
    )


def _count_keys(
    batches: Iterator[pa.RecordBatch], window: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for block in _unpack_blocks(batches):
        for _, _, keys in iter_chunks(block.data, block.offsets, window):
            keys, counts = np.unique(keys, return_counts=True)
            key_counts = _collect_lists_by(
                "bucket", keys % n_buckets, keys=keys, counts=counts.astype(np.int32)
            )
            yield key_counts.append_column(
                "block_id", pa.array(np.full(len(key_counts), block.block_id))
            )


def _find_repeated_keys(bucket: pa.Table, max_pieces: int) -> pa.Table:
    """Return each block's keys that repeat in the corpus, flagging those too frequent for one shard as `hot`."""
    keys = flatten_lists(bucket["keys"])
    block_ids = np.repeat(bucket["block_id"], list_lengths(bucket["keys"]))
    key_idx = np.unique(keys, return_inverse=True)[1]
    totals = np.bincount(key_idx, flatten_lists(bucket["counts"]))[key_idx]
    is_repeated = totals > 1
    return pa.table(
        _collect_lists_by(
            "block_id",
            block_ids[is_repeated],
            keys=keys[is_repeated],
            hot=totals[is_repeated] > max_pieces,
        )
    )


def _deduplicate_chunks(
    block: _Block, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray
) -> pa.RecordBatch:
    """Keep the first occurrence of each chunk in the block, recording its duplicates' start offsets in `copies`."""
    chunk_to_id, text = {}, block.text
    chunk_ids = [
        chunk_to_id.setdefault(text[start:end], len(chunk_to_id))
        for start, end in zip(starts.data, ends.data)
    ]
    order = np.argsort(chunk_ids, kind="stable")
    counts = np.bincount(np.array(chunk_ids, np.int64))
    first_idx, starts = order[run_start_offsets(counts)], starts.astype(np.int32)
    columns = {
        "key": keys[first_idx],
        "doc_id": block.doc_ids.take(
            np.searchsorted(block.offsets, starts[first_idx], "right") - 1
        ),
        "block_id": np.full(len(first_idx), block.block_id),
        "start": starts[first_idx],
        "copies": to_lists(
            np.delete(starts[order], run_start_offsets(counts)), counts - 1
        ),
        "text": pa.array(chunk_to_id.keys(), pa.binary()),
    }
    return pa.record_batch(columns)


def _extract_candidate_chunks(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield chunks with repeated keys. Hot-key chunks are split into single windows, each keyed by its content hash."""
    for block in _unpack_blocks(batches, "keys", "hot"):
        repeated_keys, is_hot = block.joined
        for starts, ends, keys in iter_chunks(block.data, block.offsets, window):
            regular_mask = np.isin(keys, repeated_keys[~is_hot])
            hot_mask = np.isin(keys, repeated_keys[is_hot])
            yield _deduplicate_chunks(
                block, starts[regular_mask], ends[regular_mask], keys[regular_mask]
            )
            if hot_mask.any():
                positions = _enumerate_windows(
                    starts[hot_mask], ends[hot_mask], window
                )[1]
                hashes = rolling_hashes(
                    block.data[positions[0] : positions[-1] + window], window
                )
                yield _deduplicate_chunks(
                    block,
                    positions,
                    positions + window,
                    hashes[positions - positions[0]],
                )


def _find_repeated_windows(
    texts: pa.Array, window: int, batch_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index chunks in order. Return the chunk index and chunk-relative start and end of each run of repeated windows."""
    data, offsets = to_byte_buffer(texts)
    positions = _enumerate_windows(offsets[:-1], offsets[1:], window)[1]
    index = LeveledSuffixIndex(data, window)
    is_duplicate = np.zeros(len(data) + 1, bool)
    for batch_start in range(0, len(positions), batch_size):
        is_duplicate[index.add(positions[batch_start : batch_start + batch_size])] = (
            True
        )
    starts, stops = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    chunk_idx = np.searchsorted(offsets, starts, "right") - 1
    return (
        chunk_idx,
        starts - offsets[chunk_idx],
        stops + window - 1 - offsets[chunk_idx],
    )


def _find_repeated_spans(shard: pa.Table, window: int, batch_size: int) -> pa.Table:
    shard = shard.sort_by(
        [(name, "ascending") for name in ("doc_id", "block_id", "start")]
    )
    texts = shard["text"].combine_chunks()
    starts = shard["start"].to_numpy()
    lengths = pc.binary_length(texts).to_numpy()
    unique_rows = np.unique(
        texts.dictionary_encode().indices.to_numpy(), return_index=True
    )[1]
    _, key_idx, counts = np.unique(
        shard["key"].to_numpy()[unique_rows], return_inverse=True, return_counts=True
    )
    candidate_rows = unique_rows[counts[key_idx] > 1]
    chunk_idx, match_starts, match_ends = _find_repeated_windows(
        texts.take(candidate_rows), window, batch_size
    )
    matched_rows = candidate_rows[chunk_idx]
    duplicate_rows = np.delete(np.arange(len(shard)), unique_rows)
    copy_rows = np.repeat(np.arange(len(shard)), list_lengths(shard["copies"]))
    copy_starts = flatten_lists(shard["copies"])
    spans = (
        (matched_rows, starts[matched_rows] + match_starts, match_ends - match_starts),
        (duplicate_rows, starts[duplicate_rows], lengths[duplicate_rows]),
        (copy_rows, copy_starts, lengths[copy_rows]),
    )
    rows, starts, lengths = (
        np.concatenate(part).astype(np.int32) for part in zip(*spans)
    )
    return pa.table(
        _collect_lists_by(
            "block_id",
            shard["block_id"].to_numpy()[rows],
            starts=starts,
            lengths=lengths,
        )
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _unpack_blocks(batches, "starts", "lengths"):
        (starts, lengths), offsets = block.joined, block.offsets
        order = np.argsort(starts)
        starts, max_ends = starts[order], np.maximum.accumulate(
            (starts + lengths)[order]
        )
        doc_idx = np.searchsorted(offsets, starts, "right") - 1
        is_new_span = (starts > np.roll(max_ends, 1)) | (
            np.diff(doc_idx, prepend=-1) > 0
        )
        starts = starts[is_new_span]
        ends = max_ends[np.roll(is_new_span, -1)]
        doc_idx = doc_idx[is_new_span]
        spans = pa.StructArray.from_arrays(
            [starts - offsets[doc_idx], ends - offsets[doc_idx]], ["start", "end"]
        )
        span_offsets = np.searchsorted(doc_idx, np.arange(len(offsets)))
        segments = from_byte_buffer(
            block.data,
            np.concatenate(
                ([0], np.column_stack((starts, ends)).ravel(), offsets[-1:])
            ),
        )
        retained_data = to_byte_buffer(segments[::2])[0]
        retained_offsets = (
            offsets - np.concatenate(([0], np.cumsum(ends - starts)))[span_offsets]
        )
        columns = {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(offsets),
            "removed": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": from_byte_buffer(retained_data, retained_offsets).cast(pa.binary()),
        }
        yield pa.record_batch(columns)


def remove_repeated_strings(
    docs: DataFrame,
    min_bytes: int = 100,
    block_bytes: int = 2_000_000,
    shard_bytes: int = 4_000_000,
    batch_size: int = 32_768,
) -> DataFrame:
    """Remove repeated substrings, returning each row's `doc_id`, UTF-8 `n_bytes`, merged `removed` spans and `kept` bytes.

    A byte is removed if it lies in a substring of length `min_bytes` that also starts earlier, either in the same
    document or in one with a smaller id. Matches are found in the original input and never cross documents.
    A span may split a multi-byte character. The other parameters only tune partitioning and batching: each shard
    covers `shard_bytes` of the corpus and indexes `batch_size` suffixes at a time.

    Null text is treated as empty. Null ids sort last and rows with the same id are ordered arbitrarily, so duplicate
    rows are handled like any other repeat. Empty input produces empty output, and other columns are ignored.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    packed = select_id_and_text(docs).mapInArrow(
        partial(_pack_blocks, block_bytes=block_bytes),
        "doc_ids array<bigint>, offsets array<bigint>, packed binary",
    )
    blocks = materialize(
        packed.withColumn("block_id", F.monotonically_increasing_id()), "blocks"
    )
    n_bytes = blocks.agg(F.sum(F.element_at("offsets", -1))).first()[0] or 0
    n_shards = max(get_parallelism(docs.sparkSession), n_bytes // shard_bytes)
    n_buckets = -(-n_shards // _SHARDS_PER_BUCKET)
    key_counts = blocks.mapInArrow(
        partial(_count_keys, window=min_bytes, n_buckets=n_buckets),
        "bucket bigint, keys array<bigint>, counts array<int>, block_id bigint",
    )
    repeated_keys = _repartition_and_group(
        key_counts, "bucket", n_buckets
    ).applyInArrow(
        lambda bucket: _find_repeated_keys(
            bucket, max_pieces=2 * shard_bytes // min_bytes
        ),
        "block_id bigint, keys array<bigint>, hot array<boolean>",
    )
    candidates = _join_block_lists(blocks, repeated_keys).mapInArrow(
        partial(_extract_candidate_chunks, window=min_bytes), _CHUNK_SCHEMA
    )
    spans = _repartition_and_group(
        candidates.withColumn("shard", F.pmod("key", F.lit(n_shards))),
        "shard",
        n_shards,
    ).applyInArrow(
        lambda shard: _find_repeated_spans(shard, min_bytes, batch_size),
        "block_id bigint, starts array<int>, lengths array<int>",
    )
    return _join_block_lists(blocks, spans).mapInArrow(_remove_spans, _RESULT_SCHEMA)
