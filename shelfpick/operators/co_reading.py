"""Find the books with the most readers in common, using exact co-occurrence counts over all users.

Each book's row of the co-occurrence matrix is computed in memory from its readers' shelves, and only
the top entries are emitted. A book with too many readers for one task is salted by reader; only then
does each split emit its full row. The longest shelves would still have quadratic cost, so they are not
expanded into pairs: each sets one bit in its books' bitmasks, and each shared bit counts as a common reader.

A shelf is replicated to every task that processes one of its books. To reduce shuffle size, shelves are
packed and each task is assigned many books, which it processes in smaller batches.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpick.functions.arrays import list_lengths, run_start_offsets
from shelfpick.functions.packed_lists import pack_lists, unpack_lists
from shelfpick.functions.scoring import TopK
from shelfpick.operators.joins import lookup_join, top_n_per_group
from shelfpick.operators.ratings import extract_reads
from shelfpick.operators.search import build_exact_search
from shelfpick.session import create_local_df, get_parallelism
from shelfpick.sources.scratch import materialize, materialize_if_large

LONG_SHELF_THRESHOLD = 1000
WORK_PER_GROUP = 8_000_000

_BITS_PER_WORD = 63
# Packing shrinks shelves to about a quarter of their size, so a task can hold this many groups.
_GROUPS_PER_TASK = 4
# Memory overhead per reader of a book, in units of work, regardless of shelf length.
_WORK_PER_READER = 16
_SHELVES_PER_BATCH = 4096
_PAIRS_PER_BATCH = 1 << 20


class _Shelves(NamedTuple):
    """Dictionary-encoded shelves: `numbers` holds flattened indices into the sorted book `ids` and their `bits`."""

    ids: np.ndarray
    bits: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray


def _unpack_shelves(group: pa.Table) -> _Shelves:
    lengths = group["length"].to_numpy().astype(np.int64)
    decoded_batches = []
    offset = 0
    indices = np.empty(lengths.sum(), np.int32)
    for batch in group.to_batches(_SHELVES_PER_BATCH):
        (ids, _), (bits, _) = unpack_lists(batch["shelf_ids"]), unpack_lists(
            batch["shelf_bits"]
        )
        batch_indices = indices[offset : offset + len(ids)]
        offset = offset + len(ids)
        ids, first_idx, batch_indices[:] = np.unique(
            ids, return_index=True, return_inverse=True
        )
        decoded_batches.append((ids, bits[first_idx], batch_indices))
    all_ids = np.unique(np.concatenate([ids for ids, _, _ in decoded_batches]))
    all_bits = np.empty_like(all_ids)
    for ids, bits, batch_indices in decoded_batches:
        global_idx = np.searchsorted(all_ids, ids)
        all_bits[global_idx], batch_indices[:] = bits, global_idx[batch_indices]
    return _Shelves(all_ids, all_bits, indices, lengths)


def _count_pairs(
    anchors: pa.StructArray,
    anchor_idx: np.ndarray,
    shelf_idx: np.ndarray,
    shelves: _Shelves,
    n: int,
) -> pa.Table:
    """Return the top co-occurring books per anchor, where anchor `anchor_idx[i]` is on shelf `shelf_idx[i]`."""
    lengths = shelves.lengths[shelf_idx]
    flat_idx = np.repeat(
        run_start_offsets(shelves.lengths)[shelf_idx] - run_start_offsets(lengths),
        lengths,
    ) + np.arange(lengths.sum())
    pair_keys, pair_counts = np.unique(
        np.repeat(anchor_idx * len(shelves.ids), lengths) + shelves.numbers[flat_idx],
        return_counts=True,
    )
    anchor, neighbor = np.divmod(pair_keys, len(shelves.ids))
    bit_counts = np.bitwise_count(
        anchors.field("bits").to_numpy()[anchor] & shelves.bits[neighbor]
    )

    total_counts = pair_counts + bit_counts
    order = np.argsort(anchor * (total_counts.max() + 1) - total_counts, kind="stable")
    rank = np.arange(len(order)) - run_start_offsets(np.bincount(anchor))[anchor]
    # Keep `n + 1` entries to allow for the self-pair. A salted book has only partial counts, so keep them all.
    top_idx = order[
        (rank <= n) | anchors.field("split").to_numpy(zero_copy_only=False)[anchor]
    ]
    return pa.table(
        {
            "book_id": anchors.field("book_id").take(anchor[top_idx]),
            "other_id": shelves.ids[neighbor[top_idx]],
            "counted": pair_counts[top_idx],
            "by_bits": bit_counts[top_idx].astype(np.int64),
        }
    )


def _count_group_cooccurrences(group: pa.Table, n: int) -> pa.Table:
    """Count co-occurrences between each row's `anchors` and the books on its shelf, in batches of anchors."""
    shelves, anchors = (
        _unpack_shelves(group),
        pc.list_flatten(group["anchors"]).combine_chunks(),
    )
    _, first_idx, anchor_idx = np.unique(
        anchors.field("book_id").to_numpy(), return_index=True, return_inverse=True
    )
    anchors, shelf_idx = anchors.take(first_idx), np.repeat(
        np.arange(group.num_rows), list_lengths(group["anchors"])
    )
    batch_ids = (
        np.cumsum(np.bincount(anchor_idx, shelves.lengths[shelf_idx]))
        // _PAIRS_PER_BATCH
    )[anchor_idx]
    batch_masks = (batch_ids == batch_id for batch_id in np.unique(batch_ids))
    return pa.concat_tables(
        _count_pairs(anchors, anchor_idx[mask], shelf_idx[mask], shelves, n)
        for mask in batch_masks
    )


def _top_pairs_from_expanded_shelves(
    reads: DataFrame, books: DataFrame, n: int, chunk_size: int, work_per_group: int
) -> DataFrame:
    spark = reads.sparkSession
    workload = books.selectExpr(
        f"greatest(sum(work) div {_GROUPS_PER_TASK}, sum(readers) * {_WORK_PER_READER}, 0)"
    )
    n_groups = max(get_parallelism(spark), workload.first()[0] // work_per_group + 1)
    reads = lookup_join(reads, books, "book_id").selectExpr(
        "reader",
        "book_id",
        "bits",
        f"work > {work_per_group} AS split",
        f"ceil(length / {chunk_size}) AS chunks",
        "pmod(xxhash64(book_id), chunks) AS chunk",
        f"int(pmod(xxhash64(book_id, pmod(hash(reader), ceil(work / {work_per_group}))), {n_groups})) AS task_group",
    )
    pack_udf = F.arrow_udf(lambda lists: pack_lists(lists), "binary")
    shelves = (
        reads.groupBy("reader", "chunk")
        .agg(F.sort_array(F.collect_list(F.struct("bits", "book_id"))).alias("shelf"))
        .withColumns(
            {
                "length": F.size("shelf"),
                "shelf_ids": pack_udf("shelf.book_id"),
                "shelf_bits": pack_udf("shelf.bits"),
            }
        )
    )
    anchors = (
        reads.groupBy("reader", "chunks", "task_group")
        .agg(F.collect_list(F.struct("book_id", "bits", "split")).alias("anchors"))
        .withColumn("chunk", F.expr("explode(sequence(0L, chunks - 1))"))
    )
    return (
        anchors.join(shelves, ["reader", "chunk"])
        .select("task_group", "anchors", "length", "shelf_ids", "shelf_bits")
        .repartitionById(n_groups, "task_group")
        .groupBy("task_group")
        .applyInArrow(
            lambda group: _count_group_cooccurrences(group, n),
            "book_id bigint, other_id bigint, counted bigint, by_bits bigint",
        )
    )


def _top_pairs_from_long_shelves(books: DataFrame, n_bits: int, n: int) -> DataFrame:
    """Return each book's top pairs by bitmask overlap alone; any other top pair must share an expanded shelf."""
    book_bitmasks = books.filter("bits != 0").select("book_id", "bits")
    bit_vector = F.expr(
        f"transform(sequence(0, {n_bits - 1}), bit -> double(getbit(bits, bit)))"
    )
    candidates = top_n_per_group(book_bitmasks, ["bits"], ["book_id"], n + 1)
    targets = candidates.select(
        F.col("book_id").alias("id"), bit_vector.alias("features")
    )
    search = build_exact_search(targets, TopK(n_bits, n + 1))
    neighbors = search.top(
        book_bitmasks.select("bits").distinct().withColumn("vector", bit_vector),
        "other_id",
        "by_bits",
    )
    return (
        lookup_join(book_bitmasks, neighbors.drop("vector"), "bits")
        .select("book_id", F.inline(F.arrays_zip("other_id", "by_bits")))
        .filter("by_bits > 0")
        .selectExpr(
            "book_id", "other_id", "0L AS counted", "bigint(by_bits) AS by_bits"
        )
    )


def find_co_read_books(
    events: DataFrame,
    n: int = 10,
    long_shelf_threshold: int = LONG_SHELF_THRESHOLD,
    work_per_group: int = WORK_PER_GROUP,
) -> DataFrame:
    """Return the `n` other books that share the most readers with each book, breaking ties by lowest id.

    `long_shelf_threshold` and `work_per_group` control how the work is partitioned and do not affect the result.
    """
    reads = materialize(extract_reads(events).distinct(), "reads")
    users = reads.groupBy("user_id").agg(F.count("*").alias("length"))
    users = materialize(
        users.withColumn("reader", F.monotonically_increasing_id()), "readers"
    )
    long_shelf_users = (
        users.filter(F.col("length") > long_shelf_threshold)
        .orderBy(F.desc("length"), "user_id")
        .take(_BITS_PER_WORD)
    )
    user_bits = [
        (user.user_id, 1 << index) for index, user in enumerate(long_shelf_users)
    ]
    bit_lookup = F.broadcast(
        create_local_df(reads.sparkSession, user_bits, "user_id string, bit bigint")
    )
    reads = lookup_join(
        reads, users.join(bit_lookup, "user_id", "left"), "user_id"
    ).drop("user_id")
    reads = materialize_if_large(reads, "reads")
    books = reads.groupBy("book_id").agg(
        F.expr("coalesce(bit_or(bit), 0) AS bits"),
        F.expr("sum(if(bit IS NULL, length, 0)) AS work"),
        F.expr("count_if(bit IS NULL) AS readers"),
    )
    books = materialize(books, "books")

    pairs = _top_pairs_from_expanded_shelves(
        reads.filter("bit IS NULL AND length > 1"),
        books,
        n,
        long_shelf_threshold,
        work_per_group,
    )
    if user_bits:
        pairs = pairs.unionByName(
            _top_pairs_from_long_shelves(books, len(user_bits), n)
        )
    pair_counts = (
        pairs.filter("book_id != other_id")
        .groupBy("book_id", "other_id")
        .agg(F.expr("sum(counted) + max(by_bits) AS n_shared"))
    )
    top_pairs = top_n_per_group(
        pair_counts, ["book_id"], [F.desc("n_shared"), "other_id"], n
    )
    return top_pairs.select("book_id", "place", "other_id", "n_shared")
