"""Word shingling and exact Jaccard comparison of shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpick.functions.arrays import (
    flatten_lists,
    list_lengths,
    run_start_offsets,
    hash_ids,
)
from shelfpick.llm.groups import EDGE_SCHEMA, to_star_edges
from shelfpick.operators.joins import lookup_join
from shelfpick.session import fits_broadcast
from shelfpick.sources.scratch import materialize

_TILES_PER_BATCH = 1000


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than `shingle_words` words forms a single shingle. A text with no words has no shingles.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    text_idx = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    # Zero-pad each text so that a short text still forms one full shingle.
    padded = np.zeros(len(words) + shingle_words * len(texts), np.uint64)
    padded[np.arange(len(words)) + shingle_words * text_idx] = hashes[
        words.indices.to_numpy()
    ]
    shingles = np.zeros_like(padded)
    for offset, factor in enumerate(
        hash_ids(np.arange(shingle_words), 1) | np.uint64(1)
    ):
        shingles[: len(padded) - offset] += padded[offset:] * factor
    counts = np.bincount(text_idx, minlength=len(texts))
    for start, count in zip(
        run_start_offsets(counts + shingle_words).tolist(), counts.tolist()
    ):
        doc_shingles = np.sort(
            shingles[
                start : start + max(count - shingle_words + 1, min(count, 1))
            ].view(np.int64)
        )
        yield np.concatenate(
            (doc_shingles[:1], doc_shingles[1:][doc_shingles[1:] != doc_shingles[:-1]])
        )


def _members(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bool, int, np.ndarray]]:
    for batch in batches:
        sets = np.split(
            flatten_lists(batch["shingles"]), np.cumsum(list_lengths(batch["shingles"]))
        )
        yield from zip(
            batch["tile"].to_pylist(),
            batch["is_left"].to_pylist(),
            batch["node"].to_pylist(),
            sets,
        )


def _find_edges_in_tile(members: list[tuple], min_percent: int) -> np.ndarray:
    right_nodes, right_sets = zip(
        *((node, shingles) for _, is_left, node, shingles in members if not is_left)
    )
    right_nodes = np.array(right_nodes)
    sizes = np.array(list(map(len, right_sets)))
    values = np.concatenate(right_sets)
    edges = []
    for _, _, node, left_set in filter(itemgetter(1), members):
        overlap = np.add.reduceat(
            left_set.take(np.searchsorted(left_set, values), mode="clip") == values,
            run_start_offsets(sizes),
        )
        neighbours = right_nodes[
            100 * overlap >= min_percent * (len(left_set) + sizes - overlap)
        ]
        edges.append(np.stack((np.full(len(neighbours), node), neighbours)))
    edges = np.hstack(edges)
    return (
        edges
        if edges.shape[1] <= len(members)
        else np.stack(to_star_edges(*edges).columns)
    )


def _find_edges_in_tiles(
    batches: Iterator[pa.RecordBatch], min_percent: int
) -> Iterator[pa.RecordBatch]:
    tile_edges = (
        _find_edges_in_tile(list(members), min_percent)
        for _, members in groupby(_members(batches), itemgetter(0))
    )
    for edges in batched(tile_edges, _TILES_PER_BATCH):
        yield to_star_edges(*np.hstack(edges))


def verify_candidate_pairs(
    tiles: DataFrame, node_shingles: DataFrame, min_percent: int
) -> DataFrame:
    """Compare the full `shingles` of each tile's `left` nodes with those of its `right` nodes.

    The materialized edges form the same connected components as all pairs with a Jaccard similarity of
    at least `min_percent`, without emitting a row per pair. Each shingle set is shuffled once per tile.
    """
    tiles = materialize(
        tiles.withColumn("tile", F.xxhash64(F.size("left"), "left", "right")), "tiles"
    )
    sides = tiles.selectExpr(
        "tile", "stack(2, true, left, false, right) AS (is_left, nodes)"
    )
    members = sides.select("tile", "is_left", F.explode("nodes").alias("node"))
    if fits_broadcast(tiles.sparkSession, members.count(), 2):
        joined = node_shingles.join(F.broadcast(members), "node")
    else:
        joined = lookup_join(members, node_shingles, "node")
    partitioned = (
        joined.select(*members.columns, "shingles")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    edges = partitioned.mapInArrow(
        partial(_find_edges_in_tiles, min_percent=min_percent), EDGE_SCHEMA
    )
    return materialize(edges.filter("a != b"), "links")
