"""Embedding near-duplicate detection using a subspace pigeonhole join, which finds every pair above the threshold."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpick.functions.arrays import to_matrix
from shelfpick.llm.groups import find_connected_components
from shelfpick.llm.subspaces import (
    Subspaces,
    find_cells_to_probe,
    compute_grid_boundaries,
)
from shelfpick.operators.components import union_components
from shelfpick.operators.joins import lookup_join
from shelfpick.session import create_local_df
from shelfpick.sources.scratch import materialize

_MATCH_SCHEMA = "node bigint, n_links bigint, leader bigint"
_CELL_KEYS = ["block", "cell"]
# Vectors sampled to compute the grid boundaries. The boundaries affect partitioning, not which pairs are found.
_GRID_SAMPLE_SIZE = 4096
_VECTORS_PER_BATCH = 1024
# Limit on the total values in a cell, so high-dimensional vectors get smaller cells.
_VALUES_PER_CELL = 1 << 21
# A cell's home vectors and probe vectors are each split into chunks of at most this multiple of the target cell size.
_CELLS_PER_CHUNK = 2

_VALID_EMBEDDING_CONDITION = """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"""


def _assign_cells(
    batches: Iterator[pa.RecordBatch], space: Subspaces, grid: list
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _VECTORS_PER_BATCH):
            sub_batch = batch[start : start + _VECTORS_PER_BATCH]
            codes = space.codes(to_matrix(sub_batch["embedding"], len(space.rotation)))
            for block, boundaries in enumerate(grid):
                rows, cells, is_home_cell = find_cells_to_probe(
                    codes[:, block], boundaries, space.budget
                )
                columns = [
                    np.full(len(rows), block),
                    cells,
                    is_home_cell,
                    *sub_batch.take(rows).columns,
                ]
                yield pa.record_batch(
                    columns, [*_CELL_KEYS, "at_home", *sub_batch.column_names]
                )


def _cell_counts(
    batches: Iterator[pa.RecordBatch], space: Subspaces, grid: list
) -> Iterator[pa.RecordBatch]:
    for assignments in _assign_cells(batches, space, grid):
        cells, cell_indices, counts = np.unique(
            assignments["cell"].to_numpy(), return_inverse=True, return_counts=True
        )
        n_home = np.bincount(
            cell_indices[assignments["at_home"].to_numpy(zero_copy_only=False)],
            minlength=len(cells),
        )
        blocks = assignments["block"][: len(cells)]
        yield pa.record_batch(
            {
                "block": blocks,
                "cell": cells,
                "n_own": n_home,
                "n_visitors": counts - n_home,
            }
        )


def _search_tile(tile: pa.Table, space: Subspaces) -> pa.Table:
    """Return the match count and component leader within this tile for each node that has a match."""
    nodes, weights, chunk_ids, is_home_cell = (
        tile[name].to_numpy() for name in ("node", "weight", "piece", "at_home")
    )
    block, low_chunk, high_chunk = (
        tile[name][0].as_py() for name in ("block", "low_piece", "high_piece")
    )
    vectors = to_matrix(tile["embedding"], len(space.rotation))
    n_links = np.zeros(len(tile), np.int64)
    leaders = np.arange(len(tile))
    for rows, columns, is_match in space.links(block, vectors, is_home_cell):
        if low_chunk != high_chunk:
            is_match &= chunk_ids[rows, None] != chunk_ids[columns]
        n_links[rows] += is_match @ weights[columns]
        n_links[columns] += weights[rows] @ is_match
        row_idx, col_idx = np.nonzero(
            is_match & (leaders[rows, None] != leaders[columns])
        )
        leaders = union_components(leaders, np.stack((rows[row_idx], columns[col_idx])))
    return pa.table(
        {"node": nodes, "n_links": n_links, "leader": nodes[leaders]}
    ).filter(n_links > 0)


def _assign_tiles(
    assignments: DataFrame, cell_counts: DataFrame, chunk_size: int
) -> DataFrame:
    """Split oversized cells into chunks and replicate each vector to every tile (pair of chunks) that needs it.

    A cell's home vectors occupy its first chunks and are paired with all chunks. Probe vectors from other
    cells need not be compared with each other, so they are paired only with the home chunks. They are not
    replicated when the home vectors fit in one chunk.
    """
    n_home_chunks, n_probe_chunks = (
        F.ceil(F.sum(name) / chunk_size) for name in ("n_own", "n_visitors")
    )
    chunk_counts = cell_counts.groupBy(*_CELL_KEYS).agg(
        F.greatest(n_home_chunks, F.lit(1)).alias("own_pieces"),
        F.greatest(n_home_chunks, n_probe_chunks).alias("all_pieces"),
    )
    return (
        lookup_join(
            assignments,
            materialize(chunk_counts.filter("all_pieces > 1"), "overfull"),
            _CELL_KEYS,
            "left",
        )
        .fillna({"own_pieces": 1, "all_pieces": 1})
        .withColumn(
            "piece", F.expr("pmod(xxhash64(node), if(at_home, own_pieces, all_pieces))")
        )
        .withColumn(
            "other",
            F.expr("explode(sequence(0, if(at_home, all_pieces, own_pieces) - 1))"),
        )
        .selectExpr(
            *assignments.columns,
            "piece",
            "least(piece, other) low_piece",
            "greatest(piece, other) high_piece",
        )
    )


def _range_join_vectors(
    vectors: DataFrame, n_vectors: int, space: Subspaces, cell_size: int
) -> DataFrame:
    """Range-join distinct vectors of the same dimension in every block.

    Coarse grid cells partition the work across tasks, and each task searches smaller boxes within its cell.
    """
    dimension = len(space.rotation)
    cell_size = min(cell_size, _VALUES_PER_CELL // dimension + 1)
    sample = vectors.orderBy("hash").limit(_GRID_SAMPLE_SIZE).toArrow()["embedding"]
    grid = compute_grid_boundaries(
        space.codes(to_matrix(sample, dimension)), (n_vectors // cell_size).bit_length()
    )
    vectors = vectors.select("node", "weight", "embedding")
    cell_counts = vectors.mapInArrow(
        partial(_cell_counts, space=space, grid=grid),
        "block bigint, cell bigint, n_own bigint, n_visitors bigint",
    )
    assignments = vectors.mapInArrow(
        partial(_assign_cells, space=space, grid=grid),
        f"block bigint, cell bigint, at_home boolean, {vectors.schema.toDDL()}",
    )
    tiles = _assign_tiles(
        assignments, cell_counts, _CELLS_PER_CHUNK * cell_size
    ).groupBy(*_CELL_KEYS, "low_piece", "high_piece")
    return tiles.applyInArrow(lambda tile: _search_tile(tile, space), _MATCH_SCHEMA)


def find_embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    block_width: int = 8,
    cell_size: int = 32_768,
) -> DataFrame:
    """Cluster near-duplicate embeddings and return `vec_id`, `n_links`, `component_id` and `kept` for every row.

    Rows match if the cosine similarity of their `embedding` is at least `min_cosine`. `n_links` is the
    match count, `component_id` is the smallest id in the connected component, and `kept` is true for rows
    with that id. Identical vectors are searched once, weighted by their count. Matches are counted within
    tasks and never materialized as rows.

    Rows with a null id match nothing, nor do vectors that are null, empty, all zero, or contain a null or
    non-finite value. Vectors of different dimensions never match. Duplicate rows match each other and get
    the same result; different vectors with the same id have their matches combined. Empty input gives
    empty output, and other columns are ignored.
    """
    hashed = vectors.selectExpr(
        "CAST(vec_id AS bigint)",
        "embedding",
        f"coalesce({_VALID_EMBEDDING_CONDITION}, false) AS usable",
    )
    hashed = hashed.withColumns(
        {
            "hash": F.xxhash64("embedding"),
            "second_hash": F.xxhash64(F.lit(1), "embedding"),
        }
    )
    dedup_keys = ["usable", "hash", "second_hash"]
    distinct = hashed.filter("usable").groupBy(*dedup_keys)
    distinct = distinct.agg(
        *map(
            F.expr,
            ("min(vec_id) node", "count(*) weight", "first(embedding) embedding"),
        )
    )
    distinct = materialize(
        distinct.withColumn("dimension", F.size("embedding")), "vectors"
    )
    match_dfs = [
        _range_join_vectors(
            distinct.filter(F.col("dimension") == dim),
            n,
            Subspaces.of(dim, block_width, min_cosine),
            cell_size,
        )
        for dim, n in distinct.groupBy("dimension")
        .count()
        .filter("count > 1")
        .collect()
    ]
    matches = materialize(
        reduce(
            lambda a, b: a.union(b),
            match_dfs,
            create_local_df(hashed.sparkSession, [], _MATCH_SCHEMA),
        ),
        "found",
    )
    results = (
        distinct.join(
            matches.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        .join(
            find_connected_components(matches.selectExpr("node AS a", "leader AS b")),
            "node",
            "left",
        )
        .selectExpr(
            *dedup_keys,
            "coalesce(n_links, 0) + weight - 1 AS links",
            "coalesce(component_id, node) AS smallest",
        )
    )
    return lookup_join(
        hashed.drop("embedding"), materialize(results, "outcomes"), dedup_keys, "left"
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(smallest, vec_id) AS component_id",
        "vec_id <=> component_id AS kept",
    )
