"""Connected components of the bipartite user-book graph, with one edge per rating."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpick.functions.arrays import hash_ids
from shelfpick.operators.joins import lookup_join
from shelfpick.operators.ratings import USER_BOOK_KEY
from shelfpick.sources.scratch import materialize, materialize_if_large

_BATCHES_PER_CHUNK = 100


def union_components(parents: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Apply union-find to new edges (the columns of `endpoints`) and return each node's lowest connected node."""
    endpoints = parents[endpoints]
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
    return parents


def _find_local_leaders(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Process edges in bounded chunks, mapping each node to the lowest-hash node connected to it within the chunk."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        nodes, endpoints = np.unique(
            np.stack((edges["a"].to_numpy(), edges["b"].to_numpy())),
            return_inverse=True,
        )
        hashes = hash_ids(nodes, seed).view(np.int64)
        order = np.argsort(hashes)
        nodes = nodes[order]
        hashes = hashes[order]
        endpoints = np.argsort(order)[endpoints.reshape(2, -1)]
        leader_idx = union_components(np.arange(len(nodes)), endpoints)
        yield pa.record_batch(
            {"node": nodes, "leader": nodes[leader_idx], "ticket": hashes[leader_idx]}
        )


def _replace_with_leaders(
    df: DataFrame, leaders: DataFrame, *columns: str
) -> DataFrame:
    """Replace the node ids in `columns` with their leaders, leaving unmatched nodes unchanged."""
    result = df
    for column in columns:
        joined = lookup_join(
            result, leaders.toDF(column, "_leader"), column, "left", like=df
        )
        result = joined.withColumn(column, F.coalesce("_leader", column)).select(
            *df.columns
        )
    return result


def find_component_leaders(edges: DataFrame) -> DataFrame:
    """Map each `node` of the undirected edges (`a`, `b`) to its component's representative, `leader`.

    Each iteration hashes the nodes with a new seed and merges every node into the lowest-hash node
    connected to it within a task. This removes a constant fraction of the nodes in expectation, regardless
    of path length (randomised contraction; Bögeholz, Brand and Todor, 2020), so the number of
    iterations is logarithmic. Edges are never grouped by node, so high-degree nodes cause no skew.
    """
    leader_maps = []
    for seed in count():
        local_leaders = edges.mapInArrow(
            partial(_find_local_leaders, seed=seed),
            "node bigint, leader bigint, ticket bigint",
        )
        local_leaders = materialize(local_leaders, "local-leaders")
        leader_map = materialize(
            local_leaders.groupBy("node").agg(
                F.min_by("leader", "ticket").alias("leader")
            ),
            "leaders",
        )
        leader_maps.append(leader_map)
        contracted = _replace_with_leaders(
            local_leaders.selectExpr("node AS a", "leader AS b"), leader_map, "a", "b"
        )
        edges = (
            contracted.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        edges = materialize(edges, "links")
        if edges.isEmpty():
            break
    leaders = leader_maps.pop()
    for leader_map in reversed(leader_maps):
        leaders = materialize(
            _replace_with_leaders(leader_map, leaders, "leader"), "leaders"
        )
    return leaders


def find_rating_components(ratings: DataFrame) -> DataFrame:
    """Return each user in `ratings` with their component's id (its smallest book id), user count and book count."""
    pairs = ratings.select(*USER_BOOK_KEY)
    # Link each user's books to their lowest book id, which preserves connectivity without user nodes.
    users = materialize(
        pairs.groupBy("user_id").agg(F.min("book_id").alias("leader")), "first-books"
    )
    book_leaders = find_component_leaders(
        lookup_join(ratings, users, "user_id").selectExpr("book_id AS a", "leader AS b")
    )
    users = materialize_if_large(
        _replace_with_leaders(users, book_leaders, "leader"), "users"
    )
    components = (
        users.unionByName(book_leaders, allowMissingColumns=True)
        .groupBy("leader")
        .agg(
            F.min("node").alias("component_id"),
            F.count("user_id").alias("n_users"),
            F.count("node").alias("n_books"),
        )
    )
    return lookup_join(users, materialize(components, "components"), "leader").drop(
        "leader"
    )
