"""Cluster duplicates by finding the connected components of their match graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpick.operators.components import find_component_leaders, union_components
from shelfpick.operators.joins import lookup_join
from shelfpick.session import fits_broadcast
from shelfpick.sources.scratch import materialize

EDGE_SCHEMA = "a bigint, b bigint"


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each node `a` to the smallest node `b` in its component, preserving connectivity."""
    nodes, endpoints = np.unique(np.stack((src, dst)), return_inverse=True)
    return pa.record_batch(
        {
            "a": nodes,
            "b": nodes[
                union_components(np.arange(len(nodes)), endpoints.reshape(2, -1))
            ],
        }
    )


def _partition_to_star_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        edges = pa.concat_batches(all_batches)
        yield to_star_edges(edges["a"].to_numpy(), edges["b"].to_numpy())


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a materialized edge table with `component_id`, the smallest node in its component.

    Runs in a single task if the edge count is small enough, and uses parallel graph contraction otherwise.
    """
    if fits_broadcast(edges.sparkSession, edges.count(), 1):
        labelled = (
            edges.select("a", "b")
            .coalesce(1)
            .mapInArrow(_partition_to_star_edges, EDGE_SCHEMA)
        )
    else:
        leaders = find_component_leaders(edges)
        min_nodes = materialize(
            leaders.groupBy("leader").agg(F.min("node").alias("smallest")), "smallest"
        )
        labelled = lookup_join(leaders, min_nodes, "leader").select("node", "smallest")
    return materialize(labelled.toDF("node", "component_id"), "components")
