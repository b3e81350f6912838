"""Tests that peak memory per task stays bounded regardless of input size."""

import tracemalloc

import numpy as np
import pyarrow as pa

from shelfpick.functions.arrays import vectors_by_id
from shelfpick.functions.scoring import TopK
from shelfpick.operators import cell_search

# Keep references to the memory pools, which must outlive the buffers allocated from them.
_pools = []


def measure_peak_memory(action):
    """Run `action` and return its result and the sum of its peak Arrow and NumPy memory usage."""
    default_pool = pa.default_memory_pool()
    _pools.append(pa.proxy_memory_pool(default_pool))
    pa.set_memory_pool(_pools[-1])
    tracemalloc.start()
    try:
        return action(), _pools[-1].max_memory() + tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(default_pool)


def make_input_batches(ids, **columns):
    """Build a block's input as a batched Arrow table, filling unspecified columns with nulls."""
    element_types = {
        "features": pa.float64(),
        "blocks": pa.int32(),
        "sums": pa.float64(),
    }
    null_columns = {
        name: pa.nulls(len(ids), pa.list_(element_type))
        for name, element_type in element_types.items()
    }
    return pa.Table.from_batches(
        pa.table({"id": ids} | null_columns | columns).to_batches(10_000)
    )


def test_large_k_results_for_hot_cell_are_built_in_bounded_batches(spark, monkeypatch):
    original_search = cell_search._matches_in_piece

    def report_result_bytes(queries, targets, top_k):
        matches = original_search(queries, targets, top_k)
        return matches[:1].set_column(0, "probe", [[matches.nbytes]])

    monkeypatch.setattr(cell_search, "_matches_in_piece", report_result_bytes)
    books_df = spark.range(1000).selectExpr("id", "array(sin(id), cos(id)) AS features")
    index = cell_search.CellIndex(books_df, TopK(2, 1000))
    probes_df = index.with_first_cells(
        spark.range(10_000).selectExpr("array(double(id), 1D) AS vector")
    )
    batch_bytes = [row.probe for row in index.visit(probes_df).collect()]
    assert sum(batch_bytes) >= 10_000 * 1000 * 16
    assert max(batch_bytes) < 80e6


def test_vectors_by_id_returns_first_non_null_vector():
    table = pa.table(
        {"id": [7, 7, 7, 7, 8, 5], "features": [None, [1.0], [2.0], [3.0], None, [4.0]]}
    )
    actual = vectors_by_id(
        pa.Table.from_batches(table.to_batches(3)), np.array([5, 6, 7, 8]), 1
    )
    np.testing.assert_array_equal(actual, [[4.0], [np.nan], [1.0], [np.nan]])
    np.testing.assert_array_equal(
        vectors_by_id(table[:0], np.array([5]), 1), [[np.nan]]
    )
