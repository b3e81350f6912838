"""Vectorised conversions between Arrow columns and numpy arrays, and row-wise selection helpers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Concatenate all lists into one flat array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack the non-null vectors of a column as the rows of a float64 matrix."""
    return (
        flatten_lists(vectors)
        .astype(np.float64, copy=False)
        .reshape(len(vectors) - vectors.null_count, width)
    )


def vectors_by_id(vectors: pa.Table, ids: np.ndarray, width: int) -> np.ndarray:
    """Look up `features` by `id` for the given distinct, ascending ids. Missing vectors become rows of NaN.

    Only the requested vectors are copied. If an id has several vectors, the first is used.
    """
    result = np.full((len(ids), width), np.nan)
    if not len(ids):
        return result
    for batch in reversed(vectors.to_batches()):
        batch_ids = batch["id"].to_numpy()
        features = batch["features"]
        positions = ids.searchsorted(batch_ids)
        matched = (
            ids.take(positions, mode="clip") == batch_ids
        ) & features.is_valid().to_numpy(zero_copy_only=False)
        rows, first_indices = np.unique(positions[matched], return_index=True)
        result[rows] = to_matrix(
            features.take(np.flatnonzero(matched)[first_indices]), width
        )
    return result


def to_lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into a list column with the given list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32()),
        pa.array(values),
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def run_start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run (the exclusive prefix sum of `lengths`)."""
    return np.cumsum(lengths) - lengths


def put_runs(matrix: np.ndarray, starts: np.ndarray, runs: np.ndarray) -> None:
    """Write one shared run, or one run per offset, into a contiguous matrix at the flat offsets `starts`."""
    length = runs.shape[-1]
    np.ndarray(
        (matrix.size - length + 1, length),
        matrix.dtype,
        matrix,
        strides=(matrix.itemsize,) * 2,
    )[starts] = runs


def take_columns(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Gather values using the per-row indices in `columns`. Faster than `take_along_axis`."""
    return matrix.take(columns + matrix.shape[1] * np.arange(len(matrix))[:, None])


def _argsort_descending(scores: np.ndarray) -> np.ndarray:
    """Return a stable descending argsort of each row. Two vectorised sorts are faster than numpy's stable sort."""
    order = np.argsort(-scores, axis=1)
    sorted_scores = take_columns(scores, order)
    order[:, 1:] |= (
        np.cumsum(sorted_scores[:, 1:] != sorted_scores[:, :-1], axis=1) << 32
    )
    return np.sort(order, axis=1) & 0xFFFFFFFF


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of up to `k` top scores per row, highest first, breaking ties by lowest index."""
    n_rows, n_cols = scores.shape
    if n_cols <= k:
        return _argsort_descending(scores)
    cutoff = np.partition(scores, n_cols - k, axis=1)[:, n_cols - k, None]
    selected = scores >= cutoff
    if np.count_nonzero(selected) > n_rows * k:
        n_excess = np.count_nonzero(selected, axis=1) - k
        tied_rows = np.flatnonzero(n_excess)
        ties = scores[tied_rows] == cutoff[tied_rows]
        selected[tied_rows] &= ~ties | (
            np.cumsum(ties[:, ::-1], axis=1)[:, ::-1] > n_excess[tied_rows, None]
        )
    flat_idx = np.flatnonzero(selected).reshape(n_rows, k)
    return (
        take_columns(flat_idx, _argsort_descending(scores.take(flat_idx)))
        - n_cols * np.arange(n_rows)[:, None]
    )


def hash_ids(ids: np.ndarray, seed: int) -> np.ndarray:
    """Hash ids to pseudo-random unsigned 64-bit integers without collisions."""
    # These constants come from the SplitMix64 generator.
    mixed = ids.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))
