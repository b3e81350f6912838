"""Split texts into overlapping chunks using minimizers, so that duplicate substrings get the same chunk key.

A *window* is a substring of the minimum duplicate length. Its *anchor* (minimizer) is the k-gram with the
smallest hash, rightmost on ties, and that hash is its key. A *chunk* is a run of consecutive windows with
the same anchor. Identical windows at different positions have the same key and belong to different chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Sized so that each step's arrays fit in the CPU cache.
_WINDOWS_PER_STEP = 1 << 14
_WINDOWS_PER_BATCH = 1 << 21


def _mix_bits(values: np.ndarray) -> np.ndarray:
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of the `length` bytes at each position, computed by repeatedly doubling the hashed span."""
    span = 8 if length >= 8 else 1
    hashes = np.ndarray(len(data) - span + 1, f"<u{span}", data, strides=1).astype(
        np.uint64
    )
    while step := min(span, length - span):
        hashes = _mix_bits(hashes[:-step]) + hashes[step:]
        span = span + step
    return _mix_bits(hashes).view(np.int64)


def _window_keys(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's key and whether its anchor differs from the previous window's."""
    anchor_length = max(1, window // 4)
    keys = hashes = rolling_hashes(data, anchor_length)
    span, n_candidates = 1, window - anchor_length + 1
    while step := min(span, n_candidates - span):
        keys = np.minimum(keys[:-step], keys[step:])
        span = span + step
    is_new_anchor = hashes[n_candidates - 1 :] == keys
    is_new_anchor[1:] |= keys[1:] != keys[:-1]
    return keys, is_new_anchor


def iter_chunks(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of chunk starts, ends and keys for the texts in `data` delimited by `offsets`."""
    n_windows = len(data) - window + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[np.maximum(offsets - window + 1, 0)] = True
    for batch_start in range(0, n_windows, _WINDOWS_PER_BATCH):
        batch_end, step_results, is_boundary[batch_start] = (
            min(batch_start + _WINDOWS_PER_BATCH, n_windows),
            [],
            True,
        )
        for step_start in range(batch_start, batch_end, _WINDOWS_PER_STEP):
            step_end = min(step_start + _WINDOWS_PER_STEP, batch_end)
            overlap = min(step_start, 1)
            keys, is_new_anchor = _window_keys(
                data[step_start - overlap : step_end + window - 1], window
            )
            split_points = np.flatnonzero(
                is_new_anchor[overlap:] | is_boundary[step_start:step_end]
            )
            step_results.append(
                (step_start + split_points, keys[overlap + split_points])
            )
        starts, keys = map(np.concatenate, zip(*step_results))
        ends = np.append(starts[1:], batch_end) + window - 1
        is_within_text = ends <= offsets[np.searchsorted(offsets, starts, "right")]
        yield starts[is_within_text], ends[is_within_text], keys[is_within_text]
