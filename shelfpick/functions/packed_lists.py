"""Binary encoding of 64-bit integer lists as deltas stored in zigzag varints."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfpick.functions.arrays import flatten_lists, list_lengths, run_start_offsets

_CONTINUATION_BIT = 0x80
_VARINT_SIZE_THRESHOLDS = np.array([1 << bits for bits in range(7, 64, 7)], np.uint64)


def _varint_shifts(sizes: np.ndarray) -> np.ndarray:
    return (
        7 * (np.arange(sizes.sum()) - np.repeat(run_start_offsets(sizes), sizes))
    ).view(np.uint64)


def pack_lists(lists: pa.Array) -> pa.Array:
    """Encode each list as a binary value. Sorted lists compress best."""
    values = flatten_lists(lists).astype(np.int64)
    lengths = list_lengths(lists)
    deltas = np.diff(values, prepend=0)
    starts = run_start_offsets(lengths)[lengths > 0]
    deltas[starts] = values[starts]
    # Zigzag encoding moves the sign to the lowest bit, so small negative deltas also take few bytes.
    zigzag = ((deltas << 1) ^ (deltas >> 63)).view(np.uint64)
    sizes = 1 + np.searchsorted(_VARINT_SIZE_THRESHOLDS, zigzag, side="right")
    data = (np.repeat(zigzag, sizes) >> _varint_shifts(sizes)).astype(
        np.uint8
    ) | _CONTINUATION_BIT
    ends = np.cumsum(sizes)
    data[ends - 1] ^= _CONTINUATION_BIT
    offsets = np.r_[0, ends][np.r_[0, np.cumsum(lengths)]].astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def unpack_lists(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack_lists` into flattened values and the length of each list."""
    data = np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), np.uint8)
    ends = np.flatnonzero(data < _CONTINUATION_BIT) + 1
    sizes = np.diff(ends, prepend=0)
    zigzag = np.add.reduceat(
        (data & (_CONTINUATION_BIT - 1)).astype(np.uint64) << _varint_shifts(sizes),
        ends - sizes,
    )
    prefix_sums = np.cumsum((zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64))
    lengths = np.diff(
        np.searchsorted(
            ends, np.cumsum(pc.binary_length(packed).to_numpy()), side="right"
        ),
        prepend=0,
    )
    return (
        prefix_sums
        - np.repeat(np.r_[0, prefix_sums][run_start_offsets(lengths)], lengths),
        lengths,
    )
