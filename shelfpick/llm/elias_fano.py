"""Elias-Fano encoding of sorted integers (Elias, 1974; Vigna, 2013).

Uses about 2 + log2(mean gap) bits per value and supports random access.
"""

from __future__ import annotations

import struct

import numpy as np

# Header fields: value count, bit width of the low parts, and byte length of the high bit vector.
_HEADER_FORMAT = "<IBI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
# Store the position of every Nth set bit, so a select only scans between the surrounding samples.
_SAMPLE_STRIDE = 256


def encode(values: np.ndarray) -> bytes:
    """Encode non-decreasing unsigned 64-bit integers as bit-packed low parts and unary-coded high parts."""
    values, count = np.asarray(values, np.uint64), len(values)
    if np.any(values[1:] < values[:-1]):
        raise ValueError("the values must not decrease")
    width = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
    lows = np.packbits(
        (values[:, None] >> np.arange(width, dtype=np.uint64) & np.uint64(1)).astype(
            bool
        )
    )
    set_bits = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
    highs = np.packbits(np.bincount(set_bits).astype(bool))
    samples = set_bits[::_SAMPLE_STRIDE].astype("<u4")
    return (
        struct.pack(_HEADER_FORMAT, count, width, len(highs))
        + samples.tobytes()
        + highs.tobytes()
        + lows.tobytes()
    )


class EliasFano:
    """Zero-copy reader for `encode` output at the start of a buffer. `n_bytes` is the encoded length."""

    def __init__(self, buffer: bytes | memoryview):
        self._count, self._width, n_high_bytes = struct.unpack_from(
            _HEADER_FORMAT, buffer
        )
        self._samples = np.frombuffer(
            buffer, "<u4", -(-self._count // _SAMPLE_STRIDE), _HEADER_BYTES
        )
        payload = np.frombuffer(buffer, np.uint8)[
            _HEADER_BYTES + self._samples.nbytes :
        ]
        self._highs, self._lows = (
            payload[:n_high_bytes],
            payload[n_high_bytes:][: -(-self._count * self._width // 8)],
        )
        self.n_bytes = (
            _HEADER_BYTES + self._samples.nbytes + len(self._highs) + len(self._lows)
        )

    def __len__(self) -> int:
        return self._count

    def values(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the values at indices [`start`, `stop`), in time independent of the total sequence length."""
        stop = self._count if stop is None else stop
        if not 0 <= start <= stop <= self._count:
            raise IndexError(f"{start}:{stop} of {self._count} values")
        if start == stop:
            return np.zeros(0, np.uint64)
        highs = (self._select(start, stop) - np.arange(start, stop)).astype(np.uint64)
        bits = _unpack_bit_range(
            self._lows, start * self._width, stop * self._width
        ).reshape(stop - start, self._width)
        lows = (bits.astype(np.uint64) << np.arange(self._width, dtype=np.uint64)).sum(
            axis=1, dtype=np.uint64
        )
        return highs << np.uint64(self._width) | lows

    def _select(self, start: int, stop: int) -> np.ndarray:
        """Return the positions of set bits [`start`, `stop`) in the high bit vector, using the nearest samples."""
        start_sample = start // _SAMPLE_STRIDE
        end_sample = -(-stop // _SAMPLE_STRIDE)
        start_bit = int(self._samples[start_sample])
        end_bit = (
            int(self._samples[end_sample])
            if end_sample < len(self._samples)
            else 8 * len(self._highs)
        )
        return (
            start_bit
            + np.flatnonzero(_unpack_bit_range(self._highs, start_bit, end_bit))[
                start % _SAMPLE_STRIDE :
            ][: stop - start]
        )


def _unpack_bit_range(packed: np.ndarray, start: int, end: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-end // 8)])[start % 8 :][: end - start]
