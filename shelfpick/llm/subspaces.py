"""Geometry for a pigeonhole similarity join: blocks of rotated coordinates, per-block grids and per-cell search.

Unit vectors with cosine similarity c have squared distance 2 - 2c. This is the sum of the per-block squared
distances, so at least one block contributes no more than its proportional share, the distance *budget*.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Coordinates are quantized to integers at this scale. This makes block distances exact in single precision,
# so all tasks agree on the first block in which a pair matches.
_SCALE = 2000
# The rotation multiplies integers at these scales, so its sums are exact in double precision. Every task
# therefore computes identical coordinates for a vector, and they do not need to be shuffled with it.
_VECTOR_SCALE = 2**20
_ROTATION_SCALE = 2**24
_ROWS_PER_BATCH = 128


def _scale_below_one(vectors: np.ndarray) -> np.ndarray:
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = _scale_below_one(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class Subspaces:
    """A random rotation into equal-width blocks, with a per-block squared distance threshold (`budget`)."""

    rotation: np.ndarray
    n_blocks: int
    budget: int
    min_cosine: float

    @classmethod
    def of(cls, dimension: int, block_width: int, min_cosine: float) -> Subspaces:
        n_blocks = -(-dimension // block_width)
        padded_dim = n_blocks * block_width
        rotation = np.linalg.qr(
            np.random.default_rng(0).standard_normal((padded_dim, dimension))
        )[0].T
        # The total rounding error between two points is less than 1.1 per coordinate.
        radius = _SCALE * math.sqrt(2 - 2 * min_cosine) + 1.1 * math.sqrt(padded_dim)
        return cls(
            np.rint(rotation * _ROTATION_SCALE),
            n_blocks,
            math.ceil(radius**2 / n_blocks),
            min_cosine,
        )

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return rotated, quantized unit vectors with shape (n_vectors, n_blocks, block_width)."""
        quantized = np.rint(_scale_below_one(vectors) * _VECTOR_SCALE)
        rotated = quantized @ self.rotation
        rotated *= (
            _SCALE / _ROTATION_SCALE / np.linalg.norm(quantized, axis=1, keepdims=True)
        )
        return (
            np.rint(rotated).astype(np.int16).reshape(len(vectors), self.n_blocks, -1)
        )

    def _within_budget(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        products = left @ right.T
        products -= np.einsum("ij,ij->i", right, right) / 2
        return (
            products >= (np.einsum("ij,ij->i", left, left)[:, None] - self.budget) / 2
        )

    def _boxes(
        self, points: np.ndarray, rows: np.ndarray, candidates: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Split `rows` into k-d tree leaves, yielding each with the later rows and `candidates` in range of its bounds."""
        low = points[rows].min(axis=0)
        high = points[rows].max(axis=0)
        candidate_points = points[candidates]
        deltas = np.clip(candidate_points, low, high) - candidate_points
        candidates = candidates[np.einsum("ij,ij->i", deltas, deltas) <= self.budget]
        if len(rows) <= _ROWS_PER_BATCH:
            yield rows, candidates
        else:
            lower, upper = np.array_split(
                rows[np.argsort(points[rows, np.argmax(high - low)])], 2
            )
            yield from self._boxes(points, lower, np.concatenate((upper, candidates)))
            yield from self._boxes(points, upper, candidates)

    def links(
        self, block: int, vectors: np.ndarray, in_home_cell: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield row indices, column indices and an adjacency matrix for the pairs that first match in `block`.

        Each pair with at least one vector marked `in_home_cell` is evaluated once. Full double-precision
        cosine similarity is computed only for the columns that pass the block's distance filter.
        """
        if not in_home_cell.any():
            return
        *earlier_blocks, points = np.ascontiguousarray(
            self.codes(vectors).transpose(1, 0, 2)[: block + 1], np.float32
        )
        normalized = unit_vectors(vectors)
        for rows, candidates in self._boxes(
            points, np.flatnonzero(in_home_cell), np.flatnonzero(~in_home_cell)
        ):
            columns = np.concatenate((rows, candidates))
            in_range = self._within_budget(points[rows], points[columns])
            in_range[:, : len(rows)] &= rows[:, None] < rows
            has_match = in_range.any(axis=0)
            columns = columns[has_match]
            adjacency = in_range[:, has_match] & (
                normalized[rows] @ normalized[columns].T >= self.min_cosine
            )
            has_match = adjacency.any(axis=0)
            adjacency = adjacency[:, has_match]
            columns = columns[has_match]
            for earlier_block in earlier_blocks:
                adjacency &= ~self._within_budget(
                    earlier_block[rows], earlier_block[columns]
                )
            if adjacency.any():
                yield rows, columns, adjacency


def compute_grid_boundaries(
    sample_codes: np.ndarray, n_splits: int
) -> list[list[np.ndarray]]:
    """Return the quantiles, per block and coordinate, that partition each block into 2 ** `n_splits` cells."""
    block_width = sample_codes.shape[2]
    bins_per_dim = [
        2 ** len(range(coordinate, n_splits, block_width))
        for coordinate in range(block_width)
    ]
    return [
        [
            np.quantile(values, np.arange(1, n_bins) / n_bins)
            for values, n_bins in zip(block, bins_per_dim)
        ]
        for block in sample_codes.transpose(1, 2, 0).astype(np.float64)
    ]


def find_cells_to_probe(
    points: np.ndarray, boundaries: list[np.ndarray], budget: int
) -> tuple[np.ndarray, ...]:
    """Return point indices, cell ids and home-cell flags for each point's own cell and higher cells within `budget`.

    Two points within `budget` of each other are thus compared exactly once, in the home cell with the higher id.
    """
    point_idx = np.arange(len(points))
    home_cells = np.zeros(len(points), np.int64)
    cells = home_cells.copy()
    sq_dists = np.zeros(len(points))
    for values, inner_edges in zip(points.T.astype(np.float64), boundaries):
        bin_edges = np.concatenate(([-np.inf], inner_edges, [np.inf]))
        coords = values[point_idx, None]
        bin_sq_dists = (
            sq_dists[:, None]
            + (np.clip(coords, bin_edges[:-1], bin_edges[1:]) - coords) ** 2
        )
        probe_idx, bin_idx = np.nonzero(bin_sq_dists <= budget + 0.5)
        point_idx = point_idx[probe_idx]
        cells = cells[probe_idx] * (len(inner_edges) + 1) + bin_idx
        sq_dists = bin_sq_dists[probe_idx, bin_idx]
        home_cells = home_cells * (len(inner_edges) + 1) + np.searchsorted(
            inner_edges, values
        )
    should_probe = cells >= home_cells[point_idx]
    return (
        point_idx[should_probe],
        cells[should_probe],
        (cells == home_cells[point_idx])[should_probe],
    )
