"""Geometry helpers for a vector space partitioned into Voronoi cells, with each point assigned to its nearest centre."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Bounds are widened by this tolerance to cover floating-point error and the rounding of cosine scores.
_TOLERANCE = 1e-6


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit norm, in two steps so that squaring cannot overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def partition_by_principal_axis(vectors: np.ndarray, size: int) -> list[np.ndarray]:
    """Bisect along the principal axis into row-index groups of `size` nearby vectors. One group may be smaller."""
    groups, pending = [], [np.arange(len(vectors))]
    while pending:
        rows = pending.pop()
        if len(rows) <= size:
            groups.append(rows)
            continue
        centred = vectors[rows] - vectors[rows].mean(axis=0)
        principal_axis = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
        split_index = -(-len(rows) // size) // 2 * size
        pending += np.split(
            rows[np.argsort(centred @ principal_axis, kind="stable")], [split_index]
        )
    return groups


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum(
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centres.T
        + (centres**2).sum(axis=1),
        0,
    )


def nearest_centre(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's cell index and its distance from that cell's centre."""
    cells = _squared_distances(points, centres).argmin(axis=1)
    return cells.astype(np.int32), np.linalg.norm(points - centres[cells], axis=1)


@dataclass(frozen=True)
class Cells:
    """Centre, radius and target count of each cell. With `cosine`, all vectors have unit norm."""

    centres: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray
    cosine: bool

    def by_promise(self, queries: np.ndarray) -> np.ndarray:
        """Rank all cells for each query, from most to least likely to contain its top targets."""
        distance = (
            _squared_distances(queries, self.centres)
            if self.cosine
            else -queries @ self.centres.T
        )
        return np.argsort(distance, axis=1, kind="stable")

    def most_promising(
        self, queries: np.ndarray, n_cells: int, min_targets: int
    ) -> np.ndarray:
        """Return a query-by-cell mask of the top `n_cells` cells to probe, extended until they hold `min_targets`."""
        order = self.by_promise(queries)
        sizes = self.sizes[order]
        selected = (np.cumsum(sizes, axis=1) - sizes < min_targets) | (
            np.arange(len(self.sizes)) < n_cells
        )
        mask = np.empty_like(selected)
        np.put_along_axis(mask, order, selected & (sizes > 0), axis=1)
        return mask

    def may_reach(self, queries: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return a query-by-cell mask, false only where no target in the cell can meet the query's score threshold."""
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        padded_radii = self.radii + _TOLERANCE * (
            self.radii + np.linalg.norm(self.centres, axis=1)
        )
        upper_bounds = queries @ self.centres.T + norms * padded_radii
        if self.cosine:
            upper_bounds = np.minimum(
                upper_bounds, 1 + _TOLERANCE - self._gaps(queries) ** 2 / 2
            )
        return ~(upper_bounds < thresholds[:, None]) & (self.sizes > 0)

    def _gaps(self, queries: np.ndarray) -> np.ndarray:
        """Return a lower bound on the distance from each query to each cell.

        A cell lies beyond the hyperplane midway between its centre and the centre nearest to the query.
        """
        sq_distances = _squared_distances(queries, self.centres)
        centre_distances = np.sqrt(
            _squared_distances(self.centres[sq_distances.argmin(axis=1)], self.centres)
        )
        return (sq_distances - sq_distances.min(axis=1, keepdims=True)) / (
            2 * centre_distances + _TOLERANCE
        )
