"""Scoring a bounded set of query vectors against a bounded set of targets inside one task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa

from shelfpick.functions.arrays import (
    top_k_indices,
    flatten_lists,
    list_lengths,
    put_runs,
    take_columns,
    to_matrix,
)
from shelfpick.functions.cells import Cells, l2_normalize

# Cosine scores are compared at this precision, so vectors with the same direction tie despite floating-point error.
COSINE_DECIMALS = 9

# Optional query column listing the target ids to exclude from that query's results.
EXCLUDED_COL = "_excluded"

# Scores are computed in batches that fit in the CPU cache.
_SCORES_PER_BATCH = 1 << 17

# A tile is a square block of stripes. It is stored transposed, because max reductions across whole rows are fastest.
_STRIPE_SIZE = 32
_TILE_SIZE = _STRIPE_SIZE**2
_SLOTS = np.arange(_TILE_SIZE).reshape(_STRIPE_SIZE, _STRIPE_SIZE).T.ravel()

# For k >= `_LARGE_K_THRESHOLD`, the score threshold comes from this many of the largest-norm targets per result.
_NORM_CANDIDATES_PER_RESULT = 8
_LARGE_K_THRESHOLD = 256

Rows = pa.RecordBatch | pa.Table
# Parallel arrays of query row indices and target row indices.
Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TopK:
    """Search settings: the top `k` vectors of dimension `rank`, by dot product or `cosine` similarity."""

    rank: int
    k: int
    cosine: bool = False

    def __post_init__(self) -> None:
        if self.k < 1:
            raise ValueError("the list length must be positive")

    def points(self, vectors: pa.Array) -> np.ndarray:
        """Return the non-null vectors as matrix rows, normalized for cosine so that dot products give the scores."""
        return (
            l2_normalize(to_matrix(vectors, self.rank))
            if self.cosine
            else to_matrix(vectors, self.rank)
        )

    def compared(self, scores: np.ndarray) -> np.ndarray:
        """Return scores at the precision used for ranking."""
        return scores.round(COSINE_DECIMALS) if self.cosine else scores


@dataclass(frozen=True)
class Matches:
    """Flattened result lists for a batch of consecutive queries."""

    ids: np.ndarray
    scores: np.ndarray
    lengths: np.ndarray


def _group_duplicate_rows(
    vectors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group identical vectors and return each group's first row index, each row's group, and the group sizes."""
    as_bytes = np.ascontiguousarray(vectors).view(f"V{8 * vectors.shape[1]}").ravel()
    return np.unique(
        as_bytes, return_index=True, return_inverse=True, return_counts=True
    )[1:]


class Targets:
    """In-memory index of targets (`id`, `features`), sorted by id."""

    def __init__(self, table: pa.Table, top: TopK):
        table = table.sort_by("id")
        self._top = top
        self._ids = table["id"].to_numpy()
        self._vectors = top.points(table["features"])
        self._queries_at_once = max(8, _SCORES_PER_BATCH // max(len(self._ids), 1))
        # Identical vectors must tie, which BLAS does not guarantee, so duplicates share one score.
        first_rows, group_ids, sizes = _group_duplicate_rows(self._vectors)
        self._copies = np.flatnonzero(sizes[group_ids] > 1)
        self._originals, self._original_of = np.unique(
            first_rows[group_ids[self._copies]], return_inverse=True
        )

    def search(self, queries: Rows, vector_col: str) -> Iterator[tuple[Rows, Matches]]:
        """Yield batches of queries with their matches. A null vector has no matches."""
        for start in range(0, queries.num_rows, self._queries_at_once):
            batch = queries.slice(start, self._queries_at_once)
            yield batch, self.best(
                batch[vector_col],
                batch[EXCLUDED_COL] if EXCLUDED_COL in batch.column_names else None,
            )

    def look_up(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in `ids` that match a target, and the corresponding vectors."""
        rows = np.searchsorted(self._ids, ids)
        in_bounds = np.flatnonzero(rows < len(self._ids))
        matched = in_bounds[self._ids[rows[in_bounds]] == ids[in_bounds]]
        return matched, self._vectors[rows[matched]]

    def can_reach(self, queries: pa.Array, thresholds: np.ndarray) -> np.ndarray:
        """Check whether any target meets each query's score threshold. Much cheaper than finding which ones do."""
        has_match = thresholds == -np.inf
        vectors = self._top.points(queries)
        pending = np.flatnonzero(~has_match)
        batch_size = max(8, _SCORES_PER_BATCH // max(len(self._ids), 1))
        for rows in np.split(pending, range(batch_size, len(pending), batch_size)):
            has_match[rows] = ~(
                (vectors[rows] @ self._vectors.T).max(axis=1, initial=-np.inf)
                < thresholds[rows]
            )
        return has_match

    def best(self, queries: pa.Array, excluded: pa.Array | None = None) -> Matches:
        """Return each query's top-k targets, skipping its `excluded` ids. A null query has no matches."""
        is_valid = queries.is_valid()
        vectors = self._top.points(queries)
        exclusions = np.empty(0, np.int64), np.empty(0, np.int64)
        if excluded is not None:
            excluded = excluded.filter(is_valid)
            rows = np.repeat(np.arange(len(vectors)), list_lengths(excluded))
            exclusions = rows, np.searchsorted(self._ids, flatten_lists(excluded))
        scores, candidates = self._score(vectors, exclusions)
        if not np.abs(vectors).max(initial=0) < 1e150:
            # Extreme ratings overflow; rank the resulting NaN scores last so they don't break top-k selection.
            scores[np.isnan(scores)] = np.finfo(scores.dtype).min
        columns = self._choose(scores)
        scores = take_columns(scores, columns)
        targets = columns if candidates is None else take_columns(candidates, columns)
        eligible = scores > -np.inf
        lengths = np.zeros(len(queries), np.int64)
        lengths[is_valid.to_numpy(zero_copy_only=False)] = np.count_nonzero(
            eligible, axis=1
        )
        return Matches(self._ids.take(targets[eligible]), scores[eligible], lengths)

    def _choose(self, scores: np.ndarray) -> np.ndarray:
        return top_k_indices(self._top.compared(scores), self._top.k)

    def _score(
        self, queries: np.ndarray, exclusions: Pairs
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each query's scores and their ascending target row indices (None if the scores cover all targets)."""
        scores = queries @ self._vectors.T
        scores[:, self._copies] = scores[:, self._originals[self._original_of]]
        scores[exclusions] = -np.inf
        return scores, None

    def _score_shortlist(
        self, queries: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Score each query's candidates. Row indices past the last target are padding."""
        scores = np.einsum(
            "qd,qnd->qn", queries, self._vectors.take(candidates, axis=0, mode="clip")
        )
        scores[candidates >= len(self._ids)] = -np.inf
        return scores


class StripedTargets(Targets):
    """Block-max index for small k over many targets.

    A stripe is a block of adjacent ids. The top k targets lie in the k stripes with the highest maximum scores.
    """

    def __init__(self, table: pa.Table, top: TopK):
        super().__init__(table, top)
        self._queries_at_once = _SCORES_PER_BATCH // (2 * _TILE_SIZE)

    @cached_property
    def _tiles(self) -> np.ndarray:
        return self._vectors.take(
            np.arange(0, len(self._ids), _TILE_SIZE)[:, None] + _SLOTS,
            axis=0,
            mode="clip",
        )

    def _score(
        self, queries: np.ndarray, exclusions: Pairs
    ) -> tuple[np.ndarray, np.ndarray]:
        stripes = np.sort(self._choose(self._maxima(queries, exclusions)), axis=1)
        candidates = (
            stripes[:, :, None] * _STRIPE_SIZE + np.arange(_STRIPE_SIZE)
        ).reshape(len(queries), self._top.k * _STRIPE_SIZE)
        scores = self._score_shortlist(queries, candidates)
        if len(exclusions[0]):
            pair_keys = candidates * len(queries) + np.arange(len(queries))[:, None]
            scores[
                np.isin(
                    pair_keys,
                    exclusions[1] * len(queries) + exclusions[0],
                    kind="table",
                )
            ] = -np.inf
        return scores, candidates

    def _maxima(self, queries: np.ndarray, exclusions: Pairs) -> np.ndarray:
        """Return each query's maximum score in every stripe."""
        queries_t = np.ascontiguousarray(queries.T)
        shared_scores = self._vectors[self._originals] @ queries_t
        excluded_queries, excluded_targets = (
            rows[np.argsort(exclusions[1])] for rows in exclusions
        )
        offsets = _TILE_SIZE * np.arange(len(self._tiles) + 1)
        dup_slices, excluded_slices = (
            starmap(slice, pairwise(rows.searchsorted(offsets)))
            for rows in (self._copies, excluded_targets)
        )
        dup_slots = _SLOTS[self._copies % _TILE_SIZE]
        excluded_slots = _SLOTS[excluded_targets % _TILE_SIZE]
        scores = np.empty((_TILE_SIZE, len(queries)))
        maxima = np.empty((len(self._tiles), _STRIPE_SIZE, len(queries)))
        for start, tile, dup_slice, excluded_slice, tile_maxima in zip(
            offsets, self._tiles, dup_slices, excluded_slices, maxima
        ):
            np.matmul(tile, queries_t, out=scores)
            scores[dup_slots[dup_slice]] = shared_scores[self._original_of[dup_slice]]
            scores[excluded_slots[excluded_slice], excluded_queries[excluded_slice]] = (
                -np.inf
            )
            scores[_SLOTS[len(self._ids) - start :]] = -np.inf
            np.fmax.reduce(
                scores.reshape(_STRIPE_SIZE, _STRIPE_SIZE, len(queries)),
                out=tile_maxima,
                initial=-np.inf,
            )
        return np.ascontiguousarray(
            maxima.reshape(len(self._tiles) * _STRIPE_SIZE, len(queries)).T
        )


class NormSortedTargets(Targets):
    """Index for large-k dot product search over many targets, using the product of the norms as an upper bound.

    The k-th best score among the largest-norm targets sets a threshold. Targets whose norm is too small to
    reach it are pruned.
    """

    def __init__(self, table: pa.Table, top: TopK):
        super().__init__(table, top)
        norms = np.hypot.reduce(self._vectors, axis=1, initial=0)
        self._by_length = np.argsort(-norms, kind="stable")
        self._rising_lengths = np.sort(norms)

    @cached_property
    def _longest_first(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the vectors as columns in descending norm order, followed by three index arrays.

        These hold each target's column, the ascending columns of duplicates, and the columns of their originals.
        """
        target_cols = np.argsort(self._by_length)
        dup_cols = target_cols[self._copies]
        original_cols = target_cols[self._originals[self._original_of]]
        return (
            self._vectors[self._by_length].T,
            target_cols,
            np.sort(dup_cols),
            original_cols[np.argsort(dup_cols)],
        )

    def _score_longest(
        self, queries: np.ndarray, exclusions: Pairs, n: int
    ) -> np.ndarray:
        vectors, target_cols, dup_cols, original_cols = self._longest_first
        scores = queries @ vectors[:, :n]
        n_dups = dup_cols.searchsorted(n)
        excluded_cols = target_cols[exclusions[1]]
        scores[:, dup_cols[:n_dups]] = scores[:, original_cols[:n_dups]]
        scores[exclusions[0][excluded_cols < n], excluded_cols[excluded_cols < n]] = (
            -np.inf
        )
        return scores

    def _score(
        self, queries: np.ndarray, exclusions: Pairs
    ) -> tuple[np.ndarray, np.ndarray | None]:
        k = min(self._top.k, len(self._ids))
        target_norms = self._rising_lengths
        if not (np.abs(queries).max(initial=0) < 1e150 and target_norms[-1] < 1e150):
            return super()._score(queries, exclusions)
        query_norms = np.maximum(np.hypot.reduce(queries, axis=1, initial=0), 1e-150)
        thresholds = np.partition(
            self._score_longest(queries, exclusions, _NORM_CANDIDATES_PER_RESULT * k),
            -k,
            axis=1,
        )[:, -k]
        # Lower the thresholds slightly to allow for floating-point error.
        thresholds = thresholds - 1e-9 * query_norms * max(target_norms[-1], 1e-150)
        n_candidates = len(target_norms) - target_norms.searchsorted(
            (thresholds / query_norms).min(initial=np.inf)
        )
        top_scores = np.empty((len(queries), k))
        top_targets = np.empty((len(queries), k), np.int64)
        for row, scores in enumerate(
            self._score_longest(queries, exclusions, n_candidates)
        ):
            columns = np.flatnonzero(scores >= thresholds[row])
            scores = scores[columns]
            targets = self._by_length[columns]
            cutoff = np.partition(scores, -k)[-k]
            above = np.flatnonzero(scores > cutoff)
            tied = np.flatnonzero(scores == cutoff)
            n_remaining = k - len(above)
            selected = np.concatenate(
                (
                    above,
                    tied[np.argpartition(targets[tied], n_remaining - 1)[:n_remaining]],
                )
            )
            selected = selected[np.argsort(targets[selected])]
            top_scores[row], top_targets[row] = scores[selected], targets[selected]
        return top_scores, top_targets


class ClusteredTargets(Targets):
    """Inverted file (IVF) index of targets grouped by `cell`. Each query probes only its top `n_cells` cells.

    All queries that probe a cell are scored in one matrix product. Exclusions are not supported.
    """

    def __init__(self, table: pa.Table, top: TopK, cells: Cells, n_cells: int):
        super().__init__(table, top)
        self._cells, self._n_cells = cells, n_cells
        self._by_cell = np.argsort(
            table.sort_by("id")["cell"].to_numpy(), kind="stable"
        ).astype(np.int32)
        n_scored = top.k + n_cells * len(self._ids) // len(cells.sizes)
        self._queries_at_once = max(
            8, 32 * _SCORES_PER_BATCH // (n_scored + len(cells.sizes))
        )

    @cached_property
    def _members(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray | slice]]:
        """Return, per cell, its target row indices, its distinct vectors as columns, and each target's column."""
        members = []
        for rows in np.split(self._by_cell, np.cumsum(self._cells.sizes)[:-1]):
            first_rows, columns, _ = _group_duplicate_rows(self._vectors[rows])
            distinct_rows, columns = (
                (rows, slice(None))
                if len(first_rows) == len(rows)
                else (rows[first_rows], columns)
            )
            members.append((rows, self._vectors[distinct_rows].T.copy(), columns))
        return members

    def _score(
        self, queries: np.ndarray, exclusions: Pairs
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = (
            self._cells.most_promising(queries, self._n_cells, self._top.k)
            * self._cells.sizes
        )
        ends = np.cumsum(sizes, axis=1)
        shape = len(queries), ends.max(initial=self._top.k)
        scores = np.full(shape, -np.inf)
        targets = np.full(shape, len(self._ids), np.int32)
        for cell in np.flatnonzero(sizes.any(axis=0)):
            query_rows, (target_rows, vectors, columns) = (
                np.flatnonzero(sizes[:, cell]),
                self._members[cell],
            )
            starts = query_rows * shape[1] + ends[query_rows, cell] - len(target_rows)
            put_runs(scores, starts, (queries[query_rows] @ vectors)[:, columns])
            put_runs(targets, starts, target_rows)
        return self._contenders(scores, targets)

    def _contenders(
        self, scores: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top-k scores and targets, ordered by target. Only ties at the cutoff need a full sort."""
        k = self._top.k
        ranking_scores = self._top.compared(scores)
        selected = (
            ranking_scores >= np.partition(ranking_scores, -k, axis=1)[:, -k, None]
        )
        for row in np.flatnonzero(np.count_nonzero(selected, axis=1) != k):
            selected[row] = (
                np.argsort(np.lexsort((targets[row], -ranking_scores[row]))) < k
            )
        scores = scores[selected].reshape(-1, k)
        targets = targets[selected].reshape(-1, k)
        order = np.argsort(targets, axis=1)
        return take_columns(scores, order), take_columns(targets, order)


def build_exact_targets(table: pa.Table, top: TopK) -> Targets:
    """Build the fastest exact index for the given targets and search settings."""
    if (
        not top.cosine
        and top.k >= _LARGE_K_THRESHOLD
        and table.num_rows > 2 * _NORM_CANDIDATES_PER_RESULT * top.k
    ):
        return NormSortedTargets(table, top)
    return (StripedTargets if table.num_rows > 8 * top.k * _STRIPE_SIZE else Targets)(
        table, top
    )
