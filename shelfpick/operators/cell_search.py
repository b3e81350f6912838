"""Top-k search over target sets that are too large to broadcast.

Targets are clustered into cells. Each query first searches its most promising cell to get a lower bound
(`floor`): the k-th best score so far. Cells whose geometry rules out reaching that bound are then pruned,
so the result is exact although most pairs are never scored. Queries and targets are equi-joined on the
cell. To bound every task under skew, both sides are sharded: the targets of large cells by `piece`,
and the queries of hot cells by `lane`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpick.functions.arrays import (
    flatten_lists,
    list_lengths,
    run_start_offsets,
    to_lists,
)
from shelfpick.functions.cells import Cells, partition_by_principal_axis, nearest_centre
from shelfpick.functions.scoring import EXCLUDED_COL, TopK, build_exact_targets
from shelfpick.operators.joins import lookup_join, top_n_per_group
from shelfpick.session import SEARCH_CELL_SIZE, create_local_df, get_parallelism
from shelfpick.sources.scratch import materialize

# These two limits bound all data collected or broadcast here: the sample and the per-cell metadata.
_MAX_CELLS = 16_384
_SAMPLES_PER_CELL = 32

# A task holds the results of a whole query shard in memory, so a larger k means fewer queries per shard.
_VISITS_PER_SHARD = 32_768
_RESULTS_PER_SHARD = 1 << 22
_TARGETS_PER_TASK = 8192
_DISTANCES_PER_BATCH = 1 << 18
_RESULTS_PER_BATCH = 1 << 17

_MATCHES_SCHEMA = "probe bigint, _ids array<bigint>, _scores array<double>"

# Lower bounds are relaxed by this fraction to allow for floating-point error and rounded cosine scores.
_LOWER_BOUND_TOLERANCE = 1e-8


def _cell_lists(mask: np.ndarray) -> pa.Array:
    return to_lists(
        np.nonzero(mask)[1].astype(np.int32), np.count_nonzero(mask, axis=1)
    )


def _match_lists(
    probes: np.ndarray, ids: np.ndarray, scores: np.ndarray, lengths: np.ndarray
) -> pa.RecordBatch:
    columns = {
        "probe": probes,
        "_ids": to_lists(ids, lengths),
        "_scores": to_lists(scores, lengths),
    }
    return pa.record_batch(columns).filter(lengths > 0)


def _matches_in_piece(visitors: pa.Table, members: pa.Table, top: TopK) -> pa.Table:
    empty = np.zeros(0, np.int64)
    targets = build_exact_targets(members, top)
    matches = [_match_lists(empty, empty, np.zeros(0), empty)]
    eligible_probes = visitors.filter(
        targets.can_reach(visitors["vector"], visitors["floor"].to_numpy())
    )
    for batch, results in targets.search(eligible_probes, "vector"):
        row_indices = np.repeat(np.arange(batch.num_rows), results.lengths)
        meets_bound = results.scores >= batch["floor"].to_numpy()[row_indices]
        lengths = np.bincount(row_indices[meets_bound], minlength=batch.num_rows)
        matches.append(
            _match_lists(
                batch["probe"].to_numpy(),
                results.ids[meets_bound],
                results.scores[meets_bound],
                lengths,
            )
        )
    return pa.Table.from_batches(matches).combine_chunks()


def _merge_matches(
    batches: Iterator[pa.RecordBatch], top: TopK
) -> Iterator[pa.RecordBatch]:
    """Merge matches sorted by probe into one top-k list per probe, carrying the last probe over to the next batch."""
    pending, chunk_size = [], _RESULTS_PER_BATCH // top.k + 1
    for chunk in (
        batch[start : start + chunk_size]
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        matches = pa.concat_batches(
            [*(last.cast(chunk.schema) for last in pending), chunk]
        )
        ids = flatten_lists(matches["_ids"])
        scores = flatten_lists(matches["_scores"])
        probe_ids = np.repeat(
            matches["probe"].to_numpy(), list_lengths(matches["_ids"])
        )
        probes, counts = np.unique(probe_ids, return_counts=True)
        ranks = np.arange(len(ids)) - np.repeat(run_start_offsets(counts), counts)
        top_indices = np.lexsort((ids, -top.compared(scores), probe_ids))[ranks < top.k]
        merged = _match_lists(
            probes, ids[top_indices], scores[top_indices], np.minimum(counts, top.k)
        )
        pending = [merged[-1:]]
        yield merged[:-1]
    yield from pending


class CellIndex:
    """A materialized index of targets by cell, with the operations to search it.

    A probe is a distinct query: a unique `probe` id and a `vector`. Its matches are stored as
    arrays, following `_MATCHES_SCHEMA`. Approximate search uses `fine` cells, which are smaller.
    Because they affect the results, they are derived from the targets alone.
    """

    def __init__(self, targets: DataFrame, top: TopK, *, fine: bool = False):
        self._spark = spark = targets.sparkSession
        self._top = top
        self._cell_size = SEARCH_CELL_SIZE.of(spark)
        n_targets = max(targets.count(), 1)
        self._n_tasks = max(get_parallelism(spark), n_targets // _TARGETS_PER_TASK)
        centres = self._choose_centres(
            targets,
            n_targets,
            math.isqrt(n_targets) // 2 + 1 if fine else self._cell_size,
        )
        self._n_cells = len(centres)

        assign_cell_udf = self._udf(
            lambda points: pa.StructArray.from_arrays(
                nearest_centre(points, centres), ["cell", "distance"]
            ),
            "cell int, distance double",
        )
        assigned = targets.repartition(get_parallelism(spark)).select(
            "id", "features", assign_cell_udf("features").alias("home")
        )
        self.targets = materialize(assigned.select("id", "features", "home.*"), "cells")
        radii = np.zeros(self._n_cells)
        sizes = np.zeros(self._n_cells, np.int64)
        for cell, radius, size in (
            self.targets.groupBy("cell").agg(F.max("distance"), F.count("*")).collect()
        ):
            radii[cell], sizes[cell] = radius, size
        self.cells = Cells(centres, radii, sizes, top.cosine)

    def _choose_centres(
        self, targets: DataFrame, n_targets: int, cell_size: int
    ) -> np.ndarray:
        sample_size = min(-(-n_targets // cell_size), _MAX_CELLS) * _SAMPLES_PER_CELL
        sampled_targets = targets.filter(
            F.pmod(F.xxhash64("id"), F.lit(n_targets)) < sample_size
        ).limit(2 * sample_size)
        sample = self._top.points(
            sampled_targets.select("id", "features").toArrow().sort_by("id")["features"]
        )
        if not len(sample):
            return np.zeros((1, self._top.rank))
        return np.stack(
            [
                sample[group].mean(axis=0)
                for group in partition_by_principal_axis(sample, _SAMPLES_PER_CELL)
            ]
        )

    def _udf(self, func: Callable, return_type: str) -> Callable[..., Column]:
        """Wrap `func` as a batched Arrow UDF. It compares a matrix of vectors with all cells and may take extra columns."""
        top = self._top
        batch_size = _DISTANCES_PER_BATCH // self._n_cells

        def apply_in_batches(*columns: pa.Array) -> pa.Array:
            inputs = [
                top.points(columns[0]),
                *(column.to_numpy() for column in columns[1:]),
            ]
            batch_slices = (
                slice(start, start + batch_size)
                for start in range(0, len(columns[0]), batch_size)
            )
            return pa.concat_arrays(
                [func(*(values[rows] for values in inputs)) for rows in batch_slices]
            )

        return F.arrow_udf(apply_in_batches, return_type)

    @cached_property
    def _pieces(self) -> DataFrame:
        shard_counts = -(-self.cells.sizes // (2 * self._cell_size))
        return F.broadcast(
            create_local_df(
                self._spark, enumerate(shard_counts.tolist()), "cell int, pieces int"
            )
        )

    @cached_property
    def pieced_targets(self) -> DataFrame:
        joined = self.targets.join(self._pieces, "cell")
        return joined.selectExpr(
            "id", "features", "cell", "pmod(hash(id), pieces) AS piece"
        )

    def with_first_cells(self, queries: DataFrame) -> DataFrame:
        """Convert distinct queries to probes, adding the initial `cells` to search and a `floor` of -inf."""
        cells, k = self.cells, self._top.k
        initial_cells_udf = self._udf(
            lambda vectors: _cell_lists(cells.most_promising(vectors, 1, k)),
            "array<int>",
        )
        probe_cols = {
            "probe": F.monotonically_increasing_id(),
            "cells": initial_cells_udf("vector"),
            "floor": F.lit(-np.inf),
        }
        return materialize(
            queries.repartition(get_parallelism(self._spark)).withColumns(probe_cols),
            "probes",
        )

    def matches(
        self,
        probes: DataFrame,
        excluded: DataFrame | None = None,
        n_cells: int | None = None,
    ) -> DataFrame:
        """Return each probe's top-k matches across all cells, or across its `n_cells` most promising cells."""
        cells, k = self.cells, self._top.k

        def select_candidate_cells(
            vectors: np.ndarray, lower_bounds: np.ndarray
        ) -> pa.Array:
            allowed = n_cells is None or cells.most_promising(vectors, n_cells, k)
            return _cell_lists(cells.may_reach(vectors, lower_bounds) & allowed)

        initial_matches = materialize(
            self.best(self.visit(probes, excluded)), "first-matches"
        )
        kth_score = F.get("_scores", k - 1)
        lower_bounds = initial_matches.select(
            "probe",
            (kth_score - _LOWER_BOUND_TOLERANCE * (1 + F.abs(kth_score))).alias(
                "floor"
            ),
        )
        candidate_cells_udf = self._udf(select_candidate_cells, "array<int>")
        second_pass_probes = (
            probes.drop("floor")
            .join(lower_bounds, "probe", "left")
            .fillna({"floor": -np.inf})
            .withColumn(
                "cells", F.array_except(candidate_cells_udf("vector", "floor"), "cells")
            )
        )
        return self.best(
            initial_matches.union(
                self.visit(materialize(second_pass_probes, "probes"), excluded)
            )
        )

    def best(self, matches: DataFrame) -> DataFrame:
        """Merge each probe's matches into a single top-k list."""
        by_probe = matches.repartition(
            get_parallelism(self._spark), "probe"
        ).sortWithinPartitions("probe")
        return by_probe.mapInArrow(
            partial(_merge_matches, top=self._top), _MATCHES_SCHEMA
        )

    def visit(self, probes: DataFrame, excluded: DataFrame | None = None) -> DataFrame:
        """Return each probe's top-k matches per target shard of its `cells`, dropping scores below its `floor`."""
        probe_cells = probes.select(
            "probe", "vector", "floor", F.explode("cells").alias("cell")
        )
        probes_per_shard = min(
            _VISITS_PER_SHARD,
            _RESULTS_PER_SHARD // min(self._top.k, 2 * self._cell_size) + 1,
        )
        shard_counts = F.broadcast(
            probe_cells.groupBy("cell").agg(
                F.expr(f"int(ceil(count(*) / {probes_per_shard})) AS lanes")
            )
        )
        probe_cells = (
            probe_cells.join(shard_counts, "cell")
            .join(self._pieces, "cell")
            .selectExpr(
                "*",
                "pmod(hash(probe), lanes) AS lane",
                "explode(sequence(0, pieces - 1)) AS piece",
            )
            .drop("lanes", "pieces")
        )
        if excluded is not None:
            probe_cells = probe_cells.join(excluded, ["probe", "cell", "piece"], "left")
        replicated_targets = self.pieced_targets.join(shard_counts, "cell").withColumn(
            "lane", F.expr("explode(sequence(0, lanes - 1))")
        )

        top = self._top
        group_keys = ["cell", "piece", "lane"]
        left, right = (
            df.repartition(self._n_tasks, *group_keys).groupBy(*group_keys)
            for df in (probe_cells, replicated_targets)
        )
        return left.cogroup(right).applyInArrow(
            lambda queries, targets: _matches_in_piece(queries, targets, top),
            _MATCHES_SCHEMA,
        )


def _materialize_match_lists(
    probes: DataFrame, key: str, matches: DataFrame
) -> DataFrame:
    """Materialize each probe's `key` and matches, so that downstream joins get accurate size statistics."""
    return materialize(
        probes.join(matches.hint("merge"), "probe").select(key, "_ids", "_scores"),
        "lists",
    )


def _unpack_results(
    answered: DataFrame, passthrough_cols: list[str], ids: str, scores: str | None
) -> DataFrame:
    aliases = {"_ids": ids, "_scores": scores}
    result_cols = [
        F.coalesce(column, F.array()).alias(name)
        for column, name in aliases.items()
        if name
    ]
    return answered.select(*passthrough_cols, *result_cols)


def listable(targets: DataFrame, top: TopK) -> DataFrame:
    """Keep the k lowest ids per distinct vector, since further duplicates can never appear in a top-k result."""
    eligible_targets = top_n_per_group(
        targets, [F.xxhash64("features"), "features"], ["id"], top.k
    )
    return materialize(eligible_targets.select("id", "features"), "listable")


class CellSearch:
    """Alternative to `BroadcastSearch` that returns the same results and scales to any number of targets."""

    def __init__(self, index: CellIndex, top: TopK, n_cells: int | None = None):
        self._index = index
        self._top = top
        self._n_cells = n_cells

    def top(
        self,
        queries: DataFrame,
        ids: str,
        scores: str | None = None,
        vector: str = "vector",
    ) -> DataFrame:
        """Add each row's top-k matches as column `ids`, and optionally their scores as column `scores`.

        Each distinct vector is searched once. A null vector gets an empty list.
        """
        queries = materialize(queries, "queries")
        probes = self._index.with_first_cells(
            queries.select(F.col(vector).alias("vector")).dropna().distinct()
        )
        matches = _materialize_match_lists(
            probes, "vector", self._index.matches(probes, n_cells=self._n_cells)
        )
        results = lookup_join(
            queries,
            matches.toDF(vector, "_ids", "_scores"),
            vector,
            "left",
            width=2 * self._top.k,
        )
        return _unpack_results(results, queries.columns, ids, scores)


def top_excluding(
    queries: DataFrame,
    key: str,
    targets: DataFrame,
    excluded: DataFrame,
    top: TopK,
    ids: str,
    scores: str | None,
) -> DataFrame:
    """Scale `search.search_top_k_excluding` to any number of targets. Grouping by target shard bounds the exclusion sets."""
    index = CellIndex(targets, top)
    probes = index.with_first_cells(queries.select(key, "vector").dropna())
    shard_exclusions = (
        lookup_join(
            materialize(excluded, "pairs"), index.pieced_targets.drop("features"), "id"
        )
        .groupBy(key, "cell", "piece")
        .agg(F.collect_set("id").alias(EXCLUDED_COL))
    )
    shard_exclusions = materialize(shard_exclusions, "excluded")
    matches = index.matches(
        probes,
        lookup_join(shard_exclusions, probes.select(key, "probe"), key).drop(key),
    )
    exclusion_counts = shard_exclusions.groupBy(key).agg(
        F.sum(F.array_size(EXCLUDED_COL)).alias("n_excluded")
    )
    results = queries.join(exclusion_counts, key, "left").join(
        _materialize_match_lists(probes, key, matches), key, "left"
    )
    return _unpack_results(
        results.fillna({"n_excluded": 0}), [*queries.columns, "n_excluded"], ids, scores
    )
