"""Top-k vector search by dot product or cosine similarity, with ties broken by the lower id.

Targets are rows with a unique `id` and `features`; cosine similarity requires non-zero vectors. Tasks emit
only top-k lists and never materialize scored pairs as rows. Target sets that pass a size check are broadcast
and searched in a single map stage. Larger sets are handled by `cell_search`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from shelfpick.functions.arrays import flatten_lists, to_lists
from shelfpick.functions.scoring import (
    EXCLUDED_COL,
    ClusteredTargets,
    Matches,
    Targets,
    TopK,
    build_exact_targets,
)
from shelfpick.functions.vectors import is_nonzero_vector
from shelfpick.operators import cell_search
from shelfpick.session import fits_broadcast, create_local_df, get_parallelism

# Above this many targets per requested result, pruning distant cells is faster than a full in-memory scan.
_SCAN_TARGETS_PER_RESULT = 25_000

_CALIBRATION_QUERIES = 200
# Minimum recall for any calibration query, as a fraction of the target mean recall.
_MIN_RECALL_RATIO = 0.7


def repartition_queries(queries: DataFrame, *keys: str) -> DataFrame:
    """Repartition queries across all tasks.

    Queries are much smaller than their results, so size-based partitioning would create too few partitions.
    """
    return queries.repartition(get_parallelism(queries.sparkSession), *keys)


class BroadcastSearch:
    """Top-k search that broadcasts all targets to every task."""

    def __init__(self, spark: SparkSession, targets: Targets):
        # Broadcasts use plain pickle, which would need the package installed on the executors.
        self._targets = spark.sparkContext.broadcast(cloudpickle.dumps(targets))

    def top(
        self,
        queries: DataFrame,
        ids_col: str,
        scores_col: str | None = None,
        vector: str = "vector",
    ) -> DataFrame:
        """Add each query's top-k results as `ids_col` and, optionally, `scores_col`. Null vectors get empty lists."""
        passthrough_fields = [
            field for field in queries.schema if field.name != EXCLUDED_COL
        ]
        result_fields = [StructField(ids_col, ArrayType(LongType()))]
        if scores_col:
            result_fields.append(StructField(scores_col, ArrayType(DoubleType())))

        def append_matches(
            chunk: pa.RecordBatch, matches: Matches, _: Targets
        ) -> pa.RecordBatch:
            result = chunk.select([field.name for field in passthrough_fields])
            for field, values in zip(result_fields, (matches.ids, matches.scores)):
                result = result.append_column(
                    field.name, to_lists(values, matches.lengths)
                )
            return result

        return self.map_matches(
            queries,
            append_matches,
            StructType(passthrough_fields + result_fields),
            vector,
        )

    def map_matches(
        self,
        queries: DataFrame,
        map_fn: Callable[[pa.RecordBatch, Matches, Targets], pa.RecordBatch],
        schema: StructType | str,
        vector: str = "vector",
    ) -> DataFrame:
        """Apply `map_fn` to each chunk of queries, its matches and the targets, without a shuffle."""
        pickled_targets = self._targets

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            targets = cloudpickle.loads(pickled_targets.value)
            for batch in batches:
                for chunk, matches in targets.search(batch, vector):
                    yield map_fn(chunk, matches, targets)

        return queries.mapInArrow(search_batches, schema)


def _collect_if_small(targets: DataFrame, top: TopK) -> pa.Table | None:
    n_targets = targets.count()
    too_many_to_scan = n_targets > top.k * _SCAN_TARGETS_PER_RESULT
    if too_many_to_scan or not fits_broadcast(
        targets.sparkSession, n_targets, top.rank
    ):
        return None
    return targets.select("id", "features").toArrow()


def build_exact_search(
    targets: DataFrame, top: TopK
) -> BroadcastSearch | cell_search.CellSearch:
    """Build a reusable exact search over the targets."""
    table = _collect_if_small(targets, top)
    if table is None:
        return cell_search.CellSearch(
            cell_search.CellIndex(cell_search.listable(targets, top), top), top
        )
    return BroadcastSearch(targets.sparkSession, build_exact_targets(table, top))


def search_top_k_excluding(
    queries: DataFrame,
    key: str,
    targets: DataFrame,
    excluded: DataFrame,
    top: TopK,
    ids_col: str,
    scores_col: str | None = None,
) -> DataFrame:
    """Run an exact search, removing each query's excluded targets before taking the top k.

    `excluded` pairs a query's unique `key` with a target `id`, and `n_excluded` counts the excluded targets.
    Exclusions are only collected per query if the targets pass the size check, which bounds the array size.
    """
    table = _collect_if_small(targets, top)
    if table is None:
        return cell_search.top_excluding(
            queries, key, targets, excluded, top, ids_col, scores_col
        )
    valid_exclusions = excluded.join(
        F.broadcast(targets.select("id")), "id", "left_semi"
    )
    joined = queries.join(
        valid_exclusions.groupBy(key).agg(F.collect_set("id").alias(EXCLUDED_COL)),
        key,
        "left",
    )
    with_counts = joined.withColumn(
        "n_excluded", F.coalesce(F.array_size(EXCLUDED_COL), F.lit(0)).cast("bigint")
    )
    return BroadcastSearch(targets.sparkSession, build_exact_targets(table, top)).top(
        repartition_queries(with_counts), ids_col, scores_col
    )


def _estimate_probe_count(
    index: cell_search.CellIndex, queries: DataFrame, top: TopK, recall: float
) -> int:
    """Estimate how many cells to probe for sampled queries to reach the mean `recall` and the per-query minimum."""
    sample = (
        queries.filter(is_nonzero_vector("vector"))
        .orderBy(F.xxhash64(*queries.columns))
        .limit(_CALIBRATION_QUERIES)
    )
    exact_results = (
        build_exact_search(index.targets, top)
        .top(sample.select("vector"), "ids")
        .toArrow()
    )
    match_ids, inverse_indices = np.unique(
        flatten_lists(exact_results["ids"]), return_inverse=True
    )
    if not len(match_ids):
        return 1
    match_ids_df = F.broadcast(
        create_local_df(queries.sparkSession, zip(match_ids.tolist()), "id bigint")
    )
    match_cells = (
        index.targets.join(match_ids_df, "id")
        .select("id", "cell")
        .toArrow()
        .sort_by("id")["cell"]
        .to_numpy()
    )
    probe_ranks = (
        np.argsort(index.cells.by_promise(top.points(exact_results["vector"])), axis=1)
        + 1
    )
    probes_needed = np.take_along_axis(
        probe_ranks,
        match_cells[inverse_indices].reshape(len(exact_results), -1),
        axis=1,
    )
    worst_case_probes = np.quantile(
        probes_needed, _MIN_RECALL_RATIO * recall, axis=1, method="higher"
    ).max()
    return int(
        max(np.quantile(probes_needed, recall, method="higher"), worst_case_probes)
    )


def search_top_k_approximate(
    queries: DataFrame,
    targets: DataFrame,
    top: TopK,
    ids_col: str,
    scores_col: str | None = None,
    *,
    recall: float,
) -> DataFrame:
    """Run an approximate search that probes only each query's best cells, returning full lists with exact scores.

    The probe count depends on the data, so it is calibrated against exact results for a sample of queries.
    The broadcast and join strategies use the same cells and probe count.
    """
    spark = targets.sparkSession
    index = cell_search.CellIndex(cell_search.listable(targets, top), top, fine=True)
    n_probes = _estimate_probe_count(index, queries, top, recall)
    if not fits_broadcast(spark, index.cells.sizes.sum(), top.rank):
        return cell_search.CellSearch(index, top, n_probes).top(
            queries, ids_col, scores_col
        )
    clustered_targets = ClusteredTargets(
        index.targets.toArrow(), top, index.cells, n_probes
    )
    return BroadcastSearch(spark, clustered_targets).top(
        repartition_queries(queries), ids_col, scores_col
    )
