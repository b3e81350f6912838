"""Exact similarity search for sets in oversized LSH forest regions, such as many variants of one page.

With shingles ordered by ascending frequency, two similar sets must share a shingle in their prefixes
(prefix and positional filtering; Xiao et al., 2008). Pairs that only share boilerplate are filtered out,
and sets that are already connected are not compared again, which avoids an all-pairs comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfpick.functions.arrays import list_lengths, run_start_offsets, to_lists
from shelfpick.operators.joins import collect_in_chunks, lookup_join
from shelfpick.sources.scratch import materialize

# Only the most frequent shingles are ranked by count; all others sort first. The order does not affect the matches.
_MAX_FREQUENT_SHINGLES = 1_000_000
_TILE_SIDE = 256

_SIZE_FILTER_CONDITION = "size <= other_reach AND other_size <= reach"


def get_prefix_shingles(sets_df: DataFrame, min_percent: int) -> DataFrame:
    """Return one row per `node` and prefix `shingle`, with the `size` of the node's set.

    The prefix holds every shingle that could be the rarest one shared with a similar set. The overlap
    is then limited to the shingles from that position on, so `reach` is the maximum size of the other set.
    """
    counts = (
        sets_df.select(F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .count()
        .filter("count > 1")
    )
    frequent = (
        counts.orderBy(F.desc("count"), "shingle")
        .limit(_MAX_FREQUENT_SHINGLES)
        .select("shingle")
        .toArrow()
    )
    shingle_order_bc = sets_df.sparkSession.sparkContext.broadcast(
        frequent["shingle"].to_numpy()[::-1].copy()
    )

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, shingles = (
                list_lengths(batch["shingles"]),
                batch["shingles"].flatten(),
            )
            ranks = (
                pc.index_in(shingles, pa.array(shingle_order_bc.value))
                .fill_null(-1)
                .to_numpy()
            )
            prefix_lengths = sizes * (100 - min_percent) // 100 + 1
            prefix_indices = [
                start + np.argsort(ranks[start : start + size], kind="stable")[:length]
                for start, size, length in zip(
                    run_start_offsets(sizes), sizes, prefix_lengths
                )
            ]
            prefix = to_lists(
                shingles.to_numpy()[np.concatenate(prefix_indices)], prefix_lengths
            )
            yield pa.record_batch(
                {"node": batch["node"], "size": sizes, "prefix": prefix}
            )

    prefixes = materialize(
        sets_df.mapInArrow(
            extract_prefixes, "node bigint, size bigint, prefix array<bigint>"
        ),
        "prefixes",
    )
    return prefixes.select(
        "node", "size", F.posexplode("prefix").alias("place", "shingle")
    ).selectExpr(
        "shingle",
        "node",
        "size",
        f"(size - place) * {100 + min_percent:d} div {min_percent:d} - size AS reach",
    )


def find_hub_candidates(prefixes: DataFrame) -> DataFrame:
    """Pick one candidate `partner` per `node`: the size-compatible hub with the highest reach-to-size ratio."""
    hub = F.max(
        F.struct(
            (F.col("reach") / F.col("size")).alias("centrality"),
            "node",
            "size",
            "reach",
        )
    )
    hubs = (
        prefixes.groupBy("shingle")
        .agg(hub.alias("hub"), F.count("*").alias("n_sets"))
        .filter("n_sets > 1")
    )
    hubs = hubs.selectExpr(
        "shingle", "hub", "hub.size AS other_size", "hub.reach AS other_reach"
    )
    candidates = lookup_join(prefixes, materialize(hubs, "hubs"), "shingle").filter(
        f"node != hub.node AND {_SIZE_FILTER_CONDITION}"
    )
    return candidates.groupBy("node").agg(F.max("hub")["node"].alias("partner"))


def build_unresolved_tiles(prefixes: DataFrame, components: DataFrame) -> DataFrame:
    """Build tiles of `left` and `right` nodes that cover every similar pair not yet connected in `components`.

    One set in each such pair is an *outlier*: it lies outside the largest component of the pair's rarest
    shared shingle. Outliers are pooled by shingle, and each pool is paired with all of its members' candidates.
    """
    labelled = prefixes.join(components, "node", "left").withColumn(
        "component_id", F.coalesce("component_id", "node")
    )
    labelled = materialize(labelled, "labelled")
    size_bounds = [F.min("size").alias("size"), F.max("reach").alias("reach")]
    other_aliases = {"size": "other_size", "reach": "other_reach"}
    cross_component_shingles = (
        labelled.groupBy("shingle", "component_id")
        .agg(F.count("*").alias("n_sets"), *size_bounds)
        .groupBy("shingle")
        .agg(
            F.max(F.struct("n_sets", "component_id")).alias("largest"),
            F.count("*").alias("n_components"),
            *size_bounds,
        )
        .filter("n_components > 1 AND size <= reach")
    )
    outliers = (
        lookup_join(
            labelled,
            materialize(
                cross_component_shingles.withColumnsRenamed(other_aliases), "contested"
            ),
            "shingle",
        )
        .filter(f"component_id != largest.component_id AND {_SIZE_FILTER_CONDITION}")
        .select(
            *prefixes.columns,
            F.min("shingle").over(Window.partitionBy("node")).alias("pool"),
        )
    )
    outliers = materialize(outliers, "strays")
    pool_bounds = (
        outliers.groupBy("shingle", "pool")
        .agg(*size_bounds)
        .withColumnsRenamed(other_aliases)
    )
    candidates = lookup_join(labelled, pool_bounds, "shingle").filter(
        _SIZE_FILTER_CONDITION
    )
    members = outliers.selectExpr(
        "struct(pool, true AS is_left) AS side", "node"
    ).union(candidates.selectExpr("struct(pool, false AS is_left)", "node"))
    chunks = collect_in_chunks(
        materialize(members.distinct(), "pools"),
        "side",
        F.col("node"),
        "nodes",
        _TILE_SIDE,
    )
    left_chunks = chunks.filter("side.is_left").selectExpr("side.pool", "nodes AS left")
    return left_chunks.join(
        chunks.filter("NOT side.is_left").selectExpr("side.pool", "nodes AS right"),
        "pool",
    ).drop("pool")
