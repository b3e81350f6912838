"""Near-duplicate detection on word shingles: LSH forest candidate pairs are verified against the full sets."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpick.functions.arrays import to_lists
from shelfpick.llm.crowds import (
    find_hub_candidates,
    get_prefix_shingles,
    build_unresolved_tiles,
)
from shelfpick.llm.groups import find_connected_components
from shelfpick.llm.lsh_forest import (
    SIGNATURE_SCHEMA,
    find_lsh_neighbours,
    compute_signatures,
)
from shelfpick.llm.shingles import verify_candidate_pairs, shingle_sets
from shelfpick.llm.texts import select_id_and_text, rebatch_by_bytes
from shelfpick.operators.joins import broadcast_if_small, lookup_join
from shelfpick.sources.scratch import materialize, materialize_and_clean_up

_BATCH_BYTES = 1 << 20


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
        sets = list(shingle_sets(batch["text"], shingle_words))
        sizes = list(map(len, sets))
        digests = list(map(xxhash.xxh3_128_digest, sets))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_shingles": sizes, "digest": digests}
            | compute_signatures(sets)
        )


def _compute_full_shingle_sets(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
        sets = list(shingle_sets(batch["text"], shingle_words))
        shingles = to_lists(np.concatenate(sets), list(map(len, sets)))
        yield pa.record_batch(
            {"node": batch["doc_id"], "crowded": batch["crowded"], "shingles": shingles}
        )


def _compute_candidate_shingle_sets(
    texts: DataFrame, neighbours: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute shingle sets for candidate documents only; storing every set would double the corpus size."""
    candidates = neighbours.select(
        F.explode(F.array("node", "partner")).alias("doc_id"), "crowded"
    )
    candidates = materialize(
        candidates.groupBy("doc_id").agg(F.bool_or("crowded").alias("crowded")),
        "involved",
    )
    sets_df = texts.join(broadcast_if_small(candidates, 1), "doc_id").mapInArrow(
        partial(_compute_full_shingle_sets, shingle_words=shingle_words),
        "node bigint, crowded boolean, shingles array<bigint>",
    )
    return materialize(sets_df.filter("size(shingles) > 0"), "sets")


def _as_tiles(pairs: DataFrame) -> DataFrame:
    """Group pairs into one tile per node. A node's partners are limited to the members of its regions and one hub."""
    tiles = pairs.groupBy("node").agg(F.collect_set("partner").alias("right"))
    return tiles.select(F.array("node").alias("left"), "right")


def _filter_unconnected_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
    for endpoint in ("node", "partner"):
        pairs = pairs.join(
            components.toDF(endpoint, f"of_{endpoint}"), endpoint, "left"
        )
    return pairs.filter("coalesce(of_node, node) != coalesce(of_partner, partner)")


def _build_components(
    neighbours: DataFrame, sets_df: DataFrame, min_percent: int
) -> DataFrame:
    """Build components by verifying each set's best candidates first, then only the remaining unconnected pairs."""
    prefixes = get_prefix_shingles(sets_df.filter("crowded"), min_percent)
    pairs = neighbours.filter("node != partner")
    nearest = pairs.groupBy("node").agg(
        F.min(F.struct("distance", "partner"))["partner"].alias("partner")
    )
    initial_edges = verify_candidate_pairs(
        _as_tiles(nearest.union(find_hub_candidates(prefixes))), sets_df, min_percent
    )
    components = find_connected_components(initial_edges)
    remaining_pairs = _filter_unconnected_pairs(
        pairs.filter("NOT crowded").select("node", "partner").subtract(nearest),
        components,
    )
    new_edges = verify_candidate_pairs(
        _as_tiles(remaining_pairs).union(build_unresolved_tiles(prefixes, components)),
        sets_df,
        min_percent,
    )
    return find_connected_components(components.toDF("a", "b").union(new_edges))


def _cluster_texts(
    texts: DataFrame, min_percent: int, shingle_words: int, region_size: int
) -> DataFrame:
    schema = f"doc_id bigint, n_shingles bigint, digest binary, {SIGNATURE_SCHEMA}"
    sketches = materialize(
        texts.mapInArrow(
            partial(_compute_sketches, shingle_words=shingle_words), schema
        ),
        "sketches",
    )
    by_digest = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(
        "digest"
    )
    node = F.min("doc_id").alias("node")
    distinct = by_digest.agg(
        node,
        F.first(F.struct(*sketches.drop("doc_id", "digest").columns)).alias("sketch"),
    )
    neighbours = find_lsh_neighbours(
        distinct.select("node", "sketch.*"), min_percent, region_size
    )
    neighbours = materialize(neighbours, "neighbours")
    components = _build_components(
        neighbours,
        _compute_candidate_shingle_sets(texts, neighbours, shingle_words),
        min_percent,
    )
    clusters = by_digest.agg(node).join(components, "node", "left")
    clusters = materialize(
        clusters.select("digest", F.coalesce("component_id", "node").alias("smallest")),
        "groups",
    )
    return lookup_join(sketches, clusters, "digest", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(smallest, doc_id) AS component_id",
        "doc_id <=> component_id AS kept",
    )


def find_near_duplicates(
    docs: DataFrame,
    min_percent: int = 75,
    shingle_words: int = 5,
    region_size: int = 12,
) -> DataFrame:
    """Cluster near-duplicate texts and return `doc_id`, `n_shingles`, `component_id` and `kept` for every row.

    Documents match if the Jaccard similarity of their shingle sets is at least `min_percent` percent.
    `component_id` is the smallest id in the connected component, and `kept` is true for rows with that id.
    The LSH forest is tuned for thresholds of 75 and above, and indexes identical sets once. `region_size`
    only affects how the work is split: an exact search recovers the pairs missed in oversized regions.

    Texts that are null or have no words match nothing. A row with a null id joins the component of a
    document with an identical shingle set, and is otherwise kept with a null `component_id`. Rows with the
    same id are treated as one document with their matches combined, and duplicate rows get the same
    result. Empty input gives empty output, and other columns are ignored.
    """
    build_clusters = partial(
        _cluster_texts,
        select_id_and_text(docs),
        min_percent,
        shingle_words,
        region_size,
    )
    return materialize_and_clean_up(
        docs.sparkSession, build_clusters, "near-duplicates"
    )


def drop_near_duplicates(
    docs: DataFrame, min_percent: int = 75, shingle_words: int = 5
) -> DataFrame:
    """Keep the rows with the smallest id in each cluster and any rows with a null id, preserving all columns."""
    duplicate_ids = (
        find_near_duplicates(docs, min_percent, shingle_words)
        .filter("NOT kept")
        .select("doc_id")
    )
    return docs.join(
        broadcast_if_small(duplicate_ids, 0),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )
