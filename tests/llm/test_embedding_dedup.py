import math

import numpy as np
import pytest

from shelfpick.llm.embedding_dedup import find_embedding_duplicates
from shelfpick.llm.plans import embedding_duplicate_report, read_corpus_table
from shelfpick.llm.subspaces import Subspaces
from tests.llm.corpus import create_test_df, find_connected_components
from tests.support import collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_dedup(vectors, min_cosine=0.95):
    unit_vectors = np.array(vectors, np.float32).astype(np.float64)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_ids = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(adjacency[i].sum()), component_ids[i], component_ids[i] == i)
        for i in range(len(unit_vectors))
    ]


def make_edge_case_vectors(dimension):
    """Generate pairs and one large cluster near the similarity threshold, with exact duplicates and extreme norms."""
    rng = np.random.default_rng(dimension)
    base_vectors = rng.standard_normal((200, dimension))
    neighbors = base_vectors + 0.32 * rng.standard_normal(base_vectors.shape)
    cluster = base_vectors[0] + rng.uniform(0.01, 0.3, (200, 1)) * rng.standard_normal(
        (200, dimension)
    )
    return rng.permutation(
        np.vstack(
            (base_vectors, 1e30 * neighbors, 1e-30 * cluster, *[base_vectors[:3]] * 20)
        )
    ).tolist()


@pytest.mark.parametrize(
    ("dimension", "cell_size"), [(64, 8192), (64, 40), (11, 20), (3, 20)]
)
def test_neighbor_counts_and_components_match_brute_force(spark, dimension, cell_size):
    vectors = make_edge_case_vectors(dimension)
    result = find_embedding_duplicates(
        create_test_df(spark, enumerate(vectors), VECTORS_SCHEMA), cell_size=cell_size
    )
    assert collect_sorted_rows(result) == brute_force_dedup(vectors)


def test_custom_threshold_without_broadcast_joins(spark, as_if_huge):
    vectors = make_edge_case_vectors(16)
    result = find_embedding_duplicates(
        create_test_df(spark, enumerate(vectors), VECTORS_SCHEMA),
        min_cosine=0.8,
        block_width=4,
        cell_size=99,
    )
    assert collect_sorted_rows(result) == brute_force_dedup(vectors, 0.8)


def test_vector_codes_are_independent_of_batching():
    vectors = np.array(make_edge_case_vectors(64))
    subspaces = Subspaces.of(64, 8, 0.95)
    assert np.array_equal(
        subspaces.codes(vectors),
        np.vstack([subspaces.codes(vector[None]) for vector in vectors]),
    )


def test_cell_emits_each_edge_once_and_skips_replica_only_pairs():
    rng = np.random.default_rng(1)
    subspaces = Subspaces.of(24, 8, 0.95)
    vectors = np.repeat(
        rng.standard_normal((500, 24)), 6, axis=0
    ) + 0.23 * rng.standard_normal((3000, 24))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_primary = rng.random(3000) < 0.6
    edges = [
        sorted((rows[row], columns[column]))
        for block in range(subspaces.n_blocks)
        for rows, columns, adjacency in subspaces.links(block, vectors, is_primary)
        for row, column in np.argwhere(adjacency)
    ]
    assert (
        sorted(edges)
        == np.argwhere(
            np.triu(unit_vectors @ unit_vectors.T >= 0.95, 1)
            & (is_primary | is_primary[:, None])
        ).tolist()
    )


def test_invalid_vectors_have_no_neighbors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, -math.inf],
    ] * 2
    other_rows = [
        (20, [1.0, 0.0]),
        (21, [2.0, 0.1]),
        (21, [2.0, 0.1]),
        (22, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    assert collect_sorted_rows(
        find_embedding_duplicates(
            create_test_df(
                spark, [*enumerate(invalid_vectors), *other_rows], VECTORS_SCHEMA
            )
        )
    ) == [
        *((i, 0, i, True) for i in range(len(invalid_vectors))),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (21, 2, 20, False),
        (22, 0, 22, True),
        (None, 0, None, True),
    ]


def test_empty_input(spark):
    assert (
        find_embedding_duplicates(create_test_df(spark, [], VECTORS_SCHEMA)).collect()
        == []
    )


def test_plan_matches_brute_force(spark, sample_dir):
    _, vectors = zip(
        *collect_sorted_rows(
            read_corpus_table(spark, sample_dir, "embeddings"), "vec_id", "embedding"
        )
    )
    assert collect_sorted_rows(
        embedding_duplicate_report(spark, sample_dir)
    ) == brute_force_dedup(vectors)
