"""Compare in-task top-k selection with a full sort. Small integers make scores exact and ties frequent."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from shelfpick.functions.arrays import top_k_indices, from_matrix
from shelfpick.functions.cells import (
    Cells,
    partition_by_principal_axis,
    nearest_centre,
    l2_normalize,
)
from shelfpick.functions.scoring import (
    ClusteredTargets,
    NormSortedTargets,
    StripedTargets,
    Targets,
    TopK,
    build_exact_targets,
)

seeds = st.integers(0, 2**32)


def to_features_table(ids, vectors):
    return pa.table({"id": ids, "features": from_matrix(vectors)})


def to_id_lists(matches):
    return [
        ids.tolist() for ids in np.split(matches.ids, np.cumsum(matches.lengths)[:-1])
    ]


@settings(deadline=None)
@given(
    arrays(
        float,
        array_shapes(min_dims=2, max_dims=2, min_side=0, max_side=40),
        elements=st.floats(allow_nan=False),
    ),
    st.integers(1, 50),
)
def test_top_k_indices_match_stable_sort(scores, k):
    assert (
        top_k_indices(scores, k).tolist()
        == np.argsort(-scores, axis=1, kind="stable")[:, :k].tolist()
    )


@pytest.mark.parametrize("kind", [Targets, StripedTargets])
@settings(deadline=None, max_examples=40)
@given(
    seed=seeds,
    n=st.integers(1, 2500),
    rank=st.integers(1, 4),
    k=st.integers(1, 30),
    cosine=st.booleans(),
)
def test_top_k_search_matches_brute_force(kind, seed, n, rank, k, cosine):
    rng = np.random.default_rng(seed)
    values = [-2.0, -1.0, 1.0, 3.0] if cosine else [-1.0, 0.0, 1.0, 2.0]
    ids = rng.permutation(n) * 7 - 50
    vectors = rng.choice(values, (n, rank))
    queries = rng.choice(values, (5, rank))
    exclusions = [
        rng.choice(ids, size, replace=False).tolist()
        for size in (0, 1, n // 2, n - 1, n)
    ]

    scores = (
        (l2_normalize(queries) @ l2_normalize(vectors).T).round(9)
        if cosine
        else queries @ vectors.T
    )
    expected = [
        ranked_ids[~np.isin(ranked_ids, excluded_ids)][:k].tolist()
        for ranked_ids, excluded_ids in zip(
            (ids[np.lexsort((ids, -row))] for row in scores), exclusions
        )
    ]
    targets = kind(to_features_table(ids, vectors), TopK(rank, k, cosine))
    assert to_id_lists(
        targets.best(pa.array([None, *queries]), pa.array([[ids[0]], *exclusions]))
    ) == [[], *expected]


@pytest.mark.parametrize("kind", [Targets, StripedTargets])
def test_duplicate_vectors_tie_exactly(kind):
    rng = np.random.default_rng(0)
    vectors = np.tile(rng.normal(size=15), (2099, 1))
    matches = kind(to_features_table(np.arange(2099), vectors), TopK(15, 4)).best(
        from_matrix(rng.normal(size=(37, 15)))
    )
    assert to_id_lists(matches) == [[0, 1, 2, 3]] * 37


@pytest.mark.parametrize("kind", [Targets, StripedTargets])
def test_handles_all_null_and_infinite_queries(kind):
    targets = kind(
        to_features_table([1, 2, 3], np.array([[1.0, 1.0], [1.0, -1.0], [0.0, 0.0]])),
        TopK(2, 2),
    )
    assert to_id_lists(targets.best(pa.array([None], pa.list_(pa.float64())))) == [[]]
    with np.errstate(invalid="ignore"):
        assert to_id_lists(targets.best(pa.array([[np.inf, np.inf], [1.0, -1.0]]))) == [
            [1, 2],
            [2, 1],
        ]


@settings(deadline=None, max_examples=40)
@given(seed=seeds, rank=st.integers(1, 5), cosine=st.booleans())
def test_pruning_keeps_cells_that_meet_score_threshold(seed, rank, cosine):
    rng = np.random.default_rng(seed)
    points, queries = (rng.normal(size=(n, rank)) for n in (400, 30))
    if cosine:
        points, queries = l2_normalize(points), l2_normalize(queries)
    centroids = np.stack(
        [
            points[group].mean(axis=0)
            for group in partition_by_principal_axis(points, 16)
        ]
    )
    cell_ids, distances = nearest_centre(points, centroids)
    radii = np.zeros(len(centroids))
    np.maximum.at(radii, cell_ids, distances)
    scores = queries @ points.T
    thresholds = np.sort(scores, axis=1)[:, -5]

    probe_mask = Cells(
        centroids, radii, np.bincount(cell_ids, minlength=len(centroids)), cosine
    ).may_reach(queries, thresholds)
    assert probe_mask[:, cell_ids][scores >= thresholds[:, None]].all()
    assert not probe_mask.all()


@pytest.mark.parametrize("cosine", [False, True])
def test_approximate_search_is_exact_within_probed_cells(cosine):
    vectors = np.random.default_rng(0).normal(size=(3000, 4))
    vectors[:90:3] = vectors[0]
    table = to_features_table(np.arange(3000), vectors)
    top_k = TopK(4, 10, cosine)
    queries = from_matrix(vectors[:40])
    points = top_k.points(table["features"])
    centroids = np.stack(
        [
            points[group].mean(axis=0)
            for group in partition_by_principal_axis(points, 32)
        ]
    )
    cell_ids = nearest_centre(points, centroids)[0]
    cells = Cells(
        centroids,
        np.zeros(len(centroids)),
        np.bincount(cell_ids, minlength=len(centroids)),
        cosine,
    )
    actual = to_id_lists(
        ClusteredTargets(
            table.append_column("cell", pa.array(cell_ids)), top_k, cells, 2
        ).best(queries)
    )
    for row, probe_mask in enumerate(cells.most_promising(points[:40], 2, 10)):
        assert [actual[row]] == to_id_lists(
            Targets(table.filter(probe_mask[cell_ids]), top_k).best(
                queries[row : row + 1]
            )
        )


@settings(deadline=None, max_examples=60)
@given(seed=seeds, n=st.integers(1, 2500), rank=st.integers(1, 4), k=st.integers(1, 30))
def test_norm_pruning_preserves_top_k_results(seed, n, rank, k):
    rng = np.random.default_rng(seed)
    top_k = TopK(rank, k)
    ids = rng.permutation(n) * 7 - 50
    table = to_features_table(
        ids, (rng.normal(size=(n, rank)) * rng.exponential(3, (n, 1))).round()
    )
    for query in (None, np.zeros(rank), *rng.integers(-3, 4, (4, rank)).astype(float)):
        excluded_ids = rng.choice(ids, rng.choice([0, n // 2, n]), replace=False)
        search_args = pa.array([query], pa.list_(pa.float64())), pa.array(
            [excluded_ids]
        )
        actual, expected = (
            targets_cls(table, top_k).best(*search_args)
            for targets_cls in (NormSortedTargets, Targets)
        )
        assert (actual.ids.tolist(), actual.scores.tolist()) == (
            expected.ids.tolist(),
            expected.scores.tolist(),
        )


def test_low_norm_targets_are_pruned_for_large_k(monkeypatch):
    vectors = np.random.default_rng(0).normal(size=(50_000, 3))
    vectors[5000:] /= 100
    targets = build_exact_targets(
        to_features_table(np.arange(50_000), vectors), TopK(3, 1000)
    )
    scored_counts = []
    original_score = targets._score_longest
    monkeypatch.setattr(
        targets,
        "_score_longest",
        lambda *args: scored_counts.append(args[-1]) or original_score(*args),
    )
    assert (
        to_id_lists(targets.best(from_matrix(vectors[:4])))
        == np.argsort(-vectors[:4] @ vectors.T)[:, :1000].tolist()
    )
    assert max(scored_counts) < 10_000
