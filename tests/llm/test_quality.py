import numpy as np
import pytest

from shelfpick.llm.plans import is_held_out, quality_scores, read_corpus_table
from shelfpick.llm.quality import fit_quality_model
from shelfpick.llm.text_statistics import transformed_statistics
from shelfpick.session import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, create_test_df, generate_text
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int"
HIGH_QUALITY_TEXTS = [generate_text(seed, 10 + 5 * seed) for seed in range(40)]
# Simulate low-quality data by uppercasing a prefix of each text.
LOW_QUALITY_TEXTS = [
    text[: 3 * seed].upper() + text[3 * seed :]
    for seed, text in enumerate(HIGH_QUALITY_TEXTS[:20])
]


def compute_expected_scores(texts_by_class, texts, pooling, ridge):
    """Compute reference scores using the textbook regularized discriminant analysis formulas."""
    features_by_class = [
        transformed_statistics(class_texts) for class_texts in texts_by_class
    ]
    scoring_features = transformed_statistics(texts)
    scatter_matrices = [
        len(features) * np.cov(features.T, bias=True) for features in features_by_class
    ]
    n_samples = sum(map(len, features_by_class))
    diagonal = np.diag(np.maximum(np.vstack(features_by_class).var(axis=0), 1e-4))
    log_densities = []
    for features, scatter in zip(features_by_class, scatter_matrices):
        pooled = ((1 - pooling) * scatter + pooling * sum(scatter_matrices)) / (
            (1 - pooling) * len(features) + pooling * n_samples
        )
        covariance = (1 - ridge) * pooled + ridge * diagonal
        centered = scoring_features - features.mean(axis=0)
        squared_distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(covariance), centered
        )
        log_densities.append(
            np.log(len(features))
            - (np.linalg.slogdet(covariance)[1] + squared_distances) / 2
        )
    return np.exp(log_densities[1] - np.logaddexp(*log_densities))


def test_scores_match_reference_including_edge_cases(spark, at_both_scales):
    texts = [
        *HIGH_QUALITY_TEXTS,
        *LOW_QUALITY_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000),
    ]
    docs = create_test_df(
        spark, [*enumerate(texts), (None, "no id"), (61, ""), (61, "")]
    )
    labels = [
        *((i, int(i < 40)) for i in range(60)),
        (0, 1),
        (59, 1),
        (60, None),
        (61, 7),
        (None, 0),
        (999, 0),
    ]
    model = fit_quality_model(
        docs,
        create_local_df(spark, labels, LABELS_SCHEMA),
        poolings=[0.3],
        ridges=[0.2],
    )
    scored_rows = docs.select("text", model.score()).collect()
    expected = compute_expected_scores(
        (LOW_QUALITY_TEXTS, HIGH_QUALITY_TEXTS),
        [text or "" for text, _ in scored_rows],
        0.3,
        0.2,
    )
    assert [score for _, score in scored_rows] == pytest.approx(expected, abs=1e-6)
    assert len(scored_rows) == len(texts) + 3


@pytest.mark.parametrize("ridges", [(1.0, 0.001), (0.001, 1.0)])
def test_cross_validation_selects_low_ridge_when_only_correlations_separate_classes(
    spark, ridges
):
    # Synthetic texts: the uppercase ratio grows with length and is slightly higher for low-quality texts.
    def make_text(n_words, extra_uppercase_ratio):
        words = generate_text(n_words, n_words).lower().split()
        n_uppercase = int(len(words) * (n_words / 500 + extra_uppercase_ratio))
        return " ".join(
            [word.upper() for word in words[:n_uppercase]] + words[n_uppercase:]
        )

    low_quality, high_quality = (
        [make_text(n_words, extra_ratio) for n_words in range(100, 400, 3)]
        for extra_ratio in (0.12, 0.0)
    )
    docs = create_test_df(spark, enumerate([*low_quality, *high_quality]))
    labels = create_local_df(
        spark,
        [
            (i, int(i >= len(low_quality)))
            for i in range(len(low_quality) + len(high_quality))
        ],
        LABELS_SCHEMA,
    )
    texts, scores = zip(
        *docs.select(
            "text", fit_quality_model(docs, labels, [0.5], ridges).score()
        ).collect()
    )
    assert scores == pytest.approx(
        compute_expected_scores((low_quality, high_quality), texts, 0.5, 0.001),
        abs=1e-6,
    )


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)], [(0, 0)]])
def test_scores_default_to_half_when_a_class_is_missing(spark, labels):
    docs = create_test_df(spark, enumerate(EDGE_CASE_TEXTS))
    model = fit_quality_model(docs, create_local_df(spark, labels, LABELS_SCHEMA))
    assert [
        score for (score,) in docs.select(model.score()).collect()
    ] == pytest.approx([0.5] * len(EDGE_CASE_TEXTS))


def test_empty_input(spark):
    docs = create_test_df(spark, [])
    assert (
        docs.select(
            fit_quality_model(
                docs, create_local_df(spark, [(1, 1)], LABELS_SCHEMA)
            ).score()
        ).collect()
        == []
    )


def test_predicts_held_out_labels_without_leakage(spark, larger_sample_dir, at):
    labels = read_corpus_table(spark, larger_sample_dir, "labels")
    scores = quality_scores(spark, larger_sample_dir)
    held_out = collect_sorted_rows(
        scores.filter("held_out").join(labels, "doc_id"), "quality", "predicted"
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for quality, predicted in held_out
                    if quality == label
                ]
            )
            >= 0.95
        )

    flipped_labels = labels.withColumn(
        "quality", labels["quality"].bitwiseXOR(is_held_out().cast("int"))
    )
    flipped_labels.write.parquet(at("labels.parquet"))
    read_corpus_table(spark, larger_sample_dir, "documents").write.parquet(
        at("documents.parquet")
    )
    retrained_scores = dict(
        collect_sorted_rows(quality_scores(spark, at("")), "doc_id", "score")
    )
    assert retrained_scores == pytest.approx(
        dict(collect_sorted_rows(scores, "doc_id", "score")), abs=1e-6
    )
