"""A quality classifier using regularised quadratic discriminant analysis (Friedman, 1989) on text statistics."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpick.functions.arrays import from_matrix, to_matrix
from shelfpick.functions.vectors import explode_vector, weighted_sum
from shelfpick.llm.text_statistics import STATISTICS, transformed_statistics
from shelfpick.llm.texts import select_id_and_text, text_or_empty
from shelfpick.operators.joins import lookup_join
from shelfpick.session import fits_broadcast
from shelfpick.sources.scratch import materialize

# Shrinkage hyperparameter grids, ordered from strongest to weakest.
POOLING_GRID = (0.75, 0.5, 0.25, 0.1, 0.0)
RIDGE_GRID = (0.3, 0.1, 0.03, 0.01, 0.003, 0.001)

_N_FOLDS = 5
# Summed outer products of (1, statistics) per fold and label, which give the count, sums and cross products.
_MOMENTS_SHAPE = (_N_FOLDS, 2, len(STATISTICS) + 1, len(STATISTICS) + 1)


@dataclass(frozen=True)
class QualityModel:
    """Precomputed log priors, means and covariance Cholesky factors for labels 0 and 1."""

    log_priors: np.ndarray
    means: np.ndarray
    factors: np.ndarray

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, ridge: float
    ) -> QualityModel:
        """Build a model, shrinking class covariances towards the pooled one by `pooling`, then a diagonal by `ridge`."""
        counts = moments[:, 0, 0]
        n_features = len(STATISTICS)
        if not counts.all():
            return cls(
                np.zeros(2),
                np.zeros((2, n_features)),
                np.stack([np.eye(n_features)] * 2),
            )
        means = moments[:, 0, 1:] / counts[:, None]
        scatter = (
            moments[:, 1:, 1:]
            - counts[:, None, None] * means[:, :, None] * means[:, None, :]
        )
        weights = (1 - pooling) * counts + pooling * counts.sum()
        pooled = ((1 - pooling) * scatter + pooling * scatter.sum(axis=0)) / weights[
            :, None, None
        ]
        # Use each feature's variance across both classes as the diagonal, so shrinkage is scale-invariant.
        overall_moments = moments.sum(axis=0) / counts.sum()
        variances = np.maximum(
            np.diag(overall_moments)[1:] - overall_moments[0, 1:] ** 2, 1e-4
        )
        return cls(
            np.log(counts),
            means,
            np.linalg.cholesky((1 - ridge) * pooled + ridge * np.diag(variances)),
        )

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1, computed from the difference in class log densities."""
        whitened = np.linalg.solve(self.factors, statistics.T - self.means[:, :, None])
        half_log_dets = np.log(np.diagonal(self.factors, axis1=1, axis2=2)).sum(axis=1)
        log_joint_neg, log_joint_pos = (self.log_priors - half_log_dets)[:, None] - (
            whitened**2
        ).sum(axis=1) / 2
        return np.exp(-np.logaddexp(0, log_joint_neg - log_joint_pos))

    def score(self) -> Column:
        """Return a quality score from 0 to 1 based only on the `text` column. Null text is treated as empty."""
        return F.arrow_udf(
            lambda texts: pa.array(self.probabilities(_compute_statistics(texts))),
            "double",
        )(text_or_empty())


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    return transformed_statistics(text.as_py() for text in texts)


def _compute_batch_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "statistics": from_matrix(_compute_statistics(batch["text"])),
            }
        )


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the `fold`, `label` and `statistics` of each labelled row. Duplicate texts get the same fold."""
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("label"))
    )
    valid_labels = materialize(valid_labels, "labels")
    texts = select_id_and_text(docs)
    if fits_broadcast(docs.sparkSession, valid_labels.count(), 0):
        texts = texts.join(
            F.broadcast(valid_labels.select("doc_id")), "doc_id", "left_semi"
        )
    # Compute features before the join to avoid shuffling the full text.
    features = texts.mapInArrow(
        _compute_batch_statistics, "doc_id bigint, statistics array<double>"
    )
    examples = lookup_join(features, valid_labels, "doc_id", like=docs.select("doc_id"))
    fold = F.pmod(
        F.xxhash64(F.col("statistics").cast("array<float>")), F.lit(_N_FOLDS)
    ).alias("fold")
    return materialize(examples.select(fold, "label", "statistics"), "examples")


def _compute_moments(examples: DataFrame) -> np.ndarray:
    augmented = examples.selectExpr(
        "fold", "label", "array_prepend(statistics, 1D) AS row"
    )
    grouped = augmented.select("*", explode_vector("row")).groupBy(
        "fold", "label", "dim"
    )
    moments = np.zeros(_MOMENTS_SHAPE)
    for fold, label, dim, sums in grouped.agg(
        weighted_sum("weight", "row", _MOMENTS_SHAPE[-1])
    ).collect():
        moments[fold, label, dim] = sums
    return moments


def _cross_validation_errors(
    examples: DataFrame, moments: np.ndarray, param_grid: list[tuple[float, float]]
) -> list[float]:
    """Return the out-of-fold sum of squared errors for each (pooling, ridge) pair in `param_grid`."""
    train_moments = [
        np.delete(moments, fold, axis=0).sum(axis=0) for fold in range(_N_FOLDS)
    ]
    models = [
        [QualityModel.from_moments(train, *params) for params in param_grid]
        for train in train_moments
    ]

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(param_grid))
        for batch in batches:
            for fold, fold_models in enumerate(models):
                validation = batch.filter(batch["fold"].to_numpy() == fold)
                statistics, labels = (
                    to_matrix(validation["statistics"], len(STATISTICS)),
                    validation["label"].to_numpy(),
                )
                sums += [
                    ((model.probabilities(statistics) - labels) ** 2).sum()
                    for model in fold_models
                ]
        yield pa.record_batch({"choice": np.arange(len(sums)), "error": sums})

    totals = (
        examples.mapInArrow(sum_squared_errors, "choice bigint, error double")
        .groupBy("choice")
        .sum("error")
    )
    return [error for _, error in sorted(totals.collect())]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    poolings: Sequence[float] = POOLING_GRID,
    ridges: Sequence[float] = RIDGE_GRID,
) -> QualityModel:
    """Fit on all documents that have a `quality` of 0 or 1 in `labels`. Only a few small matrices are collected.

    Runs a grid search over `poolings` and `ridges` with five-fold cross-validation; ties go to the earlier entry.
    Each fold's models are built from the other folds' moments, so a single pass evaluates the whole grid.

    Other label values and rows with a null id are ignored. A document with multiple labels uses the lowest,
    and duplicate documents count once per row. If either class is missing, every text scores 0.5.
    """
    examples = _build_training_examples(docs, labels)
    param_grid = list(product(poolings, ridges))
    best_idx = 0
    moments = _compute_moments(examples)
    if len(param_grid) > 1 and moments.any():
        # Round so that floating-point summation order across tasks does not affect tie-breaking.
        best_idx = np.argmin(
            np.round(_cross_validation_errors(examples, moments, param_grid), 3)
        )
    return QualityModel.from_moments(moments.sum(axis=0), *param_grid[best_idx])
