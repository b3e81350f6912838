"""Cross-validation over a hyperparameter grid.

All ranks and regularisation values are fitted together in one run to the largest iteration count, with
evaluation at each smaller count. Folds also share a run for small datasets and otherwise run
sequentially. The cold-start policy only affects scoring.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate, product
from statistics import fmean

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shelfpick.functions.arrays import vectors_by_id
from shelfpick.functions.least_squares import LeastSquares, SideBySide
from shelfpick.functions.scalars import deterministic_randint, is_finite
from shelfpick.operators.alternating import alternate, random_books
from shelfpick.operators.joins import broadcast_if_small
from shelfpick.operators.rating_matrix import effort_of
from shelfpick.operators.training import as_triples
from shelfpick.operators.training_matrix import TrainingMatrix
from shelfpick.session import (
    RATINGS_PER_TASK,
    short_lived_shuffles,
    estimate_task_count,
)
from shelfpick.settings import FitSettings, TuningGrid
from shelfpick.sources.scratch import materialize, scratch_scope

_ERRORS_SCHEMA = "fit_no bigint, any_cold boolean, squares double, n_scored bigint"


@dataclass(frozen=True)
class Trial:
    """One hyperparameter combination and its RMSE on each held-out fold (None where undefined)."""

    settings: FitSettings
    fold_rmse: tuple[float | None, ...]

    @property
    def mean_rmse(self) -> float | None:
        return None if None in self.fold_rmse else fmean(self.fold_rmse)


def select_best_trial(trials: list[Trial]) -> Trial | None:
    """Return the trial with the lowest mean RMSE, preferring `drop` in a tie. Trials without a mean are ignored."""
    valid_trials = [trial for trial in trials if trial.mean_rmse is not None]
    return min(
        valid_trials,
        key=lambda trial: (trial.mean_rmse, trial.settings.cold_start != "drop"),
        default=None,
    )


def assign_folds(ratings: DataFrame, grid: TuningGrid) -> DataFrame:
    """Assign ratings to folds, returning one row per distinct rating and `fold` with its count `n`.

    Duplicates are distributed round-robin from a starting fold derived from their values, so the result
    is independent of row order and file layout.
    """
    key_cols = ["hdfs_user_id", "book_id", "rating"]
    n_folds = grid.n_folds
    counts = (
        ratings.groupBy(*key_cols)
        .count()
        .withColumn(
            "first", deterministic_randint(n_folds, "fold", grid.seed, *key_cols)
        )
    )
    fold_ratings = counts.withColumn(
        "turn", F.expr(f"explode(sequence(0, int(least(count, {n_folds})) - 1))")
    ).selectExpr(
        *key_cols,
        f"(first + turn) % {n_folds} AS fold",
        f"(count - turn + {n_folds - 1}) div {n_folds} AS n",
    )
    return materialize(fold_ratings, "folds")


def _compute_block_errors(
    ratings: pa.Table, vectors: pa.Table, problem: SideBySide
) -> pa.Table:
    """Return one `_ERRORS_SCHEMA` row per fit, computed over the block's ratings in that fit's held-out fold."""

    def look_up_factors(side: str) -> tuple[np.ndarray, np.ndarray]:
        ids, positions = np.unique(ratings[side].to_numpy(), return_inverse=True)
        return (
            vectors_by_id(
                vectors.filter(pc.equal(vectors["side"], side)), ids, problem.width
            ),
            positions,
        )

    factors = (look_up_factors("user"), look_up_factors("book"))
    errors = []
    fold, counts, labels = (
        ratings[name].to_numpy() for name in ("fold", "n", "rating")
    )
    for fit, stop in zip(problem.fits, accumulate(fit.rank for fit in problem.fits)):
        rows = np.flatnonzero(fold == fit.left_out)
        users, books = (
            matrix[positions[rows], stop - fit.rank : stop]
            for matrix, positions in factors
        )
        is_cold_start = np.isnan(users[:, 0]) | np.isnan(books[:, 0])
        squared_errors = (
            counts[rows] * (np.einsum("rd,rd->r", users, books) - labels[rows]) ** 2
        )
        totals = {
            "squares": squared_errors[~is_cold_start].sum(),
            "n_scored": int(counts[rows][~is_cold_start].sum()),
        }
        errors.append(
            {"fit_no": len(errors), "any_cold": bool(is_cold_start.any())} | totals
        )
    return pa.Table.from_pylist(errors)


class _ValidationBlocks:
    """Validation ratings partitioned into evenly sized blocks.

    Each vector is shuffled once per block that needs it, rather than once per rating.
    """

    def __init__(self, ratings: DataFrame, problem: SideBySide):
        spark = ratings.sparkSession
        self._problem = problem
        self._n_blocks = estimate_task_count(
            spark,
            ratings.count() * effort_of(problem.width),
            RATINGS_PER_TASK.of(spark),
        )
        partitioned = ratings.repartitionByRange(self._n_blocks, "user", "book")
        self._ratings = materialize(
            partitioned.withColumn("block", F.spark_partition_id()), "held-out"
        )
        routes = self._ratings.selectExpr(
            "stack(2, 'user', user, 'book', book) AS (side, id)", "block AS target"
        )
        self._routes = broadcast_if_small(
            materialize(routes.distinct(), "routes"), len(routes.columns)
        )

    def score(self, users: DataFrame, books: DataFrame) -> list[Row]:
        """Return the held-out `rmse` per `fit_no`. Cold-start ratings are excluded and flagged by `any_cold`."""
        vectors = users.withColumn("side", F.lit("user")).unionByName(
            books.withColumn("side", F.lit("book"))
        )
        block_vectors = vectors.join(self._routes, ["side", "id"]).selectExpr(
            "target AS block", "side", "id", "features"
        )
        block_ratings, block_vectors = (
            df.repartitionById(self._n_blocks, "block").groupBy("block")
            for df in (self._ratings, block_vectors)
        )
        problem = self._problem
        rmse = F.expr("sqrt(try_divide(sum(squares), sum(n_scored)))")
        errors = block_ratings.cogroup(block_vectors).applyInArrow(
            lambda left, right: _compute_block_errors(left, right, problem),
            _ERRORS_SCHEMA,
        )
        agg_exprs = F.bool_or("any_cold").alias("any_cold"), F.when(
            is_finite(rmse), rmse
        ).alias("rmse")
        return errors.groupBy("fit_no").agg(*agg_exprs).collect()


def _validate_folds(
    ratings: DataFrame, folds: list[int], grid: TuningGrid
) -> dict[tuple, float | None]:
    """Evaluate the given folds in one training run with its own scratch directory.

    Returns the RMSE keyed by iteration count, rank, regularisation value, cold-start policy and fold.
    """
    spark = ratings.sparkSession
    rmses = {}
    completed_iters = 0
    param_grid = list(product(grid.ranks, grid.reg_params))
    problem = SideBySide(
        tuple(
            LeastSquares(*params, left_out=fold)
            for fold in folds
            for params in param_grid
        )
    )
    training = ratings if len(folds) > 1 else ratings.filter(F.col("fold") != folds[0])
    with scratch_scope(spark), TrainingMatrix(
        training, problem
    ) as matrix, short_lived_shuffles(spark):
        held_out = _ValidationBlocks(ratings.filter(F.col("fold").isin(folds)), problem)
        books = random_books(matrix, [fit.rank for fit in problem.fits], grid.seed)
        for max_iter in sorted(set(grid.max_iters)):
            (users, books), completed_iters = (
                alternate(matrix, books, problem, max_iter - completed_iters),
                max_iter,
            )
            for row, policy in product(held_out.score(users, books), grid.cold_starts):
                if policy == "drop" or not row.any_cold:
                    fit = problem.fits[row.fit_no]
                    rmses[max_iter, fit.rank, fit.reg_param, policy, fit.left_out] = (
                        row.rmse
                    )
    return rmses


def cross_validate(fold_ratings: DataFrame, grid: TuningGrid) -> list[Trial]:
    """Return a trial for every combination in the grid, using ratings already assigned to folds.

    Held-out ratings whose user or book was not seen in training are skipped under `drop` and make the
    fold's RMSE undefined under `nan`.
    """
    spark, folds, rmses = fold_ratings.sparkSession, list(range(grid.n_folds)), {}
    estimated_cost = fold_ratings.count() * effort_of(
        len(folds) * len(grid.reg_params) * sum(grid.ranks)
    )
    # Wider vectors need smaller blocks. Once blocks outnumber cores, a shared run only adds shuffle overhead.
    use_shared_run = (
        estimated_cost
        <= RATINGS_PER_TASK.of(spark) * spark.sparkContext.defaultParallelism
    )
    for fold_batch in [folds] if use_shared_run else [[fold] for fold in folds]:
        rmses |= _validate_folds(
            as_triples(fold_ratings, "fold", "n"), fold_batch, grid
        )
    combinations = product(
        sorted(set(grid.max_iters)), grid.ranks, grid.reg_params, grid.cold_starts
    )
    return [
        Trial(
            FitSettings(rank, max_iter, reg_param, policy, grid.seed),
            tuple(
                rmses.get((max_iter, rank, reg_param, policy, fold)) for fold in folds
            ),
        )
        for max_iter, rank, reg_param, policy in combinations
    ]
