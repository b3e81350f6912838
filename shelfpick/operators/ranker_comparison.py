"""Compare rankers on the same candidates using hit counts on each user's held-out latest like."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfpick.functions.vectors import dot
from shelfpick.operators.candidates import CandidateSelector, explode_recommendations
from shelfpick.operators.joins import lookup_join
from shelfpick.operators.list_quality import CUTOFFS
from shelfpick.operators.ranking import Ranker, select_with_affinity_scale
from shelfpick.operators.ratings import (
    MIN_LIKED_RATING,
    get_liked_pairs,
    extract_ratings,
)
from shelfpick.session import cached, run_concurrently, create_local_df, get_parallelism
from shelfpick.sources.models import FactorModel
from shelfpick.sources.scratch import materialize

# Maps per-user candidate lists to `explode_recommendations` rows with a `ranker_score` (null if unscored).
Scorer = Callable[[DataFrame], DataFrame]

SELECTION_BASELINE = "selection"

_MAX_CONCURRENT_RANKERS = 3
# Number of candidates that a task can sort by user without spilling to disk.
_CANDIDATES_PER_TASK = 2_000_000


def hold_out_last_likes(
    events: DataFrame, id_map: DataFrame, model: FactorModel
) -> DataFrame:
    """Return the last-logged like (`user_id`, `hdfs_user_id`, `book_id`) of each user in the model who has one."""
    likes = extract_ratings(events).filter(F.col("rating") >= MIN_LIKED_RATING)
    latest_likes = likes.groupBy("user_id").agg(
        F.max_by("book_id", "interaction_id").alias("book_id")
    )
    model_users = id_map.join(model.user_vectors(), "hdfs_user_id", "left_semi")
    return model_users.join(latest_likes, "user_id").select(
        "user_id", "hdfs_user_id", "book_id"
    )


def make_popularity_scorer(events: DataFrame, held_out: DataFrame) -> Scorer:
    """Build a scorer that counts the distinct users who liked each book, excluding held-out likes."""
    votes = (
        get_liked_pairs(extract_ratings(events))
        .selectExpr("book_id", "1 AS vote")
        .union(held_out.selectExpr("book_id", "-1"))
    )
    like_counts = materialize(
        votes.groupBy("book_id").agg(F.sum("vote").alias("ranker_score")), "likers"
    )
    return lambda lists: lookup_join(
        explode_recommendations(lists), like_counts, "book_id", "left"
    ).fillna({"ranker_score": 0})


def make_model_scorer(model: FactorModel) -> Scorer:
    """Build a scorer that uses the predicted ratings of another factor model."""

    def score(lists: DataFrame) -> DataFrame:
        candidates = explode_recommendations(
            lists.join(model.user_vectors("taste"), "hdfs_user_id", "left")
        )
        with_vectors = lookup_join(
            candidates,
            model.book_vectors(),
            "book_id",
            "left",
            like=explode_recommendations(lists),
        )
        return with_vectors.withColumn(
            "ranker_score", dot("taste", "vector", model.rank)
        )

    return score


def make_ranker_scorer(ranker: Ranker) -> Scorer:
    """Build a scorer that uses the log-odds of the second-stage ranker."""
    log_odds = F.expr("prior + slope * score * scale") + ranker.place_weight * F.ln(
        "place"
    )
    return lambda lists: lookup_join(
        explode_recommendations(lists), ranker.book_terms, "book_id"
    ).withColumn("ranker_score", log_odds)


def _count_hits(
    lists: DataFrame, scorer: Scorer, cutoffs: tuple[int, ...]
) -> list[int]:
    """Count the held-out books ranked within each cutoff.

    A book's position is one plus the number of candidates that outrank it, so the lists need no reordering.
    """
    sort_key = F.struct("ranker_score", (-F.col("place")).alias("earliness"))
    held_out_key = F.max(F.when(F.col("book_id") == F.col("hidden_id"), sort_key)).over(
        Window.partitionBy("hdfs_user_id")
    )
    compared = scorer(lists).select(
        "hdfs_user_id", (sort_key > held_out_key).alias("is_ahead")
    )
    per_user = compared.groupBy("hdfs_user_id").agg(
        F.count_if("is_ahead").alias("n_ahead")
    )
    return list(
        per_user.agg(
            *(F.count_if(F.col("n_ahead") < cutoff) for cutoff in cutoffs)
        ).first()
    )


def evaluate_rankers(
    held_out: DataFrame,
    selector: CandidateSelector,
    scorers: Mapping[str, Scorer],
    cutoffs: tuple[int, ...] = CUTOFFS,
) -> DataFrame:
    """Report the held-out count, hit count and gain over `SELECTION_BASELINE` for each ranker and cutoff.

    Candidates are ranked by descending score, with nulls last and ties broken by selection order.
    """
    users = held_out.selectExpr("hdfs_user_id", "book_id AS hidden_id")
    users = users.join(selector.model.user_vectors(), "hdfs_user_id")
    spark = held_out.sparkSession
    n_held_out = held_out.count()
    n_tasks = max(
        get_parallelism(spark), n_held_out * selector.n // _CANDIDATES_PER_TASK + 1
    )
    lists = select_with_affinity_scale(users, selector).filter(
        "array_contains(book_ids, hidden_id)"
    )
    scorers = {
        SELECTION_BASELINE: lambda lists: explode_recommendations(lists).withColumn(
            "ranker_score", F.lit(0)
        ),
        **scorers,
    }
    # Repartition once for all rankers. Spark only reuses a cache's partitioning after it is materialized.
    with cached(lists.repartition(n_tasks, "hdfs_user_id")) as lists:
        lists.count()
        jobs = (
            partial(_count_hits, lists, scorer, cutoffs) for scorer in scorers.values()
        )
        hits = dict(
            zip(
                scorers, run_concurrently(spark, *jobs, at_once=_MAX_CONCURRENT_RANKERS)
            )
        )
    report = [
        (name, cutoff, n_held_out, n_hits, n_hits - baseline_hits)
        for name, counts in hits.items()
        for cutoff, n_hits, baseline_hits in zip(
            cutoffs, counts, hits[SELECTION_BASELINE]
        )
    ]
    return create_local_df(
        spark,
        report,
        "ranker string, cutoff int, n_hidden bigint, n_hits bigint, gain bigint",
    )
