"""Quality metrics for candidate lists. Lists are evaluated in the task that generates them to avoid shuffling them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpick.functions.scalars import timestamp_ntz_literal
from shelfpick.functions.vectors import cosine, is_nonzero_vector
from shelfpick.operators.candidates import CandidateSelector
from shelfpick.operators.foldin import route_requests
from shelfpick.operators.joins import asof_join, collect_in_chunks, lookup_join
from shelfpick.operators.ranking import collect_liked_books, rank_requests, train_ranker
from shelfpick.operators.ratings import (
    USER_BOOK_KEY,
    is_held_out,
    count_readers_per_book,
    map_user_ids,
)
from shelfpick.operators.search import repartition_queries
from shelfpick.settings import SEED
from shelfpick.sources.scratch import materialize
from shelfpick.sources.tables import HISTORY_TYPE

ATTRIBUTION_WINDOW = timedelta(hours=24)
CUTOFFS = (1, 10, 100, 1000)


def _n_common(left: Column | str, right: Column | str) -> Column:
    return F.array_size(F.array_intersect(left, right))


def _discounted_gain(ranks: Column | str) -> Column:
    return F.aggregate(ranks, F.lit(0.0), lambda acc, rank: acc + 1 / F.log2(rank + 1))


def recall_of_liked_books(
    events: DataFrame, id_map: DataFrame, selector: CandidateSelector
) -> DataFrame:
    """Compute candidate list hits, recall and NDCG for each user in the model with at least one liked book."""
    candidates = selector.search.top(
        repartition_queries(collect_liked_books(events, id_map, selector.model)),
        "book_ids",
    )
    hits = candidates.selectExpr(
        "hdfs_user_id",
        "array_size(liked) AS n_liked",
        "array_remove(transform(liked, book -> array_position(book_ids, book)), 0L) AS places",
    )
    totals = hits.groupBy("hdfs_user_id").agg(
        F.sum("n_liked").alias("n_liked"),
        F.sum(F.array_size("places")).alias("n_hits"),
        F.sum(_discounted_gain("places")).alias("gain"),
    )
    ideal_dcg = _discounted_gain(
        F.sequence(F.lit(1), F.least("n_liked", F.lit(selector.n)))
    )
    return totals.withColumns(
        {"recall": F.expr("n_hits / n_liked"), "ndcg": F.col("gain") / ideal_dcg}
    ).drop("gain")


def evaluate_ranking_gain(
    events: DataFrame,
    id_map: DataFrame,
    selector: CandidateSelector,
    cutoffs: tuple[int, ...] = CUTOFFS,
    seed: int = SEED,
) -> DataFrame:
    """Count the held-out likes retrieved within each cutoff, before and after second-stage ranking.

    20% of user-book pairs are held out from ranker training. `n_hidden` counts their likes by users in the model.
    """
    is_holdout = is_held_out(*USER_BOOK_KEY, seed=seed + 1)
    ranker = train_ranker(events.filter(~is_holdout), id_map, selector, seed)
    holdout_likes = collect_liked_books(
        events.filter(is_holdout), id_map, selector.model
    )
    requests = materialize(
        holdout_likes.drop("vector").withColumn(
            "request_id", F.monotonically_increasing_id()
        ),
        "requests",
    )
    ranked = rank_requests(
        requests.withColumn("history", F.lit(None).cast(HISTORY_TYPE)), selector, ranker
    )
    liked_ranks = (
        ranked.select("*", F.explode("liked").alias("book_id"))
        .selectExpr(
            "int(nullif(array_position(book_ids, book_id), 0)) AS place",
            "selection_places",
        )
        .selectExpr("place", "selection_places[place - 1] AS selection_place")
    )
    return (
        liked_ranks.withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .groupBy("cutoff")
        .agg(
            F.count("*").alias("n_hidden"),
            F.expr("count_if(selection_place <= cutoff) AS n_by_selection"),
            F.expr("count_if(place <= cutoff) AS n_by_ranking"),
        )
    )


def evaluate_foldin_agreement(
    requests: DataFrame, selector: CandidateSelector
) -> DataFrame:
    """Compare the stored and fold-in vectors and their candidates for each known-user request with a nonzero fold-in."""
    model, search = selector.model, selector.search
    routed = route_requests(
        requests.select("request_id", "hdfs_user_id", "history"), model, fold_known=True
    )
    vectors = routed.filter(
        F.col("stored").isNotNull() & is_nonzero_vector("foldin")
    ).select("request_id", "stored", "foldin")
    candidates = search.top(
        search.top(repartition_queries(vectors), "by_model", vector="stored"),
        "by_foldin",
        vector="foldin",
    )
    return candidates.select(
        "request_id",
        _n_common("by_model", "by_foldin").alias("n_shared"),
        _n_common(F.slice("by_model", 1, 10), F.slice("by_foldin", 1, 10)).alias(
            "n_shared_top10"
        ),
        cosine("stored", "foldin", model.rank).alias("cosine"),
    )


def compute_book_exposure(events: DataFrame, selector: CandidateSelector) -> DataFrame:
    """Return the candidate list count, best rank and reader count for each book in the model."""
    exposure = (
        selector.for_users()
        .select(F.posexplode("book_ids").alias("position", "book_id"))
        .groupBy("book_id")
        .agg(F.count("*").alias("n_lists"), (F.min("position") + 1).alias("best_place"))
    )
    return (
        selector.model.books.selectExpr("id AS book_id")
        .join(exposure, "book_id", "left")
        .join(count_readers_per_book(events), "book_id", "left")
        .fillna({"n_lists": 0, "n_readers": 0})
    )


def compute_recommendation_churn(
    old_selector: CandidateSelector, new_selector: CandidateSelector
) -> DataFrame:
    """Count retained and added books for each user in both models, and flag whether the top book is unchanged."""
    vectors = repartition_queries(
        old_selector.model.user_vectors("old").join(
            new_selector.model.user_vectors("new"), "hdfs_user_id"
        )
    )
    candidates = new_selector.search.top(
        old_selector.search.top(vectors, "before", vector="old"), "after", vector="new"
    )
    return candidates.withColumn("n_kept", _n_common("before", "after")).selectExpr(
        "hdfs_user_id",
        "n_kept",
        "array_size(after) - n_kept AS n_added",
        "coalesce(get(before, 0) = get(after, 0), false) AS same_first",
    )


def daily_hit_rate(
    requests: DataFrame,
    events: DataFrame,
    id_map: DataFrame,
    selector: CandidateSelector,
    window: timedelta = ATTRIBUTION_WINDOW,
) -> DataFrame:
    """Count daily reads within `window` after a request, and the hits whose book was in its candidate list.

    Each read is attributed to the user's latest preceding request. Candidates are only generated for those requests.
    """
    request_times = requests.selectExpr(
        "request_id", "hdfs_user_id", "requested_at AS time"
    )
    min_time, max_time = (
        timestamp_ntz_literal(time)
        for time in request_times.selectExpr("min(time)", "max(time)").first()
    )
    reads_in_range = events.filter("is_read AND book_id IS NOT NULL").filter(
        F.col("updated_at").between(min_time, max_time + window)
    )
    reads = (
        map_user_ids(reads_in_range, id_map)
        .selectExpr("interaction_id", "hdfs_user_id", "book_id", "updated_at AS time")
        .distinct()
        .groupBy("hdfs_user_id", "book_id", "time")
        .agg(F.count("*").alias("n"))
    )
    attributed_reads = (
        asof_join(
            materialize(reads, "reads"),
            request_times,
            "hdfs_user_id",
            "time",
            "request_id",
            window,
        )
        .groupBy("request_id", "book_id", F.to_date("time").alias("read_date"))
        .agg(F.sum("n").alias("n"))
    )
    attributed_reads = materialize(attributed_reads, "followed")
    chunks = collect_in_chunks(
        attributed_reads, "request_id", F.struct("book_id", "read_date", "n"), "reads"
    )
    matched_requests = requests.select("request_id", "hdfs_user_id", "history").join(
        attributed_reads.select("request_id").distinct(), "request_id", "left_semi"
    )
    vectors = route_requests(matched_requests, selector.model).select(
        "request_id", "vector"
    )
    return (
        selector.search.top(
            repartition_queries(
                lookup_join(chunks, vectors, "request_id", like=attributed_reads)
            ),
            "book_ids",
        )
        .select("book_ids", F.inline("reads"))
        .groupBy("read_date")
        .agg(
            F.sum("n").alias("n_reads"),
            F.expr("sum(if(array_contains(book_ids, book_id), n, 0)) AS n_hits"),
        )
    )
