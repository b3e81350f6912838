"""Candidate generation for requests, users and books.

Candidates are the targets with the highest dot products, in descending order with ties broken by lowest
id. Books that the user has already rated remain eligible unless a function documents otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpick.functions.scoring import TopK
from shelfpick.functions.vectors import dot, is_nonzero_vector
from shelfpick.operators.foldin import fold_in, route_requests
from shelfpick.operators.joins import lookup_join
from shelfpick.operators.ratings import (
    get_latest_ratings,
    extract_ratings,
    count_readers_per_book,
    extract_reads,
    map_user_ids,
)
from shelfpick.operators.search import (
    BroadcastSearch,
    search_top_k_approximate,
    build_exact_search,
    repartition_queries,
    search_top_k_excluding,
)
from shelfpick.session import get_parallelism
from shelfpick.settings import LIST_LENGTH
from shelfpick.sources.models import FactorModel
from shelfpick.sources.scratch import materialize

AUDIENCE_SIZE = 100

# Maximum number of user-book pairs to score in one task.
_PAIRS_PER_TASK = 1 << 30


class CandidateSelector:
    """Selects the top `n` books from a model. Build it once and reuse it across batches."""

    def __init__(self, model: FactorModel, n: int = LIST_LENGTH):
        self.model, self.n = model, n
        self.search = build_exact_search(model.books, TopK(model.rank, n))

    def model_for(self, requests: DataFrame) -> FactorModel:
        """Return the model, or a subset of it covering all users and books referenced by the requests."""
        return self.model

    def answer(self, requests: DataFrame, scores: str | None = None) -> DataFrame:
        """Replace `history` with `route`, `book_ids` and an optional `scores` column. Expects distinct requests."""
        passthrough_cols = [name for name in requests.columns if name != "history"]
        routed = route_requests(requests, self.model_for(requests)).select(
            *passthrough_cols, "route", "vector"
        )
        return self.search.top(repartition_queries(routed), "book_ids", scores).drop(
            "vector"
        )

    def spread_users(self, users: DataFrame) -> DataFrame:
        """Repartition `users` (one row per model user) so work per task stays bounded as users and books grow."""
        if not isinstance(self.search, BroadcastSearch):
            return repartition_queries(users)
        n_users = self.model.users.count()
        n_books = self.model.books.count()
        return users.repartition(
            max(
                get_parallelism(users.sparkSession),
                n_users * n_books // _PAIRS_PER_TASK + 1,
            )
        )

    def for_users(
        self, users: DataFrame | None = None, scores: str | None = None
    ) -> DataFrame:
        """Recommend books for each given `hdfs_user_id` found in the model, or for all model users by default."""
        vectors = self.model.user_vectors()
        if users is None:
            vectors = self.spread_users(vectors)
        else:
            vectors = repartition_queries(
                vectors.join(
                    users.select("hdfs_user_id").distinct(), "hdfs_user_id", "left_semi"
                )
            )
        return self.search.top(vectors, "book_ids", scores).drop("vector")


def explode_recommendations(
    recommendations: DataFrame, *, keep_empty: bool = False
) -> DataFrame:
    """Explode `book_ids` and `scores` into one row per book with `place` (1-based rank), `book_id` and `score`.

    With `keep_empty`, an empty list produces one row with `place` 0.
    """
    passthrough_cols = [
        name for name in recommendations.columns if name not in ("book_ids", "scores")
    ]
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return recommendations.select(
        *passthrough_cols, "scores", explode("book_ids").alias("position", "book_id")
    ).selectExpr(
        *passthrough_cols,
        "coalesce(position + 1, 0) AS place",
        "book_id",
        "scores[position] AS score",
    )


def recommend_approximate(
    model: FactorModel, n: int = LIST_LENGTH, recall: float = 0.97
) -> DataFrame:
    """Return a full-length approximate top-`n` list per user, targeting `recall` and sorted by exact score."""
    results = search_top_k_approximate(
        model.user_vectors(),
        model.books,
        TopK(model.rank, n),
        "book_ids",
        recall=recall,
    )
    return results.drop("vector")


def recommend_unread(
    events: DataFrame, id_map: DataFrame, model: FactorModel, n: int = LIST_LENGTH
) -> DataFrame:
    """Recommend unread books for every user in the model. `n_excluded` counts the books excluded as already read."""
    reads = map_user_ids(extract_reads(events), id_map).withColumnRenamed(
        "book_id", "id"
    )
    results = search_top_k_excluding(
        model.user_vectors(),
        "hdfs_user_id",
        model.books,
        reads,
        TopK(model.rank, n),
        "book_ids",
    )
    return results.drop("vector")


def recommend_users_for_books(
    events: DataFrame, id_map: DataFrame, model: FactorModel, n: int = AUDIENCE_SIZE
) -> DataFrame:
    """For each book in the model, return the `n` users with the highest predicted rating who have not read it."""
    reads = map_user_ids(extract_reads(events), id_map).withColumnRenamed(
        "hdfs_user_id", "id"
    )
    top = TopK(model.rank, n)
    results = search_top_k_excluding(
        model.book_vectors(),
        "book_id",
        model.users,
        reads,
        top,
        "hdfs_user_ids",
        "scores",
    )
    return results.select(
        "book_id", "hdfs_user_ids", F.get("scores", 0).alias("best_score")
    )


def recommend_for_cold_users(
    events: DataFrame, id_map: DataFrame, selector: CandidateSelector
) -> DataFrame:
    """Recommend books for users who have ratings but no id mapping or vector, by folding in their latest ratings."""
    known_users = selector.model.under_text_ids(id_map).user_vectors().select("user_id")
    histories = get_latest_ratings(
        lookup_join(extract_ratings(events), known_users, "user_id", "left_anti")
    )
    vectors = fold_in(histories, selector.model, ["user_id"], like=events).select(
        "user_id",
        "n_books",
        F.when(is_nonzero_vector("foldin"), F.col("foldin")).alias("vector"),
    )
    return selector.search.top(repartition_queries(vectors), "book_ids").drop("vector")


def recommend_popular_fallback(
    requests: DataFrame, events: DataFrame, model: FactorModel, n: int = LIST_LENGTH
) -> DataFrame:
    """For requests with no query vector, return the `n` books with the most readers, excluding their history.

    All requests share one popularity ranking, limited to `n` plus the length of the longest history,
    so it is no larger than one request plus one response.
    """
    without_vector = route_requests(
        requests.select("request_id", "hdfs_user_id", "history"), model
    ).filter("vector IS NULL")
    fallback_requests = requests.join(without_vector, "request_id", "left_semi")
    fallback_requests = materialize(
        fallback_requests.selectExpr(
            "request_id", "coalesce(history.id, array()) AS named"
        ),
        "unanswered",
    )
    max_history_length = (
        fallback_requests.select(F.max(F.array_size("named"))).first()[0] or 0
    )
    ranking = (
        count_readers_per_book(events)
        .orderBy(F.desc("n_readers"), "book_id")
        .limit(n + max_history_length)
        .selectExpr("sort_array(collect_list(struct(-n_readers, book_id))).book_id")
    )
    candidates = F.slice(ranking.scalar(), 1, n + F.array_size("named"))
    return fallback_requests.select(
        "request_id",
        F.slice(F.array_except(candidates, "named"), 1, n).alias("book_ids"),
    )


def score_catalogue(history: DataFrame, model: FactorModel) -> DataFrame:
    """Score every book for a single user by folding in `history`, which has one `rating` per `book_id`."""
    zeros = F.array_repeat(F.lit(0.0), model.rank)
    user_vector = (
        fold_in(history, model, []).select(F.coalesce("foldin", zeros)).scalar()
    )
    return (
        model.book_vectors()
        .join(
            history.select("book_id", F.lit(True).alias("in_history")),
            "book_id",
            "left",
        )
        .fillna({"in_history": False})
        .withColumn("reader", user_vector)
        .select(
            "book_id", "in_history", dot("reader", "vector", model.rank).alias("score")
        )
    )
