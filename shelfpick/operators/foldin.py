"""Fold-in: estimate a cold-start user's vector as the rating-weighted sum of book vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpick.functions.vectors import is_nonzero_vector, weighted_sum
from shelfpick.operators.joins import lookup_join
from shelfpick.sources.models import FactorModel

# Sorting makes each book's entries adjacent, with its last finite rating at the end.
_SORTED_ENTRIES = """
    sort_array(transform(history, (entry, position) -> struct(
        entry.id AS book_id,
        if(abs(entry.rating) < double('inf'), position, NULL) AS position,
        if(abs(entry.rating) < double('inf'), entry.rating, NULL) AS rating)))
"""
_LAST_ENTRY_PER_BOOK = """
    filter(entries, (entry, i) -> entry.book_id IS NOT NULL AND NOT entry.book_id <=> get(entries, i + 1).book_id)
"""


def fold_in(
    entries: DataFrame,
    model: FactorModel,
    keys: list[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Aggregate entries (`book_id`, `rating`; unique per key and book) into one fold-in vector per key.

    `n_books` counts entries with both a rating and a book vector; `foldin` is null if there are none.
    `n_unknown_books` counts books missing from the model. See `lookup_join` for `like`.
    """
    aggregated = (
        lookup_join(entries, model.book_vectors("book_vector"), "book_id", "left", like)
        .groupBy(*keys)
        .agg(
            weighted_sum("rating", "book_vector", model.rank).alias("foldin"),
            F.expr(
                "count_if(rating IS NOT NULL AND book_vector IS NOT NULL) AS n_books"
            ),
            F.expr(
                "count_if(book_id IS NOT NULL AND book_vector IS NULL) AS n_unknown_books"
            ),
        )
    )
    return aggregated.withColumn("foldin", F.expr("if(n_books > 0, foldin, NULL)"))


def extract_history_book_ids(requests: DataFrame) -> DataFrame:
    """Return the `book_id` of every entry in the request histories."""
    return requests.select(F.explode("history.id").alias("book_id"))


def with_last_entries(requests: DataFrame) -> DataFrame:
    """Replace `history` with `entries`, sorted and deduplicated by `book_id`, keeping the last finite `rating`."""
    with_sorted_entries = requests.withColumn("entries", F.expr(_SORTED_ENTRIES))
    return with_sorted_entries.withColumn("entries", F.expr(_LAST_ENTRY_PER_BOOK)).drop(
        "history"
    )


def explode_history(requests: DataFrame) -> DataFrame:
    """Explode `history` to one row per `book_id` with its last finite `rating`, or a null entry if it has no books."""
    passthrough_cols = [name for name in requests.columns if name != "history"]
    with_sorted_entries = requests.withColumn("entries", F.expr(_SORTED_ENTRIES))
    return with_sorted_entries.select(
        *passthrough_cols, F.inline_outer(F.expr(_LAST_ENTRY_PER_BOOK))
    )


def fold_in_histories(
    requests: DataFrame, model: FactorModel, like: DataFrame | None = None
) -> DataFrame:
    """Replace the `history` of distinct requests with the `fold_in` output columns.

    Duplicate books use their last finite rating. Deduplication happens within each row, so history
    entries are not shuffled unless the catalogue is too large to broadcast. `like` is an optional
    DataFrame with the same histories that is cheaper to compute.
    """
    passthrough_cols = [name for name in requests.columns if name != "history"]
    return fold_in(
        explode_history(requests),
        model,
        passthrough_cols,
        extract_history_book_ids(requests if like is None else like),
    )


def route_requests(
    requests: DataFrame, model: FactorModel, *, fold_known: bool = False
) -> DataFrame:
    """Add a `route` and the query `vector` for candidate selection to each distinct request.

    The route is `known` if the user has a `stored` vector, `foldin` if the history yields a nonzero
    vector, and otherwise `no_signal`, with a null vector. Known users' histories are only
    folded in when `fold_known` is set.
    """
    with_user_vectors = lookup_join(
        requests, model.user_vectors("stored"), "hdfs_user_id", "left"
    )
    is_known = F.col("stored").isNotNull()
    if not fold_known:
        with_user_vectors = with_user_vectors.withColumn(
            "history", F.when(~is_known, F.col("history"))
        )
    has_signal = is_nonzero_vector("foldin")
    return fold_in_histories(with_user_vectors, model, requests).withColumns(
        {
            "route": F.when(is_known, "known")
            .when(has_signal, "foldin")
            .otherwise("no_signal"),
            "vector": F.when(is_known, F.col("stored").cast("array<double>")).when(
                has_signal, F.col("foldin")
            ),
        }
    )
