"""Second-stage ranking: a logistic regression that reranks each request's candidates.

Candidate selection predicts the rating a user would give a book if they read it, which favours rarely
read books. The ranker predicts whether they will read and like it, from the same score plus book
statistics from the event log. The score is used as `affinity`, normalised by the norm of the user's
vector, so stored and fold-in vectors are comparable.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfpick.functions.arrays import (
    top_k_indices,
    flatten_lists,
    from_matrix,
    take_columns,
)
from shelfpick.functions.scalars import deterministic_randint
from shelfpick.functions.vectors import norm
from shelfpick.operators.candidates import CandidateSelector, explode_recommendations
from shelfpick.operators.foldin import route_requests
from shelfpick.operators.joins import collect_in_chunks, lookup_join
from shelfpick.operators.ratings import (
    MIN_LIKED_RATING,
    USER_BOOK_KEY,
    is_held_out,
    get_liked_pairs,
    extract_ratings,
    map_user_ids,
)
from shelfpick.operators.search import repartition_queries
from shelfpick.session import fits_broadcast
from shelfpick.settings import SEED
from shelfpick.sources.models import FactorModel
from shelfpick.sources.scratch import materialize

# The feature vector is ln(selection position), the book features, and affinity times each affinity feature.
_BOOK_FEATURES = ("ln(1 + n_readers)", "(n_fans + 1) / (n_readers + 2)")
_AFFINITY_FEATURES = ("1D", "coalesce(try_divide(1D, book_norm), 0)")

NEGATIVE_STRIDE = 50

_RANKED_SCHEMA = (
    "book_ids array<bigint>, probabilities array<double>, selection_places array<int>"
)
_LISTS_PER_BATCH = 64


@dataclass(frozen=True)
class Ranker:
    """Fitted ranker coefficients. A candidate's log-odds are `prior + slope * affinity + place_weight * ln(place)`.

    `book_terms` holds `book_id`, `slope` and `prior` for every book in the model.
    """

    book_terms: DataFrame
    place_weight: float


def _compute_book_stats(events: DataFrame, model: FactorModel) -> DataFrame:
    counts = (
        extract_ratings(events)
        .groupBy(*USER_BOOK_KEY)
        .agg(F.max("rating").alias("rating"))
        .groupBy("book_id")
        .agg(
            F.count("*").alias("n_readers"),
            F.count_if(F.col("rating") >= MIN_LIKED_RATING).alias("n_fans"),
        )
    )
    books = model.book_vectors().select(
        "book_id", norm("vector", model.rank).alias("book_norm")
    )
    return books.join(counts, "book_id", "left").fillna({"n_readers": 0, "n_fans": 0})


def select_with_affinity_scale(
    queries: DataFrame, selector: CandidateSelector
) -> DataFrame:
    """Select candidate `book_ids` and `scores`, adding the `scale` that converts scores to affinities."""
    lists = selector.search.top(repartition_queries(queries), "book_ids", "scores")
    scale = F.coalesce(
        F.try_divide(F.lit(1.0), norm("vector", selector.model.rank)), F.lit(0.0)
    )
    return lists.withColumn("scale", scale).drop("vector")


def collect_liked_books(
    events: DataFrame, id_map: DataFrame, model: FactorModel
) -> DataFrame:
    """Return the `vector` and `liked` books of users in the model, splitting very long lists across rows."""
    likes = materialize(
        get_liked_pairs(map_user_ids(extract_ratings(events), id_map), "hdfs_user_id"),
        "likes",
    )
    chunks = collect_in_chunks(likes, "hdfs_user_id", F.col("book_id"), "liked")
    return lookup_join(chunks, model.user_vectors(), "hdfs_user_id", like=likes)


def _labelled_candidates(
    events: DataFrame,
    id_map: DataFrame,
    selector: CandidateSelector,
    stride: int,
    seed: int,
) -> DataFrame:
    return (
        explode_recommendations(
            select_with_affinity_scale(
                collect_liked_books(events, id_map, selector.model), selector
            )
        )
        .withColumn("label", F.array_contains("liked", F.col("book_id")))
        .where(
            F.col("label")
            | (
                deterministic_randint(
                    stride, "negative", seed, "hdfs_user_id", "book_id"
                )
                == 0
            )
        )
        .groupBy("hdfs_user_id", "book_id")
        .agg(
            F.expr("min(place) AS place"),
            F.expr("max(score * scale) AS affinity"),
            F.expr("bool_or(label) AS label"),
        )
    )


def _weighted_sum(features: tuple[str, ...], weights: list[float]) -> Column:
    return sum(
        weight * F.expr(feature)
        for feature, weight in zip(features, weights, strict=True)
    )


def train_ranker(
    events: DataFrame,
    id_map: DataFrame,
    selector: CandidateSelector,
    seed: int = SEED,
    negative_stride: int = NEGATIVE_STRIDE,
) -> Ranker:
    """Train a ranker to predict which candidates known users like.

    Labels come from 20% of the user-book pairs and book statistics from the rest, to prevent label
    leakage. If either class has no examples, the ranker preserves the selection order.

    Training uses all positives and a deterministic sample of one in `negative_stride` negatives,
    weighted to compensate for the downsampling. A stride of 1 keeps every row.
    """
    if negative_stride < 1:
        raise ValueError("negative_stride must be positive")
    in_label_split = is_held_out(*USER_BOOK_KEY, seed=seed)
    book_stats = materialize(
        _compute_book_stats(events.where(~in_label_split), selector.model),
        "book-figures",
    )
    candidates = _labelled_candidates(
        events.where(in_label_split), id_map, selector, negative_stride, seed
    )
    candidates = materialize(candidates, "examples")
    features = [
        "ln(place)",
        *_BOOK_FEATURES,
        *(f"affinity * {feature}" for feature in _AFFINITY_FEATURES),
    ]
    intercept, weights = 0.0, [0.0] * len(features)
    if candidates.selectExpr("min(label) != max(label)").first()[0]:
        examples = lookup_join(candidates, book_stats, "book_id").select(
            F.col("label").cast("double"),
            F.expr(f"if(label, 1D, {negative_stride}D) AS weight"),
            array_to_vector(F.array(*map(F.expr, features))).alias("features"),
        )
        lr_model = LogisticRegression(
            weightCol="weight", regParam=1e-5, maxIter=30
        ).fit(examples)
        intercept = lr_model.intercept
        weights = lr_model.coefficients.toArray().tolist()
    split = 1 + len(_BOOK_FEATURES)
    slope = _weighted_sum(_AFFINITY_FEATURES, weights[split:])
    prior = _weighted_sum(_BOOK_FEATURES, weights[1:split])
    return Ranker(
        book_stats.select(
            "book_id", slope.alias("slope"), (prior + intercept).alias("prior")
        ),
        weights[0],
    )


def _rerank_lists(
    lists: DataFrame,
    passthrough_cols: list[str],
    place_weight: float,
    get_terms: Callable,
) -> DataFrame:
    """Rerank equal-length candidate lists. `get_terms` returns the slopes and priors of the books in a batch."""

    def rerank_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        flat_arrays = (
            flatten_lists(chunk["book_ids"]),
            flatten_lists(chunk["scores"]),
            *get_terms(chunk),
        )
        book_ids, scores, slopes, priors = (
            values.reshape(chunk.num_rows, -1) for values in flat_arrays
        )
        affinities = np.nan_to_num(scores * chunk["scale"].to_numpy()[:, None])
        log_odds = (
            priors
            + slopes * affinities
            + place_weight * np.log1p(np.arange(book_ids.shape[1]))
        )
        order = top_k_indices(log_odds, book_ids.shape[1])
        ranked = {
            "book_ids": from_matrix(take_columns(book_ids, order)),
            "probabilities": from_matrix(
                1 / (1 + np.exp(-take_columns(log_odds, order)))
            ),
            "selection_places": from_matrix(order.astype(np.int32) + 1),
        }
        return pa.record_batch(
            {name: chunk[name] for name in passthrough_cols} | ranked
        )

    def rerank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _LISTS_PER_BATCH):
                yield rerank_chunk(batch.slice(start, _LISTS_PER_BATCH))

    return lists.mapInArrow(
        rerank_batches,
        StructType(
            [
                *lists.select(*passthrough_cols).schema,
                *StructType.fromDDL(_RANKED_SCHEMA),
            ]
        ),
    )


def rank_requests(
    requests: DataFrame, selector: CandidateSelector, ranker: Ranker
) -> DataFrame:
    """Rank the candidates of distinct requests, replacing `history` with `route` and all selected `book_ids`.

    Books are sorted by descending `probabilities` of being read and liked. `selection_places` holds their
    first-stage positions, which also break ties. Requests without a query vector have no candidates and are dropped.
    """
    spark = requests.sparkSession
    term_cols = ("slope", "prior")
    passthrough_cols = [
        *(name for name in requests.columns if name != "history"),
        "route",
    ]
    routed = route_requests(requests, selector.model).where("vector IS NOT NULL")
    lists = select_with_affinity_scale(
        routed.select(*passthrough_cols, "vector"), selector
    )

    if fits_broadcast(spark, ranker.book_terms.count(), len(term_cols)):
        terms = spark.sparkContext.broadcast(
            ranker.book_terms.toArrow().to_pandas().set_index("book_id")
        )

        def look_up_terms(chunk: pa.RecordBatch) -> list[np.ndarray]:
            row_indices = terms.value.index.get_indexer(
                flatten_lists(chunk["book_ids"])
            )
            return [
                terms.value[name].to_numpy().take(row_indices) for name in term_cols
            ]

        return _rerank_lists(
            lists, passthrough_cols, ranker.place_weight, look_up_terms
        )

    candidates = explode_recommendations(
        lists.select("request_id", "book_ids", "scores")
    )
    terms = (
        lookup_join(candidates, ranker.book_terms, "book_id")
        .groupBy("request_id")
        .agg(F.sort_array(F.collect_list(F.struct("place", *term_cols))).alias("terms"))
        .select("request_id", "terms.slope", "terms.prior")
    )
    with_terms = lists.join(terms.hint("merge"), "request_id")
    return _rerank_lists(
        with_terms,
        passthrough_cols,
        ranker.place_weight,
        lambda chunk: [flatten_lists(chunk[name]) for name in term_cols],
    )
