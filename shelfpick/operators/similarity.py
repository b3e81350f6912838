"""Nearest-neighbour users and books by cosine similarity, and user-based collaborative filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpick.functions.scoring import TopK
from shelfpick.functions.vectors import is_nonzero_vector
from shelfpick.operators.foldin import route_requests
from shelfpick.operators.joins import collect_in_chunks, lookup_join, top_n_per_group
from shelfpick.operators.ratings import get_latest_ratings, extract_ratings
from shelfpick.operators.search import (
    search_top_k_approximate,
    build_exact_search,
    repartition_queries,
)
from shelfpick.settings import LIST_LENGTH
from shelfpick.sources.models import FactorModel
from shelfpick.sources.scratch import materialize

DEFAULT_NEIGHBOURS = 10
DEFAULT_VOTERS = 20

# Size of one list entry (a three-field struct), measured in numeric values.
_VALUES_PER_NEIGHBOUR = 5


def find_nearest_neighbours(
    factors: DataFrame,
    rank: int,
    n: int = DEFAULT_NEIGHBOURS,
    recall: float | None = None,
) -> DataFrame:
    """Return the `n` nearest neighbours of each non-zero vector as `id`, `place`, `neighbour_id` and `cosine`.

    The search is exact unless a target `recall` is given.
    """
    targets = factors.filter(is_nonzero_vector("features"))
    queries = targets.select("id", F.col("features").alias("vector"))
    # Request one extra result because a vector normally matches itself.
    top = TopK(rank, n + 1, cosine=True)
    if recall is None:
        lists = build_exact_search(targets, top).top(
            repartition_queries(queries), "neighbour_id", "cosine"
        )
    else:
        lists = search_top_k_approximate(
            queries, targets, top, "neighbour_id", "cosine", recall=recall
        )
    neighbours_expr = f"slice(filter(arrays_zip(neighbour_id, cosine), match -> match.neighbour_id != id), 1, {n})"
    return lists.selectExpr("id", f"posexplode({neighbours_expr})").selectExpr(
        "id", "pos + 1 AS place", "col.*"
    )


def _sum_neighbour_ratings(
    members: DataFrame, ratings: DataFrame, key: str
) -> DataFrame:
    """Sum the ratings of each neighbour group's members into a `score` per group `key` and book."""
    rating_chunks = collect_in_chunks(
        ratings, "hdfs_user_id", F.struct("book_id", "rating"), "shelf"
    )
    group_ratings = lookup_join(
        repartition_queries(members, key), rating_chunks, "hdfs_user_id", like=members
    ).select(key, F.inline("shelf"))
    return group_ratings.groupBy(key, "book_id").agg(F.sum("rating").alias("score"))


def _contenders(members: DataFrame, ratings: DataFrame, n: int) -> DataFrame:
    """Compute the exact `score` of every book that could be in the top `n` of a neighbour group (`panel`).

    Ratings of heavy users (more than `n` books) are not exploded per group. A group's heavy users form
    a subgroup (`circle`), and each distinct subgroup is aggregated once. A book that the group's light
    users have not rated can only overtake books above it in the subgroup's ranking if they rated those
    negatively, which bounds how much of that ranking is needed.
    """
    agg_exprs = F.expr(f"count(*) > {n} AS long"), F.expr(
        "count_if(rating < 0) AS down"
    )
    user_stats = ratings.groupBy("hdfs_user_id").agg(*agg_exprs)
    members = materialize(
        lookup_join(members, materialize(user_stats, "shelves"), "hdfs_user_id"),
        "seats",
    )
    depth = n + (
        members.filter("NOT long")
        .groupBy("panel")
        .agg(F.sum("down").alias("n"))
        .agg(F.max("n"))
        .first()[0]
        or 0
    )
    groups = (
        members.filter("long")
        .groupBy("panel")
        .agg(F.sort_array(F.collect_list("hdfs_user_id")).alias("voters"))
    )
    subgroups = materialize(
        groups.groupBy("voters").agg(F.min("panel").alias("circle")), "circles"
    )
    groups = materialize(
        lookup_join(groups, subgroups, "voters").drop("voters"), "panels"
    )
    heavy_scores = _sum_neighbour_ratings(
        subgroups.select("circle", F.explode("voters").alias("hdfs_user_id")),
        ratings,
        "circle",
    )
    heavy_scores = materialize(
        heavy_scores.withColumnRenamed("score", "shared"), "shared"
    )
    top_heavy_scores = top_n_per_group(
        heavy_scores, ["circle"], [F.desc("shared"), "book_id"], depth
    ).drop("place")

    light_scores = _sum_neighbour_ratings(
        members.filter("NOT long"), ratings, "panel"
    ).join(groups, "panel", "left")
    light_candidates = lookup_join(
        light_scores, heavy_scores, ["circle", "book_id"], "left"
    )
    heavy_candidates = lookup_join(
        repartition_queries(groups, "panel"), top_heavy_scores, "circle", like=groups
    )
    combined = light_candidates.unionByName(
        heavy_candidates, allowMissingColumns=True
    ).groupBy("panel", "book_id")
    return combined.agg(
        F.expr("coalesce(max(score), 0) + coalesce(max(shared), 0) AS score")
    )


def recommend_from_neighbours(
    requests: DataFrame,
    events: DataFrame,
    id_map: DataFrame,
    model: FactorModel,
    n: int = LIST_LENGTH,
    n_neighbours: int = DEFAULT_VOTERS,
) -> DataFrame:
    """Recommend books to unknown users, ranked by the summed ratings of their nearest neighbours.

    Neighbours are the known users closest to the request's fold-in vector. Requests with the same neighbours
    share one aggregation, whose cost does not grow with the longest rating histories.
    """
    routed = route_requests(
        requests.select("request_id", "hdfs_user_id", "history"), model
    )
    search = build_exact_search(
        model.users.filter(is_nonzero_vector("features")),
        TopK(model.rank, n_neighbours, cosine=True),
    )
    groups = search.top(
        repartition_queries(
            routed.filter("route = 'foldin'").select("request_id", "vector")
        ),
        "voters",
    )
    groups = materialize(
        groups.select("request_id", F.sort_array("voters").alias("voters")), "voters"
    )
    distinct_groups = groups.groupBy("voters").agg(F.min("request_id").alias("panel"))
    members = distinct_groups.select("panel", F.explode("voters").alias("hdfs_user_id"))

    neighbours = id_map.join(
        members.select("hdfs_user_id").distinct(), "hdfs_user_id", "left_semi"
    )
    ratings = get_latest_ratings(
        lookup_join(extract_ratings(events), neighbours, "user_id"), "hdfs_user_id"
    ).filter("rating != 0")
    scores = _contenders(members, materialize(ratings, "votes"), n).filter("score > 0")
    lists = (
        top_n_per_group(scores, ["panel"], [F.desc("score"), "book_id"], n)
        .groupBy("panel")
        .agg(F.collect_list(F.struct("place", "book_id", "score")).alias("list"))
    )
    request_groups = lookup_join(groups, distinct_groups, "voters").drop("voters")
    recommendations = lookup_join(
        request_groups,
        materialize(lists, "lists"),
        "panel",
        width=_VALUES_PER_NEIGHBOUR * n,
    )
    return recommendations.select("request_id", F.inline("list"))
