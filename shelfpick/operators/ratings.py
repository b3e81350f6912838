"""Extract ratings and reads from shelf events, and split, merge and summarise ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpick.functions.scalars import deterministic_randint, is_finite
from shelfpick.operators.joins import latest_per_key, lookup_join
from shelfpick.settings import SEED, TuningGrid

USER_BOOK_KEY = ["user_id", "book_id"]
MIN_LIKED_RATING = 4.0

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def is_complete_event() -> Column:
    """Return whether a shelf event has a user, a book, a read flag and a finite rating. Never null."""
    has_required_fields = F.expr(
        "user_id IS NOT NULL AND book_id IS NOT NULL AND is_read IS NOT NULL AND rating IS NOT NULL"
    )
    return has_required_fields & is_finite(F.col("rating"))


def extract_ratings(events: DataFrame) -> DataFrame:
    """Return complete events for read books, keeping duplicates and zero (no stars) ratings."""
    return events.filter(is_complete_event() & F.col("is_read"))


def extract_reads(events: DataFrame) -> DataFrame:
    """Return the user-book pair of each read event regardless of rating, keeping duplicates."""
    return events.filter("is_read").select(*USER_BOOK_KEY).dropna()


def get_liked_pairs(ratings: DataFrame, user_col: str = "user_id") -> DataFrame:
    """Return the distinct user-book pairs rated `MIN_LIKED_RATING` or higher at least once."""
    return (
        ratings.filter(F.col("rating") >= MIN_LIKED_RATING)
        .select(user_col, "book_id")
        .distinct()
    )


def get_latest_ratings(ratings: DataFrame, user_col: str = "user_id") -> DataFrame:
    """Return the latest rating for each user-book pair, by arrival order."""
    return ratings.groupBy(user_col, "book_id").agg(
        F.max_by("rating", "interaction_id").alias("rating")
    )


def latest_events(events: DataFrame) -> DataFrame:
    """Return the latest event per user-book pair by timestamp, then arrival order. Null timestamps count as oldest."""
    return latest_per_key(events, USER_BOOK_KEY, ["updated_at", "interaction_id"])


def map_user_ids(df: DataFrame, id_map: DataFrame) -> DataFrame:
    """Replace `user_id` with `hdfs_user_id`, dropping rows of unmapped users."""
    return lookup_join(df, id_map, "user_id").drop("user_id")


def count_readers_per_book(events: DataFrame) -> DataFrame:
    """Count distinct readers per book, omitting books with no readers."""
    return (
        extract_reads(events)
        .groupBy("book_id")
        .agg(F.count_distinct("user_id").alias("n_readers"))
    )


def is_held_out(*keys: str, seed: int = SEED) -> Column:
    """Return a predicate that selects a deterministic, pseudo-random 20% of the keys."""
    return deterministic_randint(5, "hold-out", seed, *keys) == 0


def assign_splits(
    events: DataFrame, n_folds: int = TuningGrid.n_folds, seed: int = SEED
) -> DataFrame:
    """Deduplicate ratings and assign hold-out and fold labels deterministically from `interaction_id`."""
    return (
        extract_ratings(events)
        .select("interaction_id", *USER_BOOK_KEY, "rating")
        .distinct()
        .withColumn("held_out", is_held_out("interaction_id", seed=seed))
        .withColumn(
            "fold", deterministic_randint(n_folds, "fold", seed, "interaction_id")
        )
    )


def merge_with_reviews(events: DataFrame, reviews: DataFrame) -> DataFrame:
    """Merge shelf and review ratings into one rating per user-book pair and flag conflicts.

    The latest shelf rating takes precedence, falling back to the latest review rating (by `line_no`).
    """
    combined = (
        extract_ratings(events)
        .select(*USER_BOOK_KEY, "rating", "interaction_id")
        .unionByName(
            reviews.select(*USER_BOOK_KEY, "rating", "line_no"),
            allowMissingColumns=True,
        )
    )
    return (
        combined.groupBy(*USER_BOOK_KEY)
        .agg(
            F.max_by("rating", "interaction_id").alias("shelf_rating"),
            F.max_by("rating", "line_no").alias("review_rating"),
        )
        .withColumn("rating", F.coalesce("shelf_rating", "review_rating"))
        .withColumn(
            "disagree", F.expr("coalesce(shelf_rating != review_rating, false)")
        )
    )


def get_unlogged_request_ratings(
    requests: DataFrame, events: DataFrame, id_map: DataFrame
) -> DataFrame:
    """Return ratings from request histories for user-book pairs that have no rating in the event log.

    Keeps the latest valid entry per pair with its `message_id`. Unmapped users are dropped.
    """
    entries = requests.selectExpr(
        "hdfs_user_id",
        "sent_at",
        "message_id",
        "posexplode(history) AS (position, entry)",
    )
    valid_entries = entries.selectExpr(
        "* EXCEPT (entry)", "entry.id AS book_id", "entry.rating"
    ).filter("book_id IS NOT NULL")
    order_cols = ["sent_at", "message_id", "position"]
    latest = latest_per_key(
        valid_entries.filter(is_finite(F.col("rating"))),
        ["hdfs_user_id", "book_id"],
        order_cols,
    )
    mapped = lookup_join(latest, id_map, "hdfs_user_id", like=entries)
    unlogged = mapped.join(
        extract_ratings(events).select(*USER_BOOK_KEY).distinct(),
        USER_BOOK_KEY,
        "left_anti",
    )
    return unlogged.select(*USER_BOOK_KEY, "rating", "message_id")


def profile_books(events: DataFrame) -> DataFrame:
    """Compute counts, mean ratings with and without zeros, and the most active reader's share for each rated book."""
    per_reader = (
        extract_ratings(events)
        .groupBy(*USER_BOOK_KEY)
        .agg(
            F.count("*").alias("n"),
            F.expr("count_if(rating = 0) AS zeros"),
            F.sum("rating").alias("stars"),
        )
    )
    return per_reader.groupBy("book_id").agg(
        F.sum("n").alias("n_ratings"),
        F.count("*").alias("n_readers"),
        F.sum("zeros").alias("n_zero"),
        F.expr("sum(stars) / sum(n) AS mean_rating"),
        F.expr("try_divide(sum(stars), sum(n - zeros)) AS mean_stars"),
        F.expr("max(n) / sum(n) AS top_reader_share"),
    )


def compute_matrix_growth(events: DataFrame) -> DataFrame:
    """Compute cumulative month-end counts of ratings (exact) and distinct users, books and pairs (approximate).

    The log is scanned once and only HyperLogLog sketches are shuffled; the window processes one row per month.
    """
    keys_by_metric = {
        "n_users": ["user_id"],
        "n_books": ["book_id"],
        "n_pairs": USER_BOOK_KEY,
    }
    monthly = (
        extract_ratings(events)
        .filter("updated_at IS NOT NULL")
        .groupBy(F.trunc(F.to_date("updated_at"), "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_ratings"),
            *(
                F.hll_sketch_agg(F.xxhash64(*keys), _SKETCH_BITS).alias(name)
                for name, keys in keys_by_metric.items()
            ),
        )
    )
    cumulative_window = Window.orderBy("month_start")
    return monthly.select(
        "month_start",
        F.sum("n_ratings").over(cumulative_window).alias("n_ratings"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name).over(cumulative_window)).alias(
                name
            )
            for name in keys_by_metric
        ),
    )
