"""DuckDB reference queries that compute the exact results of the preparation plans."""

from shelfpick.plans.shared_sql import (
    COMPLETE_EVENTS_CTE,
    RATINGS_CTES,
    parsed_lines_ctes,
)

FIRST_SEEN_USER_IDS = """
SELECT user_id, min(interaction_id) AS first_interaction_id,
    row_number() OVER (ORDER BY min(interaction_id)) - 1 AS user_no
FROM interactions WHERE is_read AND user_id IS NOT NULL
GROUP BY user_id
"""

BOOK_POSITIONS = """
WITH read AS (SELECT DISTINCT book_id FROM interactions WHERE is_read AND book_id IS NOT NULL)
SELECT coalesce(id, read.book_id) AS book_id,
    row_number() OVER (ORDER BY id NULLS LAST, read.book_id) - 1 AS positional_id,
    read.book_id IS NOT NULL AS was_read,
    id IS NOT NULL AS in_model,
    (SELECT count(*) FROM book_factors) AS n_model_books
FROM read FULL JOIN book_factors ON id = read.book_id
"""

REVIEW_RATINGS = f"WITH {parsed_lines_ctes('review_lines')} SELECT user_id, book_id, rating FROM rated_lines"

TRAINING_RATINGS = f"""
WITH {parsed_lines_ctes("interaction_lines")}
SELECT hdfs_user_id, book_id, rating FROM rated_lines JOIN user_ids USING (user_id) WHERE is_read
"""

UPSERTED_SHELF_STATE = f"""
WITH {COMPLETE_EVENTS_CTE}, {parsed_lines_ctes("interaction_lines")},
news AS (
    SELECT user_id, book_id, is_read, rating, updated_at, false AS from_export, interaction_id AS position FROM complete
    UNION ALL
    SELECT user_id, book_id, is_read, rating, updated_at, true, line_no FROM rated_lines WHERE is_read IS NOT NULL
)
SELECT user_id, book_id, is_read, rating, updated_at,
    CASE WHEN NOT from_export THEN 'kept'
        WHEN bool_and(from_export) OVER (PARTITION BY user_id, book_id) THEN 'inserted'
        ELSE 'updated' END AS outcome
FROM news
QUALIFY row_number() OVER (
    PARTITION BY user_id, book_id ORDER BY updated_at DESC NULLS LAST, from_export DESC, position DESC
) = 1
"""

MERGED_RATINGS = f"""
WITH {RATINGS_CTES}, {parsed_lines_ctes("review_lines")},
shelves AS (SELECT user_id, book_id, arg_max(rating, interaction_id) AS shelf_rating FROM ratings GROUP BY ALL),
reviews AS (SELECT user_id, book_id, arg_max(rating, line_no) AS review_rating FROM rated_lines GROUP BY ALL)
SELECT user_id, book_id, shelf_rating, review_rating, coalesce(shelf_rating, review_rating) AS rating,
    coalesce(shelf_rating != review_rating, false) AS disagree
FROM shelves FULL JOIN reviews USING (user_id, book_id)
"""

BOOK_RATING_PROFILE = f"""
WITH {RATINGS_CTES}
SELECT book_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_readers, count(*) FILTER (rating = 0) AS n_zero,
    avg(rating) AS mean_rating, avg(nullif(rating, 0)) AS mean_stars, max(by_reader) / count(*) AS top_reader_share
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, book_id) AS by_reader FROM ratings)
GROUP BY book_id
"""
