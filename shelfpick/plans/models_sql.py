"""DuckDB reference queries that compute the exact results of the model plans."""

from shelfpick.plans.shared_sql import (
    CHECKED_MODELS_CTES,
    ERRORS_CTES,
    LIVE_MODEL_CTES,
    RATINGS_CTES,
)

PREDICTED_RATINGS = f"""
WITH {LIVE_MODEL_CTES}
SELECT user_id, book_id, list_dot_product(vector, book_vector) AS prediction,
    vector IS NULL AS cold_user, book_vector IS NULL AS cold_book
FROM (SELECT DISTINCT user_id, book_id FROM interactions WHERE user_id IS NOT NULL AND book_id IS NOT NULL)
LEFT JOIN readers USING (user_id) LEFT JOIN books USING (book_id)
"""

MODEL_RMSE = f"""
WITH {ERRORS_CTES}
SELECT count(error) AS n_scored, count(*) - count(error) AS n_dropped, sqrt(avg(error * error)) AS rmse FROM errors
"""

ERROR_BY_ACTIVITY = f"""
WITH {ERRORS_CTES},
banded AS (
    SELECT error,
        pow(10, floor(log10(count(*) OVER (PARTITION BY user_id) + 0.5)))::BIGINT AS user_band,
        pow(10, floor(log10(count(*) OVER (PARTITION BY book_id) + 0.5)))::BIGINT AS book_band
    FROM errors
)
SELECT user_band, book_band, count(*) AS n_scored, sqrt(avg(error * error)) AS rmse, avg(error) AS mean_error
FROM banded WHERE error IS NOT NULL
GROUP BY ALL
"""

MODEL_COVERAGE = f"""
WITH {LIVE_MODEL_CTES}
SELECT
    CASE WHEN user_id IS NULL OR book_id IS NULL OR is_read IS NULL OR isfinite(rating) IS NOT TRUE THEN 'incomplete'
        WHEN NOT is_read THEN 'unread'
        WHEN hdfs_user_id IS NULL THEN 'unmapped'
        WHEN vector IS NULL AND book_vector IS NULL THEN 'cold_both'
        WHEN vector IS NULL THEN 'cold_user'
        WHEN book_vector IS NULL THEN 'cold_book'
        ELSE 'scorable' END AS outcome,
    count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT book_id) AS n_books
FROM interactions
LEFT JOIN user_ids USING (user_id) LEFT JOIN users USING (hdfs_user_id) LEFT JOIN books USING (book_id)
GROUP BY outcome
"""

SAVED_MODEL_CHECK = f"WITH {CHECKED_MODELS_CTES} SELECT * FROM checked"

SAVED_MODEL_COMPARISON = f"""
WITH {RATINGS_CTES}, {CHECKED_MODELS_CTES},
scored AS (
    SELECT model_id, list_dot_product(vector, book_vector) - rating AS error
    FROM ratings JOIN user_ids USING (user_id) JOIN saved_users USING (hdfs_user_id)
    JOIN saved_books USING (model_id, book_id)
    QUALIFY count(DISTINCT model_id) OVER (PARTITION BY user_id, book_id) = (SELECT count(*) FROM loadable)
),
compared AS (
    SELECT model_id, count(error) AS n_scored, sqrt(avg(error * error)) AS rmse
    FROM saved_models LEFT JOIN scored USING (model_id)
    GROUP BY model_id
)
SELECT *, rmse IS NOT NULL AND row_number() OVER (ORDER BY rmse NULLS LAST, model_id) = 1 AS is_best FROM compared
"""

_BIAS_ITERATION_CTES = "".join(f""",
books_{iteration + 1} AS MATERIALIZED (
    SELECT book_id, count(*) AS n_ratings, sum(deviation - bias) / (count(*) + 10) AS bias
    FROM deviations JOIN users_{iteration} USING (user_id) GROUP BY book_id
),
users_{iteration + 1} AS MATERIALIZED (
    SELECT user_id, count(*) AS n_ratings, sum(deviation - bias) / (count(*) + 10) AS bias
    FROM deviations JOIN books_{iteration + 1} USING (book_id) GROUP BY user_id
)""" for iteration in range(10))

BIAS_BASELINE = f"""
WITH {RATINGS_CTES},
deviations AS MATERIALIZED (SELECT user_id, book_id, rating - avg(rating) OVER () AS deviation FROM ratings),
users_0 AS (SELECT DISTINCT user_id, 0::DOUBLE AS bias FROM ratings){_BIAS_ITERATION_CTES}
SELECT *, (SELECT avg(rating) FROM ratings) AS overall_mean
FROM (
    SELECT 'user' AS side, user_id AS id, n_ratings, bias FROM users_10
    UNION ALL SELECT 'book', book_id::VARCHAR, n_ratings, bias FROM books_10
)
"""

EXCHANGED_MODELS = f"""
WITH {CHECKED_MODELS_CTES}
SELECT model_id, side, id, id BETWEEN -2147483648 AND 2147483647 AS exported, if(exported, features, NULL) AS features,
    factor_rank, coalesce(param_map.user_col, 'user') AS user_col, coalesce(param_map.item_col, 'item') AS item_col,
    if(lower(param_map.cold_start) = 'drop', 'drop', 'nan') AS cold_start
FROM saved_vectors JOIN loadable USING (model_id)
"""
