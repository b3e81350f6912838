"""DuckDB reference queries for the exact final results of the streaming plans."""

from shelfpick.plans.shared_sql import (
    CHECKED_MODELS_CTES,
    COMPLETE_EVENTS_CTE,
    ERRORS_CTES,
    LIVE_MODEL_CTES,
    MESSAGES_CTES,
    RATINGS_CTES,
    top_books_ctes,
    routed_requests_ctes,
    summed_vectors_ctes,
)

_RESPONSES_CTES = f"""{LIVE_MODEL_CTES}, {MESSAGES_CTES}, {routed_requests_ctes()}, {top_books_ctes("best", "routed", "request_id")},
answers AS (
    SELECT * REPLACE (coalesce(book_ids, []) AS book_ids) FROM routed LEFT JOIN best_lists USING (request_id)
)"""

_IS_LATEST = "row_number() OVER (PARTITION BY user_id, book_id ORDER BY updated_at DESC NULLS LAST, interaction_id DESC) = 1"

SERVED_CANDIDATES = f"WITH {_RESPONSES_CTES} SELECT message_id, request_key, hdfs_user_id, route, book_ids FROM answers"

PUBLISHED_REPLIES = f"""
WITH {_RESPONSES_CTES}
SELECT message_id, 'candidate-selection' AS topic, request_key AS reply_key,
    json_object('userId', hdfs_user_id, 'candidates', book_ids)::VARCHAR AS reply_value
FROM answers
"""

LATEST_CANDIDATES = f"""
WITH {_RESPONSES_CTES}
SELECT hdfs_user_id, count(*) OVER (PARTITION BY hdfs_user_id) AS n_requests, message_id, route, book_ids
FROM answers
QUALIFY row_number() OVER (PARTITION BY hdfs_user_id ORDER BY sent_at DESC, message_id DESC) = 1
"""

CANDIDATES_ACROSS_MODELS = f"""
WITH {MESSAGES_CTES}, {CHECKED_MODELS_CTES},
assigned AS (
    SELECT requests.*, model_id FROM requests LEFT JOIN loadable ON saved_at <= sent_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY saved_at DESC, model_id DESC) = 1
),
{routed_requests_ctes("assigned", "saved_users USING (model_id, hdfs_user_id)", "saved_books USING (model_id, book_id)")},
{top_books_ctes("best", "routed", "request_id", books="saved_books USING (model_id)")}
SELECT message_id, model_id, coalesce(book_ids, []) AS book_ids FROM assigned LEFT JOIN best_lists USING (request_id)
"""

HOURLY_REQUEST_COUNTS = f"""
WITH {LIVE_MODEL_CTES}, {MESSAGES_CTES}
SELECT date_trunc('hour', sent_at) AS hour_start, count(vector) AS n_known,
    count(hdfs_user_id) - count(vector) AS n_unknown, count(*) - count(hdfs_user_id) AS n_invalid,
    count(*) - count(msg_key) AS n_no_key, count(DISTINCT hdfs_user_id) AS n_users
FROM messages LEFT JOIN users USING (hdfs_user_id)
GROUP BY hour_start
"""

WINDOW_ERRORS = f"""
WITH {ERRORS_CTES}
SELECT updated_at::DATE - days_back::INTEGER AS window_start, count(error) AS n_scored,
    count(*) - count(error) AS n_cold, sqrt(avg(error * error)) AS rmse
FROM (SELECT DISTINCT * FROM errors WHERE updated_at IS NOT NULL), range(7) AS windows(days_back)
GROUP BY window_start
"""

CURRENT_RATINGS = f"""
WITH {COMPLETE_EVENTS_CTE}
SELECT user_id, book_id, interaction_id, rating, updated_at FROM complete QUALIFY {_IS_LATEST} AND is_read
"""

CURRENT_FOLDIN_VECTORS = f"""
WITH {RATINGS_CTES}, {LIVE_MODEL_CTES},
histories AS (SELECT * FROM ratings JOIN books USING (book_id) QUALIFY {_IS_LATEST}),
{summed_vectors_ctes("histories", "user_id")}
SELECT user_id, (generate_subscripts(foldin, 1) - 1)::INTEGER AS dim, unnest(foldin) AS weight, n_books FROM sums
"""

DRAINED_LINES = r"""
WITH envelopes AS (
    SELECT DISTINCT ON (record_id) try_cast(try(decode(msg_value)) AS JSON) AS body
    FROM topic_records WHERE topic = 'connect-test'
)
SELECT body ->> '$.payload' AS raw_line FROM envelopes
WHERE json_type(body, '$.payload') = 'VARCHAR' AND NOT regexp_matches(raw_line, '[\r\n]')
"""

MIRRORED_RECORDS = """
SELECT DISTINCT record_id, CASE cluster_name WHEN 'A' THEN 'B' WHEN 'B' THEN 'A' END AS target_cluster,
    cluster_name || '.' || topic_records.topic AS topic, msg_key, msg_value, sent_at
FROM topic_records
WHERE NOT starts_with(topic_records.topic, target_cluster || '.')
"""
