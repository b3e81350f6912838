"""Common table expressions (CTEs) shared by the plans' DuckDB reference queries.

The queries are deliberately simple and brute-force: they define the expected results that tests compare plans against.
"""

from __future__ import annotations

COMPLETE_EVENTS_CTE = """
complete AS (
    SELECT * FROM interactions
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND is_read IS NOT NULL AND isfinite(rating)
)"""

RATINGS_CTES = (
    f"{COMPLETE_EVENTS_CTE}, ratings AS (SELECT * FROM complete WHERE is_read)"
)

READS_CTE = """
reads AS (
    SELECT DISTINCT user_id, book_id FROM interactions WHERE is_read AND user_id IS NOT NULL AND book_id IS NOT NULL
),
reader_counts AS (SELECT book_id, count(*) AS n_readers FROM reads GROUP BY book_id)"""

LIVE_MODEL_CTES = """
users AS (SELECT id AS hdfs_user_id, features::DOUBLE[] AS vector FROM user_factors),
books AS (SELECT id AS book_id, features::DOUBLE[] AS book_vector FROM book_factors),
readers AS (SELECT * FROM user_ids JOIN users USING (hdfs_user_id))"""

ERRORS_CTES = f"""{RATINGS_CTES}, {LIVE_MODEL_CTES},
errors AS (
    SELECT ratings.*, list_dot_product(vector, book_vector) - rating AS error
    FROM ratings LEFT JOIN readers USING (user_id) LEFT JOIN books USING (book_id)
)"""

CHECKED_MODELS_CTES = """
saved_vectors AS (
    SELECT model_id, side, id, features, count(*) AS copies
    FROM (SELECT *, 'user' AS side FROM saved_user_factors UNION ALL SELECT *, 'book' FROM saved_book_factors)
    GROUP BY ALL
),
checked AS (
    SELECT model_id,
        count(*) FILTER (side = 'user') AS n_users,
        count(*) FILTER (side = 'book') AS n_books,
        count(id) FILTER (NOT coalesce(
            len(features) = factor_rank AND len(list_filter(features, lambda x: isfinite(x))) = factor_rank, false
        )) AS n_unsound,
        coalesce(sum(copies - 1), 0)::BIGINT AS n_repeats,
        n_users > 0 AND n_books > 0 AND n_unsound = 0 AS loadable
    FROM saved_models LEFT JOIN saved_vectors USING (model_id)
    GROUP BY model_id
),
loadable AS (SELECT saved_models.* FROM saved_models JOIN checked USING (model_id) WHERE checked.loadable),
saved_users AS (
    SELECT model_id, id AS hdfs_user_id, features::DOUBLE[] AS vector
    FROM saved_vectors JOIN loadable USING (model_id) WHERE side = 'user'
),
saved_books AS (
    SELECT model_id, id AS book_id, features::DOUBLE[] AS book_vector
    FROM saved_vectors JOIN loadable USING (model_id) WHERE side = 'book'
)"""

BATCH_REQUESTS_CTE = (
    "requests AS (SELECT DISTINCT ON (request_id) * FROM batch_requests)"
)

MESSAGES_CTES = """
message_texts AS (
    SELECT DISTINCT ON (message_id) *, coalesce(try(decode(msg_key)), 'NO_KEY') AS request_key,
        try_cast(try(decode(msg_value)) AS JSON) AS body
    FROM request_messages
),
messages AS (
    SELECT message_id, sent_at, msg_key, request_key,
        if(json_type(body, '$.userId') LIKE '%BIGINT' AND json_type(body, '$.history') = 'ARRAY',
            try_cast(body ->> '$.userId' AS BIGINT), NULL) AS hdfs_user_id,
        if(hdfs_user_id IS NULL, NULL, list_transform(json_extract(body, '$.history[*]'), lambda entry: {
            id: if(json_type(entry, '$.id') LIKE '%BIGINT', try_cast(entry ->> '$.id' AS BIGINT), NULL),
            rating: if(json_type(entry, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
                try_cast(entry ->> '$.rating' AS DOUBLE), NULL)
        })) AS history
    FROM message_texts
),
requests AS (SELECT *, message_id AS request_id FROM messages WHERE hdfs_user_id IS NOT NULL)"""


def parsed_lines_ctes(table: str) -> str:
    """Build the `lines` CTE (parsed fields, null where invalid) and its `rated_lines` subset."""
    return rf"""
lines AS (
    SELECT line_no, raw_line,
        if(json_type(body, '$.user_id') = 'VARCHAR', nullif(body ->> '$.user_id', ''), NULL) AS user_id,
        try_cast(regexp_extract(body ->> '$.book_id', '^[+-]?\d+$') AS BIGINT) AS book_id,
        if(json_type(body, '$.is_read') = 'BOOLEAN', (body ->> '$.is_read') = 'true', NULL) AS is_read,
        if(isfinite(try_cast(body ->> '$.rating' AS DOUBLE)), try_cast(body ->> '$.rating' AS DOUBLE), NULL) AS rating,
        try_cast(body ->> '$.date_updated' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at
    FROM (SELECT *, try_cast(raw_line AS JSON) AS body FROM {table})
),
rated_lines AS (SELECT * FROM lines WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating IS NOT NULL)"""


def summed_vectors_ctes(entries: str, key: str) -> str:
    """Build the `sums` CTE: the rating-weighted sum of `book_vector` and the entry count for each key."""
    return f"""
sums AS (
    SELECT {key}, list(weight ORDER BY dim) AS foldin, any_value(n_books) AS n_books, bool_or(weight != 0) AS has_signal
    FROM (
        SELECT {key}, dim, sum(rating * element) AS weight, count(*) AS n_books
        FROM (SELECT *, unnest(book_vector) AS element, generate_subscripts(book_vector, 1) AS dim FROM {entries})
        GROUP BY ALL
    )
    GROUP BY ALL
)"""


def routed_requests_ctes(
    requests: str = "requests",
    users: str = "users USING (hdfs_user_id)",
    books: str = "books USING (book_id)",
) -> str:
    """Build the `routed` CTE: each request with its stored and fold-in vectors, route and scoring `vector`."""
    return f"""
entries AS (
    SELECT * EXCLUDE (history, entry), entry.id AS book_id, entry.rating AS rating
    FROM (SELECT *, unnest(history) AS entry, generate_subscripts(history, 1) AS position FROM {requests})
),
used_entries AS (
    SELECT request_id, rating, book_vector FROM entries JOIN {books} WHERE isfinite(rating)
    QUALIFY row_number() OVER (PARTITION BY request_id, book_id ORDER BY position DESC) = 1
),
{summed_vectors_ctes("used_entries", "request_id")},
routed AS (
    SELECT * EXCLUDE (vector), vector AS stored,
        CASE WHEN vector IS NOT NULL THEN 'known' WHEN has_signal THEN 'foldin' ELSE 'no_signal' END AS route,
        coalesce(vector, if(has_signal, foldin, NULL)) AS vector
    FROM {requests} LEFT JOIN {users} LEFT JOIN sums USING (request_id)
)"""


def top_books_ctes(
    name: str,
    queries: str,
    key: str,
    vector: str = "vector",
    books: str = "books ON true",
) -> str:
    """Build CTEs for the top 1000 books per query: `<name>` (one row per book), `<name>_lists` (one list per query)."""
    return f"""
{name} AS (
    SELECT {key}, book_id, list_dot_product({vector}, book_vector) + 0 AS score,
        row_number() OVER (PARTITION BY {key} ORDER BY score DESC, book_id)::INTEGER AS place
    FROM {queries} JOIN {books}
    WHERE {vector} IS NOT NULL
    QUALIFY place <= 1000
),
{name}_lists AS (SELECT {key}, list(book_id ORDER BY place) AS book_ids FROM {name} GROUP BY ALL)"""
