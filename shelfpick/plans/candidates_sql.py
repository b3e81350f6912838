"""DuckDB reference queries that compute the exact results of the candidate plans."""

from shelfpick.plans.shared_sql import (
    BATCH_REQUESTS_CTE,
    CHECKED_MODELS_CTES,
    LIVE_MODEL_CTES,
    MESSAGES_CTES,
    RATINGS_CTES,
    READS_CTE,
    top_books_ctes,
    routed_requests_ctes,
    summed_vectors_ctes,
)

_ROUTED_CTES = f"{LIVE_MODEL_CTES}, {BATCH_REQUESTS_CTE}, {routed_requests_ctes()}"
_USER_LISTS_CTES = (
    f"{LIVE_MODEL_CTES}, {top_books_ctes('best', 'users', 'hdfs_user_id')}"
)


def _non_zero_vectors_cte(table: str) -> str:
    return f"""
directed AS (
    SELECT id, features::DOUBLE[] AS direction FROM {table} WHERE list_dot_product(direction, direction) > 0
)"""


def _nearest_neighbours_query(table: str, key: str) -> str:
    return f"""
WITH {_non_zero_vectors_cte(table)}
SELECT {key}, row_number() OVER (PARTITION BY {key} ORDER BY round(cosine, 9) DESC, neighbour_id)::INTEGER AS place,
    neighbour_id, cosine
FROM (
    SELECT one.id AS {key}, other.id AS neighbour_id, list_cosine_similarity(one.direction, other.direction) AS cosine
    FROM directed one JOIN directed other ON one.id != other.id
)
QUALIFY place <= 10
"""


DECODED_REQUESTS = f"""
WITH {MESSAGES_CTES}
SELECT message_id, request_key, hdfs_user_id IS NOT NULL AS is_valid, hdfs_user_id, len(history)::INTEGER AS n_entries,
    [entry.id FOR entry IN history IF entry.id IS NOT NULL AND entry.rating IS NOT NULL] AS book_ids
FROM messages
"""

REQUEST_ROUTES = f"""
WITH {_ROUTED_CTES},
unknown AS (SELECT request_id, count(DISTINCT book_id) AS n FROM entries ANTI JOIN books USING (book_id) GROUP BY ALL)
SELECT request_id, route, coalesce(len(history), 0)::INTEGER AS n_entries, coalesce(n_books, 0)::INTEGER AS n_used,
    coalesce(n, 0)::INTEGER AS n_unknown_books
FROM routed LEFT JOIN unknown USING (request_id)
"""

FOLDIN_VECTORS = f"""
WITH {_ROUTED_CTES}
SELECT request_id, (generate_subscripts(foldin, 1) - 1)::INTEGER AS dim, unnest(foldin) AS weight FROM sums
"""

SAMPLE_USER_CANDIDATES = f"""
WITH {LIVE_MODEL_CTES}, {top_books_ctes("best", "(FROM users WHERE hdfs_user_id = 2123)", "hdfs_user_id")}
SELECT hdfs_user_id, place, book_id, score FROM best
"""

KNOWN_USER_CANDIDATES = f"""
WITH {_USER_LISTS_CTES}
SELECT hdfs_user_id, place, book_id, score FROM best SEMI JOIN batch_requests USING (hdfs_user_id)
"""

BATCH_CANDIDATES = f"""
WITH {_ROUTED_CTES}, {top_books_ctes("best", "routed", "request_id")}
SELECT request_id, coalesce(place, 0) AS place, route, book_id, score FROM routed LEFT JOIN best USING (request_id)
"""

ALL_USER_CANDIDATES = f"""
WITH {_USER_LISTS_CTES},
ends AS (SELECT hdfs_user_id, max(score) AS best_score, min(score) AS last_score FROM best GROUP BY ALL)
SELECT hdfs_user_id, user_id, coalesce(book_ids, []) AS book_ids, best_score, last_score
FROM users LEFT JOIN user_ids USING (hdfs_user_id) LEFT JOIN best_lists USING (hdfs_user_id)
LEFT JOIN ends USING (hdfs_user_id)
"""

_UNREAD_SCORES_CTES = f"""{LIVE_MODEL_CTES}, {READS_CTE},
numbered_reads AS (SELECT hdfs_user_id, book_id FROM reads JOIN user_ids USING (user_id)),
unread AS (
    SELECT hdfs_user_id, book_id, list_dot_product(vector, book_vector) + 0 AS score
    FROM users JOIN books ON true ANTI JOIN numbered_reads USING (hdfs_user_id, book_id)
)"""

UNREAD_CANDIDATES = f"""
WITH {_UNREAD_SCORES_CTES}
SELECT hdfs_user_id, (SELECT count(*) FROM books) - count(book_id) AS n_excluded,
    coalesce(list(book_id ORDER BY score DESC, book_id) FILTER (book_id IS NOT NULL), [])[:1000] AS book_ids
FROM users LEFT JOIN unread USING (hdfs_user_id)
GROUP BY hdfs_user_id
"""

BOOK_AUDIENCES = f"""
WITH {_UNREAD_SCORES_CTES}
SELECT book_id,
    coalesce(list(hdfs_user_id ORDER BY score DESC, hdfs_user_id) FILTER (score IS NOT NULL), [])[:100]
        AS hdfs_user_ids,
    max(score) AS best_score
FROM books LEFT JOIN unread USING (book_id)
GROUP BY book_id
"""

COLD_USER_CANDIDATES = f"""
WITH {RATINGS_CTES}, {LIVE_MODEL_CTES},
histories AS (
    SELECT user_id, book_id, arg_max(rating, interaction_id) AS rating
    FROM ratings ANTI JOIN readers USING (user_id) GROUP BY ALL
),
{summed_vectors_ctes("histories JOIN books USING (book_id)", "user_id")},
{top_books_ctes("best", "(FROM sums WHERE has_signal)", "user_id", "foldin")}
SELECT user_id, coalesce(n_books, 0) AS n_books, coalesce(book_ids, []) AS book_ids
FROM (SELECT DISTINCT user_id FROM histories) LEFT JOIN sums USING (user_id) LEFT JOIN best_lists USING (user_id)
"""

FALLBACK_CANDIDATES = f"""
WITH {_ROUTED_CTES}, {READS_CTE},
unanswered AS (SELECT request_id FROM routed WHERE route = 'no_signal'),
offers AS (
    SELECT request_id, list(book_id ORDER BY n_readers DESC, book_id)[:1000] AS book_ids
    FROM unanswered JOIN reader_counts ON true ANTI JOIN entries USING (request_id, book_id)
    GROUP BY request_id
)
SELECT request_id, coalesce(book_ids, []) AS book_ids FROM unanswered LEFT JOIN offers USING (request_id)
"""

SIMILAR_USERS = _nearest_neighbours_query("user_factors", "hdfs_user_id")

SIMILAR_BOOKS = _nearest_neighbours_query("book_factors", "book_id")

SIMILAR_USER_CANDIDATES = f"""
WITH {_ROUTED_CTES}, {RATINGS_CTES}, {_non_zero_vectors_cte("user_factors")},
voters AS (
    SELECT request_id, id AS hdfs_user_id FROM routed JOIN directed ON route = 'foldin'
    QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY round(list_cosine_similarity(vector, direction), 9) DESC, id
    ) <= 20
),
votes AS (SELECT user_id, book_id, arg_max(rating, interaction_id) AS rating FROM ratings GROUP BY ALL)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY sum(rating) DESC, book_id)::INTEGER AS place,
    book_id, sum(rating) AS score
FROM voters JOIN user_ids USING (hdfs_user_id) JOIN votes USING (user_id)
GROUP BY request_id, book_id HAVING score > 0
QUALIFY place <= 1000
"""

CO_READ_BOOKS = f"""
WITH {READS_CTE}
SELECT one.book_id,
    row_number() OVER (PARTITION BY one.book_id ORDER BY count(*) DESC, other.book_id)::INTEGER AS place,
    other.book_id AS other_id, count(*) AS n_shared
FROM reads one JOIN reads other ON one.user_id = other.user_id AND one.book_id != other.book_id
GROUP BY one.book_id, other.book_id
QUALIFY place <= 10
"""

CANDIDATE_RECALL = f"""
WITH {_USER_LISTS_CTES}, {RATINGS_CTES},
likes AS (SELECT DISTINCT hdfs_user_id, book_id FROM ratings JOIN readers USING (user_id) WHERE rating >= 4),
found AS (
    SELECT hdfs_user_id, count(*) AS n_liked, count(place) AS n_hits, coalesce(sum(1 / log2(place + 1)), 0) AS gain
    FROM likes LEFT JOIN best USING (hdfs_user_id, book_id)
    GROUP BY hdfs_user_id
)
SELECT hdfs_user_id, n_liked, n_hits, n_hits / n_liked AS recall,
    gain / list_sum([1 / log2(place + 1) FOR place IN generate_series(1, least(n_liked, 1000))]) AS ndcg
FROM found
"""

FOLDIN_AGREEMENT = f"""
WITH {_ROUTED_CTES},
both_ways AS (SELECT * FROM routed WHERE route = 'known' AND has_signal),
{top_books_ctes("by_model", "both_ways", "request_id", "stored")},
{top_books_ctes("by_foldin", "both_ways", "request_id", "foldin")}
SELECT request_id, len(list_intersect(one.book_ids, other.book_ids))::INTEGER AS n_shared,
    len(list_intersect(one.book_ids[:10], other.book_ids[:10]))::INTEGER AS n_shared_top10,
    if(list_dot_product(stored, stored) > 0, list_cosine_similarity(stored, foldin), NULL) AS cosine
FROM both_ways JOIN by_model_lists one USING (request_id) JOIN by_foldin_lists other USING (request_id)
"""

CATALOGUE_EXPOSURE = f"""
WITH {_USER_LISTS_CTES}, {READS_CTE}
SELECT book_id, count(place) AS n_lists, min(place) AS best_place, coalesce(any_value(n_readers), 0) AS n_readers
FROM books LEFT JOIN best USING (book_id) LEFT JOIN reader_counts USING (book_id)
GROUP BY book_id
"""

CANDIDATE_CHURN = f"""
WITH {_USER_LISTS_CTES}, {CHECKED_MODELS_CTES},
newest AS (SELECT model_id FROM loadable ORDER BY saved_at DESC, model_id DESC LIMIT 1),
{top_books_ctes("fresh", "saved_users JOIN newest USING (model_id)", "hdfs_user_id", books="saved_books USING (model_id)")}
SELECT hdfs_user_id, (SELECT model_id FROM newest) AS model_id, count(best.place)::INTEGER AS n_kept,
    (count(*) - count(best.place))::INTEGER AS n_added,
    coalesce(bool_or(best.place = 1 AND fresh.place = 1), false) AS same_first
FROM fresh SEMI JOIN users USING (hdfs_user_id) LEFT JOIN best USING (hdfs_user_id, book_id)
GROUP BY hdfs_user_id
"""

SERVED_HIT_RATE = f"""
WITH {_ROUTED_CTES}, {top_books_ctes("best", "routed", "request_id")},
followed AS (
    SELECT updated_at::DATE AS read_date, book_id, request_id
    FROM (SELECT DISTINCT * FROM interactions WHERE is_read AND book_id IS NOT NULL)
    JOIN user_ids USING (user_id) JOIN requests USING (hdfs_user_id)
    WHERE requested_at BETWEEN updated_at - INTERVAL 24 HOURS AND updated_at
    QUALIFY row_number() OVER (PARTITION BY interaction_id ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT read_date, count(*) AS n_reads, count(place) AS n_hits
FROM followed LEFT JOIN best USING (request_id, book_id)
GROUP BY read_date
"""

UNLOGGED_REQUEST_RATINGS = f"""
WITH {MESSAGES_CTES}, {RATINGS_CTES},
latest AS (
    SELECT hdfs_user_id, entry.id AS book_id, entry.rating AS rating, message_id
    FROM (SELECT *, unnest(history) AS entry, generate_subscripts(history, 1) AS position FROM requests)
    WHERE entry.id IS NOT NULL AND isfinite(entry.rating)
    QUALIFY row_number() OVER (
        PARTITION BY hdfs_user_id, entry.id ORDER BY sent_at DESC, message_id DESC, position DESC
    ) = 1
)
SELECT user_id, book_id, rating, message_id
FROM latest JOIN user_ids USING (hdfs_user_id) ANTI JOIN ratings USING (user_id, book_id)
"""

CANDIDATE_REASONS = f"""
WITH {_ROUTED_CTES}, {top_books_ctes("best", "(FROM routed WHERE route = 'foldin')", "request_id")},
rated AS (
    SELECT request_id, book_id AS reason_id, rating, book_vector AS reason_vector
    FROM entries JOIN books USING (book_id) WHERE isfinite(rating)
    QUALIFY row_number() OVER (PARTITION BY request_id, book_id ORDER BY position DESC) = 1
),
strongest AS (
    SELECT request_id, book_id, reason_id, rating * list_dot_product(reason_vector, book_vector) AS contribution
    FROM best JOIN books USING (book_id) JOIN rated USING (request_id)
    WHERE reason_id != book_id AND contribution > 0
    QUALIFY row_number() OVER (PARTITION BY request_id, book_id ORDER BY contribution DESC, reason_id) = 1
)
SELECT request_id, place, book_id, score, reason_id, contribution
FROM best LEFT JOIN strongest USING (request_id, book_id)
"""

RANKER_COMPARISON = f"""
WITH {RATINGS_CTES}, {CHECKED_MODELS_CTES}, {_USER_LISTS_CTES},
likes AS (FROM ratings WHERE rating >= 4),
hidden AS (
    SELECT user_id, hdfs_user_id, arg_max(book_id, interaction_id) AS book_id
    FROM likes JOIN readers USING (user_id) GROUP BY ALL
),
likers AS (
    SELECT book_id, count(DISTINCT user_id) AS n FROM likes ANTI JOIN hidden USING (user_id, book_id) GROUP BY ALL
),
rankers AS (
    SELECT model_id::VARCHAR AS ranker, model_id FROM saved_models
    UNION ALL VALUES ('selection', NULL), ('popularity', NULL)
),
sound AS (
    SELECT model_id, side, id, features::DOUBLE[] AS vector FROM saved_vectors JOIN saved_models USING (model_id)
    WHERE len(features) = factor_rank AND len(list_filter(features, lambda x: isfinite(x))) = factor_rank
),
reordered AS (
    SELECT ranker, hdfs_user_id, book_id, row_number() OVER (
        PARTITION BY ranker, hdfs_user_id
        ORDER BY if(ranker = 'popularity', coalesce(n, 0), list_dot_product(u.vector, b.vector) + 0) DESC, place
    ) AS new_place
    FROM rankers JOIN best ON true LEFT JOIN likers USING (book_id)
    LEFT JOIN sound u ON u.model_id = rankers.model_id AND u.side = 'user' AND u.id = hdfs_user_id
    LEFT JOIN sound b ON b.model_id = rankers.model_id AND b.side = 'book' AND b.id = book_id
),
hits AS (
    SELECT ranker, cutoff, count(*) FILTER (new_place <= cutoff) AS n_hits
    FROM rankers JOIN (VALUES (1), (10), (100), (1000)) cutoffs(cutoff) ON true
    LEFT JOIN (FROM reordered SEMI JOIN hidden USING (hdfs_user_id, book_id)) USING (ranker)
    GROUP BY ranker, cutoff
)
SELECT ranker, cutoff, (SELECT count(*) FROM hidden) AS n_hidden, n_hits,
    n_hits - max(n_hits) FILTER (ranker = 'selection') OVER (PARTITION BY cutoff) AS gain
FROM hits
"""
