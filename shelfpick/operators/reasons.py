"""Explain fold-in recommendations by decomposing each score into one contribution per book in the user's history."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpick.functions.arrays import list_lengths, run_start_offsets, to_matrix
from shelfpick.functions.scoring import Matches, Targets
from shelfpick.operators.candidates import CandidateSelector, explode_recommendations
from shelfpick.operators.foldin import (
    explode_history,
    extract_history_book_ids,
    route_requests,
    with_last_entries,
)
from shelfpick.operators.joins import lookup_join
from shelfpick.operators.search import BroadcastSearch, repartition_queries
from shelfpick.sources.scratch import materialize

_REASONS_SCHEMA = "request_id bigint, place int, book_id bigint, score double, reason_id bigint, contribution double"
_ENTRY_BATCH_SIZE = 64


def _find_top_contributions(
    book_ids: np.ndarray,
    vectors: np.ndarray,
    entry_ids: np.ndarray,
    ratings: np.ndarray,
    entry_vectors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the id and contribution of the top history entry for each candidate of one request.

    Entries must be sorted by ascending id. Products are summed one dimension at a time so that
    identical vectors tie exactly.
    """
    reason_ids = np.zeros_like(book_ids)
    contributions = np.zeros(len(book_ids))
    vectors_t = vectors.T.copy()
    for start in range(0, len(entry_ids), _ENTRY_BATCH_SIZE):
        batch = slice(start, start + _ENTRY_BATCH_SIZE)
        terms = ratings[batch, None] * sum(
            map(np.outer, entry_vectors[batch].T, vectors_t)
        )
        terms[entry_ids[batch, None] == book_ids] = 0
        improved = terms.max(axis=0) > contributions
        reason_ids[improved], contributions[improved] = (
            entry_ids[batch][terms.argmax(axis=0)][improved],
            terms.max(axis=0)[improved],
        )
    return reason_ids, contributions


def _build_reason_columns(
    reason_ids: np.ndarray, contributions: np.ndarray
) -> dict[str, pa.Array]:
    return {
        "reason_id": pa.array(reason_ids, mask=contributions == 0),
        "contribution": pa.array(contributions, mask=contributions == 0),
    }


def _explain_matches(
    requests: pa.RecordBatch, found: Matches, catalogue: Targets
) -> pa.RecordBatch:
    entries = pc.list_flatten(requests["entries"])
    end_offsets = np.cumsum(list_lengths(requests["entries"]))
    histories = (
        np.split(entries.field(name).to_numpy(), end_offsets)
        for name in ("book_id", "rating")
    )
    reason_ids = np.zeros_like(found.ids)
    contributions = np.zeros(len(found.ids))
    for (start, stop), entry_ids, ratings in zip(
        pairwise(np.r_[0, np.cumsum(found.lengths)]), *histories
    ):
        book_ids, (matched, vectors) = found.ids[start:stop], catalogue.look_up(
            entry_ids
        )
        top_reasons = _find_top_contributions(
            book_ids,
            catalogue.look_up(book_ids)[1],
            entry_ids[matched],
            ratings[matched],
            vectors,
        )
        reason_ids[start:stop], contributions[start:stop] = top_reasons
    request_indices = np.repeat(np.arange(len(requests)), found.lengths)
    positions = (
        np.arange(len(request_indices))
        - run_start_offsets(found.lengths)[request_indices]
        + 1
    ).astype(np.int32)
    candidate_cols = {
        "request_id": requests["request_id"].take(request_indices),
        "place": positions,
        "book_id": found.ids,
    }
    return pa.record_batch(
        candidate_cols
        | {"score": found.scores}
        | _build_reason_columns(reason_ids, contributions)
    )


def _explain_with_broadcast(
    unknown: DataFrame, selector: CandidateSelector
) -> DataFrame:
    """Select and explain candidates in the same task using the broadcast catalogue, to avoid shuffling them."""
    routed = route_requests(unknown, selector.model_for(unknown)).filter(
        "vector IS NOT NULL"
    )
    histories = with_last_entries(unknown).selectExpr(
        "request_id AS rated_in",
        "filter(entries, entry -> entry.rating IS NOT NULL) AS entries",
    )
    queries = routed.join(histories, F.expr("request_id <=> rated_in")).select(
        "request_id", "vector", "entries"
    )
    return selector.search.map_matches(
        repartition_queries(queries), _explain_matches, _REASONS_SCHEMA
    )


def _explain_request(candidates: pa.Table, entries: pa.Table, rank: int) -> pa.Table:
    entries = entries.sort_by("entry_id")
    history = (
        entries["entry_id"].to_numpy(),
        entries["rating"].to_numpy(),
        to_matrix(entries["entry_vector"], rank),
    )
    top_reasons = _find_top_contributions(
        candidates["book_id"].to_numpy(),
        to_matrix(candidates["vector"], rank),
        *history,
    )
    candidate_cols = {
        name: candidates[name] for name in ("request_id", "place", "book_id", "score")
    }
    return pa.table(candidate_cols | _build_reason_columns(*top_reasons))


def _explain_with_joins(unknown: DataFrame, selector: CandidateSelector) -> DataFrame:
    """Explain candidates when the catalogue is too large to broadcast.

    Candidates and history entries are joined to their vectors, then cogrouped by request.
    """
    model = selector.model
    lists = materialize(
        selector.answer(unknown, "scores").select("request_id", "book_ids", "scores"),
        "lists",
    )
    candidates = lookup_join(
        explode_recommendations(lists), model.book_vectors(), "book_id"
    )
    entries = explode_history(unknown).filter("rating IS NOT NULL")
    entries = lookup_join(
        entries,
        model.book_vectors("entry_vector"),
        "book_id",
        like=extract_history_book_ids(unknown),
    )
    entries = entries.withColumnRenamed("book_id", "entry_id")
    rank = model.rank
    cogrouped = candidates.groupBy("request_id").cogroup(entries.groupBy("request_id"))
    return cogrouped.applyInArrow(
        lambda left, right: _explain_request(left, right, rank), _REASONS_SCHEMA
    )


def explain_foldin_lists(requests: DataFrame, selector: CandidateSelector) -> DataFrame:
    """Return the candidates for distinct requests from unknown users, each with its top contributing history book.

    `contribution` is the history book's rating times the dot product of the two book vectors; ties go to
    the lower `reason_id`. A candidate is never its own reason, and both columns are null if no other
    history book has a positive contribution.
    """
    model = selector.model
    request_histories = requests.select("request_id", "hdfs_user_id", "history")
    unknown = materialize(
        lookup_join(
            request_histories, model.user_vectors(), "hdfs_user_id", "left_anti"
        ),
        "unknown",
    )
    explain = (
        _explain_with_broadcast
        if isinstance(selector.search, BroadcastSearch)
        else _explain_with_joins
    )
    return explain(unknown, selector)
