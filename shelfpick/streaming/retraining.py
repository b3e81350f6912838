"""Retrain the model while serving requests.

The training and serving streams share only a directory of releases, each holding an id map and its model.
The trainer publishes releases atomically and the server loads the latest between micro-batches, so requests
never block on training or see a partially written model. The streams can run in one application or two.
"""

from __future__ import annotations

from dataclasses import replace
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfpick.operators.numbering import next_available_id, assign_new_user_ids
from shelfpick.operators.ratings import is_complete_event, extract_ratings, map_user_ids
from shelfpick.operators.training import fit_ratings
from shelfpick.settings import LIST_LENGTH, FitSettings, TriggerSettings
from shelfpick.sources.id_maps import read_id_map
from shelfpick.sources.models import load_model, load_release, save_model
from shelfpick.sources.tables import SHELF_EVENTS_SCHEMA
from shelfpick.sources.versions import current_version, version_path
from shelfpick.streaming.batches import (
    append_idempotently,
    quarantine_rows,
    read_appended_batches,
    start_stream,
)
from shelfpick.streaming.serving import start_request_stream
from shelfpick.streaming.snapshots import SnapshotSelector
from shelfpick.streaming.topics import read_file_stream

_UNLIMITED_FILES = 2**31 - 1


def retrain_on_log(
    spark: SparkSession,
    log_path: str,
    releases_path: str,
    work_path: str,
    settings: FitSettings = FitSettings(),
    pace: TriggerSettings = TriggerSettings(interval="6 hours"),
) -> StreamingQuery:
    """Retrain on all ratings so far and publish a release after each micro-batch that contains a rating.

    The id map is append-only, so a numeric user id in a request refers to the same user in
    every release.
    """

    def retrain(events: DataFrame, batch_id: str) -> None:
        quarantine_rows(events.filter(~is_complete_event()), work_path, batch_id)
        previous_model, id_map = load_release(spark, releases_path)
        if (
            previous_model.details.get("batch") == batch_id
            or extract_ratings(events).isEmpty()
        ):
            return
        append_idempotently(extract_ratings(events), f"{work_path}/ratings", batch_id)
        ratings = read_appended_batches(
            spark, f"{work_path}/ratings", SHELF_EVENTS_SCHEMA
        )
        id_map = id_map.unionByName(
            assign_new_user_ids(ratings, id_map, next_available_id(id_map))
        )
        model = fit_ratings(map_user_ids(ratings, id_map).distinct(), settings)
        save_model(
            replace(model, details=model.details | {"batch": batch_id}),
            releases_path,
            replace=True,
            id_map=id_map,
        )

    # Read any backlog in one micro-batch; splitting it would publish models trained on only part of the log.
    events = read_file_stream(
        spark, log_path, SHELF_EVENTS_SCHEMA, replace(pace, max_files=_UNLIMITED_FILES)
    )
    return start_stream(events, work_path, pace, retrain, stateful=False)


def serve_newest_release(
    spark: SparkSession,
    source: str,
    releases_path: str,
    answers_path: str,
    work_path: str,
    n: int = LIST_LENGTH,
    pace: TriggerSettings = TriggerSettings(),
) -> StreamingQuery:
    """Serve each micro-batch with the latest model under `releases_path`, recording its version as `model_id`."""

    @lru_cache(1)
    def get_selector(version: int) -> SnapshotSelector:
        return SnapshotSelector(
            load_model(spark, version_path(releases_path, version)), n
        )

    def write_responses(requests: DataFrame, batch_id: str) -> None:
        version = current_version(spark, releases_path)
        responses = (
            get_selector(version)
            .answer(requests)
            .withColumn("model_id", F.lit(version).cast("bigint"))
        )
        append_idempotently(responses, answers_path, batch_id)

    return start_request_stream(spark, source, work_path, pace, write_responses)


def retrain_and_serve(
    spark: SparkSession,
    log_path: str,
    source: str,
    id_map_path: str,
    model_path: str,
    releases_path: str,
    answers_path: str,
    work_path: str,
    retrain_interval: str = "6 hours",
    settings: FitSettings = FitSettings(),
    n: int = LIST_LENGTH,
    pace: TriggerSettings = TriggerSettings(),
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the training and serving streams. If no release exists, publish the given id map and model first."""
    if not current_version(spark, releases_path):
        save_model(
            load_model(spark, model_path),
            releases_path,
            replace=True,
            id_map=read_id_map(spark, id_map_path),
        )
    training_trigger = replace(pace, interval=retrain_interval)
    return (
        retrain_on_log(
            spark,
            log_path,
            releases_path,
            f"{work_path}/trainer",
            settings,
            training_trigger,
        ),
        serve_newest_release(
            spark, source, releases_path, answers_path, f"{work_path}/server", n, pace
        ),
    )
