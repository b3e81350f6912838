"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import json
import threading
from collections import Counter
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shelfpick.functions.vectors import explode_vector
from shelfpick.plans import streams, streams_sql
from shelfpick.plans.shared_sql import COMPLETE_EVENTS_CTE
from shelfpick.session import BUCKET_ROWS, create_local_df
from shelfpick.settings import FitSettings, TriggerSettings
from shelfpick.sources.models import FactorModel, load_release
from shelfpick.sources.tables import (
    MODEL_LIST_SCHEMA,
    MODEL_VECTORS_SCHEMA,
    REQUEST_MESSAGES_SCHEMA,
    SCHEMAS,
    SHELF_EVENTS_SCHEMA,
    TOPIC_RECORDS_SCHEMA,
)
from shelfpick.sources.versions import current_version
from shelfpick.streaming import connectors, monitors, retraining, serving, shelves
from shelfpick.streaming.batches import (
    await_all,
    deduplicate_stream,
    read_appended_batches,
    start_stream,
)
from shelfpick.streaming.retraining import retrain_and_serve, retrain_on_log
from shelfpick.streaming.snapshots import SnapshotSelector
from shelfpick.streaming.topics import (
    KafkaAddress,
    deduplicate_messages,
    read_file_stream,
    from_kafka_rows,
    to_kafka_rows,
)
from tests.awkward_data import MALFORMED_MESSAGES
from tests.support import (
    add_parquet_file,
    add_text_file,
    assert_matches_sql,
    make_model,
    collect_sorted_rows,
    settings,
    sql_rows,
)

DRAIN_PACE = TriggerSettings(drain=True)
FAST_PACE = TriggerSettings(interval="50 milliseconds")


def delete_last_commit(work_path):
    """Delete the latest checkpoint commit to simulate a crash after the last batch's outputs were written."""
    commits_dir = Path(work_path, "checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@dataclass
class CrashReplay:
    """Replay a table of out-of-order, duplicated rows in two batches with a simulated crash in between."""

    spark: object
    data_dir: str
    source: str
    work: str

    def __call__(self, table, job, *paths):
        rows = sql_rows(f"FROM {table}", self.data_dir)
        for batch in (rows[::2], rows[1::2]):
            add_parquet_file(self.source, batch, SCHEMAS[table])
            await_all(job(self.spark, self.source, *paths, self.work, pace=DRAIN_PACE))
            delete_last_commit(self.work)


@pytest.fixture
def replay(spark, awkward_dir, at):
    return CrashReplay(spark, awkward_dir, at("source"), at("work"))


def make_request_row(message_id, user_id, day=1):
    return (
        message_id,
        None,
        json.dumps({"userId": user_id, "history": []}).encode(),
        datetime(2024, 1, day),
    )


def test_serve_requests(spark, awkward_dir, at, replay):
    replay("request_messages", serving.serve_requests, awkward_dir, at("out"))
    responses_df = serving.read_responses(spark, at("out")).drop("sent_at", "model_id")
    assert_matches_sql(responses_df, streams_sql.SERVED_CANDIDATES, awkward_dir)
    quarantined_rows = read_appended_batches(
        spark, at("work/quarantine"), "msg_value binary"
    ).collect()
    assert Counter(row.msg_value for row in quarantined_rows) == Counter(
        MALFORMED_MESSAGES
    )


def test_publish_replies(spark, awkward_dir, at, replay):
    replay("request_messages", serving.publish_replies, awkward_dir, at("out"))
    replies_df = read_appended_batches(
        spark,
        at("out"),
        "message_id bigint, topic string, msg_key string, msg_value string",
    )
    renamed_df = replies_df.toDF("message_id", "topic", "reply_key", "reply_value")
    assert_matches_sql(renamed_df, streams_sql.PUBLISHED_REPLIES, awkward_dir)


def test_latest_responses(spark, awkward_dir, at, replay):
    replay("request_messages", serving.keep_latest_answers, awkward_dir, at("out"))
    latest_df = serving.latest_responses_table(spark, at("out")).read().drop("sent_at")
    assert_matches_sql(latest_df, streams_sql.LATEST_CANDIDATES, awkward_dir)


def test_request_counts(spark, awkward_dir, at, replay):
    replay("request_messages", monitors.count_requests, awkward_dir, at("out"))
    assert_matches_sql(
        monitors.request_counts_table(spark, at("out")).read(),
        streams_sql.HOURLY_REQUEST_COUNTS,
        awkward_dir,
    )


def test_window_errors(spark, awkward_dir, at, replay):
    replay(
        "interactions",
        monitors.monitor_errors,
        f"{awkward_dir}/user_ids.parquet",
        awkward_dir,
        at("out"),
    )
    assert_matches_sql(
        monitors.read_window_errors(spark, at("out")),
        streams_sql.WINDOW_ERRORS,
        awkward_dir,
    )


def test_current_ratings(spark, awkward_dir, at, replay):
    replay("interactions", shelves.keep_current_ratings, at("out"))
    assert_matches_sql(
        shelves.read_current_ratings(spark, at("out")),
        streams_sql.CURRENT_RATINGS,
        awkward_dir,
    )
    invalid_events_sql = f"WITH {COMPLETE_EVENTS_CTE} SELECT interaction_id FROM (FROM interactions EXCEPT ALL FROM complete)"
    assert_matches_sql(
        read_appended_batches(spark, at("work/quarantine"), "interaction_id bigint"),
        invalid_events_sql,
        awkward_dir,
    )


def test_foldin_vectors(spark, awkward_dir, at, replay):
    with settings(spark, {BUCKET_ROWS.key: 80}):
        replay("interactions", shelves.keep_foldin_vectors, awkward_dir, at("out"))
    weights_df = (
        shelves.foldin_vectors_table(spark, at("out"))
        .read()
        .select("user_id", explode_vector("foldin"), "n_books")
    )
    assert_matches_sql(weights_df, streams_sql.CURRENT_FOLDIN_VECTORS, awkward_dir)


def test_drain_topic(spark, awkward_dir, at, replay):
    replay("topic_records", connectors.drain_topic, at("out"))
    lines_df = read_appended_batches(spark, at("out"), "raw_line string", "text")
    assert_matches_sql(lines_df, streams_sql.DRAINED_LINES, awkward_dir)
    topic_record_ids = sql_rows(
        "SELECT DISTINCT record_id FROM topic_records WHERE topic = 'connect-test'",
        awkward_dir,
    )
    assert (
        read_appended_batches(
            spark, at("work/quarantine"), TOPIC_RECORDS_SCHEMA
        ).count()
        == len(topic_record_ids) - lines_df.count()
        > 0
    )


def test_assigned_user_ids_stay_stable_and_contiguous_after_crash(spark, at):
    paths = (
        at("log"),
        add_text_file(at("start"), ["user_id,hdfs_user_id", "old,7"]),
        at("map"),
        at("work"),
    )
    for users in (["m", "old", None, "m"], ["old"], ["a", "m", "M"]):
        add_parquet_file(at("log"), [(user,) for user in users], "user_id string")
        await_all(shelves.number_arriving_users(spark, *paths, pace=DRAIN_PACE))
        delete_last_commit(at("work"))
    assert collect_sorted_rows(
        shelves.append_only_id_map_table(spark, at("map")).read()
    ) == [("M", 9), ("a", 10), ("m", 8), ("old", 7)]


def test_lines_round_trip_through_topic(spark, each_dir):
    messages = streams.file_to_topic(spark, each_dir).collect()
    lines = sql_rows("SELECT raw_line FROM interaction_lines", each_dir)
    assert sorted((row.payload,) for row in messages) == sorted(lines)
    for topic, key, value, payload in messages:
        envelope = {"schema": {"type": "string", "optional": False}, "payload": payload}
        assert (topic, key, json.loads(value)) == ("connect-test", None, envelope)


def test_new_text_files_are_published_exactly_once(spark, at):
    for lines in (["a", "", "a"], [" b "]):
        add_text_file(at("lines"), lines)
        await_all(
            connectors.publish_lines(
                spark, at("lines"), at("topic"), at("work"), pace=DRAIN_PACE
            )
        )
        delete_last_commit(at("work"))
    messages = read_appended_batches(spark, at("topic"), "msg_value binary").collect()
    assert sorted(json.loads(row.msg_value)["payload"] for row in messages) == [
        "",
        " b ",
        "a",
        "a",
    ]


def test_active_active_mirroring_does_not_loop(spark, at):
    for record_id, cluster_name in enumerate("AB"):
        add_parquet_file(
            at(cluster_name),
            [(record_id, cluster_name, "news", None, b"\xff", datetime(2024, 1, 1))]
            * 2,
            TOPIC_RECORDS_SCHEMA,
        )
    clusters = at("A"), at("B")
    for _ in range(2):
        await_all(
            connectors.mirror_topics(
                spark, clusters, clusters, at("work"), pace=DRAIN_PACE
            )
        )
        delete_last_commit(at("work"))
    cluster_records = [
        collect_sorted_rows(
            read_appended_batches(spark, cluster_dir, TOPIC_RECORDS_SCHEMA),
            "record_id",
            "topic",
        )
        for cluster_dir in clusters
    ]
    assert cluster_records == [
        [(0, "news"), (0, "news"), (1, "B.news")],
        [(0, "A.news"), (1, "news"), (1, "news")],
    ]


def test_serving_hot_reloads_models_and_skips_invalid_ones(spark, at):
    def register_model(model_id, day, book_vector):
        add_parquet_file(
            at("saved_user_factors.parquet"),
            [(model_id, 7, [1.0])],
            MODEL_VECTORS_SCHEMA,
        )
        add_parquet_file(
            at("saved_book_factors.parquet"),
            [(model_id, 10 * model_id, book_vector)],
            MODEL_VECTORS_SCHEMA,
        )
        add_parquet_file(
            at("saved_models.parquet"),
            [(model_id, datetime(2024, 1, day), 1, None)],
            MODEL_LIST_SCHEMA,
        )

    register_model(1, 2, [1.0])
    serving_query = serving.serve_from_registry(
        spark, at("requests"), at(""), at("answers"), at("work"), pace=FAST_PACE
    )
    add_parquet_file(
        at("requests"),
        [make_request_row(0, 7, day=1), make_request_row(1, 7, day=2)],
        REQUEST_MESSAGES_SCHEMA,
    )
    serving_query.processAllAvailable()
    register_model(2, 4, [1.0])
    register_model(3, 5, [float("nan")])
    add_parquet_file(
        at("requests"),
        [make_request_row(2, 7, day=3), make_request_row(3, 7, day=6)],
        REQUEST_MESSAGES_SCHEMA,
    )
    serving_query.processAllAvailable()
    responses = sorted(
        serving.read_responses(spark, at("answers"))
        .select("message_id", "model_id", "book_ids")
        .collect()
    )
    assert responses == [(0, None, []), (1, 1, [10]), (2, 1, [10]), (3, 2, [20])]


def test_new_user_is_known_after_retraining(spark, awkward_dir, at):
    old_id_map = dict(sql_rows("FROM user_ids", awkward_dir))
    new_user_id = max(old_id_map.values()) + 1
    fit_settings = FitSettings(rank=2, max_iter=1)
    inputs = at("log"), at("requests"), f"{awkward_dir}/user_ids.parquet", awkward_dir
    outputs = at("releases"), at("out"), at("work")
    training_query, serving_query = retrain_and_serve(
        spark, *inputs, *outputs, FAST_PACE.interval, fit_settings, pace=FAST_PACE
    )
    for source_dir, row, schema, query in (
        (
            "requests",
            make_request_row(0, new_user_id),
            REQUEST_MESSAGES_SCHEMA,
            serving_query,
        ),
        (
            "log",
            (0, "newcomer", 77, True, 5.0, None),
            SHELF_EVENTS_SCHEMA,
            training_query,
        ),
        (
            "requests",
            make_request_row(1, new_user_id),
            REQUEST_MESSAGES_SCHEMA,
            serving_query,
        ),
    ):
        add_parquet_file(at(source_dir), [row], schema)
        query.processAllAvailable()
    responses = collect_sorted_rows(
        serving.read_responses(spark, at("out")),
        "message_id",
        "model_id",
        "route",
        "book_ids",
    )
    assert responses == [(0, 1, "no_signal", []), (1, 2, "known", [77])]
    assert dict(load_release(spark, at("releases"))[1].collect()) == old_id_map | {
        "newcomer": new_user_id
    }

    training_query.stop()
    delete_last_commit(at("work/trainer"))
    await_all(
        retrain_on_log(
            spark,
            at("log"),
            at("releases"),
            at("work/trainer"),
            fit_settings,
            DRAIN_PACE,
        )
    )
    assert current_version(spark, at("releases")) == 2

    for i in (1, 2):
        add_parquet_file(
            at("log"), [(i, "newcomer", i, True, 4.0, None)], SHELF_EVENTS_SCHEMA
        )
    single_file_trigger = TriggerSettings(drain=True, max_files=1)
    await_all(
        retrain_on_log(
            spark,
            at("log"),
            at("releases"),
            at("work/trainer"),
            fit_settings,
            single_file_trigger,
        )
    )
    assert current_version(spark, at("releases")) == 3


def test_replay_with_retraining_serves_each_request_exactly_once(spark, awkward_dir):
    responses = streams.stream_retrain_and_serve(spark, awkward_dir).collect()
    expected = {
        row[0]: row[-1] for row in sql_rows(streams_sql.SERVED_CANDIDATES, awkward_dir)
    }
    assert sorted(row.message_id for row in responses) == sorted(expected)
    assert {row.release for row in responses} - {2} == {1, 3}
    assert all(
        row.book_ids == expected[row.message_id]
        for row in responses
        if row.release == 1
    )


def test_duplicates_are_dropped_before_state_store(spark, at):
    add_parquet_file(at("source"), [(i % 3 and i,) for i in range(3000)], "key int")
    stream_df = deduplicate_stream(
        read_file_stream(spark, at("source"), "key int", DRAIN_PACE), "key"
    )
    output_rows = []
    query = start_stream(
        stream_df,
        at("work"),
        DRAIN_PACE,
        lambda batch_df, batch: output_rows.extend(batch_df.collect()),
        stateful=True,
    )
    await_all(query)
    assert len(output_rows) == len(set(output_rows)) == 2001
    assert (
        query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        == 0
    )


def test_await_all_stops_other_queries_on_failure(spark, at):
    add_text_file(at("lines"), ["a"])
    lines_df = read_file_stream(spark, at("lines"), "value string", FAST_PACE, "text")
    healthy_query = start_stream(
        lines_df, at("healthy"), FAST_PACE, lambda batch_df, batch: None, stateful=False
    )
    failing_query = start_stream(
        lines_df,
        at("broken"),
        FAST_PACE,
        lambda batch_df, batch: batch_df.select("missing"),
        stateful=False,
    )
    with pytest.raises(StreamingQueryException):
        await_all(healthy_query, failing_query)
    assert not healthy_query.isActive


def test_kafka_address_parsing():
    assert KafkaAddress.parse("hdfs://host/folder") is None
    options = KafkaAddress.parse("kafka://one:9092,two:9092/requests").source_options(
        TriggerSettings()
    )
    assert (options["kafka.bootstrap.servers"], options["subscribe"]) == (
        "one:9092,two:9092",
        "requests",
    )
    assert KafkaAddress.parse("kafka://one:9092", "usual").topic == "usual"
    assert "subscribePattern" in KafkaAddress.parse("kafka://one:9092").source_options(
        TriggerSettings()
    )


def test_kafka_row_conversion_round_trips(spark):
    kafka_df = spark.range(4).selectExpr(
        "X'FF' AS key",
        "binary(string(id)) AS value",
        "'news' AS topic",
        "int(id % 2) AS partition",
        "id div 2 AS offset",
        "TIMESTAMP '2024-01-01 02:00:00+02:00' AS timestamp",
        "cast(NULL AS array<struct<key: string, value: binary>>) AS headers",
    )
    records_df = from_kafka_rows(kafka_df, TOPIC_RECORDS_SCHEMA, "A")
    assert len(set(collect_sorted_rows(records_df, "record_id"))) == 4
    assert set(collect_sorted_rows(records_df, "cluster_name", "sent_at")) == {
        ("A", datetime(2024, 1, 1))
    }
    sent_df = to_kafka_rows(records_df)
    assert collect_sorted_rows(sent_df.drop("headers")) == collect_sorted_rows(
        kafka_df, "topic", "key", "value"
    )
    assert dict(sent_df.first().headers) == {
        "record_id": b"0",
        "sent_at": b"2024-01-01 00:00:00",
    }
    received_df = sent_df.selectExpr(
        "*", "0 AS partition", "9L AS offset", "current_timestamp() AS timestamp"
    )
    assert set(
        collect_sorted_rows(
            from_kafka_rows(received_df, TOPIC_RECORDS_SCHEMA, "B"), "sent_at"
        )
    ) == {(datetime(2024, 1, 1),)}
    assert (
        deduplicate_messages(records_df, ["kafka://one:9092"], "record_id")
        is records_df
    )


def test_stream_keeps_model_snapshot_when_model_dir_is_overwritten(
    spark, at_both_scales, at
):
    def overwrite_model(book_id):
        model = make_model(spark, {7: [1.0]}, {book_id: [1.0]})
        for name, factors_df in (
            ("user_factors", model.users),
            ("book_factors", model.books),
        ):
            factors_df.write.parquet(at(f"model/{name}.parquet"), mode="overwrite")

    overwrite_model(10)
    serving_query = serving.serve_requests(
        spark, at("requests"), at("model"), at("answers"), at("work"), pace=FAST_PACE
    )
    overwrite_model(20)
    unknown_user_request = (
        1,
        None,
        b'{"userId":8,"history":[{"id":10,"rating":5}]}',
        datetime(2024, 1, 1),
    )
    add_parquet_file(
        at("requests"),
        [make_request_row(0, 7), unknown_user_request],
        REQUEST_MESSAGES_SCHEMA,
    )
    serving_query.processAllAvailable()
    responses = collect_sorted_rows(
        serving.read_responses(spark, at("answers")), "route", "book_ids"
    )
    assert responses == [("foldin", [10]), ("known", [10])]


def test_small_batch_prunes_model_and_state_buckets(spark, at):
    vectors_df = spark.range(1500).selectExpr("id", "array(float(id)) AS features")
    with settings(spark, {BUCKET_ROWS.key: 100}):
        selector = SnapshotSelector(FactorModel(vectors_df, vectors_df, 1), 2)
        id_map = shelves.append_only_id_map_table(spark, at("map"))
        id_map.upsert(
            vectors_df.selectExpr("string(id) AS user_id", "id AS hdfs_user_id")
        )
    requests_df = spark.range(1).selectExpr(
        "7 AS hdfs_user_id", "array(named_struct('id', 3L, 'rating', 5D)) AS history"
    )
    pruned_model = selector.model_for(requests_df)
    assert pruned_model.users.count() < 150 and pruned_model.books.count() < 150
    assert collect_sorted_rows(selector.answer(requests_df)) == [
        (7, "known", [1499, 1498])
    ]
    matched_df = id_map.look_up(create_local_df(spark, [("7",)], "user_id string"))
    assert (
        collect_sorted_rows(matched_df),
        len(matched_df.inputFiles()),
        len(id_map.read().inputFiles()),
    ) == ([("7", 7)], 1, 16)


def test_requests_are_served_during_retraining(spark, awkward_dir, at, monkeypatch):
    original_fit = retraining.fit_ratings
    fit_started = threading.Event()
    resume_fit = threading.Event()

    def blocking_fit(*args):
        fit_started.set()
        resume_fit.wait(120)
        return original_fit(*args)

    monkeypatch.setattr(retraining, "fit_ratings", blocking_fit)
    paths = (
        at("log"),
        at("requests"),
        f"{awkward_dir}/user_ids.parquet",
        awkward_dir,
        at("releases"),
        at("out"),
    )
    training_query, serving_query = retrain_and_serve(
        spark, *paths, at("work"), FAST_PACE.interval, FitSettings(1, 1), pace=FAST_PACE
    )
    add_parquet_file(
        at("log"), [(0, "shared", 77, True, 5.0, None)], SHELF_EVENTS_SCHEMA
    )
    assert fit_started.wait(120)
    for message_id in range(2):
        add_parquet_file(
            at("requests"),
            [make_request_row(0, 0), make_request_row(message_id, 0)],
            REQUEST_MESSAGES_SCHEMA,
        )
        serving_query.processAllAvailable()
        resume_fit.set()
        training_query.processAllAvailable()
    assert collect_sorted_rows(
        serving.read_responses(spark, at("out")), "message_id", "model_id"
    ) == [(0, 1), (1, 2)]
