"""Plans that replay an archived table through each streaming job and return the final output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpick.functions.scalars import epoch_micros
from shelfpick.functions.vectors import explode_vector
from shelfpick.operators.numbering import with_old_ids
from shelfpick.plans.workspace import DRAIN_TRIGGER, Workspace
from shelfpick.settings import TriggerSettings
from shelfpick.sources.messages import unwrap_connect_envelope
from shelfpick.sources.tables import TOPIC_RECORDS_SCHEMA
from shelfpick.streaming import connectors, monitors, serving, shelves
from shelfpick.streaming.batches import append_idempotently, read_appended_batches
from shelfpick.streaming.retraining import retrain_and_serve

_MESSAGES_SCHEMA = "topic string, msg_key binary, msg_value binary"


def candidates_serve_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each valid request message."""
    workspace = Workspace(spark, data_dir)
    paths = (
        workspace.path("request_messages"),
        data_dir,
        workspace.out("answers"),
        workspace.out("work"),
    )
    serving.serve_requests(spark, *paths, pace=DRAIN_TRIGGER).awaitTermination()
    return serving.read_responses(spark, workspace.out("answers")).drop(
        "sent_at", "model_id"
    )


def stream_reply_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages published to the reply topic, one per valid request."""
    workspace = Workspace(spark, data_dir)
    paths = (
        workspace.path("request_messages"),
        data_dir,
        workspace.out("replies"),
        workspace.out("work"),
    )
    serving.publish_replies(spark, *paths, pace=DRAIN_TRIGGER).awaitTermination()
    return read_appended_batches(
        spark, workspace.out("replies"), f"message_id bigint, {_MESSAGES_SCHEMA}"
    ).selectExpr(
        "message_id",
        "topic",
        "string(msg_key) AS reply_key",
        "string(msg_value) AS reply_value",
    )


def stream_model_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each valid request from the saved model that was current at request time."""
    workspace = Workspace(spark, data_dir)
    paths = (
        workspace.path("request_messages"),
        data_dir,
        workspace.out("answers"),
        workspace.out("work"),
    )
    serving.serve_from_registry(spark, *paths, pace=DRAIN_TRIGGER).awaitTermination()
    return serving.read_responses(spark, workspace.out("answers")).select(
        "message_id", "model_id", "book_ids"
    )


def stream_latest_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup table of each user's latest candidates."""
    workspace = Workspace(spark, data_dir)
    paths = (
        workspace.path("request_messages"),
        data_dir,
        workspace.out("latest"),
        workspace.out("work"),
    )
    serving.keep_latest_answers(spark, *paths, pace=DRAIN_TRIGGER).awaitTermination()
    return (
        serving.latest_responses_table(spark, workspace.out("latest"))
        .read()
        .drop("sent_at")
    )


def stream_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts for the request topic."""
    workspace = Workspace(spark, data_dir)
    paths = (
        workspace.path("request_messages"),
        data_dir,
        workspace.out("counts"),
        workspace.out("work"),
    )
    monitors.count_requests(spark, *paths, pace=DRAIN_TRIGGER).awaitTermination()
    return monitors.request_counts_table(spark, workspace.out("counts")).read()


def stream_rmse_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live model's RMSE and cold-start rating counts over sliding seven-day windows."""
    workspace = Workspace(spark, data_dir)
    paths = (
        workspace.path("interactions"),
        workspace.path("user_ids"),
        data_dir,
        workspace.out("errors"),
        workspace.out("work"),
    )
    monitors.monitor_errors(spark, *paths, pace=DRAIN_TRIGGER).awaitTermination()
    return monitors.read_window_errors(spark, workspace.out("errors"))


def stream_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table of current ratings."""
    workspace = Workspace(spark, data_dir)
    paths = (
        workspace.path("interactions"),
        workspace.out("ratings"),
        workspace.out("work"),
    )
    shelves.keep_current_ratings(spark, *paths, pace=DRAIN_TRIGGER).awaitTermination()
    return shelves.read_current_ratings(spark, workspace.out("ratings"))


def stream_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id map extended with every user in the interaction log, including previous numeric ids."""
    workspace = Workspace(spark, data_dir)
    paths = (
        workspace.path("interactions"),
        workspace.path("user_ids"),
        workspace.out("map"),
        workspace.out("work"),
    )
    shelves.number_arriving_users(spark, *paths, pace=DRAIN_TRIGGER).awaitTermination()
    return with_old_ids(
        shelves.append_only_id_map_table(spark, workspace.out("map")).read(),
        workspace.id_map,
    )


def stream_foldin_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's current fold-in vector, exploded to one row per dimension."""
    workspace = Workspace(spark, data_dir)
    paths = (
        workspace.path("interactions"),
        data_dir,
        workspace.out("vectors"),
        workspace.out("work"),
    )
    shelves.keep_foldin_vectors(spark, *paths, pace=DRAIN_TRIGGER).awaitTermination()
    return (
        shelves.foldin_vectors_table(spark, workspace.out("vectors"))
        .read()
        .select("user_id", explode_vector("foldin"), "n_books")
    )


def stream_retrain_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay requests in three periods and return each valid request's response with the `release` that served it.

    Both streams run throughout. The live model, release 1, serves the first third of the requests. The
    second third arrives during training on the first period's interactions and is served by whichever release
    is current. The last third arrives after training on the remaining interactions has finished.
    """
    workspace = Workspace(spark, data_dir)
    messages = workspace.table("request_messages")
    events = workspace.log
    cutoffs = messages.select(
        F.percentile_approx(epoch_micros(F.col("sent_at")), [1 / 3, 2 / 3])
    ).first()[0] or [0, 0]

    def assign_period(time_col: str) -> Column:
        return sum(
            F.when(epoch_micros(F.col(time_col)) > cutoff, 1).otherwise(0)
            for cutoff in cutoffs
        )

    log_path = workspace.out("log")
    requests_path = workspace.out("requests")
    trigger = TriggerSettings(interval="100 milliseconds")
    paths = (
        log_path,
        requests_path,
        workspace.path("user_ids"),
        data_dir,
        workspace.out("releases"),
        workspace.out("answers"),
        workspace.out("work"),
    )
    training_query, serving_query = retrain_and_serve(
        spark, *paths, retrain_interval=trigger.interval, pace=trigger
    )

    def serve_period(period: int) -> None:
        append_idempotently(
            messages.filter(assign_period("sent_at") == period),
            requests_path,
            f"period-{period}",
        )
        serving_query.processAllAvailable()

    try:
        serve_period(0)
        append_idempotently(
            events.filter(assign_period("updated_at") == 0), log_path, "first"
        )
        serve_period(1)
        training_query.processAllAvailable()
        append_idempotently(
            events.filter(assign_period("updated_at") > 0), log_path, "rest"
        )
        training_query.processAllAvailable()
        serve_period(2)
    finally:
        training_query.stop()
        serving_query.stop()
    return serving.read_responses(spark, workspace.out("answers")).withColumnRenamed(
        "model_id", "release"
    )


def file_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the export's lines to a topic and return the messages with their decoded payloads."""
    workspace = Workspace(spark, data_dir)
    paths = (
        workspace.as_text_files("interaction_lines"),
        workspace.out("topic"),
        workspace.out("work"),
    )
    connectors.publish_lines(spark, *paths, pace=DRAIN_TRIGGER).awaitTermination()
    return read_appended_batches(
        spark, workspace.out("topic"), _MESSAGES_SCHEMA
    ).select(
        "topic",
        F.col("msg_key").cast("string"),
        F.col("msg_value").cast("string"),
        unwrap_connect_envelope(F.col("msg_value")).alias("payload"),
    )


def topic_to_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the topic into text files and return their lines."""
    workspace = Workspace(spark, data_dir)
    paths = (
        workspace.path("topic_records"),
        workspace.out("lines"),
        workspace.out("work"),
    )
    connectors.drain_topic(spark, *paths, pace=DRAIN_TRIGGER).awaitTermination()
    return read_appended_batches(
        spark, workspace.out("lines"), "raw_line string", "text"
    )


def topic_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records replicated to each cluster from the other."""
    workspace = Workspace(spark, data_dir)
    target_paths = tuple(
        workspace.out(f"clusters/{cluster}") for cluster in connectors.CLUSTERS
    )
    paths = (workspace.path("topic_records"),), target_paths, workspace.out("work")
    connectors.mirror_topics(spark, *paths, pace=DRAIN_TRIGGER).awaitTermination()
    return read_appended_batches(
        spark, workspace.out("clusters"), TOPIC_RECORDS_SCHEMA
    ).withColumnRenamed("cluster_name", "target_cluster")
