"""Streaming jobs that copy data between text files, topics and clusters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfpick.settings import LINES_TOPIC, TriggerSettings
from shelfpick.sources.exports import escape_leading_bom
from shelfpick.sources.messages import unwrap_connect_envelope, wrap_connect_envelope
from shelfpick.sources.tables import TOPIC_RECORDS_SCHEMA
from shelfpick.streaming.batches import (
    append_idempotently,
    quarantine_rows,
    start_stream,
)
from shelfpick.streaming.topics import (
    deduplicate_messages,
    read_file_stream,
    publish,
    subscribe,
)

CLUSTERS = ("A", "B")

# Kafka's offsets are only unique within one topic of one cluster.
_RECORD_KEY = ["cluster_name", "topic", "record_id"]


def publish_lines(
    spark: SparkSession,
    lines_path: str,
    target: str,
    work_path: str,
    topic: str = LINES_TOPIC,
    pace: TriggerSettings = TriggerSettings(),
) -> StreamingQuery:
    """Stream a directory of text files, publishing each line unchanged in a Kafka Connect envelope with a null key."""
    messages = read_file_stream(spark, lines_path, "value string", pace, "text").select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("msg_key"),
        wrap_connect_envelope(F.col("value")).cast("binary").alias("msg_value"),
    )
    return start_stream(
        messages,
        work_path,
        pace,
        lambda df, batch_name: publish(df, target, batch_name),
        stateful=False,
    )


def drain_topic(
    spark: SparkSession,
    source: str,
    lines_path: str,
    work_path: str,
    topic: str = LINES_TOPIC,
    pace: TriggerSettings = TriggerSettings(),
) -> StreamingQuery:
    """Consume a topic and append each payload exactly once, as a line, to a directory of UTF-8 text files.

    Messages whose payload is not a string or contains a line break are quarantined.
    """
    raw_records = subscribe(spark, source, TOPIC_RECORDS_SCHEMA, pace, topic=topic)
    records = deduplicate_messages(
        raw_records.filter(F.col("topic") == topic), [source], *_RECORD_KEY
    )
    reason = F.when(F.isnull("line"), "not an envelope with a text payload").when(
        F.col("line").rlike("[\\r\\n]"), "the payload holds a line break"
    )

    def write_batch(df: DataFrame, batch_name: str) -> None:
        quarantine_rows(
            df.filter("reason IS NOT NULL").drop("line"), work_path, batch_name
        )
        append_idempotently(
            df.filter("reason IS NULL").select(escape_leading_bom("line")),
            lines_path,
            batch_name,
            "text",
        )

    unwrapped_df = records.withColumn(
        "line", unwrap_connect_envelope(F.col("msg_value"))
    ).withColumn("reason", reason)
    return start_stream(unwrapped_df, work_path, pace, write_batch, stateful=True)


def build_mirror_records(
    records: DataFrame, clusters: tuple[str, ...] = CLUSTERS
) -> DataFrame:
    """Build the records to replicate between two clusters, with `cluster_name` set to the target cluster.

    Mirrored topics are prefixed with the source cluster name. Records whose topic already has the target's
    prefix originated there and are skipped to prevent replication loops.
    """
    cluster_a, cluster_b = clusters
    source = F.col("cluster_name")
    target = F.when(source == cluster_a, cluster_b).when(source == cluster_b, cluster_a)
    return records.filter(
        ~F.col("topic").startswith(F.concat(target, F.lit(".")))
    ).withColumns({"cluster_name": target, "topic": F.concat_ws(".", source, "topic")})


def mirror_topics(
    spark: SparkSession,
    sources: tuple[str, ...],
    targets: tuple[str, ...],
    work_path: str,
    clusters: tuple[str, ...] = CLUSTERS,
    pace: TriggerSettings = TriggerSettings(),
) -> StreamingQuery:
    """Replicate all topics between two clusters in both directions, copying each record once.

    `sources` and `targets` are the clusters' read and write addresses, in the order of `clusters`,
    and are usually the same. A single source directory may contain records from both clusters.
    """
    streams = [
        subscribe(spark, address, TOPIC_RECORDS_SCHEMA, pace, cluster_name=name)
        for name, address in zip(clusters, sources)
    ]
    mirror_df = deduplicate_messages(
        build_mirror_records(reduce(DataFrame.unionByName, streams), clusters),
        sources,
        *_RECORD_KEY,
    )
    destinations = dict(zip(clusters, targets, strict=True))

    def publish_batch(df: DataFrame, batch_name: str) -> None:
        for name, address in destinations.items():
            publish(df.filter(F.col("cluster_name") == name), address, batch_name)

    return start_stream(mirror_df, work_path, pace, publish_batch, stateful=True)
