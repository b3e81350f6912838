"""Streaming sources and message sinks.

An address is either `kafka://host:port[,host:port]/topic`, which requires Spark's Kafka connector on the
classpath, or the path to a directory of Parquet files with the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfpick.session import get_parallelism
from shelfpick.settings import CONSUMER_GROUP, REQUEST_TOPIC, TriggerSettings
from shelfpick.sources.tables import REQUEST_MESSAGES_SCHEMA
from shelfpick.streaming.batches import append_idempotently, deduplicate_stream

_KAFKA_SCHEME = "kafka://"
_BYTES_PER_TASK = 128 << 20
_OFFSET_BITS = 47
# Sent as message headers so that replicated messages keep their timestamp and consumers can detect redeliveries.
_HEADERS = ("message_id", "record_id", "sent_at")


@dataclass(frozen=True)
class KafkaAddress:
    """Kafka bootstrap servers and a topic. An empty topic matches all non-internal topics in the cluster."""

    servers: str
    topic: str

    @classmethod
    def parse(cls, address: str, default_topic: str = "") -> KafkaAddress | None:
        if not address.startswith(_KAFKA_SCHEME):
            return None
        servers, _, topic = address.removeprefix(_KAFKA_SCHEME).partition("/")
        return cls(servers, topic or default_topic)

    def source_options(self, trigger: TriggerSettings) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            **(
                {"subscribe": self.topic}
                if self.topic
                else {"subscribePattern": "(?!__).*"}
            ),
            "includeHeaders": "true",
            "groupIdPrefix": CONSUMER_GROUP,
            "startingOffsets": trigger.starting_offsets,
            "maxOffsetsPerTrigger": str(trigger.max_messages),
        }


def from_kafka_rows(kafka_df: DataFrame, schema: str, cluster_name: str) -> DataFrame:
    """Convert Kafka source rows to a message schema. Partition and offset form an id that is unique per topic.

    `sent_at` is read from the header of that name, falling back to the broker's timestamp.
    """
    header_time = "try_cast(string(get(filter(headers, header -> header.key = 'sent_at'), 0).value) AS timestamp_ntz)"
    broker_time = (
        "timestampadd(MICROSECOND, unix_micros(timestamp), TIMESTAMP_NTZ '1970-01-01')"
    )
    message_id = F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS) + F.col(
        "offset"
    )
    return kafka_df.withColumns(
        {
            "message_id": message_id,
            "record_id": message_id,
            "cluster_name": F.lit(cluster_name),
            "msg_key": F.col("key"),
            "msg_value": F.col("value"),
            "sent_at": F.expr(f"coalesce({header_time}, {broker_time})"),
        }
    ).select(*StructType.fromDDL(schema).names)


def to_kafka_rows(messages: DataFrame) -> DataFrame:
    pairs = ", ".join(
        f"struct('{name}', binary(string({name})))"
        for name in _HEADERS
        if name in messages.columns
    )
    headers = (
        f"cast(array({pairs}) AS array<struct<key: string, value: binary>>) AS headers"
    )
    return messages.selectExpr(
        "topic", "binary(msg_key) AS key", "binary(msg_value) AS value", headers
    )


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    trigger: TriggerSettings,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a directory or a single file at `path` as a stream."""
    rate_limit = {"maxFilesPerTrigger": trigger.max_files}
    if trigger.max_files is None:
        rate_limit = {"maxBytesPerTrigger": _BYTES_PER_TASK * get_parallelism(spark)}
    # A literal path must be a directory, whereas a glob can also match a file or a path that does not exist yet.
    parent, slash, name = path.rstrip("/").rpartition("/")
    glob_pattern = f"{parent}{slash}{{{name}}}"
    return spark.readStream.load(
        glob_pattern, file_format, schema, recursiveFileLookup=True, **rate_limit
    )


def subscribe(
    spark: SparkSession,
    address: str,
    schema: str,
    trigger: TriggerSettings,
    *,
    topic: str = "",
    cluster_name: str = "",
) -> DataFrame:
    """Read the messages at `address` as a stream.

    For Kafka, `topic` is used unless the address specifies one, and messages are tagged with `cluster_name`.
    """
    kafka = KafkaAddress.parse(address, topic)
    if kafka is None:
        return read_file_stream(spark, address, schema, trigger)
    options = kafka.source_options(trigger) | {
        "minPartitions": str(get_parallelism(spark))
    }
    return from_kafka_rows(
        spark.readStream.format("kafka").options(**options).load(), schema, cluster_name
    )


def deduplicate_messages(
    messages: DataFrame, addresses: Sequence[str], *keys: str
) -> DataFrame:
    """Deduplicate messages by `keys`. Kafka offsets are unique, so only file sources need stateful deduplication."""
    return (
        messages
        if all(map(KafkaAddress.parse, addresses))
        else deduplicate_stream(messages, *keys)
    )


def request_messages(
    spark: SparkSession, address: str, trigger: TriggerSettings
) -> DataFrame:
    """Read the raw request messages at `address` as a stream."""
    return subscribe(
        spark, address, REQUEST_MESSAGES_SCHEMA, trigger, topic=REQUEST_TOPIC
    )


def publish(messages: DataFrame, address: str, batch_id: str) -> None:
    """Publish a batch of messages (`topic`, `msg_key`, `msg_value`), routed by the `topic` column.

    Writes to a directory are exactly-once and keep any extra columns. Spark's Kafka sink is not
    transactional, so an interrupted batch may be delivered twice, with the same id headers.
    """
    kafka = KafkaAddress.parse(address)
    if kafka is None:
        append_idempotently(messages, address, batch_id)
    else:
        to_kafka_rows(messages).write.format("kafka").option(
            "kafka.bootstrap.servers", kafka.servers
        ).save()
