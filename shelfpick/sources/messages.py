"""Wire formats for requests, replies and Kafka Connect envelopes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpick.functions.json_values import (
    as_integer,
    as_number,
    field_ddl,
    only_if_string,
    parse_object,
    decode_utf8,
)
from shelfpick.functions.scalars import evaluate_once
from shelfpick.session import get_field_names
from shelfpick.settings import MISSING_KEY, FieldNames
from shelfpick.sources.tables import HISTORY_TYPE

_REQUEST_SCHEMA = f"struct<userId: bigint, history: {HISTORY_TYPE}>"
_ESCAPED_QUOTE_OR_BACKSLASH = r'\\(?:["\\]|u0022)'


def _parse_request(text: Column, names: FieldNames) -> Column:
    def build_request_ddl(entry_type: str) -> str:
        return f"{field_ddl(names.request_user, 'bigint')}, {field_ddl(names.request_history, f'array<{entry_type}>')}"

    def build_entry_ddl(book_type: str, rating_type: str) -> str:
        return f"{field_ddl(names.entry_book, book_type)}, {field_ddl(names.entry_rating, rating_type)}"

    def cast_entry_fields(fields: Column) -> Column:
        return F.struct(
            as_integer(fields[names.entry_book]), as_number(fields[names.entry_rating])
        )

    def parse_entry(entry: Column) -> Column:
        return evaluate_once(
            parse_object(entry, build_entry_ddl("variant", "variant")),
            cast_entry_fields,
        )

    def parse_entries(request: Column) -> Column:
        entries = F.transform(request[names.request_history], parse_entry)
        return F.when(
            request.isNotNull(), F.struct(request[names.request_user], entries)
        )

    # One entry of the wrong type fails the strict parse. Only those messages fall back to slower per-entry parsing.
    # Escaped quotes are masked first, so a string entry containing JSON is not mistaken for an object.
    strict = parse_object(
        text, build_request_ddl(f"struct<{build_entry_ddl('bigint', 'double')}>")
    )
    lenient = parse_object(
        F.regexp_replace(text, _ESCAPED_QUOTE_OR_BACKSLASH, "?"),
        build_request_ddl("string"),
    )
    return F.coalesce(
        strict.cast(_REQUEST_SCHEMA),
        evaluate_once(lenient, parse_entries).cast(_REQUEST_SCHEMA),
    )


def decode_requests(messages: DataFrame) -> DataFrame:
    """Decode a batch or stream of raw request messages into typed rows.

    With the default field names, a valid request is a UTF-8 JSON object with an integer `userId` and an array
    `history`. It is decoded into `hdfs_user_id` and `history`; a history id or rating that is missing or has the
    wrong type becomes null. Invalid messages get a `reason` instead and keep their raw `msg_value`.
    """
    reason = (
        F.when(
            F.col("request").isNull(), "not a UTF-8 JSON object of the request layout"
        )
        .when(F.col("request.userId").isNull(), "userId is missing")
        .when(F.col("request.history").isNull(), "history is missing")
    )
    is_valid = F.col("reason").isNull()
    return (
        messages.withColumn(
            "request",
            _parse_request(
                decode_utf8(F.col("msg_value")), get_field_names(messages.sparkSession)
            ),
        )
        .withColumn("reason", reason)
        .select(
            "message_id",
            "sent_at",
            F.coalesce(decode_utf8(F.col("msg_key")), F.lit(MISSING_KEY)).alias(
                "request_key"
            ),
            F.when(is_valid, F.col("request.userId")).alias("hdfs_user_id"),
            F.when(is_valid, F.col("request.history")).alias("history"),
            "msg_key",
            F.when(~is_valid, F.col("msg_value")).alias("msg_value"),
            "reason",
        )
    )


def filter_valid_requests(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter("reason IS NULL").select(
        "message_id", "sent_at", "request_key", "hdfs_user_id", "history"
    )


def filter_invalid_requests(decoded_df: DataFrame) -> DataFrame:
    """Return the messages that failed to decode, with their raw bytes, so they can be quarantined."""
    return decoded_df.filter("reason IS NOT NULL").drop("hdfs_user_id", "history")


def encode_reply(user_id: Column, book_ids: Column, names: FieldNames) -> Column:
    """Encode a JSON reply such as `{"userId":7,"candidates":[3,1]}`, using the same user field name as requests."""
    return F.to_json(
        F.struct(user_id.alias(names.request_user), book_ids.alias("candidates"))
    )


def wrap_connect_envelope(line: Column) -> Column:
    """Wrap a line of text in the schema-and-payload envelope used by Kafka Connect's JSON converter."""
    schema = F.struct(F.lit("string").alias("type"), F.lit(False).alias("optional"))
    return F.to_json(F.struct(schema.alias("schema"), line.alias("payload")))


def unwrap_connect_envelope(envelope: Column) -> Column:
    """Return the envelope's payload, or null if it is not a string."""
    text = decode_utf8(envelope)
    payload = parse_object(text, "payload: string")["payload"]
    return evaluate_once(payload, lambda value: only_if_string(value, text, "payload"))
