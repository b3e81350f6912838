"""Numeric and timestamp conversions that return null on invalid input, and deterministic random numbers."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept forms like "4d", " 12" or "2024"; these patterns reject them.
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

# An ISO 8601 calendar date and time, with optional separators and optional trailing components.
_TIME_OF_DAY_PATTERN = (
    r"[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(?:Z|([+-]\d\d(?::?\d\d)?))?"
)
_TIMESTAMP_PATTERN = (
    rf"(?s)\A(?:(\d{{4}})-?(\d\d)-?(\d\d)(?:{_TIME_OF_DAY_PATTERN})?\z|.*)"
)
_MISSING_PART_PATTERN = r"(?<=\dT|[:.])(?!\d)"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating an expensive `value` only once however often `func` references it."""
    return F.transform(F.array(value), func)[0]


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinities (Spark sorts NaN above infinity), and null for null."""
    return F.abs(number) < float("inf")


def parse_integer(text: Column) -> Column:
    """Parse a base-10 string as a 64-bit integer."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_finite(text: Column) -> Column:
    """Parse a decimal string as a finite double."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def parse_utc_time(text: Column) -> Column:
    """Parse ISO 8601 text as a UTC `timestamp_ntz`, regardless of the session time zone. No offset means UTC."""
    normalized = F.regexp_replace(
        F.regexp_replace(text, _TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6.$7UTC$8"),
        _MISSING_PART_PATTERN,
        "00",
    )
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(normalized.try_cast("timestamp_ltz")),
        F.expr(_EPOCH),
    )


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Convert a naive datetime to a `timestamp_ntz` literal. `lit` would interpret it in the local time zone."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a `timestamp_ntz` to microseconds since the Unix epoch."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), timestamp)


def deterministic_randint(n: int, salt: str, seed: int, *keys: str) -> Column:
    """Hash the keys to a pseudo-random integer in [0, n), independent of row order and task retries.

    Different salts give independent values.
    """
    return F.pmod(F.xxhash64(F.lit(f"{salt}:{seed}"), *keys), F.lit(n)).cast("int")
