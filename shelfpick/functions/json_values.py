"""Strict JSON parsing. Spark's built-in conversions would coerce the number 7 to a string, or "7" to a number."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfpick.functions.scalars import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_JSON_VALUE_PATTERN = r'\A(?:["\[{]|(?:true|false|[-+.\deE]+)\z)'
# The key is random so that input cannot spoof the wrapper object.
_SENTINEL = f"seal_{secrets.token_hex(8)}"


def field_ddl(key: str, json_type: str) -> str:
    """Build a DDL field definition for `parse_object`, quoting the key so it can contain any character."""
    return f"`{key.replace('`', '``')}`: {json_type}"


def decode_utf8(raw: Column) -> Column:
    """Decode bytes to a string, or return null if they are not valid UTF-8."""
    return F.try_validate_utf8(raw.cast("string"))


def parse_object(text: Column, fields: str) -> Column:
    """Parse the declared top-level fields, or return null unless `text` is exactly one JSON object.

    A type mismatch in any field makes the whole result null, so declare a field as `variant` or
    `string` to validate it separately.
    """
    # `from_json` ignores content after the first value, so append a sentinel and check that it directly follows.
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    parsed = F.from_json(
        wrapped,
        f"{_SENTINEL} array<struct<{fields}, {_SENTINEL}: boolean>>, broken string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(wrapper: Column) -> Column:
        body, trailer = (F.get(wrapper[_SENTINEL], index) for index in (0, 1))
        return F.when(
            wrapper["broken"].isNull() & trailer[_SENTINEL], body.dropFields(_SENTINEL)
        )

    return evaluate_once(parsed, unwrap)


def _cast_if_type(value: Column, has_type: Column, sql_type: str) -> Column:
    return F.when(has_type, value.try_cast(sql_type))


def only_if_string(value: Column, text: Column, key: str) -> Column:
    """Return a field parsed from `text` as `string`, or null if the original JSON value was not a string.

    Spark returns non-string values as their JSON text, so only values that look like JSON are parsed again.
    """
    was_string = (
        F.schema_of_variant(parse_object(text, field_ddl(key, "variant"))[key])
        == "STRING"
    )
    return F.when(~value.rlike(_JSON_VALUE_PATTERN), value).when(
        value.isNotNull() & was_string, value
    )


def as_integer(value: Column) -> Column:
    """Cast a variant to bigint if it holds an unquoted integer of at most 64 bits; otherwise return null."""
    return _cast_if_type(value, F.schema_of_variant(value) == "BIGINT", "bigint")


def as_number(value: Column) -> Column:
    """Cast a variant to double if it holds an unquoted number; otherwise return null."""
    return _cast_if_type(
        value, ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), "double"
    )
