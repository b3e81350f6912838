"""Read and parse shelf and review exports in JSON Lines format.

Files are read as text and parsed with an explicit schema. Spark's JSON reader would silently skip
blank lines and empty arrays, and every line has to be accounted for.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpick.functions.json_values import field_ddl, only_if_string, parse_object
from shelfpick.functions.scalars import parse_finite, parse_integer, parse_utc_time
from shelfpick.operators.joins import lookup_join
from shelfpick.operators.numbering import POSITION_BITS, number_rows
from shelfpick.session import get_field_names, repartition_small_scan
from shelfpick.sources.scratch import materialize
from shelfpick.sources.tables import NUMBERED_LINES_SCHEMA
from shelfpick.sources.versions import current_path, replace_table


@dataclass(frozen=True)
class ExportField:
    """A typed column, the `FieldNames` setting for its JSON key, and a rejection reason if the field is required."""

    column: str
    setting: str
    json_type: str
    convert: Callable[[Column], Column]
    complaint: str | None = None


def _identity(value: Column) -> Column:
    return value


# Numbers are declared as strings because exports sometimes quote them.
_USER_FIELD = ExportField(
    "user_id", "export_user", "string", _identity, "user_id is not a non-empty string"
)
_BOOK_FIELD = ExportField(
    "book_id", "export_book", "string", parse_integer, "book_id is not a 64-bit integer"
)
_IS_READ_FIELD = ExportField(
    "is_read", "export_read", "boolean", _identity, "is_read is missing"
)
_RATING_FIELD = ExportField(
    "rating", "export_rating", "string", parse_finite, "rating is not a finite number"
)
_UPDATED_AT_FIELD = ExportField("updated_at", "export_time", "string", parse_utc_time)

USER_LAYOUT = (_USER_FIELD,)
REVIEW_LAYOUT = (_USER_FIELD, _BOOK_FIELD, _RATING_FIELD)
SHELF_LAYOUT = (_USER_FIELD, _BOOK_FIELD, _IS_READ_FIELD, _RATING_FIELD)
DATED_SHELF_LAYOUT = (*SHELF_LAYOUT, _UPDATED_AT_FIELD)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under `path`, or its current version, into a `raw_line` column."""
    return spark.read.text(current_path(spark, path)).withColumnRenamed(
        "value", "raw_line"
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with a `line_no` that increases monotonically, with gaps, across files sorted by name.

    A path ending in `.parquet` is read as a table of already numbered lines.
    """
    if path.endswith(".parquet"):
        return repartition_small_scan(
            spark.read.schema(NUMBERED_LINES_SCHEMA).parquet(path)
        )
    split_keys = ["file_path", "file_block_start"]
    lines = spark.read.text(current_path(spark, path)).selectExpr(
        "value AS raw_line",
        *(f"_metadata.{name}" for name in split_keys),
        "monotonically_increasing_id() AS position",
    )
    lines = materialize(lines, "lines")
    splits = number_rows(
        lines.groupBy(*split_keys).agg(F.min("position").alias("first")),
        split_keys,
        "split_no",
    )
    line_no = (
        F.shiftleft("split_no", POSITION_BITS) + F.col("position") - F.col("first")
    )
    return lookup_join(lines, splits, split_keys).select(
        line_no.alias("line_no"), "raw_line"
    )


def parse_lines(lines: DataFrame, layout: tuple[ExportField, ...]) -> DataFrame:
    """Replace `raw_line` with the layout's parsed columns, `bad_line` and `reason`.

    Valid lines have a null `reason` and `bad_line`. Invalid lines have both set and all layout columns null.
    """
    passthrough_cols = [name for name in lines.columns if name != "raw_line"]
    field_names = get_field_names(lines.sparkSession)
    raw_line = F.col("raw_line")
    schema = ", ".join(
        field_ddl(getattr(field_names, field.setting), field.json_type)
        for field in layout
    )
    json_values = {
        field: F.col("json")[getattr(field_names, field.setting)] for field in layout
    }
    columns = {
        field.column: field.convert(value) for field, value in json_values.items()
    }
    columns["user_id"] = F.when(
        json_values[_USER_FIELD] != "",
        only_if_string(json_values[_USER_FIELD], raw_line, field_names.export_user),
    )
    parsed = lines.withColumn("json", parse_object(raw_line, schema)).withColumns(
        columns
    )
    reason = F.when(
        F.col("json").isNull(), "not a JSON object with fields of the expected types"
    )
    for field in layout:
        if field.complaint:
            reason = reason.when(F.col(field.column).isNull(), field.complaint)
    is_valid = F.col("reason").isNull()
    return parsed.withColumn("reason", reason).select(
        *passthrough_cols,
        *(
            F.when(is_valid, F.col(field.column)).alias(field.column)
            for field in layout
        ),
        F.when(~is_valid, F.col("raw_line")).alias("bad_line"),
        "reason",
    )


def rename_to_export_keys(shelves: DataFrame) -> DataFrame:
    """Rename the `SHELF_LAYOUT` columns to their configured export JSON keys."""
    field_names = get_field_names(shelves.sparkSession)
    export_keys = {
        field.column: getattr(field_names, field.setting) for field in SHELF_LAYOUT
    }
    return shelves.toDF(*(export_keys.get(name, name) for name in shelves.columns))


def escape_leading_bom(line_col: str) -> Column:
    """Duplicate a U+FEFF at the start of an output file, since readers strip the first one as a byte order mark."""
    is_first_line = F.monotonically_increasing_id() % (1 << POSITION_BITS) == 0
    return F.concat(
        F.when(
            is_first_line & F.col(line_col).startswith("\ufeff"), "\ufeff"
        ).otherwise(""),
        line_col,
    )


def parse_and_quarantine_lines(
    lines: DataFrame, layout: tuple[ExportField, ...], quarantine_path: str
) -> DataFrame:
    """Parse the lines once, replace the quarantine table with the rejected rows and return the valid rows."""
    parsed = materialize(parse_lines(lines, layout), "lines")
    replace_table(
        parsed.filter("reason IS NOT NULL").drop(*(field.column for field in layout)),
        quarantine_path,
    )
    return parsed.filter("reason IS NULL").drop("bad_line", "reason")
