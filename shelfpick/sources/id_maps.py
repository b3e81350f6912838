"""Read and write the map from string user ids to numeric ids, stored as CSV with a header or as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfpick.session import is_small, get_field_names
from shelfpick.sources.versions import current_path, next_version

_COLUMNS = ("user_id", "hdfs_user_id")
# Ids are compared exactly, so surrounding whitespace, quotes, backslashes and line breaks must be preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _should_split_csv(lines: DataFrame) -> bool:
    """Return whether the CSV input is large and has no multiline records, which show up as unbalanced quotes."""
    return (
        not is_small(lines)
        and lines.filter(F.regexp_count("value", F.lit('"')) % 2 == 1).isEmpty()
    )


def read_id_map(spark: SparkSession, path: str) -> DataFrame:
    """Read the current id map under `path` using the configured `FieldNames`. A `.parquet` path is always Parquet."""
    field_names = get_field_names(spark)
    current_dir = current_path(spark, path)
    reader = spark.read.schema(
        StructType()
        .add(field_names.map_user, "string")
        .add(field_names.map_number, "long")
    )
    if field_names.map_format == "parquet" or current_dir.endswith(".parquet"):
        return reader.parquet(current_dir).toDF(*_COLUMNS)
    multiline = not _should_split_csv(spark.read.text(current_dir))
    id_map = reader.options(**_CSV_OPTIONS).csv(
        current_dir, multiLine=multiline, mode="FAILFAST"
    )
    # Id maps never contain nulls, but the CSV reader parses an empty id as null.
    return id_map.toDF(*_COLUMNS).fillna({"user_id": ""})


def write_id_map(id_map: DataFrame, folder: str) -> None:
    """Write the id map to a staging directory."""
    field_names = get_field_names(id_map.sparkSession)
    writer = (
        id_map.select(*_COLUMNS)
        .toDF(field_names.map_user, field_names.map_number)
        .write.mode("append")
    )
    if field_names.map_format == "parquet":
        writer.parquet(folder)
    else:
        writer.options(**_CSV_OPTIONS).csv(folder, quoteAll=True)


def replace_id_map(id_map: DataFrame, path: str) -> DataFrame:
    """Publish a new version of the id map and read it back."""
    with next_version(id_map.sparkSession, path) as staging_dir:
        write_id_map(id_map, staging_dir)
    return read_id_map(id_map.sparkSession, path)
