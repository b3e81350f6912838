"""Jobs that assign users the numeric ids used by models and requests."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfpick.operators.numbering import (
    next_available_id,
    assign_new_user_ids,
    build_user_id_map,
    with_old_ids,
)
from shelfpick.sources.exports import (
    USER_LAYOUT,
    read_lines,
    parse_and_quarantine_lines,
)
from shelfpick.sources.id_maps import read_id_map, replace_id_map
from shelfpick.sources.models import FactorModel, load_model, load_release, save_model
from shelfpick.sources.scratch import cleans_scratch
from shelfpick.sources.tables import read_event_log


@cleans_scratch
def build_id_map(
    spark: SparkSession, export_path: str, id_map_path: str, quarantine_path: str
) -> DataFrame:
    """Assign ids from 0 to all users in an export, ignoring the other fields, and overwrite the stored id map."""
    export_users = parse_and_quarantine_lines(
        read_lines(spark, export_path), USER_LAYOUT, quarantine_path
    )
    return replace_id_map(build_user_id_map(export_users), id_map_path)


@cleans_scratch
def extend_id_map(
    spark: SparkSession, export_path: str, id_map_path: str, quarantine_path: str
) -> DataFrame:
    """Add an export's new users to the stored id map. Existing ids are unchanged, so saved models stay valid."""
    existing_map = read_id_map(spark, id_map_path)
    export_users = parse_and_quarantine_lines(
        read_lines(spark, export_path), USER_LAYOUT, quarantine_path
    )
    new_ids = assign_new_user_ids(
        export_users, existing_map, next_available_id(existing_map)
    )
    return (
        existing_map
        if new_ids.isEmpty()
        else replace_id_map(existing_map.unionByName(new_ids), id_map_path)
    )


@cleans_scratch
def rekey_model(
    spark: SparkSession,
    log_path: str,
    id_map_path: str,
    model_path: str,
    release_path: str,
) -> tuple[FactorModel, DataFrame]:
    """Rebuild the id map from the log and remap the model's user vectors to the new ids.

    The id map and model are published as one release because they are only valid together.
    """
    model = load_model(spark, model_path)
    new_map = build_user_id_map(read_event_log(spark, log_path))
    old_to_new_ids = with_old_ids(new_map, read_id_map(spark, id_map_path))
    remapped_users = old_to_new_ids.join(
        model.users.withColumnRenamed("id", "old_id"), "old_id"
    )
    rekeyed_model = replace(
        model, users=remapped_users.selectExpr("hdfs_user_id AS id", "features")
    )
    save_model(rekeyed_model, release_path, replace=True, id_map=new_map)
    return load_release(spark, release_path)
