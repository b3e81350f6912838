"""Tests that writes are atomic and cleanup removes only the library's own scratch files."""

import os
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfpick.jobs.maintenance import promote_best_model
from shelfpick.jobs.shelf_state import (
    apply_export,
    build_shelf_state,
    get_shelf_state_table,
)
from shelfpick.session import run_concurrently, create_local_df
from shelfpick.sources import files
from shelfpick.sources.keyed_table import KeyedTable
from shelfpick.sources.models import load_model, load_release, save_model
from shelfpick.sources.scratch import (
    unscoped_scratch,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from shelfpick.sources.tables import ID_MAP_SCHEMA, table_path
from shelfpick.sources.versions import read_current_version, replace_table
from tests.awkward_data import write_edge_case_data
from tests.support import add_text_file, make_model, collect_sorted_rows, settings


def with_forced_failure(df):
    return df.filter(F.raise_error("stopped on purpose").isNull())


def get_input_dirs(df):
    return {Path(urlparse(uri).path).parent for uri in df.inputFiles()}


@contextmanager
def checkpoint_dir(spark, folder):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings(spark, {"spark.checkpoint.dir": folder}):
            yield


def make_counter_table(spark, path):
    return KeyedTable(
        spark,
        path,
        "key int, n bigint",
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
    )


def test_failed_replace_preserves_previous_version(spark, at):
    original_df = replace_table(spark.range(3), at("table"))
    with pytest.raises(PySparkException):
        replace_table(with_forced_failure(original_df), at("table"))
    assert collect_sorted_rows(read_current_version(spark, at("table"))) == [
        (0,),
        (1,),
        (2,),
    ]
    assert os.listdir(at("table")) == ["v00000001"]
    assert collect_sorted_rows(
        replace_table(original_df.filter("id > 1"), at("table"))
    ) == [(2,)]


def test_concurrent_writers_publish_only_first_commit(spark, at):
    with pytest.raises(FileExistsError), files.publishing(
        spark, at("folder")
    ) as slow_staging_dir:
        files.write_text(spark, f"{slow_staging_dir}/note", "slow")
        with files.publishing(spark, at("folder")) as fast_staging_dir:
            files.write_text(spark, f"{fast_staging_dir}/note", "fast")
    assert files.read_text(spark, at("folder/note")) == "fast"


def test_id_map_and_factors_are_saved_atomically(spark, at):
    id_map = create_local_df(spark, [("a", 1)], ID_MAP_SCHEMA)
    save_model(
        make_model(spark, {1: [1.0]}, {5: [2.0]}),
        at("release"),
        replace=True,
        id_map=id_map,
    )
    with pytest.raises(PySparkException):
        save_model(
            make_model(spark, {2: [1.0]}, {5: [2.0]}),
            at("release"),
            replace=True,
            id_map=with_forced_failure(id_map),
        )
    model, released_id_map = load_release(spark, at("release"))
    assert (collect_sorted_rows(model.users), collect_sorted_rows(released_id_map)) == (
        [(1, [1.0])],
        [("a", 1)],
    )


def test_keyed_table_upserts_are_idempotent_and_compacted(spark, at, monkeypatch):
    monkeypatch.setattr("shelfpick.sources.keyed_table._FAN_IN", 2)
    for batch_id in range(1, 11):
        batch_df = create_local_df(
            spark, [(batch_id % 2, batch_id)], "key int, n bigint"
        )
        for _ in range(2):
            make_counter_table(spark, at("table")).upsert(batch_df, f"batch-{batch_id}")
    merged_df = make_counter_table(spark, at("table")).read()
    assert collect_sorted_rows(merged_df) == [(0, 30), (1, 25)]
    assert len(get_input_dirs(merged_df)) == 3


def test_reapplied_export_and_failed_upsert_leave_state_unchanged(
    spark, awkward_dir, at
):
    paths = table_path(awkward_dir, "interaction_lines"), at("state"), at("quarantine")
    initial_state = collect_sorted_rows(
        build_shelf_state(spark, table_path(awkward_dir, "interactions"), at("state"))
    )
    apply_export(spark, *paths)
    state_after_export = collect_sorted_rows(
        get_shelf_state_table(spark, at("state")).read()
    )
    reapplied_df = apply_export(spark, *paths)
    assert set(collect_sorted_rows(reapplied_df, "outcome")) == {
        ("kept",),
        ("updated",),
    }
    with pytest.raises(PySparkException):
        get_shelf_state_table(spark, at("state")).upsert(
            with_forced_failure(reapplied_df.withColumn("rating", F.lit(9.0)))
        )
    assert (
        collect_sorted_rows(get_shelf_state_table(spark, at("state")).read())
        == state_after_export
        != initial_state
    )


def test_promotion_replaces_serving_model_only_if_best_model_exists(
    spark, awkward_dir, at
):
    def promote(data_dir):
        inputs = (
            table_path(data_dir, "interactions"),
            table_path(data_dir, "user_ids"),
            data_dir,
        )
        return [
            row.model_id
            for row in promote_best_model(spark, *inputs, at("serving")).collect()
            if row.is_best
        ]

    save_model(make_model(spark, {1: [1.0]}, {5: [2.0]}), at("serving"))
    assert promote(write_edge_case_data(at("unrated"), emptied=["interactions"])) == []
    assert collect_sorted_rows(load_model(spark, at("serving")).books) == [(5, [2.0])]
    assert promote(awkward_dir) == [
        load_model(spark, at("serving")).details["model_id"]
    ]


def test_scratch_uses_checkpoint_dir_and_preserves_existing_files(spark, at, tmp_path):
    add_text_file(at("shared"), ["precious"], "file.txt")
    with checkpoint_dir(spark, at("shared")), scratch_scope(spark):
        [scoped] = run_concurrently(
            spark, lambda: materialize(spark.range(1), "passing")
        )
        with unscoped_scratch():
            unscoped = materialize(spark.range(1), "lasting")
        [scoped], [unscoped] = get_input_dirs(scoped), get_input_dirs(unscoped)
        assert scoped.is_relative_to(at("shared")) and scoped.exists()
    assert (
        unscoped.exists()
        and (tmp_path / "shared/file.txt").exists()
        and not scoped.exists()
    )


def test_scratch_requires_shared_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with checkpoint_dir(spark, ""), unscoped_scratch(), pytest.raises(RuntimeError):
        new_scratch_path(spark, "table")
