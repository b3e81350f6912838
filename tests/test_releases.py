"""Tests for incremental releases, Spark ML model export, and alternative field names."""

import json
from collections import Counter

import pytest
from pyspark.ml.recommendation import ALSModel

from shelfpick.jobs import releases
from shelfpick.jobs.id_maps import build_id_map
from shelfpick.plans import models
from shelfpick.plans.shared_sql import RATINGS_CTES
from shelfpick.session import create_local_df
from shelfpick.sources.models import load_release, save_model
from shelfpick.sources.tables import SHELF_EVENTS_SCHEMA
from shelfpick.sources.versions import current_version
from tests import brute_force
from tests.support import (
    add_parquet_file,
    add_text_file,
    make_model,
    collect_sorted_rows,
    sql_rows,
)


def test_incremental_release_matches_brute_force(spark, each_dir):
    rows = models.incremental_release(spark, each_dir).collect()
    old_id_map = dict(sql_rows("FROM user_ids", each_dir))
    new_id_map = {row.user_id: row.hdfs_user_id for row in rows}
    stored_users, books = (
        brute_force.read_stored_vectors(each_dir, table)
        for table in ("user_factors", "book_factors")
    )
    ratings = sql_rows(
        f"WITH {RATINGS_CTES} SELECT user_id, book_id, rating FROM ratings", each_dir
    )
    existing_users = {
        user: stored_users[numeric_id]
        for user, numeric_id in old_id_map.items()
        if numeric_id in stored_users
    }
    users = existing_users | brute_force.solve_least_squares(
        [row for row in ratings if row[0] not in existing_users and row[1] in books],
        books,
        1,
    )
    new_book_ratings = [
        row for row in ratings if row[0] in users and row[1] not in books
    ]
    books |= brute_force.solve_least_squares(
        brute_force.transpose_ratings(new_book_ratings), users, 1
    )

    assert Counter(row.user_id for row in rows) == Counter(users.keys()) and len(
        set(new_id_map.values())
    ) == len(rows)
    for user, numeric_id, is_new, n_books, book_ids, *boundary_scores in rows:
        assert (
            numeric_id == old_id_map[user]
            if user in old_id_map
            else numeric_id > max(old_id_map.values())
        )
        assert (is_new, n_books) == (user not in existing_users, len(books))
        top_scores = sorted(
            (vector @ users[user] for vector in books.values()), reverse=True
        )[:1000]
        assert [
            books[book] @ users[user] for book in book_ids
        ] + boundary_scores == pytest.approx(
            [*top_scores, top_scores[0], top_scores[-1]]
        )


def test_id_map_model_and_recommendations_are_published_atomically(
    spark, at, monkeypatch
):
    save_model(make_model(spark, {0: [1.0], 5: [9.0]}, {1: [1.0]}), at("model"))
    add_parquet_file(
        at("log"),
        [(0, "new", 1, True, 4.0, None), (1, "new", 2, True, 5.0, None)],
        SHELF_EVENTS_SCHEMA,
    )
    paths = (
        at("log"),
        add_text_file(at("map"), ["user_id,hdfs_user_id", "old,0"]),
        at("model"),
        at("releases"),
    )
    with monkeypatch.context() as patch, pytest.raises(NameError):
        patch.delattr(releases, "_LISTS")
        releases.release_increment(spark, *paths)
    assert current_version(spark, at("releases")) == 0

    recommendations_df = releases.release_increment(spark, *paths)
    assert collect_sorted_rows(recommendations_df) == [
        ("new", 6, True, 2, [2, 1], 4.0, 2.0),
        ("old", 0, False, 2, [2, 1], 2.0, 1.0),
    ]
    model, id_map = load_release(spark, at("releases"))
    assert collect_sorted_rows(id_map) == [("new", 6), ("old", 0)]
    assert collect_sorted_rows(model.users) == [(0, [1.0]), (5, [9.0]), (6, [2.0])]


def test_exported_model_loads_and_scores_in_spark_ml(spark, at):
    paths = at("model"), at("exported"), at("set-aside")
    save_model(make_model(spark, {1: [9.0]}, {1: [9.0]}), at("model"), replace=True)
    releases.export_model(spark, *paths)
    save_model(
        make_model(spark, {1: [1.0, 2.0], 2**31: [5.0, 5.0]}, {3: [3.0, 4.0]}),
        at("model"),
        replace=True,
    )
    with pytest.raises(FileExistsError):
        releases.export_model(spark, *paths)
    _, quarantined_df = releases.export_model(spark, *paths, replace=True)
    assert collect_sorted_rows(quarantined_df) == [("user", 2**31, [5.0, 5.0])]

    als_model = ALSModel.load(at("exported"))
    pairs_df = create_local_df(spark, [(1, 3), (2, 3)], "hdfs_user_id int, book_id int")
    assert collect_sorted_rows(als_model.transform(pairs_df)) == [(1, 3, 11.0)]
    assert collect_sorted_rows(als_model.recommendForAllUsers(5)) == [(1, [(3, 11.0)])]


def test_export_rejects_model_with_non_finite_factors(spark, at, tmp_path):
    save_model(make_model(spark, {1: [float("nan")]}, {1: [1.0]}), at("model"))
    with pytest.raises(ValueError, match="finite"):
        releases.export_model(spark, at("model"), at("exported"), at("set-aside"))
    assert not (tmp_path / "exported").exists()
