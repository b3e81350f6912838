"""Per-stream model snapshots, isolated from changes to the model directory. Batches read only the buckets they need."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from shelfpick.operators.candidates import CandidateSelector
from shelfpick.operators.foldin import extract_history_book_ids
from shelfpick.session import run_concurrently
from shelfpick.sources.buckets import BucketPruner, write_buckets
from shelfpick.sources.models import FactorModel
from shelfpick.sources.scratch import unscoped_scratch, new_scratch_path


class Snapshot:
    """A copy of a table in shared storage, bucketed by `id`."""

    def __init__(self, df: DataFrame):
        with unscoped_scratch():
            self._folder = new_scratch_path(df.sparkSession, "snapshot")
        write_buckets(df, "id", self._folder)
        self.whole = (
            df.sparkSession.read.schema(df.schema)
            .parquet(self._folder)
            .select(*df.columns)
        )

    def around(self, keys_df: DataFrame, key_col: str) -> DataFrame:
        """Read the snapshot, pruned to buckets that cover every id in `keys_df[key_col]`."""
        return BucketPruner(keys_df, key_col).read(self._folder, self.whole.schema)


class ModelSnapshot:
    """Snapshots of a model's user and book factors."""

    def __init__(self, model: FactorModel):
        snapshot_tasks = (
            partial(Snapshot, factors) for factors in (model.users, model.books)
        )
        self._users, self._books = run_concurrently(
            model.books.sparkSession, *snapshot_tasks
        )
        self.whole = replace(model, users=self._users.whole, books=self._books.whole)

    def around(self, users: DataFrame, books: DataFrame) -> FactorModel:
        """Return the model, pruned to buckets that cover the ids in `users` and `books`."""
        user_factors = self._users.around(users, self.whole.user_col)
        book_factors = self._books.around(books, "book_id")
        return replace(self.whole, users=user_factors, books=book_factors)


class SnapshotSelector(CandidateSelector):
    """A candidate selector backed by a model snapshot taken at construction time."""

    def __init__(self, model: FactorModel, n: int):
        self._held = ModelSnapshot(model)
        with unscoped_scratch():
            super().__init__(self._held.whole, n)

    def model_for(self, requests: DataFrame) -> FactorModel:
        return self._held.around(requests, extract_history_book_ids(requests))
