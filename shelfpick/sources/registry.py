"""The model registry: a metadata table and two factor tables shared by all saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfpick.functions.vectors import is_valid_vector
from shelfpick.sources.models import FactorModel, with_spark_ml_params
from shelfpick.sources.tables import read_table

_VECTOR_TABLES = {"user": "saved_user_factors", "book": "saved_book_factors"}


class ModelRegistry:
    """Reads the registry from storage on every call. Writers add a model's vectors before its metadata entry."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def _table(self, name: str) -> DataFrame:
        return read_table(self._spark, self._path, name)

    def entries(self) -> list[Row]:
        """Return each model's metadata, oldest first, breaking ties by ascending model id."""
        return sorted(
            self._table("saved_models").collect(),
            key=lambda entry: (entry.saved_at, entry.model_id),
        )

    def check(self) -> DataFrame:
        """Count each registered model's users, books, invalid vectors and duplicates, and flag if it is loadable.

        A valid vector has exactly `factor_rank` finite values. Vectors are pre-aggregated by length,
        so only a few rows per model are joined to the metadata table.
        """
        users, books = (
            self._table(name).withColumn("side", F.lit(side))
            for side, name in _VECTOR_TABLES.items()
        )
        length = F.array_size("features")
        counts_by_length = (
            users.union(books)
            .groupBy("model_id", "side", "id")
            .agg(
                F.count("*").alias("rows"),
                F.min(F.when(is_valid_vector("features", length), length)).alias(
                    "length"
                ),
            )
            .groupBy("model_id", "side", "length")
            .agg(F.count("*").alias("ids"), F.sum("rows").alias("rows"))
        )
        return (
            self._table("saved_models")
            .join(counts_by_length, "model_id", "left")
            .fillna({"ids": 0, "rows": 0})
            .groupBy("model_id")
            .agg(
                F.expr("sum(if(side = 'user', ids, 0)) AS n_users"),
                F.expr("sum(if(side = 'book', ids, 0)) AS n_books"),
                F.expr("sum(if(length = factor_rank, 0, ids)) AS n_unsound"),
                F.expr("sum(rows - ids) AS n_repeats"),
            )
            .withColumn(
                "loadable", F.expr("n_users > 0 AND n_books > 0 AND n_unsound = 0")
            )
        )

    def loadable(self, entries: list[Row]) -> list[Row]:
        """Return the entries that pass `check`, reading vectors only for the given models."""
        if not entries:
            return []
        validation_df = self.check().filter(
            F.col("model_id").isin([entry.model_id for entry in entries])
        )
        loadable_ids = {
            row.model_id for row in validation_df.filter("loadable").collect()
        }
        return [entry for entry in entries if entry.model_id in loadable_ids]

    def load(self, entry: Row) -> FactorModel:
        """Load a model, dropping duplicate rows and invalid vectors. A loadable model has no invalid vectors."""
        predicate = (F.col("model_id") == entry.model_id) & is_valid_vector(
            "features", F.lit(entry.factor_rank)
        )
        factors = (
            self._table(name).filter(predicate).drop("model_id").distinct()
            for name in _VECTOR_TABLES.values()
        )
        model = FactorModel(
            *factors, entry.factor_rank, details={"model_id": entry.model_id}
        )
        return with_spark_ml_params(model, entry.param_map)
