"""Factor models and their storage format.

A model directory contains `user_factors.parquet` and `book_factors.parquet`, both with columns `id` and
`features`, and usually `metadata.json`. A release also includes the model's user id map.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpick.session import run_concurrently, get_field_names
from shelfpick.settings import FitSettings
from shelfpick.sources import files
from shelfpick.sources.id_maps import read_id_map, write_id_map
from shelfpick.sources.versions import current_path, next_version

_USER_FACTORS_DIR = "user_factors.parquet"
_BOOK_FACTORS_DIR = "book_factors.parquet"
_METADATA_FILE = "metadata.json"
_ID_MAP_DIR = "user_ids"


@dataclass(frozen=True)
class FactorModel:
    """User and book factor vectors of length `rank`; a predicted rating is their dot product.

    `details` is free-form metadata saved with the model, such as training parameters. `user_col` is
    the join key for this model's user ids in other tables. `column_names` holds the original user and
    book column names of a saved model.
    """

    users: DataFrame
    books: DataFrame
    rank: int
    cold_start: str = FitSettings.cold_start
    details: dict = field(default_factory=dict)
    user_col: str = "hdfs_user_id"
    column_names: tuple[str, str] | None = None

    def under_text_ids(self, id_map: DataFrame) -> FactorModel:
        """Return the model keyed by the string `user_id`, so input rows need no join with the id map."""
        users = id_map.join(self.user_vectors("features"), "hdfs_user_id").selectExpr(
            "user_id AS id", "features"
        )
        return FactorModel(
            users, self.books, self.rank, self.cold_start, self.details, "user_id"
        )

    def user_vectors(self, vector_col: str = "vector") -> DataFrame:
        return self.users.select(
            F.col("id").alias(self.user_col), F.col("features").alias(vector_col)
        )

    def book_vectors(self, vector_col: str = "vector") -> DataFrame:
        return self.books.select(
            F.col("id").alias("book_id"), F.col("features").alias(vector_col)
        )


def with_spark_ml_params(
    model: FactorModel, params: Sequence[str | None] | None
) -> FactorModel:
    """Copy the model with the saved user column, item column and cold-start strategy; nulls get Spark ML defaults."""
    *columns, strategy = params or (None, None, None)
    names = tuple(
        default if name is None else name
        for name, default in zip(columns, ("user", "item"))
    )
    return replace(
        model,
        column_names=names,
        cold_start="drop" if (strategy or "").lower() == "drop" else "nan",
    )


def get_saved_column_names(model: FactorModel) -> tuple[str, str]:
    """Return the model's user and book column names, falling back to the configured ones."""
    names = get_field_names(model.books.sparkSession)
    return model.column_names or (names.map_number, names.export_book)


def write_model(
    model: FactorModel, staging_path: str, id_map: DataFrame | None = None
) -> None:
    """Write the factors, metadata and optional id map to a staging directory."""
    spark = model.books.sparkSession
    element_types = {
        df.schema["features"].dataType.elementType.simpleString()
        for df in (model.users, model.books)
    }
    precision = "double" if "double" in element_types else "float"
    user_col, item_col = get_saved_column_names(model)
    metadata = {
        "rank": model.rank,
        "precision": precision,
        "user_col": user_col,
        "item_col": item_col,
        "cold_start": model.cold_start,
        "details": model.details,
    }
    features = F.col("features").cast(f"array<{precision}>")
    writes = [
        partial(
            df.withColumn("features", features).write.parquet, f"{staging_path}/{name}"
        )
        for df, name in (
            (model.users, _USER_FACTORS_DIR),
            (model.books, _BOOK_FACTORS_DIR),
        )
    ]
    if id_map is not None:
        writes.append(partial(write_id_map, id_map, f"{staging_path}/{_ID_MAP_DIR}"))
    run_concurrently(spark, *writes)
    files.write_text(spark, f"{staging_path}/{_METADATA_FILE}", json.dumps(metadata))


def save_model(
    model: FactorModel,
    path: str,
    *,
    replace: bool = False,
    id_map: DataFrame | None = None,
) -> None:
    """Atomically publish the output of `write_model`. Fail if the directory exists, unless `replace` is set."""
    with (next_version if replace else files.publishing)(
        model.books.sparkSession, path
    ) as staging_path:
        write_model(model, staging_path, id_map)


def load_model(
    spark: SparkSession, path: str, extra_columns: tuple[str, ...] = ()
) -> FactorModel:
    """Load the current model version under `path`. Also supports Spark ML's `ALSModel` format.

    `extra_columns` declares additional columns in the factor tables as DDL, such as `"n_ratings bigint"`.
    """
    model_dir = current_path(spark, path)
    child_names = files.list_child_names(spark, model_dir)

    def read_factors(
        name: str, precision: str = "float", id_type: str = "bigint"
    ) -> DataFrame:
        schema = ", ".join(
            (f"id {id_type}", f"features array<{precision}>", *extra_columns)
        )
        return spark.read.schema(schema).parquet(f"{model_dir}/{name}")

    if _METADATA_FILE in child_names:
        metadata = json.loads(files.read_text(spark, f"{model_dir}/{_METADATA_FILE}"))
        users, books = (
            read_factors(name, metadata["precision"])
            for name in (_USER_FACTORS_DIR, _BOOK_FACTORS_DIR)
        )
        columns = metadata["user_col"], metadata["item_col"]
        return FactorModel(
            users,
            books,
            metadata["rank"],
            metadata["cold_start"],
            metadata["details"],
            column_names=columns,
        )

    if "itemFactors" in child_names:
        schema = "rank int, paramMap struct<userCol: string, itemCol: string, coldStartStrategy: string>"
        metadata = spark.read.schema(schema).json(f"{model_dir}/metadata").first()
        users, books = (
            read_factors(name, id_type="int").withColumn(
                "id", F.col("id").cast("bigint")
            )
            for name in ("userFactors", "itemFactors")
        )
        return with_spark_ml_params(
            FactorModel(users, books, metadata["rank"]), metadata["paramMap"]
        )

    users = read_factors(_USER_FACTORS_DIR)
    books = read_factors(_BOOK_FACTORS_DIR)
    sample_row = books.first() or users.first()
    return FactorModel(
        users, books, len(sample_row["features"]) if sample_row else FitSettings.rank
    )


def load_release(spark: SparkSession, path: str) -> tuple[FactorModel, DataFrame]:
    """Load the current model and its id map from the same version, even if a newer one is published concurrently."""
    release_dir = current_path(spark, path)
    return load_model(spark, release_dir), read_id_map(
        spark, f"{release_dir}/{_ID_MAP_DIR}"
    )
