"""Export models in Spark ML's `ALSModel` format, so they can be loaded with `ALSModel.load`."""

from __future__ import annotations

import json
import time
import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpick.functions.vectors import is_valid_vector
from shelfpick.session import run_concurrently
from shelfpick.sources import files
from shelfpick.sources.models import FactorModel, get_saved_column_names

_FACTOR_DIRS = {"user": "userFactors", "book": "itemFactors"}


def save_for_spark_ml(
    model: FactorModel, path: str, *, replace: bool = False
) -> DataFrame:
    """Validate a model, publish it to `path`, and return the skipped vectors (`side`, `id`, `features`).

    The format stores single-precision vectors with 32-bit ids. Out-of-range ids are skipped, never wrapped or
    remapped. Raises `ValueError` if the model has no users, no books or an invalid vector.
    """
    spark = model.books.sparkSession
    users, books = (
        df.selectExpr(
            f"'{side}' AS side",
            "id",
            "cast(features AS array<float>)",
            "try_cast(id AS int) AS short_id",
        )
        for side, df in zip(_FACTOR_DIRS, (model.users, model.books))
    )
    vectors = users.union(books)
    validation_df = vectors.groupBy("side").agg(
        F.bool_and(is_valid_vector("features", F.lit(model.rank)))
    )
    if dict(validation_df.collect()) != dict.fromkeys(_FACTOR_DIRS, True):
        raise ValueError(
            f"a model needs users and books, and {model.rank} finite numbers in every vector"
        )
    user_col, item_col = get_saved_column_names(model)
    metadata = {
        "class": "org.apache.spark.ml.recommendation.ALSModel",
        "timestamp": time.time_ns() // 1_000_000,
        "sparkVersion": spark.version,
        "uid": f"ALS_{uuid.uuid4().hex[:12]}",
        "paramMap": {
            "userCol": user_col,
            "itemCol": item_col,
            "coldStartStrategy": model.cold_start,
        },
        "defaultParamMap": {},
        "rank": model.rank,
    }

    def write_factors(side: str, staging_path: str) -> None:
        in_range_df = vectors.filter((F.col("side") == side) & F.isnotnull("short_id"))
        in_range_df.selectExpr("short_id AS id", "features").write.parquet(
            f"{staging_path}/{_FACTOR_DIRS[side]}"
        )

    with files.publishing(spark, path, supersede=replace) as staging_path:
        run_concurrently(
            spark,
            *(partial(write_factors, side, staging_path) for side in _FACTOR_DIRS),
        )
        files.write_text(
            spark, f"{staging_path}/metadata/part-00000", json.dumps(metadata) + "\n"
        )
    return vectors.filter("short_id IS NULL").drop("short_id")
