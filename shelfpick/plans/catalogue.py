"""Registry of plans by name, so that any plan can be run as a job."""

from __future__ import annotations

import inspect

from pyspark.sql import DataFrame, SparkSession

from shelfpick.plans import candidates, models, preparation, streams
from shelfpick.sources.scratch import cleans_scratch
from shelfpick.sources.versions import replace_table

PLANS = {
    name: plan
    for module in (preparation, models, candidates, streams)
    for name, plan in inspect.getmembers(module, inspect.isfunction)
    if plan.__module__ == module.__name__ and not name.startswith("_")
}


@cleans_scratch
def write_plan(
    spark: SparkSession, plan: str, data_dir: str, output_path: str
) -> DataFrame:
    """Run a plan, such as `similar_books` or `model_rmse`, on `data_dir` and overwrite the output table."""
    if plan not in PLANS:
        raise ValueError(
            f"there is no plan {plan!r}; choose from {', '.join(sorted(PLANS))}"
        )
    return replace_table(PLANS[plan](spark, data_dir), output_path)
