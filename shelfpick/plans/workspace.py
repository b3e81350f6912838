"""Inputs and output paths for a single run over a data directory."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfpick.operators.candidates import CandidateSelector
from shelfpick.settings import TriggerSettings
from shelfpick.sources.exports import escape_leading_bom
from shelfpick.sources.id_maps import write_id_map
from shelfpick.sources.models import FactorModel, load_model
from shelfpick.sources.scratch import new_scratch_path
from shelfpick.sources.tables import read_requests, read_table, table_path

DRAIN_TRIGGER = TriggerSettings(drain=True)


class Workspace:
    """Access to a data directory's tables and live model, plus a fresh scratch directory for outputs."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir

    @cached_property
    def _root(self) -> str:
        return new_scratch_path(self._spark, "run")

    def out(self, name: str) -> str:
        """Return the path of the named output for this run."""
        return f"{self._root}/{name}"

    def path(self, table: str) -> str:
        return table_path(self._data_dir, table)

    def table(self, name: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, name)

    @property
    def log(self) -> DataFrame:
        return self.table("interactions")

    @property
    def id_map(self) -> DataFrame:
        return self.table("user_ids")

    @property
    def requests(self) -> DataFrame:
        return read_requests(self._spark, self.path("batch_requests"))

    @cached_property
    def model(self) -> FactorModel:
        return load_model(self._spark, self._data_dir)

    @property
    def model_by_text_id(self) -> FactorModel:
        return self.model.under_text_ids(self.id_map)

    @cached_property
    def selector(self) -> CandidateSelector:
        return CandidateSelector(self.model)

    def as_text_files(self, table: str) -> str:
        """Write a table of raw lines as text files for jobs to read, and return the directory path."""
        self.table(table).select(escape_leading_bom("raw_line")).write.text(
            self.out(table)
        )
        return self.out(table)

    def id_map_as_csv(self) -> str:
        """Write the id map as CSV for jobs to read and replace, and return the directory path."""
        write_id_map(self.id_map, self.out("user_ids"))
        return self.out("user_ids")
