"""Helpers for building inputs and comparing results."""

import io
import math
import uuid
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfpick.session import create_local_df
from shelfpick.sources.models import FactorModel

FACTORS_SCHEMA = "id bigint, features array<float>"


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with metrics for the Spark stages run inside the block."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm

    def run_marker_stage():
        spark.range(1).collect()
        context.listenerBus().waitUntilEmpty()
        return (
            context.statusStore()
            .jobsList(jvm.java.util.ArrayList())
            .head()
            .stageIds()
            .head()
        )

    first_stage_id = run_marker_stage() + 1
    stages = []
    yield stages
    stages += map(
        context.statusStore().lastStageAttempt,
        range(first_stage_id, run_marker_stage()),
    )


def total_bytes_written(stages):
    return sum(
        stage.shuffleWriteBytes() + stage.diskBytesSpilled() + stage.outputBytes()
        for stage in stages
    )


def mark_exhaustive_except(cases, default_names):
    """Build pytest parameters, marking every case not in `default_names` as exhaustive."""
    assert set(default_names) <= set(cases)
    return [
        pytest.param(
            value,
            id=name,
            marks=() if name in default_names else pytest.mark.exhaustive,
        )
        for name, value in cases.items()
    ]


def add_parquet_file(directory, rows, schema):
    """Write the rows to a new Parquet file in the directory."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
    Path(directory).mkdir(parents=True, exist_ok=True)
    name = f"{uuid.uuid4().hex}.parquet"
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    pq.write_table(table, Path(directory, f"_{name}"))
    Path(directory, f"_{name}").rename(Path(directory, name))
    return str(directory)


def add_text_file(directory, lines, name=None):
    """Write the lines to a new text file in the directory."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    Path(directory, name or f"{uuid.uuid4().hex}.txt").write_bytes(
        "".join(f"{line}\n" for line in lines).encode()
    )
    return str(directory)


def make_model(spark, user_factors, book_factors):
    """Build a FactorModel from dictionaries of user and book factor vectors keyed by ID."""
    rank = len(next(iter(book_factors.values())))
    return FactorModel(
        create_local_df(spark, user_factors.items(), FACTORS_SCHEMA),
        create_local_df(spark, book_factors.items(), FACTORS_SCHEMA),
        rank,
    )


def collect_sorted_rows(df, *columns):
    """Collect the rows as tuples in a deterministic order."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def _sort_key(row):
    non_float_keys = [
        (value is None, value) for value in row if not isinstance(value, float | None)
    ]
    return (
        [value is None for value in row],
        non_float_keys,
        [value for value in row if isinstance(value, float)],
    )


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def run_sql(query, data_dir):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def sql_rows(query, data_dir):
    return list(
        zip(*(column.to_pylist() for column in run_sql(query, data_dir).columns))
    )


def physical_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_matches_sql(df, query, data_dir):
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sorted_results = (
        sorted(zip(*table.to_pydict().values()), key=_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{str(actual_row)[:300]} != {str(expected_row)[:300]}"
