"""Shared test assertions and utilities."""

import json
import math
from contextlib import contextmanager, redirect_stdout
from functools import cache
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from formlearn.session import (
    BROADCAST_BYTES,
    ROWS_PER_CELL,
    ROWS_PER_KEY,
    WHOLE_FILE_BYTES,
    temporary_settings,
)


def force_large_scale_strategies(spark):
    """Lower the size thresholds so small inputs trigger salting, partitioning and splitting."""
    thresholds = {
        BROADCAST_BYTES: 0,
        ROWS_PER_KEY: 10,
        ROWS_PER_CELL: 24,
        WHOLE_FILE_BYTES: 0,
    }
    settings = {threshold.key: value for threshold, value in thresholds.items()}
    return temporary_settings(
        spark, settings | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


@cache
def duck_tables(data_dir):
    """Return a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def collect_rows(table):
    """Collect the rows of a DataFrame, DuckDB relation or Parquet path as a list of dicts."""
    if isinstance(table, DataFrame):
        return table.toArrow().to_pylist()
    if isinstance(table, (str, Path)):
        return pq.read_table(table).to_pylist()
    if isinstance(table, list):
        return table
    return pa.table(table).to_pylist()


def read_json(path):
    return json.loads(Path(path).read_text())


def get_query_plan(df):
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@contextmanager
def recorded_plans():
    """Capture the query plan on every `checkpoint`, `write` or `toArrow` within the context.

    Materialising a DataFrame truncates its lineage, so the final plan omits most of the work.
    """
    plans = []

    def make_spy(action):
        def wrapper(df, *args, **kwargs):
            plans.append(get_query_plan(df))
            return action(df, *args, **kwargs)

        return wrapper

    spies = {"write": property(make_spy(ClassicDataFrame.write.fget))}
    for name in ("checkpoint", "toArrow"):
        spies[name] = make_spy(getattr(ClassicDataFrame, name))
    with patch.multiple(ClassicDataFrame, **spies):
        yield plans


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that column names and rows match, ignoring row order, with a tolerance for doubles."""
    actual, expected = (
        sorted(collect_rows(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert _values_match(
            list(actual_row.values()), list(expected_row.values()), tolerance
        ), f"{actual_row} != {expected_row}"


def compute_accuracy(rows):
    rows = collect_rows(rows)
    return sum(row["prediction"] == row["label"] for row in rows) / len(rows)


def _row_sort_key(row):
    exact_values = [
        value for value in row.values() if not isinstance(value, (float, list))
    ]
    return repr(exact_values), repr(row)


def _values_match(actual, expected, tolerance):
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
