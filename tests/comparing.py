"""Helpers for comparing Spark results with expected rows and DuckDB reference queries."""

import math
from pathlib import Path

import duckdb

from promptmill.catalog import get_reference_sql

TABLES = (
    "prompt_logs",
    "prompt_feed",
    "prompt_log_raw",
    "prompt_log_files",
    "topic_keywords",
    "events",
)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def _order(row):
    """Return a sort key with non-float values first, so rounding error can't misalign rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and comparing doubles to nine digits."""
    actual, expected = (
        sorted(map(tuple, rows), key=_order) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(spark, query, data_dir):
    """Assert that ``query`` returns the same column names, types and rows as its reference SQL."""
    result = query(spark, str(data_dir))
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(get_reference_sql(query))
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types, strict=True))
        assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
        assert_same_rows(result.collect(), expected.fetchall())
