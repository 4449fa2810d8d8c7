"""Assertion helpers for comparing job output with reference SQL run in DuckDB."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "VARCHAR": "string",
    "DOUBLE[]": "array<double>",
    "BIGINT[]": "array<bigint>",
}


def connect(data_root: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB database with a view for each Parquet table under ``data_root``."""
    connection = duckdb.connect()
    for path in Path(data_root).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, data_root: str) -> None:
    with connect(data_root) as connection:
        expected = connection.sql(sql)
        expected_dtypes = [
            (name, _SPARK_TYPES.get(str(dtype)))
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert (
            actual_df.dtypes == expected_dtypes
        ), f"{actual_df.dtypes} != {expected_dtypes}"
        assert_rows_equal(actual_df, expected.fetchall())


def assert_rows_equal(actual_df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates.

    Doubles are compared with a tolerance because summation order can vary.
    """
    actual_rows = sorted(map(tuple, actual_df.collect()), key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert _values_equal(
            left, right
        ), f"found {left}, expected {right} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _row_sort_key(row: tuple) -> list:
    rounded = [
        float(f"{value:.9e}") if isinstance(value, float) else value for value in row
    ]
    return [(value is not None, value) for value in rounded]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
