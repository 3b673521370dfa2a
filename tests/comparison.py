"""Assertion helpers for comparing job output with independently computed results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from meterlake.schemas import INPUT_TABLES

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def run_sql(query: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    """Run a query in DuckDB, with the input tables in ``data_dir`` registered as views."""
    conn = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')")
    return conn.execute(query)


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)
    return left == right


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with non-float values first, so floating-point error cannot misalign the compared rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 1e-7:.5e}" for value in row if isinstance(value, float)
    ]


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that two multisets of rows are equal, ignoring order and comparing floats within ``tolerance``."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows, strict=True):
        pairs = zip(left, right, strict=True)
        assert all(
            _values_match(a, b, tolerance) for a, b in pairs
        ), f"{left} is not {right}"


def assert_matches_sql(
    result_df: DataFrame, query: str, data_dir: str, tolerance: float = 1e-9
) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the result of a DuckDB query."""
    expected = run_sql(query, data_dir)
    dtypes = [
        (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
        for name, dtype, *_ in expected.description
    ]
    assert result_df.dtypes == dtypes, f"{result_df.dtypes} is not {dtypes}"
    assert_same_rows(result_df, expected.fetchall(), tolerance)
