"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
from pathlib import Path

import duckdb

DUCKDB_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def connect_duckdb(folder):
    """Open a DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for file in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected, relative, absolute):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=relative, abs_tol=absolute)
    return actual == expected


def assert_rows(frame, expected, relative=1e-9, absolute=1e-9):
    """Assert that the DataFrame's rows match ``expected`` in any order, within the float tolerances."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (frame.collect(), expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(*pair, relative, absolute) for pair in pairs
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(frame, sql, folder):
    """Assert that the DataFrame's columns, types and rows match the result of ``sql`` over the tables in ``folder``."""
    with connect_duckdb(folder) as connection:
        result = connection.sql(sql)
        types = [
            DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        assert frame.dtypes == list(zip(result.columns, types))
        assert_rows(frame, result.fetchall())


def physical_plan(frame):
    """Return the DataFrame's initial physical plan as a string."""
    return frame._jdf.queryExecution().executedPlan().toString()
