"""Helpers for comparing Spark and DuckDB results on the same recording."""

import math
from datetime import datetime
from pathlib import Path

import duckdb

from moodstream.sources.recording import SCHEMAS


def connect_duckdb(folder):
    """Open a DuckDB connection with the recording's tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def sql_rows(sql, folder):
    """Run a SQL query in DuckDB and return its rows."""
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).fetchall()


def collect_sorted_rows(df):
    """Collect a DataFrame as sorted tuples, with timestamps as naive UTC datetimes."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    normalized = [
        [
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in c
        ]
        for c in columns
    ]
    return sorted(zip(*normalized), key=_row_sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, with a tolerance for floating-point summation order."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row!r:.400} != {expected_row!r:.400}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, sql, folder):
    """Assert that the DataFrame's column names and rows match the DuckDB query result, and return the row count."""
    with connect_duckdb(folder) as connection:
        result = connection.sql(sql)
        assert df.columns == result.columns
        expected = result.fetchall()
    assert_same_rows(collect_sorted_rows(df), expected)
    return len(expected)


def _values_equal(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-11) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted and type(found) is type(wanted)


def _row_sort_key(row):
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
