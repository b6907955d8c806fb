"""Helpers for collecting and comparing query results."""

from __future__ import annotations

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from tests.helpers.tables import FOLDER_TABLES


def run_duckdb_query(folder: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a SQL statement in DuckDB against a folder's Parquet tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in FOLDER_TABLES:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order. Floats are compared with a tolerance, all other values exactly."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(found: object, due: object) -> bool:
    if isinstance(found, float) and due is not None:
        return math.isclose(found, due, rel_tol=1e-12)
    return found == due


def _row_sort_key(row: tuple) -> list:
    return [
        (value is None, float(f"{value:.9g}") if isinstance(value, float) else value)
        for value in row
    ]
