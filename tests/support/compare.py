"""Helpers for comparing Spark results with expected rows from DuckDB or plain Python."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from hirevault.definitions import load_sql_definition


def run_sql(export_dir: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over an export's tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(export_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting column expressions first."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=_sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, counting duplicates and using a tolerance for floats."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{actual_row} != {expected_row} ({len(actual)} rows found, {len(expected)} wanted)"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, query_name: str, export_dir: str | Path) -> None:
    """Assert that the DataFrame has the same columns and rows as the named SQL definition."""
    columns, rows = run_sql(export_dir, load_sql_definition(query_name))
    assert df.columns == columns
    assert_same_rows(df.collect(), rows)


def _same_value(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (i, value) for i, value in enumerate(row) if not isinstance(value, float | None)
    ]
    return exact_values, [
        (i, value) for i, value in enumerate(row) if isinstance(value, float)
    ]
