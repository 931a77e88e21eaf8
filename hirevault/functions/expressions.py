"""Small helpers for writing DataFrame code with SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Turn ``name="SQL expression"`` pairs into columns for ``select``, ``groupBy`` or ``agg``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def literal(value: str | int | datetime | date | timedelta | None) -> str:
    """Format a value as a SQL literal. Datetimes are independent of the session time zone."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, int):
        return f"{value}L"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, timedelta):
        return f"INTERVAL '{value.total_seconds():.6f}' SECOND"
    raise TypeError(f"No SQL literal for a {type(value).__name__}")


def sql_literals(values: Iterable) -> str:
    """Format values as comma-separated literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def struct_of(expressions: Iterable[str]) -> str:
    """Build a struct expression. Struct comparison is field by field, null-safe and nulls first."""
    return f"struct({', '.join(expressions)})"
