"""Lookback windows: 30 days for the initial full load, one day for daily loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from hirevault.functions.expressions import literal, aliased_columns

FULL_WINDOW_DAYS = 30
DAILY_WINDOW_DAYS = 1


def published_within(days: int) -> str:
    """Return a SQL predicate for rows published less than ``days`` days before their run."""
    return f"published_at > run_at - INTERVAL {days} DAYS"


def filter_to_load_window(
    snapshots: DataFrame, full_run: datetime | None = None
) -> DataFrame:
    """Filter rows to their run's window. ``full_run`` uses the full window; undated rows are dropped."""
    in_full = published_within(FULL_WINDOW_DAYS)
    in_daily = published_within(DAILY_WINDOW_DAYS)
    return snapshots.filter(f"IF(run_at = {literal(full_run)}, {in_full}, {in_daily})")


def count_rows_by_window(snapshots: DataFrame) -> DataFrame:
    """Count, per run, the rows in each window and the vacancies missed by every daily window."""
    count_exprs = {
        "staged": "count(*)",
        "in_daily": f"count_if({published_within(DAILY_WINDOW_DAYS)})",
        "in_full": f"count_if({published_within(FULL_WINDOW_DAYS)})",
        "too_old": f"count_if(NOT {published_within(FULL_WINDOW_DAYS)})",
        "undated": "count_if(published_at IS NULL)",
        "future": "count_if(published_at > run_at)",
    }
    return (
        snapshots.groupBy("id", "run_at")
        .agg(*aliased_columns(**count_exprs))
        .selectExpr("*", "max(in_daily) OVER (PARTITION BY id) = 0 AS lost")
        .groupBy("run_at")
        .agg(
            *aliased_columns(
                **{name: f"sum({name})" for name in count_exprs},
                lost_vacancies="count_if(lost)",
            )
        )
    )
