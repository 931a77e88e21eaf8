"""Helpers for listing, filtering and numbering the daily runs in a table of stage snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hirevault.functions.expressions import sql_literals
from hirevault.operators.frames import create_local_df
from hirevault.schema import BIGINT, TIME, required


def collect_run_times(df: DataFrame) -> list[datetime]:
    """Collect the sorted, distinct ``run_at`` values, for jobs that process runs sequentially.

    This is safe to collect: the list grows by one entry per day, regardless of data volume.
    """
    return sorted(row.run_at for row in df.select("run_at").distinct().collect())


def filter_by_runs(df: DataFrame, runs: Sequence[datetime]) -> DataFrame:
    """Return the rows that belong to the given runs."""
    return df.filter(f"run_at IN ({sql_literals(runs)})")


def build_run_calendar(df: DataFrame) -> DataFrame:
    """Map each ``run_at`` to a consecutive ``run_no`` from 1, so skipped days leave no gaps."""
    calendar_schema = StructType(required(run_no=BIGINT, run_at=TIME))
    return create_local_df(
        df.sparkSession, enumerate(collect_run_times(df), start=1), calendar_schema
    )
