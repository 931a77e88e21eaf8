"""Sessionize events by key, even when the keys are heavily skewed.

Time is bucketed into slots as long as the maximum allowed gap, so events in the same slot always
share a session. Events are pre-aggregated per slot, so a single task only sorts a key's slots,
whose number is bounded by the time range.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from hirevault.functions.expressions import literal, aliased_columns


def time_slot_sql(time_col: str, max_gap: timedelta) -> str:
    """Build the SQL for the index of the slot that contains a timestamp."""
    return f"({time_col} - {literal(datetime.min)}) DIV {literal(max_gap)}"


def sessionize_slots(
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap: timedelta,
    **aggregations: str,
) -> DataFrame:
    """Compute ``first_time``, ``last_time`` and the SQL ``aggregations`` per key and ``slot``.

    ``session_start`` identifies the slot's session. An event more than ``max_gap`` after the
    previous one starts a new session.
    """
    window_sql = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY slot)"
    same_session_sql = f"first_time - lag(last_time) {window_sql} <= {literal(max_gap)}"
    return (
        events_df.groupBy(
            *keys, *aliased_columns(slot=time_slot_sql(time_col, max_gap))
        )
        .agg(
            *aliased_columns(
                first_time=f"min({time_col})",
                last_time=f"max({time_col})",
                **aggregations,
            )
        )
        .selectExpr("*", f"IF({same_session_sql}, NULL, first_time) AS _opens")
        .selectExpr("* EXCEPT (_opens)", f"max(_opens) {window_sql} AS session_start")
    )
