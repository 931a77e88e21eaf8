"""Gaps-and-islands analysis of the consecutive runs in which a vacancy or link appears."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hirevault.functions.expressions import aliased_columns
from hirevault.functions.periods import split_into_ranges
from hirevault.operators.runs import build_run_calendar
from hirevault.schema import LINKED_ENTITIES


def find_consecutive_runs(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find consecutive ``run_no`` ranges per key: ``first``, ``last``, 0-based ``stretch_no``."""
    return (
        df.groupBy(*keys)
        .agg(*aliased_columns(runs="sort_array(collect_set(run_no))"))
        .selectExpr(
            *keys, f"posexplode({split_into_ranges('runs')}) AS (stretch_no, stretch)"
        )
        .selectExpr(*keys, "stretch_no", "stretch.*")
    )


def build_link_validity_periods(snapshots: DataFrame) -> DataFrame:
    """Build link validity periods, closing one when a link disappears and opening one on return."""
    calendar = build_run_calendar(snapshots)
    targets = ", ".join(
        f"'{entity.name}', {entity.business_key}" for entity in LINKED_ENTITIES
    )
    unpivot_expr = f"stack({len(LINKED_ENTITIES)}, {targets}) AS (kind, target_key)"
    links = (
        snapshots.join(calendar, "run_at")
        .selectExpr("id", "run_no", unpivot_expr)
        .filter("target_key IS NOT NULL")
    )
    return (
        find_consecutive_runs(links, ["id", "kind", "target_key"])
        .join(calendar.selectExpr("run_no AS first", "run_at AS date_from"), "first")
        .join(
            calendar.selectExpr("run_no - 1 AS last", "run_at AS date_to"),
            "last",
            "left",
        )
        .selectExpr(
            "kind",
            "id",
            "target_key",
            "date_from",
            "date_to",
            "last - first + 1 AS runs",
        )
    )


def compute_churn(snapshots: DataFrame) -> DataFrame:
    """Count new, continued (from the previous run), returned and dropped vacancies per run."""
    calendar = build_run_calendar(snapshots)
    # Each range determines the vacancy's status in every run it covers and in the following run.
    ranges_by_run = (
        find_consecutive_runs(snapshots.join(calendar, "run_at"), ["id"])
        .groupBy("first", "last", *aliased_columns(is_new="stretch_no = 0"))
        .agg(*aliased_columns(ids="count(*)"))
        .selectExpr("*", "explode(sequence(first, last + 1)) AS run_no")
    )
    conditions = {
        "vacancies": "run_no <= last",
        "new_ids": "run_no = first AND is_new",
        "continued": "run_no > first AND run_no <= last",
        "returned": "run_no = first AND NOT is_new",
        "dropped": "run_no > last",
    }
    counts = {
        name: f"sum(IF({condition}, ids, 0))" for name, condition in conditions.items()
    }
    return (
        ranges_by_run.join(calendar, "run_no")
        .groupBy("run_at")
        .agg(*aliased_columns(**counts))
    )
