"""Reconcile item counts between landing and staging."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hirevault.functions.expressions import aliased_columns
from hirevault.ingest.pages import validate_pages
from hirevault.ingest.windows import DAILY_WINDOW_DAYS, published_within
from hirevault.schema import SNAPSHOT_SCHEMA


def build_item_funnel(pages: DataFrame) -> DataFrame:
    """Count items per non-empty run: ``items = rejected + repeated + outside_window + loadable``."""
    in_window = f"coalesce({published_within(DAILY_WINDOW_DAYS)}, false)"
    return (
        validate_pages(pages)
        .filter("item_no >= 0")
        .groupBy(*SNAPSHOT_SCHEMA.names, *aliased_columns(accepted="reason IS NULL"))
        .agg(*aliased_columns(copies="count(*)"))
        .groupBy("run_at")
        .agg(
            *aliased_columns(
                items="sum(copies)",
                rejected="sum(IF(accepted, 0, copies))",
                repeated="sum(IF(accepted, copies - 1, 0))",
                outside_window=f"count_if(accepted AND NOT {in_window})",
                loadable=f"count_if(accepted AND {in_window})",
            )
        )
    )
