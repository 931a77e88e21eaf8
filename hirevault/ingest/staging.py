"""Write each run's staged and rejected rows to the warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from hirevault.ingest.pages import validate_pages, get_rejected_rows, get_staged_rows
from hirevault.operators.frames import cached
from hirevault.session import run_concurrently
from hirevault.sources.folders import format_run_name
from hirevault.sources.warehouse import Warehouse


def stage_run(
    warehouse: Warehouse,
    run_at: datetime,
    pages: DataFrame,
    boolean_archived: bool = False,
) -> None:
    """Parse one run's pages once, and replace that run's snapshot and quarantine rows."""
    with cached(validate_pages(pages, boolean_archived)) as validated:
        warehouse.quarantine.append(
            get_rejected_rows(validated), label=format_run_name(run_at)
        )
        warehouse.snapshots.append(
            get_staged_rows(validated), label=format_run_name(run_at)
        )


def stage_runs(
    warehouse: Warehouse,
    pages_by_run: Mapping[datetime, DataFrame],
    boolean_archived: bool = False,
) -> DataFrame:
    """Stage several runs concurrently and read their snapshots back."""
    run_concurrently(
        warehouse.spark,
        [
            partial(stage_run, warehouse, *run, boolean_archived)
            for run in pages_by_run.items()
        ],
    )
    return warehouse.snapshots.read_labelled(
        {format_run_name(run_at) for run_at in pages_by_run}
    )
