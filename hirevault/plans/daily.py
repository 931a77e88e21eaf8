"""Daily job that loads landed search pages into the stage, hubs, satellites and links.

Each call also stores late-arriving pages for runs that are already loaded.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from hirevault.ingest.staging import stage_runs
from hirevault.ingest.windows import filter_to_load_window
from hirevault.operators.batches import Batches, LoadRules
from hirevault.operators.runs import filter_by_runs
from hirevault.plans import control
from hirevault.plans.late_pages import ingest_late_pages, note_pages
from hirevault.plans.vault_load import TableCounts, load_vault
from hirevault.session import run_concurrently
from hirevault.sources.landing import Landing
from hirevault.sources.warehouse import Warehouse


def run_daily(
    landing: Landing,
    warehouse: Warehouse,
    run_at: datetime,
    rules: LoadRules = LoadRules(),
) -> list[TableCounts]:
    """Load one landed run, unless it is already loaded. All earlier runs must have succeeded."""
    earlier_runs = [landed_run for landed_run in landing.runs() if landed_run < run_at]
    pending_runs = control.get_pending_runs(
        warehouse, [*earlier_runs, run_at], rules.source
    )
    if pending_runs and pending_runs[0] != run_at:
        raise control.RunOrderError(
            f"Run {pending_runs[0]} must be loaded before run {run_at}"
        )
    ingest_late_pages(landing, warehouse, rules.source)
    return load_pages(
        warehouse, {run: landing.read(run) for run in pending_runs}, rules
    )


def load_pending_runs(
    landing: Landing, warehouse: Warehouse, rules: LoadRules = LoadRules()
) -> list[TableCounts]:
    """Load all pending landed runs, rewriting the vault once instead of once per run."""
    pending_runs = control.get_pending_runs(warehouse, landing.runs(), rules.source)
    ingest_late_pages(landing, warehouse, rules.source)
    return load_pages(
        warehouse, {run: landing.read(run) for run in pending_runs}, rules
    )


def load_pages(
    warehouse: Warehouse,
    pages_by_run: Mapping[datetime, DataFrame],
    rules: LoadRules = LoadRules(),
) -> list[TableCounts]:
    """Stage and load the next runs, updating the stage, vault and control tables atomically."""
    runs = sorted(pages_by_run)
    if not runs:
        return []
    with warehouse.transaction() as txn:
        full_load_run = None if control.is_first_load_done(txn) else runs[0]
        tracking_tasks = [
            partial(note_pages, txn, rules.source, *run_pages)
            for run_pages in pages_by_run.items()
        ]
        staging_task = partial(stage_runs, txn, pages_by_run, rules.boolean_archived)
        snapshots_df, *_ = run_concurrently(
            warehouse.spark, [staging_task, *tracking_tasks]
        )
        staged_df = filter_to_load_window(snapshots_df, full_load_run)
        txn.stage.replace(filter_by_runs(staged_df, runs[-1:]))
        if len(runs) == 1:
            batches = Batches.single(txn.stage.read(), runs[0], rules)
        else:
            batches = Batches(staged_df, runs, rules)
        counts = load_vault(txn, batches)
        if full_load_run:
            control.mark_first_load_done(txn)
        control.record_loaded_runs(txn, runs, rules.source)
    return counts
