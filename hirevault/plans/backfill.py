"""Backfill the vault from retained stage snapshots."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from hirevault.operators.batches import Batches, LoadRules
from hirevault.operators.runs import filter_by_runs, collect_run_times
from hirevault.plans import control
from hirevault.plans.vault_load import load_vault
from hirevault.sources.warehouse import Warehouse


def backfill(
    warehouse: Warehouse, snapshots: DataFrame, rules: LoadRules = LoadRules()
) -> list[datetime]:
    """Load the pending runs in ``snapshots`` without a load window, and return their run times.

    The result is the same as loading each run on its own day, but months of runs take a single
    pass over the core tables instead of one per run.
    """
    pending_runs = control.get_pending_runs(
        warehouse, collect_run_times(snapshots), rules.source
    )
    if pending_runs:
        for batches in Batches(
            filter_by_runs(snapshots, pending_runs), pending_runs, rules
        ).passes():
            load_vault(warehouse, batches)
            control.record_loaded_runs(warehouse, batches.runs, rules.source)
    return pending_runs
