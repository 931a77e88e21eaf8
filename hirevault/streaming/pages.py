"""Streaming jobs that ingest search pages from the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hirevault.ingest.pages import validate_pages, get_rejected_rows, get_staged_rows
from hirevault.operators.batches import LoadRules
from hirevault.operators.frames import cached
from hirevault.operators.runs import filter_by_runs, collect_run_times
from hirevault.plans.control import get_pending_runs
from hirevault.plans.daily import load_pages
from hirevault.plans.late_pages import store_late_pages
from hirevault.schema import PAGE_SCHEMA, QUARANTINE_SCHEMA, SNAPSHOT_SCHEMA
from hirevault.sources.warehouse import Warehouse
from hirevault.streaming.job import MicroBatch, StreamJob


class VaultLoader(StreamJob):
    """Run the daily load on new files. Runs must arrive in order; late pages are retained.

    Micro-batch replays are idempotent based on the record of loaded runs, not the batch ID.
    """

    name = "vault_loader"
    reads = PAGE_SCHEMA.names

    def __init__(self, warehouse: Warehouse, rules: LoadRules = LoadRules()):
        super().__init__(warehouse)
        self.rules = rules

    def process(self, batch: MicroBatch) -> None:
        with cached(batch.rows) as pages_df:
            batch_runs = collect_run_times(pages_df)
            pending_runs = get_pending_runs(
                self.warehouse, batch_runs, self.rules.source
            )
            for run_at in sorted(set(batch_runs) - set(pending_runs)):
                store_late_pages(
                    self.warehouse,
                    self.rules.source,
                    run_at,
                    filter_by_runs(pages_df, [run_at]),
                )
            load_pages(
                self.warehouse,
                {run: filter_by_runs(pages_df, [run]) for run in pending_runs},
                self.rules,
            )


class StageAppender(StreamJob):
    """Stage pages as they arrive, in any order, deduplicating vacancy versions within each run."""

    name = "stage_appender"
    reads = PAGE_SCHEMA.names

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.stage = warehouse.table(
            "stage", "streamed", SNAPSHOT_SCHEMA, partition_by=["run_at"]
        )
        self.quarantine = warehouse.table(
            "stage", "streamed_quarantine", QUARANTINE_SCHEMA
        )

    def process(self, batch: MicroBatch) -> None:
        with cached(validate_pages(batch.rows)) as validated_df:
            batch_runs = collect_run_times(validated_df)
            if not batch_runs:
                return
            for table, df in (
                (self.quarantine, get_rejected_rows(validated_df)),
                (self.stage, get_staged_rows(validated_df)),
            ):
                batch.append(
                    table, df.subtract(filter_by_runs(table.read(), batch_runs))
                )

    def result(self) -> DataFrame:
        """Return the rows staged so far."""
        return self.stage.read()
