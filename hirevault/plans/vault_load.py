"""Load staged batches into the core tables: hubs first, then satellites and links.

Tables within a step are written concurrently. They remain drafts until all are written and
validated, and are then published atomically. Each version records the runs it loaded, so a
restarted load processes only the runs still pending for each table.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable
from contextlib import nullcontext
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructType

from hirevault import schema
from hirevault.operators.batches import CHANGE_FLAG_FIELDS, Batches
from hirevault.operators.condensing import PREAGGREGATED_TABLES
from hirevault.operators.hubs import build_new_hub_rows, get_staged_hub_rows
from hirevault.operators.joins import broadcast_if_small
from hirevault.operators.links import close_absent_links, new_links, get_staged_pairs
from hirevault.operators.satellites import (
    build_new_salary_rows,
    new_satellite_rows,
    get_staged_versions,
    update_satellite,
)
from hirevault.plans.facts import (
    get_id_high_water_marks,
    get_id_columns,
    summarize_and_validate,
    count_by_change_flags,
    prepare_summary_input,
    vault_facts,
)
from hirevault.schema import (
    BIGINT,
    HUBS,
    LINKS,
    SALARY,
    SATELLITES,
    TEXT,
    VACANCY,
    Entity,
    required,
)
from hirevault.session import checkpoint, run_concurrently
from hirevault.sources.buckets import joining_in_buckets
from hirevault.sources.folders import format_run_name
from hirevault.sources.log import Version
from hirevault.sources.tables import APPEND, REPLACE
from hirevault.sources.warehouse import TABLES_BY_VACANCY, Warehouse

logger = logging.getLogger(__name__)

COUNTS_SCHEMA = StructType(
    required(
        table_name=TEXT, row_count=BIGINT, inserted=BIGINT, updated=BIGINT, ended=BIGINT
    )
)


class TableCounts(NamedTuple):
    """A table's row count after a load, and the number of rows inserted, updated and ended."""

    table_name: str
    row_count: int = 0
    inserted: int = 0
    updated: int = 0
    ended: int = 0


class ChangedBatchError(RuntimeError):
    """Raised when a loaded run is resubmitted with different rows. Use ``plans.replay`` instead."""


def load_vault(
    warehouse: Warehouse, batches: Batches, tables: Collection[str] = schema.CORE_TABLES
) -> list[TableCounts]:
    """Load the batches into the given core tables and return counts for each table written."""
    is_bucketed = any(warehouse.core(name).next_buckets() for name in TABLES_BY_VACANCY)
    counts = []
    with joining_in_buckets(warehouse.spark) if is_bucketed else nullcontext():
        for pass_batches in batches.passes():
            with warehouse.transaction() as txn:
                counts += _LoadPass(txn, pass_batches, tables).run()
    for table_counts in counts:
        logger.info("Wrote %s", table_counts)
    return counts


class _LoadPass:
    """A single write pass over the tables that have pending batches."""

    def __init__(self, warehouse: Warehouse, batches: Batches, tables: Collection[str]):
        self.warehouse, self.batches = warehouse, batches
        self.digests, self.facts = run_concurrently(
            warehouse.spark, [batches.digests, partial(vault_facts, warehouse, tables)]
        )
        self.highest = get_id_high_water_marks(self.facts)
        pending_runs = {name: self._lacking_runs(name) for name in tables}
        self.work = {
            name: batches.only(runs) for name, runs in pending_runs.items() if runs
        }
        # Pre-aggregation takes each key's first run across all batches, so all must be pending.
        if all(
            len(pending_runs.get(name, ())) == len(batches.runs) > 1
            for name in PREAGGREGATED_TABLES
        ):
            self.work |= batches.condensed
        self.hubs: dict[str, DataFrame] = {}
        self.tallies: dict[str, DataFrame] = {}

    def run(self) -> list[TableCounts]:
        drafts = self._write_drafts(HUBS)
        drafts |= self._write_drafts(LINKS | SATELLITES)
        summaries = summarize_and_validate(
            [summary_input for _, summary_input in drafts.values()]
        )
        names = self._due(schema.CORE_TABLES)
        return [
            self._publish(name, drafts[name][0], summaries.get(name)) for name in names
        ]

    def _label(self, run_at: datetime) -> str:
        return f"{self.batches.rules.source}-{format_run_name(run_at)}"

    def _lacking_runs(self, table: str) -> list[datetime]:
        stored_digests = self.facts[table].runs
        loaded_runs = [
            run_at
            for run_at in self.batches.runs
            if self._label(run_at) in stored_digests
        ]
        for run_at in loaded_runs:
            if stored_digests[self._label(run_at)] != self.digests[run_at]:
                raise ChangedBatchError(
                    f"{table} holds run {run_at} with other rows than these"
                )
        return [
            run_at
            for run_at in self.batches.runs
            if not loaded_runs or run_at > loaded_runs[-1]
        ]

    def _due(self, tables: Iterable[str]) -> list[str]:
        return [name for name in tables if name in self.work]

    def _hub(self, entity: Entity) -> DataFrame:
        return (
            self.hubs[entity.hub]
            if entity.hub in self.hubs
            else self.warehouse.hub(entity)
        )

    def _write_drafts(
        self, tables: Iterable[str]
    ) -> dict[str, tuple[Version, DataFrame]]:
        def write_draft(name: str) -> tuple[Version, DataFrame]:
            draft = (
                self._write_hub(name) if name in HUBS else self._write_dependent(name)
            )
            written = self.warehouse.core(name).scan([draft], CHANGE_FLAG_FIELDS)
            if name in self.tallies:
                # Inserts are in separate files, so Parquet statistics skip the rows already counted.
                inserted = written.filter("_inserted")
                written = inserted.unionByName(
                    self.tallies[name], allowMissingColumns=True
                )
            return draft, prepare_summary_input(
                name, written, "_inserted", "_updated", "_ended"
            )

        names = self._due(tables)
        drafts = run_concurrently(
            self.warehouse.spark, [partial(write_draft, name) for name in names]
        )
        return dict(zip(names, drafts, strict=True))

    def _draft(self, name: str, rows: DataFrame, mode: str) -> Version:
        label = self._label(self.batches.last_run)
        return self.warehouse.core(name).draft(
            rows, mode, label, CHANGE_FLAG_FIELDS, in_buckets=True
        )

    def _write_hub(self, name: str) -> Version:
        table = self.warehouse.core(name)
        entity = HUBS[name]
        new_rows = build_new_hub_rows(
            self.work[name], entity, table.read(), self.highest[name]
        )
        draft = self._draft(name, new_rows, APPEND)
        hub = table.scan([*table.live_versions(), draft])
        # Filter the vacancy hub once instead of joining the full hub for each table. With
        # match_source, the full hub is needed to find the source of an absent vacancy's links.
        is_shared = (
            entity is VACANCY and len(self._due([VACANCY.satellite, *LINKS])) > 1
        )
        if is_shared and not self.batches.rules.match_source:
            batches = (
                self.work[name]
                if self.work[name].runs == self.batches.runs
                else self.batches
            )
            # Both join sides are similar in size, so a broadcast would only add driver overhead.
            hub = checkpoint(get_staged_hub_rows(batches, VACANCY, hub)).hint("merge")
        self.hubs[name] = hub
        return draft

    def _write_dependent(self, name: str) -> Version:
        """Write a satellite or link draft.

        Existing rows are joined to the batch once, and the matches are reused to identify inserts.
        """
        table = self.warehouse.core(name)
        batches = self.work[name]
        entity = (LINKS | SATELLITES)[name]
        existing = table.read()
        if name == SALARY.satellite:
            return self._draft(
                name,
                build_new_salary_rows(batches, self._hub(entity), existing),
                APPEND,
            )
        # Surrogate keys assigned in this pass cannot match existing rows, so they skip both joins.
        parent_entity = VACANCY if name in LINKS else entity
        has_rows = bool(self.facts[name].rows)
        is_existing_key = (
            f"{parent_entity.surrogate} <= {self.highest[parent_entity.hub]}"
            if has_rows
            else "false"
        )
        if name in LINKS:
            vacancies = self._hub(VACANCY)
            pairs = broadcast_if_small(
                get_staged_pairs(batches, entity, vacancies, self._hub(entity))
            )
            merged = close_absent_links(
                batches, entity, pairs.filter(is_existing_key), existing, vacancies
            )
            build_new_rows = partial(
                new_links, batches, entity, pairs, highest_id=self.highest[name]
            )
        else:
            staged_versions = broadcast_if_small(
                get_staged_versions(batches, entity, self._hub(entity))
            )
            merged = update_satellite(
                batches, entity, staged_versions.filter(is_existing_key), existing
            )
            build_new_rows = partial(
                new_satellite_rows, batches, entity, staged_versions
            )
        draft = self._draft(name, merged, REPLACE)
        written = table.scan([draft], CHANGE_FLAG_FIELDS)
        if has_rows and name in TABLES_BY_VACANCY:
            # Read a large table back only once, both to identify inserts and to compute counts.
            keys = (
                [VACANCY.surrogate, entity.surrogate]
                if name in LINKS
                else [entity.surrogate]
            )
            written = self.tallies[name] = checkpoint(
                count_by_change_flags(written, keys)
            )
        table.extend(
            draft,
            build_new_rows(written.filter("_shown"), may_be_stored=is_existing_key),
            CHANGE_FLAG_FIELDS,
        )
        return draft

    def _publish(self, name: str, draft: Version, summary: Row | None) -> TableCounts:
        stats = self.facts[name]
        counts = TableCounts(name)
        if summary:
            counts = TableCounts(
                name,
                summary.row_count,
                summary.inserted,
                summary.updated,
                summary.ended,
            )
            stats.raise_highest(dict(zip(get_id_columns(name), summary.highest)))
        if draft.mode == APPEND:
            counts = counts._replace(row_count=counts.row_count + (stats.rows or 0))
        run_digests = {
            self._label(run_at): self.digests[run_at] for run_at in self.work[name].runs
        }
        self.warehouse.core(name).publish(
            draft, rows_held=counts.row_count, highest=stats.highest, runs=run_digests
        )
        return counts
