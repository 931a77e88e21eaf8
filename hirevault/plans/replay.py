"""Reprocess loaded runs from retained pages to apply late-arriving data or corrected rules."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from hirevault.functions.expressions import literal
from hirevault.ingest.staging import stage_runs
from hirevault.ingest.windows import filter_to_load_window
from hirevault.operators.batches import Batches, LoadRules
from hirevault.operators.hubs import staged_keys
from hirevault.operators.runs import filter_by_runs
from hirevault.plans import control
from hirevault.plans.facts import read_table_stats
from hirevault.plans.late_pages import ingest_late_pages
from hirevault.plans.vault_load import TableCounts, load_vault
from hirevault.schema import CORE_TABLES, FLAG, HUBS, optional
from hirevault.session import run_concurrently
from hirevault.sources.landing import Landing
from hirevault.sources.tables import REPLACE
from hirevault.sources.warehouse import Warehouse

_FOREIGN_FLAG_FIELDS = optional(_foreign=FLAG)


class ReplayError(RuntimeError):
    """Raised when a replay would lose vault rows that did not come from the retained pages."""


def replay(
    landing: Landing, warehouse: Warehouse, rules: LoadRules = LoadRules()
) -> list[TableCounts]:
    """Rebuild the vault from all pages of its loaded runs, applying ``rules``.

    The vault must have been built from this landing folder alone. Hub rows keep their surrogate
    keys; satellites and links are rebuilt in one pass. Readers see the old vault until the commit.
    """
    runs = control.loaded_runs(warehouse, rules.source)
    if not runs:
        return []
    ingest_late_pages(landing, warehouse, rules.source)
    pages = {run_at: landing.read(run_at) for run_at in runs}
    with warehouse.transaction() as txn:
        staged = filter_to_load_window(
            stage_runs(txn, pages, rules.boolean_archived), runs[0]
        )
        batches = Batches(staged, runs, rules)
        # Derive hub load dates from the same pre-aggregated rows that the load uses afterwards.
        batches_by_table = dict.fromkeys(CORE_TABLES, batches) | batches.condensed
        writes = [
            partial(_rewind, txn, name, table_batches)
            for name, table_batches in batches_by_table.items()
        ]
        writes.append(partial(txn.stage.replace, filter_by_runs(staged, runs[-1:])))
        run_concurrently(warehouse.spark, writes)
        return load_vault(txn, batches)


def _rewind(warehouse: Warehouse, name: str, batches: Batches) -> None:
    table = warehouse.core(name)
    if name in HUBS:
        draft = table.draft(
            _recompute_load_dates(table.read(), name, batches),
            REPLACE,
            extra=_FOREIGN_FLAG_FIELDS,
        )
        # A valid hub has no flagged rows, so Parquet statistics let this check skip all its data.
        if not table.scan([draft], _FOREIGN_FLAG_FIELDS).filter("_foreign").isEmpty():
            raise ReplayError(
                f"{name} has rows that the landed pages do not account for"
            )
        table.publish(draft, rewound=True, highest=read_table_stats(table).highest)
    else:
        table.replace(table.scan([]), rewound=True, rows_held=0)


def _recompute_load_dates(hub: DataFrame, name: str, batches: Batches) -> DataFrame:
    """Set ``load_date`` to each key's first run and flag rows not loaded from these batches."""
    keys = staged_keys(batches.rows, HUBS[name]).toDF("external_id", "first_run")
    is_foreign = f"""first_run IS NULL OR load_date < {literal(batches.runs[0])}
        OR record_source <> {literal(batches.rules.source)}"""
    return hub.join(keys, "external_id", "left").selectExpr(
        "* EXCEPT (load_date)", "first_run AS load_date", f"{is_foreign} AS _foreign"
    )
