"""Load control tables: settings and the log of loaded runs."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from hirevault.operators.frames import create_local_df
from hirevault.schema import LOADED_RUNS_SCHEMA, SETTINGS_SCHEMA
from hirevault.sources.warehouse import Warehouse

# Name and value of the setting written once the initial full load has succeeded.
FIRST_LOAD_SETTING = ("is_init", "False")


class RunOrderError(RuntimeError):
    """Raised when a run would be loaded out of chronological order."""


def get_setting(warehouse: Warehouse, name: str) -> str | None:
    """Return a setting's value, or ``None`` if it is not set."""
    return read_settings(warehouse).get(name)


def read_settings(warehouse: Warehouse) -> dict[str, str | None]:
    """Return all settings, keyed by name."""
    return {row.name: row.value for row in warehouse.settings.read().collect()}


def set_setting(warehouse: Warehouse, name: str, value: str) -> None:
    """Upsert a setting, assigning the next available id if it is new."""
    rows = {row.name: tuple(row) for row in warehouse.settings.read().collect()}
    next_id = 1 + max((row[0] for row in rows.values()), default=0)
    rows[name] = (rows[name][0] if name in rows else next_id, name, value)
    settings_df = create_local_df(warehouse.spark, rows.values(), SETTINGS_SCHEMA)
    warehouse.settings.replace(settings_df.coalesce(1))


def is_first_load_done(warehouse: Warehouse) -> bool:
    """Return whether the initial full load is done, after which runs use the daily window."""
    return FIRST_LOAD_SETTING[0] in read_settings(warehouse)


def mark_first_load_done(warehouse: Warehouse) -> None:
    """Mark the initial full load as done, switching later runs to the daily window."""
    set_setting(warehouse, *FIRST_LOAD_SETTING)


def loaded_runs(warehouse: Warehouse, source: str) -> list[datetime]:
    """Return a source's loaded runs in chronological order."""
    rows = warehouse.loaded_runs.read().collect()
    return sorted(row.run_at for row in rows if row.record_source == source)


def get_pending_runs(
    warehouse: Warehouse, runs: Iterable[datetime], source: str
) -> list[datetime]:
    """Return the runs that are not yet loaded, in order. Raise if any precedes a loaded run."""
    loaded = set(loaded_runs(warehouse, source))
    pending = sorted(set(runs) - loaded)
    if pending and loaded and pending[0] < max(loaded):
        raise RunOrderError(
            f"Run {pending[0]} is older than the loaded run {max(loaded)}"
        )
    return pending


def record_loaded_runs(
    warehouse: Warehouse, runs: Iterable[datetime], source: str
) -> None:
    """Record that these runs have been loaded into every core table."""
    runs_df = create_local_df(
        warehouse.spark, [(run_at, source) for run_at in runs], LOADED_RUNS_SCHEMA
    )
    warehouse.loaded_runs.replace(
        warehouse.loaded_runs.read().unionByName(runs_df).coalesce(1)
    )
