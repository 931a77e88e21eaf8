"""Handle late-arriving pages, which land after their run has been loaded.

Rows cannot simply be appended to a loaded run, because it has already closed the links absent from
it. Late pages are stored in ``stage.late_pages`` and logged, and ``plans.replay`` loads them.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from hirevault.plans import control
from hirevault.session import checkpoint
from hirevault.sources.folders import format_run_name
from hirevault.sources.landing import Landing
from hirevault.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def note_pages(
    warehouse: Warehouse, source: str, run_at: datetime, pages: DataFrame
) -> None:
    """Record the pages that a run is loaded from, along with their input file count."""
    warehouse.seen_pages.append(
        pages, _label(source, run_at), files=len(pages.inputFiles())
    )


def store_late_pages(
    warehouse: Warehouse, source: str, run_at: datetime, pages: DataFrame
) -> int:
    """Store the previously unseen pages of a loaded run and return their count."""
    label = _label(source, run_at)
    with warehouse.transaction() as txn:
        seen_df = txn.seen_pages.read_labelled([label])
        late_df = checkpoint(pages.join(seen_df, "page_id", "left_anti").distinct())
        if late_count := late_df.count():
            txn.late_pages.append(late_df)
            logger.warning(
                "Kept %d pages that landed after run %s was loaded", late_count, run_at
            )
        all_seen_df = seen_df.unionByName(late_df.select(*seen_df.columns))
        txn.seen_pages.append(all_seen_df, label, files=len(pages.inputFiles()))
    return late_count


def ingest_late_pages(landing: Landing, warehouse: Warehouse, source: str) -> int:
    """Store late pages for all loaded runs, reading only runs whose file count has changed."""
    file_counts = {
        version.label: version.notes["files"]
        for version in warehouse.seen_pages.versions()
    }
    loaded_runs = sorted(
        set(landing.runs()).intersection(control.loaded_runs(warehouse, source))
    )
    changed_runs = [
        run
        for run in loaded_runs
        if landing.count_files(run) != file_counts.get(_label(source, run))
    ]
    return sum(
        store_late_pages(warehouse, source, run, landing.read(run))
        for run in changed_runs
    )


def _label(source: str, run_at: datetime) -> str:
    return f"{source}-{format_run_name(run_at)}"
