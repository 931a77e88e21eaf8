"""Move expired vacancies to a cold vault, so that daily loads stop rewriting them."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from hirevault import schema
from hirevault.functions.expressions import literal
from hirevault.functions.periods import LIVE_DAYS
from hirevault.operators.joins import materialize_with_size
from hirevault.plans.facts import rewrite_core
from hirevault.schema import LINKED_ENTITIES, LINKS, VACANCY
from hirevault.session import run_concurrently
from hirevault.sources.warehouse import Warehouse

_ARCHIVED_TABLES = (VACANCY.hub, VACANCY.satellite, *LINKS)


def archive_vacancies(
    working: Warehouse,
    cold: Warehouse,
    as_of: datetime,
    min_age_days: int = LIVE_DAYS + 1,
) -> None:
    """Archive soft-deleted vacancies last published at least ``min_age_days`` before ``as_of``.

    Their links are moved too, and the linked entities are copied, so the cold vault is
    self-contained. Rows are deleted from the working vault only after the cold vault commits.
    The operation is idempotent.
    """
    with working.transaction() as working_txn:
        meets_min_age = (
            f"published_at <= {literal(as_of)} - INTERVAL {min_age_days} DAYS"
        )
        deleted = working_txn.satellite(VACANCY).filter(
            f"deleted_at IS NOT NULL AND {meets_min_age}"
        )
        expired_ids = materialize_with_size(deleted.select("vacancy_id"))
        if expired_ids.is_empty:
            cold.create_tables()
            return

        def join_expired_ids(how: str) -> dict[str, DataFrame]:
            return {
                name: expired_ids.onto(working_txn.read(name), ["vacancy_id"], how)
                for name in _ARCHIVED_TABLES
            }

        to_archive = join_expired_ids("left_semi")
        for entity in LINKED_ENTITIES:
            target_ids = to_archive[entity.link].select(entity.surrogate).distinct()
            for name in (entity.hub, entity.satellite):
                to_archive[name] = working_txn.read(name).join(
                    target_ids, entity.surrogate, "left_semi"
                )
        with cold.transaction() as cold_txn:
            run_concurrently(
                cold.spark,
                [
                    partial(_append_to_archive, cold_txn, *item)
                    for item in to_archive.items()
                ],
            )
        rewrite_core(working_txn, join_expired_ids("left_anti"))


def _append_to_archive(cold: Warehouse, name: str, rows: DataFrame) -> None:
    cold.core(name).append(
        rows.join(cold.read(name), schema.primary_key(name), "left_anti")
    )
