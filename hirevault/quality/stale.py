"""Checks for stale vacancy data that passes all constraints but makes the marts inaccurate."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hirevault.functions.expressions import aliased_columns
from hirevault.functions.periods import is_expired
from hirevault.functions.titles import vacancy_grade, vacancy_type
from hirevault.schema import VACANCY
from hirevault.sources.vault import Vault


def compare_labels(vault: Vault) -> DataFrame:
    """Count vacancies by stored label and the label the current keyword rules give their title.

    A vacancy is reclassified only when it is staged again, so rule changes are never backfilled
    to the other vacancies.
    """
    stack_args = f"2, 'type', type, {vacancy_type()}, 'grade', grade, {vacancy_grade()}"
    return (
        vault.satellite(VACANCY)
        .selectExpr("*", f"stack({stack_args}) AS (label, stored, derived)")
        .groupBy("label", "stored", "derived")
        .agg(*aliased_columns(vacancies="count(*)", example="min(vacancy_name)"))
        .selectExpr("*", "NOT stored <=> derived AS outdated")
    )


def find_stale_soft_deletes(vault: Vault) -> DataFrame:
    """Return republished vacancies that remain soft-deleted; loads never clear ``deleted_at``."""
    republished_df = vault.keyed_satellite(VACANCY).filter(
        "deleted_at IS NOT NULL AND published_at IS NOT NULL"
        f" AND NOT {is_expired('published_at', 'deleted_at')}"
    )
    return republished_df.select(
        "vacancy_id", "external_id", "type", "published_at", "deleted_at"
    )
