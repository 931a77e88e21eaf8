"""Change history of vacancies and employer names across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hirevault.functions.expressions import aliased_columns, struct_of
from hirevault.operators.frames import max_row_per_key

TRACKED_ATTRIBUTES = (
    "vacancy_name",
    "is_open",
    "employer_id",
    "area_id",
    "salary_from",
    "salary_to",
    "salary_currency",
)


def build_version_history(snapshots: DataFrame) -> DataFrame:
    """Build SCD Type 2 vacancy versions, numbered from 1 and valid until the next one starts."""
    window = "OVER (PARTITION BY id ORDER BY run_at)"
    attributes = struct_of(TRACKED_ATTRIBUTES)
    return (
        max_row_per_key(
            snapshots, ["id", "run_at"], ["published_at", *TRACKED_ATTRIBUTES]
        )
        .selectExpr("*", f"lag({attributes}) {window} <=> {attributes} AS unchanged")
        .filter("NOT unchanged")
        .selectExpr(
            "id",
            f"row_number() {window} AS version_no",
            *TRACKED_ATTRIBUTES,
            "run_at AS valid_from",
            f"lead(run_at) {window} AS valid_to",
        )
    )


def find_employer_name_changes(snapshots: DataFrame) -> DataFrame:
    """Find runs in which the most common name across an employer's vacancies changed.

    A change is ``cosmetic`` if only case and spaces differ. Such changes still produce separate
    groups in the employer mart.
    """
    window = "OVER (PARTITION BY employer_id ORDER BY run_at)"
    return (
        snapshots.filter("employer_id IS NOT NULL AND employer_name <> ''")
        .groupBy("employer_id", "run_at", "employer_name")
        .agg(*aliased_columns(vacancies="count(DISTINCT id)"))
        .groupBy("employer_id", "run_at")
        .agg(
            *aliased_columns(
                new_name="min(struct(-vacancies, employer_name)).employer_name"
            )
        )
        .selectExpr(
            "employer_id",
            "run_at",
            f"lag(run_at) {window} AS previous_run_at",
            f"lag(new_name) {window} AS old_name",
            "new_name",
        )
        .filter("old_name <> new_name")
        .selectExpr(
            "*",
            "replace(lower(old_name), ' ') = replace(lower(new_name), ' ') AS cosmetic",
        )
    )
