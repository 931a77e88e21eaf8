"""Data quality reports computed from a folder of exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirevault.quality.salary_keys import build_salary_key_map
from hirevault.quality.stage import (
    profile_columns,
    find_key_conflicts,
    find_vacancy_changes,
)
from hirevault.quality.stale import compare_labels, find_stale_soft_deletes
from hirevault.quality.vault import audit_constraints, find_orphans
from hirevault.sources.export import Export


def stage_profile(spark: SparkSession, export_folder: str) -> DataFrame:
    """Count null, blank and distinct values for each staging column in each run."""
    return profile_columns(Export(spark, export_folder).snapshots())


def stage_key_conflicts(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return keys with conflicting versions within a single run."""
    return find_key_conflicts(Export(spark, export_folder).snapshots())


def vacancy_change_feed(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return the changes that the staged batch would apply to existing vacancies."""
    export = Export(spark, export_folder)
    return find_vacancy_changes(export.stage(), export)


def vault_constraint_audit(spark: SparkSession, export_folder: str) -> DataFrame:
    """Check each table's not-null, primary key, business key and foreign key constraints."""
    return audit_constraints(Export(spark, export_folder))


def vault_orphans(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return vault rows whose hub or satellite row is missing."""
    return find_orphans(Export(spark, export_folder))


def salary_key_migration(spark: SparkSession, export_folder: str) -> DataFrame:
    """Map legacy undelimited salary keys to delimited keys."""
    return build_salary_key_map(Export(spark, export_folder).snapshots())


def label_drift(spark: SparkSession, export_folder: str) -> DataFrame:
    """Compare stored types and grades with those derived from the current keyword rules."""
    return compare_labels(Export(spark, export_folder))


def revived_vacancies(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return vacancies that were republished but are still soft-deleted."""
    return find_stale_soft_deletes(Export(spark, export_folder))
