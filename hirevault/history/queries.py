"""History reports computed from the snapshots in an export folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirevault.history.listings import (
    cohort_survival,
    count_live_vacancies,
    find_reposts,
)
from hirevault.history.spans import compute_churn, build_link_validity_periods
from hirevault.history.versions import find_employer_name_changes, build_version_history
from hirevault.sources.export import Export


def vacancy_versions(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return every version of each vacancy with its validity period."""
    return build_version_history(Export(spark, export_folder).snapshots())


def employer_renames(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return employer name changes and the runs in which they occurred."""
    return find_employer_name_changes(Export(spark, export_folder).snapshots())


def link_validity_spans(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return the observed validity periods of employer, experience, region and salary links."""
    return build_link_validity_periods(Export(spark, export_folder).snapshots())


def run_churn(spark: SparkSession, export_folder: str) -> DataFrame:
    """Count new, continued, returned and dropped vacancies per run."""
    return compute_churn(Export(spark, export_folder).snapshots())


def live_vacancies_daily(spark: SparkSession, export_folder: str) -> DataFrame:
    """Count live vacancies per region and day."""
    return count_live_vacancies(Export(spark, export_folder).snapshots())


def repost_chains(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return jobs that an employer reposted under new ids."""
    return find_reposts(Export(spark, export_folder).snapshots())


def listing_cohorts(spark: SparkSession, export_folder: str) -> DataFrame:
    """Report how long vacancies keep being republished, by cohort week and experience level."""
    return cohort_survival(Export(spark, export_folder).snapshots())
