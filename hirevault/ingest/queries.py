"""Ingest jobs and reports that run on a folder of exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirevault.ingest.drift import profile_field_types
from hirevault.ingest.funnel import build_item_funnel
from hirevault.ingest.pages import validate_pages, get_rejected_rows
from hirevault.ingest.searches import (
    audit_paging,
    match_searches,
    compute_search_overlap,
)
from hirevault.ingest.staging import stage_runs
from hirevault.ingest.windows import count_rows_by_window
from hirevault.operators.satellites import with_labels
from hirevault.sources.export import Export
from hirevault.sources.landing import Landing
from hirevault.sources.warehouse import Warehouse


def stage_from_pages(spark: SparkSession, export_folder: str) -> DataFrame:
    """Write the pages to the landing zone, stage every run, and return the staged rows."""
    landing = Landing.scratch_copy(Export(spark, export_folder).pages())
    pages_by_run = {run_at: landing.read(run_at) for run_at in landing.runs()}
    return stage_runs(Warehouse.scratch(spark), pages_by_run)


def ingest_rejects(spark: SparkSession, export_folder: str) -> DataFrame:
    """Quarantine invalid pages and items, and return them with their rejection reasons."""
    quarantine = Warehouse.scratch(spark).quarantine
    quarantine.replace(
        get_rejected_rows(validate_pages(Export(spark, export_folder).pages()))
    )
    return quarantine.read().drop("content")


def ingest_funnel(spark: SparkSession, export_folder: str) -> DataFrame:
    """Count each run's items by outcome: rejected, duplicate, too old for a daily load, or loaded."""
    return build_item_funnel(Export(spark, export_folder).pages())


def search_paging_audit(spark: SparkSession, export_folder: str) -> DataFrame:
    """Report which searches returned incomplete results, and why."""
    return audit_paging(Export(spark, export_folder).pages())


def search_phrase_match(spark: SparkSession, export_folder: str) -> DataFrame:
    """Simulate the paginated results of the three default searches for each run."""
    return match_searches(Export(spark, export_folder).snapshots())


def search_overlap(spark: SparkSession, export_folder: str) -> DataFrame:
    """Count the vacancies found by each combination of searches."""
    return compute_search_overlap(Export(spark, export_folder).pages())


def load_window_counts(spark: SparkSession, export_folder: str) -> DataFrame:
    """Count the rows included and excluded by the daily and full load windows in each run."""
    return count_rows_by_window(Export(spark, export_folder).snapshots())


def page_schema_drift(spark: SparkSession, export_folder: str) -> DataFrame:
    """Profile the fields and JSON types observed in landed vacancies."""
    return profile_field_types(Export(spark, export_folder).pages())


def title_classify(spark: SparkSession, export_folder: str) -> DataFrame:
    """Classify each vacancy's distinct titles by type and grade."""
    titles = (
        Export(spark, export_folder).snapshots().select("id", "vacancy_name").distinct()
    )
    return with_labels(titles)
