"""The standard marts, computed from a folder of exported tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from hirevault.marts import pay_marts
from hirevault.marts.cells import BY_REGION, MartRules, mart_cells
from hirevault.marts.fanout import compute_mart_coverage, find_fanout_vacancies
from hirevault.marts.flat import (
    summarize_current_market,
    point_in_time,
    denormalize_vacancies,
)
from hirevault.marts.sql_functions import build_standard_reports
from hirevault.marts.stored import StoredEmployerMart
from hirevault.operators.batches import Batches
from hirevault.operators.frames import union_all
from hirevault.plans.vault_load import load_vault
from hirevault.session import checkpoint
from hirevault.sources.export import STAGED_AT, Export
from hirevault.sources.warehouse import Warehouse

TYPE_LISTS = (
    ("Data Engineer", "Data Analyst", "Data Scientist"),
    ("Data Analyst", "Data Scientist", "Data Analyst", None, "data engineer"),
    (),
)
REPORTING_MOMENTS = (
    datetime(2025, 2, 15),
    datetime(2025, 3, 1),
    datetime(2025, 3, 15),
    datetime(2025, 3, 31),
)


def mart_by_region(
    spark: SparkSession, export_folder: str, types: Sequence[str] = ("Data Engineer",)
) -> DataFrame:
    """Return vacancy counts and salary statistics per region."""
    return pay_marts.vacancies_by_region(Export(spark, export_folder), types)


def mart_by_employer(
    spark: SparkSession, export_folder: str, types: Sequence[str] = ("Data Analyst",)
) -> DataFrame:
    """Return vacancy counts and salary statistics per employer name."""
    return pay_marts.vacancies_by_employer(Export(spark, export_folder), types)


def mart_by_type(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return vacancy counts and salary statistics per vacancy type."""
    return pay_marts.vacancies_by_type(Export(spark, export_folder))


def mart_legacy_layout(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return the type mart with the column names that legacy consumers expect."""
    return pay_marts.legacy_layout(mart_by_type(spark, export_folder))


def mart_stated_pay(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return the type mart using true salary midpoints and excluding zeros for missing salaries."""
    rules = MartRules(true_midpoint=True, exclude_unpaid=True)
    return pay_marts.vacancies_by_type(Export(spark, export_folder), rules)


def mart_open_links(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return the type mart restricted to open links and non-deleted vacancies."""
    return pay_marts.vacancies_by_type(
        Export(spark, export_folder), MartRules(current_only=True)
    )


def mart_type_lists(
    spark: SparkSession,
    export_folder: str,
    type_lists: Sequence[Sequence[str | None]] = TYPE_LISTS,
) -> DataFrame:
    """Union the region marts for several lists of types, using one pass over the vault."""
    type_predicate = pay_marts.vacancy_type_predicate(chain.from_iterable(type_lists))
    cells = checkpoint(
        mart_cells(Export(spark, export_folder), BY_REGION, type_predicate)
    )
    marts = (
        pay_marts.mart_from_cells(
            cells.filter(pay_marts.vacancy_type_predicate(types)), BY_REGION
        )
        for types in type_lists
    )
    return union_all(
        mart.selectExpr(f"{list_no} AS list_no", "*")
        for list_no, mart in enumerate(marts, start=1)
    )


def mart_sql_reports(spark: SparkSession, export_folder: str) -> DataFrame:
    """Query the seven standard reports through the SQL table functions."""
    return build_standard_reports(Export(spark, export_folder))


def mart_current_market(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return current vacancy counts and salary statistics per region, type and currency."""
    return summarize_current_market(Export(spark, export_folder))


def mart_fanout_report(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return the vacancies that the marts count more than once due to join fan-out."""
    return find_fanout_vacancies(Export(spark, export_folder))


def mart_coverage(spark: SparkSession, export_folder: str) -> DataFrame:
    """Report how many stored vacancies the marts exclude, and why."""
    return compute_mart_coverage(Export(spark, export_folder))


def employer_mart_refresh(
    spark: SparkSession, export_folder: str, types: Sequence[str] = ("Data Analyst",)
) -> DataFrame:
    """Materialize the employer mart, load the staged batch, and return the refreshed mart."""
    warehouse = Warehouse.scratch_copy(Export(spark, export_folder))
    mart = StoredEmployerMart(warehouse, types)
    mart.build()
    load_vault(warehouse, Batches.single(warehouse.stage.read(), STAGED_AT))
    mart.refresh(since=STAGED_AT)
    return mart.read()


def vacancy_wide_table(spark: SparkSession, export_folder: str) -> DataFrame:
    """Publish and return a denormalized table with one row per vacancy."""
    vacancies = denormalize_vacancies(Export(spark, export_folder))
    return Warehouse.scratch(spark).publish("mart", "vacancies", vacancies)


def vault_point_in_time(
    spark: SparkSession,
    export_folder: str,
    moments: Sequence[datetime] = REPORTING_MOMENTS,
) -> DataFrame:
    """Publish and return a point-in-time table of vacancy link targets at the given timestamps."""
    pit_table = point_in_time(Export(spark, export_folder), moments)
    return Warehouse.scratch(spark).publish("mart", "point_in_time", pit_table)
