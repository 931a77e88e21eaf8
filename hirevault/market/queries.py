"""Entry points that compute the market reports from a folder of exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirevault.market import demand, pay, sketches
from hirevault.sources.export import Export
from hirevault.sources.warehouse import Warehouse


def weekly_demand_trend(spark: SparkSession, export_folder: str) -> DataFrame:
    """Compute weekly demand per type and grade."""
    return demand.compute_weekly_trend(Export(spark, export_folder))


def top_employers_by_region(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return the top five employers and the market concentration per region and type."""
    return demand.rank_top_employers(Export(spark, export_folder))


def unclassified_title_terms(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return the top 100 words and top 100 bigrams in unclassified titles."""
    return demand.find_unclassified_terms(Export(spark, export_folder))


def offer_percentiles(spark: SparkSession, export_folder: str) -> DataFrame:
    """Compute exact salary percentiles per type, grade, currency and tax basis."""
    return pay.compute_salary_benchmarks(Export(spark, export_folder))


def weekly_pay_index(spark: SparkSession, export_folder: str) -> DataFrame:
    """Compute the weekly salary index per vacancy type, adjusted for grade, region and currency."""
    return pay.compute_weekly_salary_index(Export(spark, export_folder).snapshots())


def accreditation_pay_gap(spark: SparkSession, export_folder: str) -> DataFrame:
    """Compare the salaries offered by accredited and other employers."""
    return pay.compute_accreditation_gap(Export(spark, export_folder))


def pay_disclosure_totals(spark: SparkSession, export_folder: str) -> DataFrame:
    """Count vacancies that disclose a salary, with all subtotals by type, grade and experience."""
    return pay.build_disclosure_cube(Export(spark, export_folder))


def offer_outliers(spark: SparkSession, export_folder: str) -> DataFrame:
    """Find the salary outliers that distort the marts."""
    return pay.find_salary_outliers(Export(spark, export_folder).snapshots())


def approx_market_reach(spark: SparkSession, export_folder: str) -> DataFrame:
    """Store daily sketches per region and merge them to estimate seven-day distinct counts."""
    daily = sketches.build_daily_reach_sketches(
        Export(spark, export_folder).snapshots()
    )
    return sketches.estimate_rolling_reach(
        Warehouse.scratch(spark).publish("mart", "daily_reach", daily)
    )


def approx_offer_quantiles(spark: SparkSession, export_folder: str) -> DataFrame:
    """Estimate p10, p50 and p90 salaries per currency, by region and overall."""
    return sketches.estimate_salary_quantiles(Export(spark, export_folder).snapshots())


def approx_frequent_titles(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return the most frequent titles in the feed, with estimated counts."""
    return sketches.find_frequent_titles(Export(spark, export_folder).snapshots())
