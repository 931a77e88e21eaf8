"""Entry points that train and apply each model on a folder of exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirevault.models.forecast import backtest_last_week
from hirevault.models.labels import infer_grades, predict_types
from hirevault.models.offers import estimate_offers
from hirevault.models.pay_levels import fit_pay_factors
from hirevault.models.segments import segment_employers
from hirevault.schema import VACANCY
from hirevault.sources.export import Export


def offer_model(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return each vacancy's estimated salary in roubles, with the stated salary where available."""
    return estimate_offers(Export(spark, export_folder))


def grade_model(spark: SparkSession, export_folder: str) -> DataFrame:
    """Predict each vacancy's grade without using its title."""
    return infer_grades(Export(spark, export_folder))


def type_model(spark: SparkSession, export_folder: str) -> DataFrame:
    """Predict each titled vacancy's type without applying the keyword rules."""
    return predict_types(Export(spark, export_folder).satellite(VACANCY))


def employer_segments(spark: SparkSession, export_folder: str) -> DataFrame:
    """Cluster employers into five segments by role mix and salary disclosure rate."""
    return segment_employers(Export(spark, export_folder))


def demand_forecast(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return each region's forecast and actual demand for the last week."""
    return backtest_last_week(Export(spark, export_folder).snapshots())


def pay_level_factors(spark: SparkSession, export_folder: str) -> DataFrame:
    """Fit a pay multiplier per region, employer and experience band, controlling for the others."""
    return fit_pay_factors(Export(spark, export_folder).snapshots())
