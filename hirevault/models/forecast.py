"""Forecast each region's published vacancies a week ahead.

Demand is modelled as a regional level times a weekday factor. Individual regions are too noisy to
estimate weekly seasonality, so the factors are learned from the whole market. The level is an
exponentially weighted mean of the region's seasonally adjusted history.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from statistics import median

from pyspark.sql import DataFrame

from hirevault.functions.expressions import literal, aliased_columns
from hirevault.session import checkpoint

DAYS_PER_WEEK = 7
# Exponential decay: the weight of a day relative to the following day.
DECAY = 0.8


def backtest_last_week(snapshots_df: DataFrame) -> DataFrame:
    """Return forecast and actual demand for the seven days before the last run."""
    last_run_date = (
        snapshots_df.selectExpr("to_date(max(run_at))").first()[0] or date.today()
    )
    return forecast_week(snapshots_df, last_run_date - timedelta(days=DAYS_PER_WEEK))


def forecast_week(snapshots_df: DataFrame, start_date: date) -> DataFrame:
    """Forecast daily demand per region for the week from ``start_date``, using only earlier days.

    ``actual`` is the demand observed so far on that day; ``baseline`` is the demand a week earlier.
    """
    demand_df = checkpoint(
        snapshots_df.dropna(subset=["area_id", "published_at"])
        .groupBy(
            "area_id",
            *aliased_columns(
                day_no=f"datediff(to_date(published_at), {literal(start_date)})"
            ),
        )
        .agg(*aliased_columns(demand="count(DISTINCT id)"))
    )
    market_demand = dict(
        demand_df.filter("day_no < 0").groupBy("day_no").sum("demand").collect()
    )
    factors = compute_weekday_factors(market_demand)
    total_weight = sum(
        DECAY**-day * factors[day % DAYS_PER_WEEK]
        for day in range(min(market_demand, default=-1), 0)
    )
    weighted_demand_expr = f"sum(IF(day_no < 0, demand * power({DECAY}, -day_no), 0))"
    daily_demand_exprs = ", ".join(
        f"sum(IF(day_no = {day}, demand, 0))"
        for day in range(-DAYS_PER_WEEK, DAYS_PER_WEEK)
    )
    regions_df = (
        demand_df.groupBy("area_id")
        .agg(
            *aliased_columns(
                known="min(day_no) < 0",
                level=f"{weighted_demand_expr} / {total_weight or 1}D",
                days=f"array({daily_demand_exprs})",
            )
        )
        .filter("known")
    )
    explode_factors_expr = (
        f"posexplode(array({', '.join(f'{factor}D' for factor in factors)}))"
    )
    return regions_df.selectExpr(
        "*", f"{explode_factors_expr} AS (day_no, factor)"
    ).selectExpr(
        "area_id",
        f"date_add({literal(start_date)}, day_no) AS day",
        f"days[day_no + {DAYS_PER_WEEK}] AS actual",
        "days[day_no] AS baseline",
        "level * factor AS forecast",
    )


def compute_weekday_factors(market_demand: Mapping[int, int]) -> list[float]:
    """Return the median ratio of demand to its centred 7-day average, per day number modulo 7.

    Weeks with under half the latest demand are skipped: they precede the first run and contain only
    the few old publications that later runs picked up.
    """

    def moving_average(day: int) -> float:
        return (
            sum(market_demand.get(day + offset, 0) for offset in range(-3, 4))
            / DAYS_PER_WEEK
        )

    full_window_days = range(min(market_demand, default=0) + 3, -3)
    latest_average = moving_average(-4)
    ratios: list[list[float]] = [[] for _ in range(DAYS_PER_WEEK)]
    for day in {day + offset for day in market_demand for offset in range(-3, 4)}:
        if day in full_window_days and moving_average(day) > latest_average / 2:
            ratios[day % DAYS_PER_WEEK].append(
                market_demand.get(day, 0) / moving_average(day)
            )
    return [
        median(weekday_ratios) if weekday_ratios else 1.0 for weekday_ratios in ratios
    ]
