"""Single-pass approximate aggregations over snapshots, using mergeable sketches of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from hirevault.functions.expressions import aliased_columns
from hirevault.functions.pay import salary_midpoint, has_salary
from hirevault.functions.text import normalize_text

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
REACH_PRECISION = 14
# The relative rank error of the quantiles is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def build_daily_reach_sketches(snapshots: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of vacancies and employers per region and run date."""
    return snapshots.groupBy("area_id", *aliased_columns(day="to_date(run_at)")).agg(
        *aliased_columns(
            vacancies=f"hll_sketch_agg(id, {REACH_PRECISION})",
            employers=f"hll_sketch_agg(employer_id, {REACH_PRECISION})",
        )
    )


def estimate_rolling_reach(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct vacancies and employers over a trailing window for each sketch date."""
    return (
        sketches.selectExpr("*", f"explode(sequence(0, {window_days - 1})) AS age")
        .groupBy("area_id", *aliased_columns(day="date_add(day, age)"))
        .agg(
            *aliased_columns(
                vacancies="hll_sketch_estimate(hll_union_agg(vacancies))",
                employers="hll_sketch_estimate(hll_union_agg(employers))",
                newest="min(age)",
            )
        )
        .filter("newest = 0")
        .drop("newest")
    )


def estimate_salary_quantiles(snapshots: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 of all published salaries per currency, by region and overall."""
    amounts = snapshots.filter(has_salary()).selectExpr(
        "area_id", "salary_currency", f"double({salary_midpoint()}) AS amount"
    )
    grouping_sets = [["area_id", "salary_currency"], ["salary_currency"]]
    return (
        amounts.groupingSets(grouping_sets, "area_id", "salary_currency")
        .agg(
            *aliased_columns(
                all_areas="grouping(area_id) = 1",
                amounts="count(*)",
                found=f"percentile_approx(amount, array(0.1, 0.5, 0.9), {QUANTILE_ACCURACY})",
            )
        )
        .selectExpr(
            "all_areas",
            "area_id",
            "salary_currency",
            "amounts",
            "found[0] AS p10",
            "found[1] AS p50",
            "found[2] AS p90",
        )
    )


def find_frequent_titles(snapshots: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every title with a row share of at least ``min_share``, and none below half of that.

    A frequent-items sketch with ``c`` counters has an error of at most ``3.5 / c`` of the rows. It
    is sized to keep the error within 25% of ``min_share``, and the threshold is set at 75%.
    """
    threshold = 0.75 * min_share
    counters = math.ceil(3.5 / (0.25 * min_share))
    titles = snapshots.selectExpr(
        f"explode(array({normalize_text('vacancy_name')})) AS title"
    )
    summary = titles.filter("title <> ''").agg(
        *aliased_columns(
            top=f"approx_top_k(title, {math.ceil(2 / min_share)}, {counters})",
            total="count(*)",
        )
    )
    estimates = summary.selectExpr(
        "inline(top) AS (title, estimate)", "total AS total_rows"
    )
    return estimates.filter(f"estimate >= {threshold} * total_rows")
