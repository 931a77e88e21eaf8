"""Salary benchmarks. Unlike the marts, these count each offer once and keep currencies separate."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hirevault.functions.expressions import aliased_columns, struct_of
from hirevault.functions.pay import salary_midpoint, has_salary
from hirevault.functions.periods import week_start
from hirevault.operators.joins import skew_safe_join
from hirevault.operators.quantiles import exact_percentiles
from hirevault.operators.satellites import with_labels
from hirevault.schema import EMPLOYER, EXPERIENCE, SALARY, VACANCY
from hirevault.session import checkpoint
from hirevault.sources.vault import Vault

BENCHMARK_PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
OUTLIER_FACTOR = 10


def get_salary_offers(vault: Vault) -> DataFrame:
    """Return the distinct vacancy-salary pairs that have an ``amount``."""
    offers = vault.attributes(SALARY).filter(has_salary())
    links = vault.link(SALARY).select("vacancy_id", "salary_id").distinct()
    return links.join(
        offers.selectExpr("*", f"{salary_midpoint()} AS amount"), "salary_id"
    )


def get_vacancies_with_salary(vault: Vault) -> DataFrame:
    """Return each ``vacancy_id`` that has ever disclosed a salary, with ``discloses`` set."""
    disclosed = vault.linked(SALARY).filter(has_salary())
    return disclosed.selectExpr("vacancy_id", "true AS discloses").distinct()


def compute_salary_benchmarks(vault: Vault) -> DataFrame:
    """Compute exact quartiles and the 90th percentile per type, grade, currency and tax basis."""
    group_keys = ["type", "grade", "salary_currency", "is_gross"]
    offers = get_salary_offers(vault).join(vault.satellite(VACANCY), "vacancy_id")
    return exact_percentiles(
        offers, group_keys, "amount", BENCHMARK_PERCENTILES
    ).selectExpr(
        *group_keys,
        "size AS offers",
        *(f"double({name}) AS {name}" for name in BENCHMARK_PERCENTILES),
    )


def compute_weekly_salary_index(snapshots: DataFrame) -> DataFrame:
    """Compute a mix-adjusted salary index per type and week, with a baseline of 100.

    Each offer is divided by the all-time median for its type, grade, region, currency and tax
    basis, so a change in the vacancy mix does not register as a salary change. The index is the
    geometric mean of these ratios, excluding outliers that are off by more than a factor of ten.
    """
    cell_key = struct_of(["type", "grade", "area_id", "salary_currency", "is_gross"])
    disclosed = with_labels(
        snapshots.filter(f"published_at IS NOT NULL AND {has_salary()}")
    )
    columns = aliased_columns(
        week_start=week_start("published_at"), cell=cell_key, amount=salary_midpoint()
    )
    offers = checkpoint(disclosed.select("id", *columns).distinct())
    baselines = exact_percentiles(offers, ["cell"], "amount", {"base": 0.5})
    is_outlier = f"amount > {OUTLIER_FACTOR} * base OR base > {OUTLIER_FACTOR} * amount"
    log_ratio = f"IF({is_outlier}, NULL, ln(double(amount) / double(base)))"
    return (
        skew_safe_join(offers, baselines, ["cell"])
        .groupBy("cell.type", "week_start")
        .agg(
            *aliased_columns(
                offers="count(*)",
                outliers=f"count_if({is_outlier})",
                pay_index=f"100 * exp(avg({log_ratio}))",
            )
        )
    )


def compute_accreditation_gap(vault: Vault) -> DataFrame:
    """Compare mean salaries of accredited and other employers per type, grade and currency."""
    accreditation = (
        vault.linked(EMPLOYER)
        .groupBy("vacancy_id")
        .agg(*aliased_columns(accredited="bool_or(is_accredited_it_employer <=> true)"))
    )

    def avg_amount_if(condition: str) -> str:
        return f"double(sum(amount) FILTER (WHERE {condition})) / nullif(count_if({condition}), 0)"

    return (
        get_salary_offers(vault)
        .join(accreditation, "vacancy_id")
        .join(vault.satellite(VACANCY), "vacancy_id")
        .groupBy("type", "grade", "salary_currency")
        .agg(
            *aliased_columns(
                accredited_offers="count_if(accredited)",
                other_offers="count_if(NOT accredited)",
                accredited_avg=avg_amount_if("accredited"),
                other_avg=avg_amount_if("NOT accredited"),
            )
        )
        .selectExpr("*", "accredited_avg / other_avg AS pay_ratio")
    )


def build_disclosure_cube(vault: Vault) -> DataFrame:
    """Build a cube of vacancy and salary disclosure counts by type, grade and experience.

    A vacancy can have several experience bands, so summing across bands would double-count it.
    Each vacancy gets one extra all-bands row instead. This makes the counts additive, so the cube
    only has to expand a small pre-aggregated table.
    """
    vacancies = (
        vault.satellite(VACANCY)
        .join(get_vacancies_with_salary(vault), "vacancy_id", "left")
        .selectExpr("vacancy_id", "type", "grade", "discloses")
    )
    bands = (
        vault.linked(EXPERIENCE, "left")
        .select("vacancy_id", "experience_name")
        .distinct()
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY vacancy_id ORDER BY experience_name) AS band_no",
        )
    )
    counts = (
        vacancies.join(bands, "vacancy_id", "left")
        .selectExpr("*", "explode(IF(band_no > 1, array(0), array(0, 1))) AS all_bands")
        .selectExpr("*", "IF(all_bands = 1, NULL, experience_name) AS band")
        .groupBy("type", "grade", "all_bands", "band")
        .agg(*aliased_columns(vacancies="count(*)", disclosed="count(discloses)"))
    )
    grouping_sets = [
        [*keys, "all_bands", "band"]
        for keys in (["type", "grade"], ["type"], ["grade"], [])
    ]
    return (
        counts.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            *aliased_columns(
                outside="4 * grouping(type) + 2 * grouping(grade)",
                vacancies="sum(vacancies)",
                disclosed="sum(disclosed)",
            )
        )
        .selectExpr(
            "outside + all_bands AS total_level",
            "type",
            "grade",
            "band AS experience_name",
            "vacancies",
            "disclosed",
            "disclosed / vacancies AS disclosed_share",
        )
    )


def find_salary_outliers(
    snapshots: DataFrame, factor: int = OUTLIER_FACTOR
) -> DataFrame:
    """Find offers with reversed bounds, or more than ``factor`` times above or below the median.

    Medians are computed per experience band and currency.
    """
    columns = ["id", "experience_id", "salary_currency", "salary_from", "salary_to"]
    offers = checkpoint(
        snapshots.filter(has_salary()).select(*columns).distinct()
    ).selectExpr(
        "*",
        f"{salary_midpoint()} AS amount",
        "struct(experience_id, salary_currency) AS peers",
    )
    medians = exact_percentiles(offers, ["peers"], "amount", {"median": 0.5})
    reason = f"""CASE
        WHEN salary_to > 0 AND salary_from > salary_to THEN 'reversed'
        WHEN {factor} * amount < median THEN 'too_low'
        WHEN amount > {factor} * median THEN 'too_high'
    END"""
    diagnostics = aliased_columns(
        amount="double(amount)", peer_median="double(median)", reason=reason
    )
    return (
        skew_safe_join(offers, medians, ["peers"])
        .select(*columns, *diagnostics)
        .filter("reason IS NOT NULL")
    )
