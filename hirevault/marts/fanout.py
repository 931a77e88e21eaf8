"""Fan-out and coverage diagnostics: vacancies that the marts count more than once or exclude."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hirevault.functions.expressions import aliased_columns
from hirevault.marts.pay_marts import KNOWN_TYPES
from hirevault.operators.frames import union_all
from hirevault.schema import LINKED_ENTITIES, VACANCY
from hirevault.sources.vault import Vault


def count_links(vault: Vault) -> DataFrame:
    """Count each linked vacancy's links with a matching satellite row, and all its salary links."""
    links = union_all(
        vault.link(entity)
        .join(vault.satellite(entity), entity.surrogate, "left")
        .selectExpr(
            "vacancy_id",
            f"'{entity.name}' AS kind",
            "load_date IS NOT NULL AS described",
        )
        for entity in LINKED_ENTITIES
    )
    return links.groupBy("vacancy_id").agg(
        *aliased_columns(
            area_links="count_if(kind = 'area' AND described)",
            employer_links="count_if(kind = 'employer' AND described)",
            experience_links="count_if(kind = 'experience' AND described)",
            salary_links="count_if(kind = 'salary')",
            pays="count_if(kind = 'salary' AND described)",
        )
    )


def find_fanout_vacancies(vault: Vault) -> DataFrame:
    """Return link and case counts for each vacancy that a mart counts more than once."""
    cases_per_link = "experience_links * greatest(salary_links, 1) * greatest(pays, 1)"
    case_counts = count_links(vault).selectExpr(
        "*",
        f"area_links * {cases_per_link} AS region_cases",
        f"employer_links * {cases_per_link} AS employer_cases",
    )
    fanned_out = case_counts.filter("region_cases > 1 OR employer_cases > 1")
    return (
        vault.satellite(VACANCY)
        .select("vacancy_id", "type")
        .join(fanned_out, "vacancy_id")
    )


def compute_mart_coverage(vault: Vault) -> DataFrame:
    """Count vacancies by mart, type and outcome: ``counted`` or the first exclusion reason."""

    def build_outcome_sql(entity_name: str) -> str:
        return f"""CASE
            WHEN NOT coalesce({KNOWN_TYPES}, false) THEN 'no_type'
            WHEN coalesce({entity_name}_links, 0) = 0 THEN 'no_{entity_name}'
            WHEN experience_links = 0 THEN 'no_experience'
            ELSE 'counted'
        END"""

    stack_args = f"2, 'region', {build_outcome_sql('area')}, 'employer', {build_outcome_sql('employer')}"
    return (
        vault.satellite(VACANCY)
        .join(count_links(vault), "vacancy_id", "left")
        .selectExpr("type", f"stack({stack_args}) AS (mart, outcome)")
        .groupBy("mart", "type", "outcome")
        .agg(*aliased_columns(vacancies="count(*)"))
    )
