"""Denormalized vacancy views that use only the latest link of each kind, avoiding join fan-out."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from hirevault.functions.expressions import sql_literals, aliased_columns
from hirevault.functions.pay import salary_midpoint
from hirevault.schema import AREA, LINKED_ENTITIES, SALARY, VACANCY, Entity
from hirevault.sources.vault import Vault


def get_latest_targets(
    links: DataFrame,
    entities: Sequence[Entity] = LINKED_ENTITIES,
    per: Sequence[str] = (),
) -> DataFrame:
    """Pivot unioned links to each vacancy's latest target per link kind, in a single shuffle."""
    latest_target_exprs = {
        entity.surrogate: "max(IF("
        f"kind = '{entity.name}', struct(date_from, link_id, target_id), NULL)).target_id"
        for entity in entities
    }
    entity_links = links.filter(
        f"kind IN ({sql_literals(entity.name for entity in entities)})"
    )
    return entity_links.groupBy(*per, "vacancy_id").agg(
        *aliased_columns(**latest_target_exprs)
    )


def with_latest_attributes(
    vacancies: DataFrame, vault: Vault, entities: Sequence[Entity] = LINKED_ENTITIES
) -> DataFrame:
    """Add the surrogate key and attributes of each latest link target, or nulls if unlinked."""
    enriched = vacancies.join(
        get_latest_targets(vault.all_links(), entities), "vacancy_id", "left"
    )
    for entity in entities:
        enriched = enriched.join(vault.attributes(entity), entity.surrogate, "left")
    return enriched


def denormalize_vacancies(vault: Vault) -> DataFrame:
    """Return one row per vacancy with its latest employer, experience, region and salary."""
    return with_latest_attributes(vault.keyed_satellite(VACANCY), vault).selectExpr(
        "vacancy_id",
        "external_id",
        "vacancy_name",
        "published_at",
        "is_open",
        "type",
        "grade",
        "deleted_at",
        *(name for entity in LINKED_ENTITIES for name in entity.attribute_names),
    )


def summarize_current_market(vault: Vault) -> DataFrame:
    """Aggregate classified, non-deleted vacancies by region, type and currency.

    Each vacancy is counted once, using its true salary midpoint.
    """
    salaries = (
        vault.satellite(SALARY)
        .selectExpr(
            "salary_id", f"{salary_midpoint()} AS amount", "salary_currency AS currency"
        )
        .filter("amount IS NOT NULL")
    )
    market_stats = (
        vault.satellite(VACANCY)
        .filter("type IS NOT NULL AND deleted_at IS NULL")
        .join(get_latest_targets(vault.all_links(), (AREA, SALARY)), "vacancy_id")
        .join(salaries, "salary_id", "left")
        .groupBy("area_id", "type", "currency")
        .agg(
            *aliased_columns(
                vacancies="count(*)",
                open_vacancies="count_if(is_open)",
                paid="count(amount)",
                avg_amount="double(sum(amount)) / nullif(count(amount), 0)",
                min_amount="double(min(amount))",
                max_amount="double(max(amount))",
            )
        )
    )
    return vault.attributes(AREA).join(market_stats, "area_id")


def point_in_time(vault: Vault, timestamps: Sequence[datetime]) -> DataFrame:
    """Return the link targets valid at each ``as_of`` time for every vacancy loaded by then."""
    as_of_expr = f"explode(array({sql_literals(sorted(set(timestamps)))})) AS as_of"
    valid_links = (
        vault.all_links()
        .selectExpr("*", as_of_expr)
        .filter("date_from <= as_of AND (date_to IS NULL OR date_to > as_of)")
    )
    vacancies = (
        vault.hub(VACANCY).selectExpr("*", as_of_expr).filter("load_date <= as_of")
    )
    return vacancies.selectExpr("as_of", "vacancy_id", "external_id").join(
        get_latest_targets(valid_links, per=["as_of"]), ["as_of", "vacancy_id"], "left"
    )
