"""Reconcile a staged batch against the vault using only stored tables, and classify mismatches."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirevault.functions.expressions import aliased_columns, struct_of
from hirevault.operators.frames import union_all
from hirevault.operators.joins import SizedTable, materialize_with_size
from hirevault.operators.satellites import differs, get_staged_attributes
from hirevault.schema import ENTITIES, LINKED_ENTITIES, STAGE_SCHEMA, VACANCY, Entity
from hirevault.session import run_concurrently, materialize_as_parquet
from hirevault.sources.vault import Vault

IS_MISMATCH = "outcome NOT IN ('ok', 'no_key')"


def reconcile(stage: DataFrame, vault: Vault) -> DataFrame:
    """Return each staged row once per entity ``kind``, with the first ``outcome`` that applies.

    - ``no_key``: the row has no business key for the entity.
    - ``no_hub``, ``no_satellite``: the hub or satellite row is missing.
    - ``differs``: no satellite row matches the staged attributes.
    - ``no_link``, ``closed_link``: there is no link, or no open link, to the vacancy.
    - ``ok``: none of the above.

    Record sources and soft deletes are ignored. All five entities are checked in one pass, and
    the staged rows are materialized once with their outcomes.
    """
    vault, rows = vault.snapshot(), stage.select(*STAGE_SCHEMA.names)
    tables = run_concurrently(
        vault.spark, [partial(_get_stored_state, stage, vault, e) for e in ENTITIES]
    )
    stored_state = dict(zip(ENTITIES, tables, strict=True))
    # Run shuffle joins first, while the rows are narrow. The vacancy join widens them the most.
    for entity in sorted(
        ENTITIES, key=lambda entity: (stored_state[entity].is_small, entity is VACANCY)
    ):
        keyed = rows.selectExpr("*", f"{entity.business_key} AS external_id")
        key_counts = stage.groupBy(
            *aliased_columns(external_id=entity.business_key)
        ).count()
        rows = _with_mismatch_reason(
            stored_state[entity].onto(
                keyed, ["external_id"], "left", counts=key_counts
            ),
            entity,
        )
    outcome_exprs = (
        f"{_outcome(entity)} AS {entity.name}_outcome" for entity in ENTITIES
    )
    checked = materialize_as_parquet(
        rows.selectExpr(*STAGE_SCHEMA.names, *outcome_exprs), "outcomes"
    )
    return union_all(
        checked.selectExpr(
            f"'{entity.name}' AS kind",
            f"{entity.name}_outcome AS outcome",
            *STAGE_SCHEMA.names,
        )
        for entity in ENTITIES
    )


def count_outcomes(outcomes: DataFrame, *group_cols: str) -> DataFrame:
    """Count staged rows and distinct vacancies by ``group_cols``, entity kind and outcome."""
    return outcomes.groupBy(*group_cols, "kind", "outcome").agg(
        *aliased_columns(stage_rows="count(*)", vacancies="count(DISTINCT id)")
    )


def _get_stored_state(stage: DataFrame, vault: Vault, entity: Entity) -> SizedTable:
    """Return the satellite ``versions`` for each staged key found in the hub.

    Also includes ``links`` for vacancies, or surrogate keys for other entities.
    """
    keys = stage.selectExpr(f"{entity.business_key} AS external_id").distinct()
    matched_hub = vault.hub(entity).join(keys, "external_id", "left_semi")
    hub = materialize_with_size(matched_hub.select(entity.surrogate, "external_id"))

    def prefilter_by_hub(df: DataFrame) -> DataFrame:
        if not hub.is_small:
            return df
        return df.join(F.broadcast(hub.table), entity.surrogate, "left_semi")

    versions = vault.satellite(entity).selectExpr(
        entity.surrogate, f"{_version_struct_sql(entity)} AS version"
    )
    rows = hub.table.join(
        prefilter_by_hub(versions).hint("merge"), entity.surrogate, "left"
    )
    agg_exprs = {f"{entity.name}_ids": f"collect_set({entity.surrogate})"}
    if entity is VACANCY:
        links = prefilter_by_hub(
            union_all(_get_link_structs(vault, target) for target in LINKED_ENTITIES)
        )
        links_by_vacancy = links.groupBy("vacancy_id").agg(
            *aliased_columns(links="collect_set(link)")
        )
        rows = rows.join(links_by_vacancy.hint("merge"), "vacancy_id", "left")
        agg_exprs = {"links": "flatten(collect_list(links))"}
    stored_state = rows.groupBy("external_id").agg(
        *aliased_columns(versions="collect_set(version)", **agg_exprs)
    )
    return (
        materialize_with_size(stored_state)
        if hub.is_small
        else replace(hub, table=stored_state)
    )


def _get_link_structs(vault: Vault, entity: Entity) -> DataFrame:
    kind = LINKED_ENTITIES.index(entity)
    link = f"struct({kind} AS kind, {entity.surrogate} AS target, date_to IS NULL AS is_open)"
    return vault.link(entity).selectExpr("vacancy_id", f"{link} AS link")


def _version_struct_sql(entity: Entity) -> str:
    return struct_of(field.name for field in get_staged_attributes(entity))


def _with_mismatch_reason(df: DataFrame, entity: Entity) -> DataFrame:
    """Replace the key and ``versions`` columns with the hub or satellite mismatch reason, if any."""
    attributes_differ = differs("version", "staged", get_staged_attributes(entity))
    reason_expr = f"""CASE
        WHEN external_id IS NULL THEN 'no_key'
        WHEN versions IS NULL THEN 'no_hub'
        WHEN size(versions) = 0 THEN 'no_satellite'
        WHEN forall(versions, version -> {attributes_differ}) THEN 'differs'
    END"""
    return df.selectExpr("*", f"{_version_struct_sql(entity)} AS staged").selectExpr(
        "* EXCEPT (external_id, versions, staged)",
        f"{reason_expr} AS {entity.name}_fault",
    )


def _outcome(entity: Entity) -> str:
    if entity is VACANCY:
        return "coalesce(vacancy_fault, 'ok')"
    kind = LINKED_ENTITIES.index(entity)
    link_matches = (
        f"link.kind = {kind} AND array_contains({entity.name}_ids, link.target)"
    )
    return f"""coalesce({entity.name}_fault, CASE
        WHEN exists(links, link -> {link_matches} AND link.is_open) THEN 'ok'
        WHEN exists(links, link -> {link_matches}) THEN 'closed_link'
        ELSE 'no_link'
    END)"""
