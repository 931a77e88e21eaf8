"""Deduplicate hub rows by business key and migrate legacy salary keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hirevault.functions.expressions import aliased_columns
from hirevault.operators.frames import max_row_per_key
from hirevault.operators.joins import broadcast_if_small, skew_safe_join
from hirevault.plans.facts import rewrite_core
from hirevault.schema import ENTITIES, LINKED_ENTITIES, SALARY, VACANCY, Entity
from hirevault.sources.vault import Vault, filter_links_by_kind
from hirevault.sources.warehouse import Warehouse


def surrogate_map(hubs: DataFrame) -> DataFrame:
    """Map each duplicate's ``removed_id`` to the ``survivor_id`` of its key's earliest hub row."""
    key_cols = ["kind", "record_source", "external_id"]
    survivors = (
        hubs.groupBy(*key_cols)
        .agg(
            *aliased_columns(
                survivor_id="min(struct(load_date, hub_id)).hub_id", hub_rows="count(*)"
            )
        )
        .filter("hub_rows > 1")
    )
    duplicates = skew_safe_join(hubs, survivors, key_cols).filter(
        "hub_id <> survivor_id"
    )
    return duplicates.selectExpr("kind", "hub_id AS removed_id", "survivor_id")


def merge_links(links: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Remap unioned links to survivor IDs and merge each pair's links into one date range."""
    vacancy_mapping = id_mapping.filter(f"kind = '{VACANCY.name}'").selectExpr(
        "removed_id AS vacancy_id", "survivor_id AS surviving_vacancy"
    )
    target_mapping = id_mapping.selectExpr(
        "kind", "removed_id AS target_id", "survivor_id"
    )
    return (
        links.join(vacancy_mapping, "vacancy_id", "left")
        .join(target_mapping, ["kind", "target_id"], "left")
        .groupBy(
            *aliased_columns(
                kind="kind",
                vacancy_id="coalesce(surviving_vacancy, vacancy_id)",
                target_id="coalesce(survivor_id, target_id)",
            )
        )
        .agg(
            *aliased_columns(
                link_id="min(link_id)",
                date_from="min(date_from)",
                date_to="IF(count(date_to) = count(*), max(date_to), NULL)",
                merged_links="count(*)",
            )
        )
    )


def merge_satellite_rows(
    satellite: DataFrame, entity: Entity, id_mapping: DataFrame
) -> DataFrame:
    """Drop the satellite rows of duplicate hub IDs.

    A survivor with no satellite row inherits the most recently loaded row of its duplicates.
    """
    key = entity.surrogate
    entity_mapping = _get_survivor_mapping(id_mapping, entity)
    candidates = (
        satellite.join(entity_mapping, key)
        .drop(key)
        .withColumnRenamed("survivor_id", key)
    )
    tiebreak_cols = [
        column for column in satellite.columns if column not in (key, "load_date")
    ]
    inherited = max_row_per_key(candidates, [key], ["load_date", *tiebreak_cols])
    deduplicated = _drop_duplicate_ids(satellite, entity, id_mapping)
    return deduplicated.unionByName(inherited.join(satellite, key, "left_anti"))


def repair_duplicates(vault: Vault, warehouse: Warehouse) -> DataFrame:
    """Deduplicate ``vault`` and write it to ``warehouse``, which may be the same object.

    Returns the union of all links, each with the number of original links merged into it.
    """
    with warehouse.transaction() as txn:
        vault = txn if vault is warehouse else vault.snapshot()
        id_mapping = broadcast_if_small(surrogate_map(vault.all_hubs()))
        txn.surrogate_map.replace(
            txn.surrogate_map.read().unionByName(id_mapping).distinct()
        )
        links = txn.publish(
            "proc", "merged_links", merge_links(vault.all_links(), id_mapping)
        )
        tables = {
            entity.link: filter_links_by_kind(links, entity)
            for entity in LINKED_ENTITIES
        }
        for entity in ENTITIES:
            tables[entity.hub] = _drop_duplicate_ids(
                vault.hub(entity), entity, id_mapping
            )
            tables[entity.satellite] = merge_satellite_rows(
                vault.satellite(entity), entity, id_mapping
            )
        rewrite_core(txn, tables)
    return links


def rekey_salary_hub(warehouse: Warehouse) -> None:
    """Migrate a legacy salary hub to delimited business keys built from its satellite rows.

    Loads cannot match the legacy keys. Salaries that differed only by null versus 0 end up with
    the same key and are then merged by ``repair_duplicates``.
    """
    new_keys = warehouse.satellite(SALARY).selectExpr(
        "salary_id", f"{SALARY.business_key} AS new_key"
    )
    hub = warehouse.hub(SALARY).join(new_keys, "salary_id", "left")
    warehouse.core(SALARY.hub).replace(
        hub.selectExpr(
            "* EXCEPT (external_id)", "coalesce(new_key, external_id) AS external_id"
        )
    )


def _drop_duplicate_ids(
    df: DataFrame, entity: Entity, id_mapping: DataFrame
) -> DataFrame:
    return df.join(
        _get_survivor_mapping(id_mapping, entity), entity.surrogate, "left_anti"
    )


def _get_survivor_mapping(id_mapping: DataFrame, entity: Entity) -> DataFrame:
    entity_mapping = id_mapping.filter(f"kind = '{entity.name}'")
    return entity_mapping.selectExpr(f"removed_id AS {entity.surrogate}", "survivor_id")
