"""Insert-only hub loads that assign surrogate keys to new business keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hirevault.functions.expressions import literal, aliased_columns
from hirevault.operators.batches import NEW_ROW_FLAGS, Batches
from hirevault.operators.numbering import number_rows, with_new_ids
from hirevault.schema import VACANCY, Entity


def staged_keys(snapshots_df: DataFrame, entity: Entity) -> DataFrame:
    """Return each staged ``external_id`` with its first run as ``load_date``.

    Null keys of undisclosed employers, regions or experience bands are dropped. A missing vacancy
    ID is a data error, so its null key is kept to make the load fail validation.
    """
    keys_df = snapshots_df.selectExpr(f"{entity.business_key} AS external_id", "run_at")
    if entity is not VACANCY:
        keys_df = keys_df.filter("external_id IS NOT NULL")
    return keys_df.groupBy("external_id").agg(*aliased_columns(load_date="min(run_at)"))


def find_new_keys(
    snapshots_df: DataFrame, hub_df: DataFrame, entity: Entity
) -> DataFrame:
    """Return the staged business keys that are not yet in the hub."""
    return staged_keys(snapshots_df, entity).join(hub_df, "external_id", "left_anti")


def build_new_hub_rows(
    batches: Batches, entity: Entity, hub_df: DataFrame, highest_id: int
) -> DataFrame:
    """Build the rows to append to a hub, with surrogate keys above ``highest_id``."""
    new_keys_df = find_new_keys(batches.rows, batches.rules.own_rows(hub_df), entity)
    return with_new_ids(
        new_keys_df, entity.surrogate, ["external_id"], highest_id
    ).selectExpr(
        "*", f"{literal(batches.rules.source)} AS record_source", *NEW_ROW_FLAGS
    )


def get_staged_hub_rows(
    batches: Batches, entity: Entity, hub_df: DataFrame
) -> DataFrame:
    """Return the hub rows whose business keys appear in the batches."""
    keys_df = batches.rows.selectExpr(
        f"{entity.business_key} AS external_id"
    ).distinct()
    return hub_df.join(keys_df, "external_id", "left_semi")


def assign_sequential_keys(
    snapshots_df: DataFrame, hub_df: DataFrame, entity: Entity
) -> DataFrame:
    """Number new keys consecutively after the hub's highest surrogate key, by first run and key."""
    highest_id = hub_df.selectExpr(f"coalesce(max({entity.surrogate}), 0)").first()[0]
    new_keys_df = find_new_keys(snapshots_df, hub_df, entity)
    return number_rows(
        new_keys_df,
        entity.surrogate,
        ["load_date", "external_id"],
        start=highest_id + 1,
    )
