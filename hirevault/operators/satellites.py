"""Satellite loads: one current row per surrogate key, overwritten on change (SCD Type 1)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from hirevault.functions.expressions import (
    literal,
    sql_literals,
    aliased_columns,
    struct_of,
)
from hirevault.functions.periods import is_expired
from hirevault.functions.titles import vacancy_grade, vacancy_type
from hirevault.operators.batches import NEW_ROW_FLAGS, Batches, LoadRules
from hirevault.operators.frames import max_row_per_key, anti_join
from hirevault.schema import (
    AMOUNT,
    FLAG,
    SALARY,
    STAGE_SCHEMA,
    TEXT,
    TIME,
    VACANCY,
    Entity,
)

# Values substituted for nulls during change detection, by data type.
NULL_SENTINELS = {TEXT: "", FLAG: False, AMOUNT: 0, TIME: datetime(1900, 1, 1)}


def get_staged_attributes(entity: Entity) -> list[StructField]:
    """Return the attributes read directly from the stage, excluding derived labels."""
    return [field for field in entity.attributes if field.name in STAGE_SCHEMA.names]


def with_labels(df: DataFrame) -> DataFrame:
    """Add the ``type`` and ``grade`` columns derived from ``vacancy_name``."""
    return df.select("*", *aliased_columns(type=vacancy_type(), grade=vacancy_grade()))


def differs(
    old: str, new: str, fields: Iterable[StructField], null_safe: bool = False
) -> str:
    """Build a SQL predicate that is true when two attribute structs differ."""

    def operand_sql(version: str, field: StructField) -> str:
        value = f"{version}.{field.name}"
        sentinel = literal(NULL_SENTINELS[field.dataType])
        return value if null_safe else f"coalesce({value}, {sentinel})"

    equality_checks = [
        f"{operand_sql(old, field)} <=> {operand_sql(new, field)}" for field in fields
    ]
    return f"NOT ({' AND '.join(equality_checks)})"


def select_latest_versions(
    stage_df: DataFrame,
    entity: Entity,
    extra_keys: Sequence[str] = (),
    repartition_by_key: bool = False,
) -> DataFrame:
    """Keep the latest published version per ``external_id``, breaking ties by greatest attributes.

    A batch often contains several versions of one key, which a plain merge could not apply.
    ``repartition_by_key`` shuffles by the key alone, so later steps can reuse the partitioning.
    """
    order_by = list(
        dict.fromkeys(
            ["published_at", *(f.name for f in get_staged_attributes(entity))]
        )
    )
    keyed_df = stage_df.selectExpr("*", f"{entity.business_key} AS external_id")
    keyed_df = keyed_df.filter("external_id IS NOT NULL")
    keyed_df = keyed_df.repartition("external_id") if repartition_by_key else keyed_df
    latest_df = max_row_per_key(keyed_df, ["external_id", *extra_keys], order_by)
    return with_labels(latest_df) if entity is VACANCY else latest_df


def get_staged_versions(batches: Batches, entity: Entity, hub: DataFrame) -> DataFrame:
    """Return each staged surrogate key with its versions in ``offers``, one per run, in order."""
    versions_df = _group_versions_by_key(batches, entity).join(
        batches.rules.own_rows(hub), "external_id"
    )
    return versions_df.selectExpr(entity.surrogate, "offers")


def update_satellite(
    batches: Batches, entity: Entity, offered: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Apply the staged versions in ``offered`` to the stored rows and add change flags.

    The satellite is joined once regardless of the number of runs: each row is matched with all
    staged versions of its key, which are then applied in run order.
    """
    current_df = stored_df.selectExpr(
        "*", f"{struct_of(entity.attribute_names)} AS version"
    )
    return _apply_staged_versions(
        batches, entity, current_df.join(offered, entity.surrogate, "left"), False
    )


def new_satellite_rows(
    batches: Batches,
    entity: Entity,
    offered: DataFrame,
    shown: DataFrame,
    may_be_stored: str = "true",
) -> DataFrame:
    """Build rows for the surrogate keys in ``offered`` that have no stored row in ``shown``."""
    new_df = anti_join(offered, shown, [entity.surrogate], may_be_stored).selectExpr(
        "*",
        f"{literal(batches.rules.source)} AS record_source",
        "offers[0].run_at AS load_date",
        "offers[0].version AS version",
        "offers[0].run_at AS created_at",
        "CAST(NULL AS TIMESTAMP_NTZ) AS updated_at",
        "CAST(NULL AS TIMESTAMP_NTZ) AS deleted_at",
    )
    return _apply_staged_versions(batches, entity, new_df, True)


def soft_delete_expired(
    satellite: DataFrame, as_of: datetime, rules: LoadRules
) -> DataFrame:
    """Set ``deleted_at`` on expired vacancies and flag them. The timestamp is never cleared."""
    should_delete_sql = is_expired("published_at", literal(as_of))
    if not rules.restamp:
        should_delete_sql += " AND deleted_at IS NULL"
    if rules.match_source:
        should_delete_sql += f" AND record_source = {literal(rules.source)}"
    return satellite.selectExpr(
        "* EXCEPT (deleted_at)",
        f"IF({should_delete_sql}, {literal(as_of)}, deleted_at) AS deleted_at",
        f"{should_delete_sql} AS _ended",
    )


def build_new_salary_rows(
    batches: Batches, hub: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Build the rows to append to the salary satellite, whose key determines its attributes.

    Rows with the same key can differ only by null versus '' or false. The earliest run takes
    precedence, and non-null values are preferred within that run.
    """

    def first_run_value_sql(column: str) -> str:
        return f"max(struct({literal(batches.last_run)} - run_at, {column})).{column}"

    salaries_df = batches.rows.groupBy(
        *aliased_columns(external_id=SALARY.business_key)
    ).agg(
        *aliased_columns(
            salary_from="coalesce(max(salary_from), 0)",
            salary_to="coalesce(max(salary_to), 0)",
            salary_currency=first_run_value_sql("salary_currency"),
            is_gross=first_run_value_sql("is_gross"),
            created_at="min(run_at)",
        )
    )
    new_keys_df = batches.rules.own_rows(hub).join(
        stored_df, SALARY.surrogate, "left_anti"
    )
    return salaries_df.join(new_keys_df, "external_id").selectExpr(
        SALARY.surrogate,
        f"{literal(batches.rules.source)} AS record_source",
        "created_at AS load_date",
        *SALARY.attribute_names,
        "created_at",
        "CAST(NULL AS TIMESTAMP_NTZ) AS updated_at",
        "CAST(NULL AS TIMESTAMP_NTZ) AS deleted_at",
        *NEW_ROW_FLAGS,
    )


def _apply_staged_versions(
    batches: Batches, entity: Entity, df: DataFrame, is_new: bool
) -> DataFrame:
    rules = batches.rules
    initial_state = _state_sql("version", "updated_at", "deleted_at")
    final_state = f"aggregate(offers, {initial_state}, (state, offer) -> {_merge_version_sql(entity, rules.null_safe)})"
    can_update_sql = f"offers IS NOT NULL AND record_source = {literal(rules.source)}"
    merged_df = df.selectExpr(
        "*", f"IF({can_update_sql}, {final_state}, {initial_state}) AS state"
    ).selectExpr(
        entity.surrogate,
        "record_source",
        "load_date",
        "state.version.*",
        "created_at",
        "state.updated_at",
        "state.deleted_at",
        f"{literal(is_new)} AS _inserted",
        f"{literal(not is_new)} AND state.changed AS _updated",
        "offers IS NOT NULL AS _shown",
    )
    if entity is VACANCY:
        return soft_delete_expired(merged_df, batches.last_run, rules)
    return merged_df.selectExpr("*", "false AS _ended")


def _group_versions_by_key(batches: Batches, entity: Entity) -> DataFrame:
    """Group versions by ``external_id`` into ``offers``, in run order and at most one per run."""
    # Non-vacancy keys repeat heavily within a run, so they need pre-aggregation before the shuffle.
    repartition_by_key = entity is VACANCY and len(batches.runs) > 1
    latest_df = select_latest_versions(
        batches.rows, entity, ["run_at"], repartition_by_key
    )
    version_sql = (
        f"struct(run_at, {struct_of(entity.attribute_names)} AS version, previous_run)"
    )
    runs_sql = sql_literals(batches.runs)
    previous_runs_sql = sql_literals([None, *batches.runs])
    latest_df = latest_df.selectExpr(
        "*",
        f"get(array({previous_runs_sql}), int(array_position(array({runs_sql}), run_at)) - 1)"
        " AS previous_run",
    )
    if len(batches.runs) == 1:
        return latest_df.selectExpr("external_id", f"array({version_sql}) AS offers")
    return latest_df.groupBy("external_id").agg(
        *aliased_columns(offers=f"sort_array(collect_list({version_sql}))")
    )


def _state_sql(
    version: str, updated_at: str, deleted_at: str, changed: bool = False
) -> str:
    return (
        f"named_struct('version', {version}, 'updated_at', {updated_at},"
        f" 'deleted_at', {deleted_at}, 'changed', {literal(changed)})"
    )


def _merge_version_sql(entity: Entity, null_safe: bool) -> str:
    """Build the SQL that merges one run's staged version (``offer``) into a row's ``state``."""
    deleted_at_sql = "state.deleted_at"
    if entity is VACANCY:
        # The version being replaced may have expired between the run that loaded it and this one.
        expired_sql = is_expired("state.version.published_at", "offer.previous_run")
        deleted_at_sql = f"IF({expired_sql}, offer.previous_run, {deleted_at_sql})"
    changed_sql = differs(
        "state.version", "offer.version", entity.attributes, null_safe
    )
    return f"IF({changed_sql}, {_state_sql('offer.version', 'offer.run_at', deleted_at_sql, True)}, state)"
