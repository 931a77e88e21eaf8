"""Validation of the vault's declared constraints, which Parquet does not enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hirevault import schema
from hirevault.functions.expressions import sql_literals, aliased_columns
from hirevault.operators.frames import create_local_df, union_all
from hirevault.schema import (
    ENTITIES,
    HUBS,
    LINKED_ENTITIES,
    LINKS,
    SATELLITES,
    TEXT,
    VACANCY,
)
from hirevault.sources.vault import Vault

# (table, rule) pairs for every constraint on the core tables.
RULES = [
    *(
        (table, rule)
        for table in schema.CORE_TABLES
        for rule in ("not_null", "primary_key")
    ),
    *((table, "business_key") for table in HUBS),
    *((table, "hub_exists") for table in SATELLITES),
    *((table, rule) for table in LINKS for rule in ("vacancy_exists", "target_exists")),
]


def find_orphans(vault: Vault) -> DataFrame:
    """Return satellite and link rows with no matching hub row, and hub rows with no satellite."""
    hubs_df = vault.all_hubs().selectExpr(
        "kind", "hub_id AS missing_id", "true AS in_hub"
    )
    satellites_df = union_all(
        vault.satellite(entity).selectExpr(
            f"'{entity.name}' AS kind",
            f"{entity.surrogate} AS missing_id",
            "true AS in_satellite",
        )
        for entity in ENTITIES
    )
    unmatched_df = (
        hubs_df.join(satellites_df, ["kind", "missing_id"], "full_outer")
        .filter("in_hub IS NULL OR in_satellite IS NULL")
        .selectExpr(
            "kind",
            "IF(in_hub, 'hub_without_satellite', 'satellite_without_hub') AS problem",
            "missing_id AS row_id",
            "missing_id",
        )
    )
    links_df = vault.all_links().filter(
        f"kind IN ({sql_literals(e.name for e in LINKED_ENTITIES)})"
    )
    missing_vacancy_df = links_df.join(
        vault.hub(VACANCY), "vacancy_id", "left_anti"
    ).selectExpr(
        "kind",
        "'link_without_vacancy' AS problem",
        "link_id AS row_id",
        "vacancy_id AS missing_id",
    )
    # Join each kind separately so Spark can broadcast the small hubs, whose few ids skew the links.
    missing_target_dfs = [
        vault.link(entity)
        .join(vault.hub(entity), entity.surrogate, "left_anti")
        .selectExpr(
            f"'{entity.name}' AS kind",
            "'link_without_target' AS problem",
            "link_id AS row_id",
            f"{entity.surrogate} AS missing_id",
        )
        for entity in LINKED_ENTITIES
    ]
    return union_all([unmatched_df, missing_vacancy_df, *missing_target_dfs])


def audit_constraints(vault: Vault) -> DataFrame:
    """Return the number of rows checked and violations found for each core table and rule."""
    table_counts_df = _count_key_and_null_violations(vault)
    rule_counts_df = _count_duplicate_business_keys(vault).unionByName(
        _count_foreign_key_violations(vault)
    )
    rules_df = create_local_df(
        vault.spark, RULES, StructType(schema.required(table_name=TEXT, rule=TEXT))
    )
    table_violations_sql = (
        "CASE rule WHEN 'not_null' THEN incomplete WHEN 'primary_key' THEN repeated END"
    )
    violations_sql = f"coalesce({table_violations_sql}, broken, 0)"
    return (
        rules_df.join(table_counts_df, "table_name", "left")
        .join(rule_counts_df, ["table_name", "rule"], "left")
        .selectExpr(
            "table_name",
            "rule",
            "coalesce(row_count, 0) AS checked",
            f"{violations_sql} AS violations",
            f"{violations_sql} = 0 AS passed",
        )
    )


def _count_key_and_null_violations(vault: Vault) -> DataFrame:
    keys_df = union_all(
        vault.read(table).selectExpr(
            f"'{table}' AS table_name",
            f"{schema.primary_key(table)} AS row_id",
            f"{schema.has_required_null_sql(table)} AS incomplete",
        )
        for table in schema.CORE_TABLES
    )
    return (
        keys_df.groupBy("table_name", "row_id")
        .agg(*aliased_columns(copies="count(*)", incomplete="count_if(incomplete)"))
        .groupBy("table_name")
        .agg(
            *aliased_columns(
                row_count="sum(copies)",
                incomplete="sum(incomplete)",
                repeated="sum(IF(copies > 1 AND row_id IS NOT NULL, copies, 0))",
            )
        )
    )


def _count_duplicate_business_keys(vault: Vault) -> DataFrame:
    return (
        vault.all_hubs()
        .groupBy("kind", "record_source", "external_id")
        .agg(*aliased_columns(copies="count(*)"))
        .filter("copies > 1 AND record_source IS NOT NULL AND external_id IS NOT NULL")
        .groupBy(*aliased_columns(table_name="'hub_' || kind", rule="'business_key'"))
        .agg(*aliased_columns(broken="sum(copies)"))
    )


def _count_foreign_key_violations(vault: Vault) -> DataFrame:
    table_name_sql = (
        "IF(problem = 'satellite_without_hub', 'sat_', 'link_vacancy_') || kind"
    )
    rule_sql = """CASE problem
        WHEN 'satellite_without_hub' THEN 'hub_exists'
        WHEN 'link_without_vacancy' THEN 'vacancy_exists'
        WHEN 'link_without_target' THEN 'target_exists'
    END"""
    orphans_by_rule = find_orphans(vault).groupBy(
        *aliased_columns(table_name=table_name_sql, rule=rule_sql)
    )
    return orphans_by_rule.agg(*aliased_columns(broken="count(*)"))
