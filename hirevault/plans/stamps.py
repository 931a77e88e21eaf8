"""Summarize load activity from the audit timestamps in the core tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hirevault.functions.expressions import literal, aliased_columns
from hirevault.operators.batches import CHANGE_FLAG_FIELDS
from hirevault.operators.frames import create_local_df, union_all
from hirevault.schema import CORE_TABLES, LINKS, SATELLITES, TEXT, VACANCY, required
from hirevault.sources.vault import Vault
from hirevault.sources.warehouse import Warehouse

_NULL_TIMESTAMP = "CAST(NULL AS TIMESTAMP_NTZ)"


def get_audit_timestamps(vault: Vault) -> DataFrame:
    """Return each core row's ``table_name`` and its added, updated and ended timestamps."""

    def get_timestamp_exprs(table: str) -> dict[str, str]:
        if table in LINKS:
            return {
                "added_at": "date_from",
                "updated_at": _NULL_TIMESTAMP,
                "ended_at": "date_to",
            }
        if table in SATELLITES:
            return {
                "added_at": "load_date",
                "updated_at": "updated_at",
                "ended_at": "deleted_at",
            }
        return {
            "added_at": "load_date",
            "updated_at": _NULL_TIMESTAMP,
            "ended_at": _NULL_TIMESTAMP,
        }

    return union_all(
        vault.read(table).select(
            *aliased_columns(table_name=literal(table), **get_timestamp_exprs(table))
        )
        for table in CORE_TABLES
    )


def count_run_changes(vault: Vault, run_at: datetime) -> DataFrame:
    """Count total rows and this run's changes per core table, including empty tables."""
    run_at_sql = literal(run_at)
    per_table = get_audit_timestamps(vault).groupBy("table_name")
    counts = per_table.agg(
        *aliased_columns(
            row_count="count(*)",
            added=f"count_if(added_at = {run_at_sql})",
            updated=f"count_if(updated_at = {run_at_sql})",
            ended=f"count_if(ended_at = {run_at_sql})",
        )
    )
    tables = create_local_df(
        vault.spark, zip(CORE_TABLES), StructType(required(table_name=TEXT))
    )
    return tables.join(counts, "table_name", "left").fillna(0)


def count_rows_by_load_date(vault: Vault) -> DataFrame:
    """Count rows by core table and load date, including how many were later updated or ended."""
    return (
        get_audit_timestamps(vault)
        .groupBy("table_name", "added_at")
        .agg(
            *aliased_columns(
                row_count="count(*)",
                updated="count(updated_at)",
                ended="count(ended_at)",
                first_updated_at="min(updated_at)",
                first_ended_at="min(ended_at)",
            )
        )
    )


def count_changes_by_source(warehouse: Warehouse) -> DataFrame:
    """Count total rows and the latest load's changes by core table and record source.

    A link takes its source from its vacancy's hub row, or null if that row is missing.
    """
    vault = warehouse.snapshot()
    sources = vault.hub(VACANCY).select("vacancy_id", "record_source")

    def read_change_flags(name: str) -> DataFrame:
        table = vault.core(name)
        versions = table.live_versions()
        latest = table.scan(versions[-1:], CHANGE_FLAG_FIELDS)
        earlier = table.scan(versions[:-1])
        rows = latest.unionByName(earlier, allowMissingColumns=True)
        rows = rows.join(sources, "vacancy_id", "left") if name in LINKS else rows
        flag_cols = (field.name for field in CHANGE_FLAG_FIELDS)
        return rows.selectExpr(
            f"{literal(name)} AS table_name", "record_source", *flag_cols
        )

    count_exprs = {
        change: f"count_if(_{change})" for change in ("inserted", "updated", "ended")
    }
    return (
        union_all(map(read_change_flags, CORE_TABLES))
        .groupBy("table_name", "record_source")
        .agg(*aliased_columns(row_count="count(*)", **count_exprs))
    )


def count_table_rows(**vaults: Vault) -> DataFrame:
    """Count rows per core table in each named vault, including empty tables."""
    rows = union_all(
        get_audit_timestamps(vault).selectExpr(
            "table_name", f"{literal(name)} AS vault"
        )
        for name, vault in vaults.items()
    )
    tables = create_local_df(
        rows.sparkSession, zip(CORE_TABLES), StructType(required(table_name=TEXT))
    )
    return (
        rows.unionByName(tables, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            *aliased_columns(
                **{name: f"count_if(vault = {literal(name)})" for name in vaults}
            )
        )
    )
