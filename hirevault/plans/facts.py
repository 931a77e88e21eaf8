"""Core table statistics, recorded by each load so that the next one can avoid a table scan.

A table's metadata (``notes``) holds its validated row count, the high-water mark of each id column
and a digest of each loaded run. A table is scanned only if something other than a load wrote it.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Row

from hirevault import schema
from hirevault.functions.expressions import aliased_columns
from hirevault.operators.batches import CHANGE_FLAG_FIELDS
from hirevault.operators.frames import union_all
from hirevault.schema import BIGINT, HUBS
from hirevault.session import run_concurrently
from hirevault.sources.tables import Table
from hirevault.sources.warehouse import Warehouse

_MAX_ID_COLUMNS = 3


class ConstraintError(RuntimeError):
    """Raised when a load would publish a null in a required column or a duplicate surrogate key."""


@dataclass
class TableStats:
    """A table's row count (if known), id high-water marks by column and run digests by label."""

    rows: int | None = None
    highest: dict[str, int] = field(default_factory=dict)
    runs: dict[str, str] = field(default_factory=dict)

    def raise_highest(self, max_ids: Mapping[str, int | None]) -> None:
        for column, value in max_ids.items():
            self.highest[column] = max(self.highest.get(column, 0), value or 0)


def get_id_columns(table_name: str) -> list[str]:
    """Return a core table's primary key and foreign key columns."""
    return [
        column.name
        for column in schema.CORE_SCHEMAS[table_name]
        if column.dataType == BIGINT
    ]


def read_table_stats(table: Table) -> TableStats:
    """Read statistics from the table's version metadata. A ``rewound`` version resets them."""
    stats = TableStats(None if table.initial else 0)
    for version in table.versions():
        stats = TableStats() if version.notes.get("rewound") else stats
        stats.rows = version.notes.get("rows_held")
        stats.raise_highest(version.notes.get("highest", {}))
        stats.runs |= version.notes.get("runs", {})
    return stats


def vault_facts(
    warehouse: Warehouse, validated: Collection[str] = ()
) -> dict[str, TableStats]:
    """Return statistics for all core tables.

    Tables with no recorded row count are scanned, and also validated if listed in ``validated``.
    """
    stats = {
        name: read_table_stats(warehouse.core(name)) for name in schema.CORE_TABLES
    }

    def prepare_scan(name: str) -> DataFrame:
        is_new = "true" if name in validated else "false"
        return prepare_summary_input(
            name, warehouse.read(name), is_new, "false", "false"
        )

    scan_tasks = [
        partial(prepare_scan, name)
        for name, table_stats in stats.items()
        if table_stats.rows is None
    ]
    for name, summary in summarize_and_validate(
        run_concurrently(warehouse.spark, scan_tasks)
    ).items():
        stats[name].rows = summary.row_count
        stats[name].raise_highest(dict(zip(get_id_columns(name), summary.highest)))
    if scan_tasks and warehouse.surrogate_map.exists():
        max_removed_ids_df = (
            warehouse.surrogate_map.read().groupBy("kind").max("removed_id")
        )
        for kind, max_removed_id in max_removed_ids_df.collect():
            stats[f"hub_{kind}"].raise_highest({f"{kind}_id": max_removed_id})
    return stats


def get_id_high_water_marks(stats: Mapping[str, TableStats]) -> dict[str, int]:
    """Return each hub and link table's highest id ever used anywhere in the vault.

    Satellite and link rows may be orphaned, and a new hub key must not reuse the ids they refer to.
    """

    def get_max_id(table_name: str) -> int:
        relevant_stats = stats.values() if table_name in HUBS else [stats[table_name]]
        return max(
            table_stats.highest.get(schema.primary_key(table_name), 0)
            for table_stats in relevant_stats
        )

    return {table_name: get_max_id(table_name) for table_name in HUBS | schema.LINKS}


def rewrite_core(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> None:
    """Replace core tables atomically. The ids of deleted rows are never reused."""
    with warehouse.transaction() as txn:
        stats = vault_facts(txn)
        write_tasks = [
            partial(txn.core(name).replace, df, highest=stats[name].highest)
            for name, df in tables.items()
        ]
        run_concurrently(warehouse.spark, write_tasks)


def count_by_change_flags(rewritten_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rewritten rows as ``_rows`` by change flags, and by key for rows in the batches.

    All other rows are pre-aggregated into a few groups before the shuffle, so the result scales
    with the batch size rather than the table size.
    """
    staged_keys = aliased_columns(**{key: f"IF(_shown, {key}, NULL)" for key in keys})
    flag_cols = (flag.name for flag in CHANGE_FLAG_FIELDS)
    return rewritten_df.groupBy(*staged_keys, *flag_cols).agg(
        *aliased_columns(_rows="count(*)")
    )


def prepare_summary_input(
    table_name: str, df: DataFrame, is_new: str, is_updated: str, is_ended: str
) -> DataFrame:
    """Project a core table's rows for ``summarize_and_validate``, flagged by three SQL predicates.

    Existing rows need no validation, so they may be pre-aggregated by ``count_by_change_flags``.
    """
    weight_sql = "coalesce(_rows, 1L)" if "_rows" in df.columns else "1L"
    id_cols = [*get_id_columns(table_name), *["NULL"] * _MAX_ID_COLUMNS][
        :_MAX_ID_COLUMNS
    ]
    return df.selectExpr(
        f"'{table_name}' AS table_name",
        *(f"bigint({column}) AS id{index}" for index, column in enumerate(id_cols)),
        f"{is_new} AND {schema.has_required_null_sql(table_name)} AS incomplete",
        f"{is_new} AS is_new",
        f"{is_updated} AS updated",
        f"{is_ended} AS ended",
        f"{weight_sql} AS weight",
    )


def summarize_and_validate(tables: Collection[DataFrame]) -> dict[str, Row]:
    """Count each table's rows and validate the new ones, shuffling only their ids, as bitmaps."""
    if not tables:
        return {}
    max_id_aggs = {f"id{index}": f"max(id{index})" for index in range(_MAX_ID_COLUMNS)}
    distinct_count_sql = (
        "coalesce(bit_count(bit_or(shiftleft(1L, int(new_id & 63)))), 0)"
    )
    count_aggs = {
        "row_count": "sum(weight)",
        "inserted": "count_if(is_new)",
        "updated": "sum(IF(updated, weight, 0))",
        "ended": "sum(IF(ended, weight, 0))",
        "incomplete": "count_if(incomplete)",
        "repeated": f"count(new_id) - {distinct_count_sql}",
    }
    total_aggs = {name: f"sum({name})" for name in count_aggs}
    summaries = (
        union_all(tables)
        .selectExpr("*", "IF(is_new, id0, NULL) AS new_id")
        .groupBy("table_name", *aliased_columns(word="shiftright(new_id, 6)"))
        .agg(*aliased_columns(**count_aggs, **max_id_aggs))
        .groupBy("table_name")
        .agg(
            *aliased_columns(
                **total_aggs, highest=f"array({', '.join(max_id_aggs.values())})"
            )
        )
        .collect()
    )
    for summary in summaries:
        if summary.incomplete or summary.repeated:
            raise ConstraintError(
                f"{summary.table_name}: {summary.incomplete} rows lack a required value"
                f" and {summary.repeated} repeat a surrogate"
            )
    return {summary.table_name: summary for summary in summaries}
