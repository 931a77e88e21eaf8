"""Persistent SQL views kept in sync with the warehouse's tables.

A view references the folders of the current table versions. Its definition is stored in the
warehouse folder with ``{table}`` placeholders, so any job that commits to a table can refresh it.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial
from string import Formatter

from pyspark.sql import SparkSession

from hirevault.session import run_concurrently
from hirevault.sources.folders import list_names, read_text, write_text
from hirevault.sources.tables import Table


def create_views(
    spark: SparkSession,
    folder: str,
    definitions: Mapping[str, str],
    tables: Mapping[str, Table],
) -> None:
    """Create views in the catalog and save their definitions in ``folder``."""
    for view, definition in definitions.items():
        write_text(spark, f"{folder}/{view}", definition)
    run_concurrently(
        spark,
        [
            partial(_create_or_replace_view, spark, *view, tables)
            for view in definitions.items()
        ],
    )


def refresh_views(
    spark: SparkSession,
    folder: str,
    tables: Mapping[str, Table],
    changed_tables: Collection[str],
) -> None:
    """Recreate saved views that reference a changed table and exist in the session's catalog."""

    def refresh_view(view: str) -> None:
        definition = read_text(spark, f"{folder}/{view}")
        is_stale = any(
            tables[name].name in changed_tables
            for name in _get_referenced_tables(definition)
        )
        if is_stale and spark.catalog.tableExists(view):
            _create_or_replace_view(spark, view, definition, tables)

    run_concurrently(
        spark, [partial(refresh_view, view) for view in list_names(spark, folder)]
    )


def _get_referenced_tables(definition: str) -> set[str]:
    return {name for _, name, _, _ in Formatter().parse(definition) if name}


def _create_or_replace_view(
    spark: SparkSession, view: str, definition: str, tables: Mapping[str, Table]
) -> None:
    subqueries = {
        name: tables[name].as_sql() for name in _get_referenced_tables(definition)
    }
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {definition.format(**subqueries)}")
