"""SQL interface to the warehouse: the pay marts as table functions, and the tables as views.

After ``register_mart_functions``, in that session::

    SELECT * FROM get_vacancies()
    SELECT * FROM get_vacancies_by_region(array('Data Engineer'))

After ``publish_catalog``, in every session that shares the catalog (Spark resolves table functions
only in the current database)::

    USE mart
    SELECT * FROM get_vacancies_by_employer(array('Data Analyst', 'Data Scientist'))
    SELECT count(*) FROM core.hub_vacancy

The functions read views, so defining them triggers no computation. Every load refreshes the views.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hirevault.functions.expressions import literal
from hirevault.functions.titles import TYPE_KEYWORDS
from hirevault.marts.cells import (
    ANY_TYPE,
    BY_EMPLOYER,
    BY_REGION,
    BY_TYPE,
    MartDimension,
    MartRules,
    build_cells_sql,
    mart_cells,
)
from hirevault.marts.pay_marts import (
    KNOWN_TYPES,
    SEGMENT_MAP,
    SEGMENT_TOTALS,
    mart_columns,
)
from hirevault.operators.frames import union_all
from hirevault.session import checkpoint, run_concurrently
from hirevault.sources.folders import qualify_path
from hirevault.sources.vault import Vault
from hirevault.sources.warehouse import DECLARED_TABLES, LAYERS, Warehouse

# Number of name ranges used to assign row numbers to employers in parallel.
NAME_RANGES = 256


class _TableFunction(NamedTuple):
    signature: str
    breakdown: MartDimension
    population: str = "array_contains(types, type)"

    @property
    def view(self) -> str:
        return f"cells_by_{self.breakdown.column}"


_TABLE_FUNCTIONS = (
    _TableFunction("get_vacancies()", BY_TYPE, KNOWN_TYPES),
    _TableFunction("get_vacancies_by_region(types ARRAY<STRING>)", BY_REGION),
    _TableFunction("get_vacancies_by_employer(types ARRAY<STRING>)", BY_EMPLOYER),
)
_BOUNDS_VIEW = "employer_name_bounds"
# Ordering by hash gives a uniform sample of names that is deterministic across retries.
_BOUNDS_SQL = f"""SELECT collect_list(name) AS bounds FROM (
    SELECT DISTINCT employer_name AS name FROM {{sat_employer}} WHERE employer_name IS NOT NULL
    ORDER BY xxhash64(name), name LIMIT {NAME_RANGES - 1})"""


def register_mart_functions(vault: Vault, rules: MartRules = MartRules()) -> None:
    """Register the three table functions in the vault's session.

    Their results reflect later loads made through this ``vault`` instance.
    """
    _register_views_and_functions(vault, rules)


def publish_catalog(
    warehouse: Warehouse, rules: MartRules = MartRules(), prefix: str = ""
) -> None:
    """Publish the 16 declared tables and three marts to the catalog as ``<prefix><layer>.<name>``.

    The entries persist as long as the catalog does. With a metastore, they outlive the application.
    """
    spark = warehouse.spark
    mart_prefix = f"{prefix}mart."
    warehouse.create_tables()
    for layer in LAYERS:
        location = literal(qualify_path(spark, f"{warehouse.root}/_catalog/{layer}"))
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {prefix}{layer} LOCATION {location}")
    table_views = {
        f"{prefix}{layer}.{name}": f"FROM {{{name}}} SELECT *"
        for layer, name in DECLARED_TABLES
    }
    cell_views = {
        mart_prefix
        + function.view: build_cells_sql(function.breakdown, rules, ANY_TYPE)
        for function in _TABLE_FUNCTIONS
    }
    warehouse.create_views(
        table_views | cell_views | {mart_prefix + _BOUNDS_VIEW: _BOUNDS_SQL}
    )
    _create_functions(spark, "", rules, mart_prefix)


def build_standard_reports(vault: Vault, rules: MartRules = MartRules()) -> DataFrame:
    """Register the functions and union the type report with per-type region and employer reports.

    While the seven calls are planned, the views temporarily point to checkpointed cells computed in
    one pass over the vault.
    """
    calls = [("type", "all", "get_vacancies()")] + [
        (report, label, f"get_vacancies_by_{report}(array({literal(label)}))")
        for report in ("region", "employer")
        for label in TYPE_KEYWORDS
    ]
    reports_sql = " UNION ALL ".join(
        f"SELECT '{report}' AS report, {literal(label)} AS type_filter, * FROM {call}"
        for report, label, call in calls
    )
    live_views = _register_views_and_functions(vault, rules)
    view_names = [function.view for function in _TABLE_FUNCTIONS]
    cells = checkpoint(
        union_all(
            live_views[view].selectExpr("*", f"'{view}' AS view") for view in view_names
        )
    )
    try:
        _create_temp_views(
            {view: cells.filter(f"view = '{view}'") for view in view_names}
        )
        return vault.spark.sql(reports_sql).withColumnRenamed(BY_TYPE.column, "name")
    finally:
        _create_temp_views(live_views)


def _register_views_and_functions(
    vault: Vault, rules: MartRules
) -> dict[str, DataFrame]:
    views = _refresh_views(vault, rules)
    vault.follow(__name__, partial(_refresh_views, vault, rules))
    _create_functions(vault.spark, "TEMPORARY", rules)
    return views


def _refresh_views(vault: Vault, rules: MartRules) -> dict[str, DataFrame]:
    spark, snapshot = vault.spark, vault.snapshot()
    view_builders = {
        function.view: partial(mart_cells, snapshot, function.breakdown, rules=rules)
        for function in _TABLE_FUNCTIONS
    }
    view_builders[_BOUNDS_VIEW] = partial(
        spark.sql, _BOUNDS_SQL, sat_employer=snapshot.satellite(BY_EMPLOYER.place)
    )
    views = dict(
        zip(view_builders, run_concurrently(spark, view_builders.values()), strict=True)
    )
    _create_temp_views(views)
    return views


def _create_temp_views(views: dict[str, DataFrame]) -> None:
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def _create_functions(
    spark: SparkSession, modifier: str, rules: MartRules, db_prefix: str = ""
) -> None:
    statements = (
        f"CREATE OR REPLACE {modifier} FUNCTION {_build_function_sql(function, rules, db_prefix)}"
        for function in _TABLE_FUNCTIONS
    )
    run_concurrently(spark, [partial(spark.sql, statement) for statement in statements])


def _build_function_sql(
    function: _TableFunction, rules: MartRules, db_prefix: str = ""
) -> str:
    order_by = ", ".join(rules.name_order())
    if function.breakdown.grows:
        name_key, bound_key = (
            f"({', '.join(rules.name_order(name))})" for name in ("name", "bound")
        )
        sorted_bounds = f"SELECT sort_array(transform(bounds, bound -> {bound_key}))"
        step_sizes = ", ".join(
            str(2**power) for power in reversed(range(NAME_RANGES.bit_length()))
        )
        binary_search_step = f"(below, step) -> IF(get(bounds, below + step - 1) <= {name_key}, below + step, below)"
        # Keep "part" non-nullable, or the join's null filter reruns the search for every vacancy.
        # Both consumers of "ranged" read the same columns, so Spark computes it only once.
        numbering_ctes = f"""ranged AS (
            SELECT name, roles, coalesce(aggregate(array({step_sizes}), 0, {binary_search_step}), 0) AS part
            FROM (SELECT *, ({sorted_bounds} FROM {db_prefix}{_BOUNDS_VIEW}) AS bounds FROM per_name)
            DISTRIBUTE BY part
        ), offsets AS (
            SELECT part, sum(names) OVER (ORDER BY part) - names AS earlier
            FROM (SELECT part, count_if(name IS NULL OR size(roles) > 0) AS names
                  FROM ranged GROUP BY part)
        ), numbered AS (
            SELECT /*+ BROADCAST(offsets) */
                earlier + row_number() OVER (PARTITION BY part ORDER BY {order_by}) AS id, name, roles
            FROM ranged JOIN offsets USING (part)
        )"""
    else:
        numbering_ctes = f"""numbered AS (
            SELECT bigint(row_number() OVER (ORDER BY {order_by})) AS id, * FROM per_name
        )"""
    return f"""{db_prefix}{function.signature} RETURNS TABLE RETURN
        WITH per_role AS (
            SELECT name, role, {SEGMENT_TOTALS} AS totals
            FROM (SELECT * FROM {db_prefix}{function.view} DISTRIBUTE BY name)
            WHERE {function.population}
            GROUP BY name, role
        ), per_name AS (
            SELECT name, {SEGMENT_MAP} AS roles FROM per_role GROUP BY name
        ), {numbering_ctes}
        SELECT id, {", ".join(mart_columns(function.breakdown))} FROM numbered ORDER BY id"""
