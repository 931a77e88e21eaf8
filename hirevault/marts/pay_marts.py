"""Vacancy counts and salaries by region, employer or type, segmented by grade and experience."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirevault.functions.expressions import sql_literals, aliased_columns
from hirevault.marts.cells import (
    BY_EMPLOYER,
    BY_REGION,
    BY_TYPE,
    TOTAL_SEGMENT,
    EXPERIENCE_SEGMENTS,
    GRADE_SEGMENTS,
    MartDimension,
    MartRules,
    mart_cells,
)
from hirevault.operators.numbering import number_rows
from hirevault.sources.vault import Vault

# The type mart excludes vacancies with a null type or the catch-all type.
KNOWN_TYPES = "type <> 'Another'"

# SQL aggregates that roll cells up to one row per name: first by name and segment, then by name.
SEGMENT_TOTALS = """named_struct(
    'cnt', sum(vacancies), 'open', sum(open_cases), 'stated', sum(stated_cases),
    'avg', double(sum(pay_sum)) / nullif(sum(pay_cases), 0),
    'min', min(pay_min), 'max', max(pay_max)
)"""
SEGMENT_MAP = "map_from_entries(collect_list(struct(role, totals)))"


def _segment_metric(segment: str, metric: str) -> str:
    return f"coalesce(roles['{segment}'].{metric}, 0)"


# SQL expressions for the 42 statistics of a mart row, read from its map of segment totals.
STATISTICS = {
    "cnt_open": _segment_metric(TOTAL_SEGMENT, "open"),
    "cnt_salary": _segment_metric(TOTAL_SEGMENT, "stated"),
    "avg_salary": _segment_metric(TOTAL_SEGMENT, "avg"),
    "min_salary": _segment_metric(TOTAL_SEGMENT, "min"),
    "max_salary": _segment_metric(TOTAL_SEGMENT, "max"),
    "ratio": f"{_segment_metric(TOTAL_SEGMENT, 'avg')} / coalesce(nullif({_segment_metric(TOTAL_SEGMENT, 'max')}, 0), 1)",
    **{
        f"{segment}_{metric}": _segment_metric(segment, metric)
        for segment in (*GRADE_SEGMENTS, *EXPERIENCE_SEGMENTS)
        for metric in ("cnt", "avg", "min", "max")
    },
}


def vacancy_type_predicate(types: Iterable[str | None]) -> str:
    """Build a SQL predicate for exactly these types. A null or an empty list matches nothing."""
    if isinstance(types, str):
        raise TypeError("Pass a list of vacancy types, not one string")
    return f"type IN ({sql_literals(types) or 'NULL'})"


def vacancies_by_region(
    vault: Vault, types: Iterable[str | None], rules: MartRules = MartRules()
) -> DataFrame:
    """Aggregate vacancies of the given types to one row per region name."""
    return mart_from_cells(
        mart_cells(vault, BY_REGION, vacancy_type_predicate(types), rules),
        BY_REGION,
        rules,
    )


def vacancies_by_employer(
    vault: Vault, types: Iterable[str | None], rules: MartRules = MartRules()
) -> DataFrame:
    """Aggregate vacancies of the given types to one row per employer name."""
    cells = mart_cells(vault, BY_EMPLOYER, vacancy_type_predicate(types), rules)
    return mart_from_cells(cells, BY_EMPLOYER, rules)


def vacancies_by_type(vault: Vault, rules: MartRules = MartRules()) -> DataFrame:
    """Aggregate vacancies that have a region to one row per vacancy type."""
    return mart_from_cells(
        mart_cells(vault, BY_TYPE, KNOWN_TYPES, rules), BY_TYPE, rules
    )


def mart_from_cells(
    cells: DataFrame, dimension: MartDimension, rules: MartRules = MartRules()
) -> DataFrame:
    """Roll cells up across types into mart rows, sorted by name with a 1-based ``id``."""
    mart = _aggregate_segments_by_name(cells)
    if dimension.grows:
        mart = number_rows(mart, "id", [F.expr(sql) for sql in rules.name_order()])
    else:
        row_number_expr = (
            f"row_number() OVER (ORDER BY {', '.join(rules.name_order())})"
        )
        mart = mart.selectExpr(f"bigint({row_number_expr}) AS id", "*").orderBy("id")
    return mart.selectExpr("id", *mart_columns(dimension))


def build_unnumbered_mart(cells: DataFrame, dimension: MartDimension) -> DataFrame:
    """Build unsorted mart rows without ``id``, so name filters can be pushed down to the scans."""
    return _aggregate_segments_by_name(cells).selectExpr(*mart_columns(dimension))


def mart_columns(dimension: MartDimension) -> list[str]:
    """Return the SQL select expressions for a mart's name column and statistics."""
    statistics = (f"{sql} AS {column}" for column, sql in STATISTICS.items())
    return [f"name AS {dimension.column}", *statistics]


def legacy_layout(mart: DataFrame) -> DataFrame:
    """Swap the min and max column names for interns and leads, as legacy consumers expect."""
    column_mapping = {
        f"{segment}_{old}": f"{segment}_{new}"
        for segment in ("intern", "lead")
        for old, new in (("min", "max"), ("max", "min"))
    }
    return mart.toDF(*(column_mapping.get(column, column) for column in mart.columns))


def _aggregate_segments_by_name(cells: DataFrame) -> DataFrame:
    """Aggregate cells into a map of segment totals per name.

    A name has at most ten cells per type, so both aggregations can share one shuffle by name.
    """
    totals = (
        cells.repartition("name")
        .groupBy("name", "role")
        .agg(*aliased_columns(totals=SEGMENT_TOTALS))
    )
    return totals.groupBy("name").agg(*aliased_columns(roles=SEGMENT_MAP))
