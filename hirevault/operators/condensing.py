"""Pre-aggregate staged rows from multiple runs for the hub and small satellite loads."""

from __future__ import annotations

from functools import partial
from itertools import chain

from pyspark.sql import DataFrame

from hirevault.functions.expressions import literal, aliased_columns
from hirevault.schema import AREA, EMPLOYER, EXPERIENCE, HUBS, SALARY, VACANCY, Entity
from hirevault.session import checkpoint, run_concurrently

# Tables that load identically from their entity's pre-aggregated rows and from all staged rows.
PREAGGREGATED_TABLES = HUBS | {
    entity.satellite: entity for entity in (EXPERIENCE, AREA, SALARY)
}

# Hubs and salary offers need only the first run. Experience and area names are resolved per run.
_GROUPING_COLUMNS = {
    EMPLOYER: ["employer_id"],
    EXPERIENCE: ["experience_id", "experience_name", "run"],
    AREA: ["area_id", "area_name", "run"],
    SALARY: SALARY.attribute_names,
}


def preaggregate_snapshots(snapshots_df: DataFrame) -> dict[Entity, DataFrame]:
    """Aggregate the staged rows to one row per grouping key, for each entity.

    Vacancies are checkpointed separately, so reading the much smaller entities does not scan them.
    """
    first_runs_df = snapshots_df.groupBy("id").agg(
        *aliased_columns(run_at="min(run_at)")
    )
    jobs = [
        partial(checkpoint, df)
        for df in (first_runs_df, _aggregate_linked_entities(snapshots_df))
    ]
    vacancies_df, linked_df = run_concurrently(snapshots_df.sparkSession, jobs)
    entity_dfs = {
        entity: linked_df.filter(f"kind = {literal(entity.name)}")
        for entity in _GROUPING_COLUMNS
    }
    return {VACANCY: vacancies_df, **entity_dfs}


def _aggregate_linked_entities(snapshots_df: DataFrame) -> DataFrame:
    """Aggregate all four entities in one scan, keeping each group's first run and last publication."""
    when_clauses = [
        f"WHEN grouping({columns[0]}) = 0 THEN {literal(entity.name)}"
        for entity, columns in _GROUPING_COLUMNS.items()
    ]
    grouping_sets = list(_GROUPING_COLUMNS.values())
    return (
        snapshots_df.selectExpr("*", "run_at AS run")
        .groupingSets(grouping_sets, *dict.fromkeys(chain(*grouping_sets)))
        .agg(
            *aliased_columns(
                kind=f"CASE {' '.join(when_clauses)} END",
                run_at="min(run_at)",
                published_at="max(published_at)",
            )
        )
        .drop("run")
    )
