"""Data quality checks for staged batches and a preview of the changes a batch would apply."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from hirevault.functions.expressions import aliased_columns, struct_of
from hirevault.operators.frames import union_all
from hirevault.operators.satellites import (
    differs,
    get_staged_attributes,
    select_latest_versions,
)
from hirevault.schema import (
    AREA,
    EMPLOYER,
    EXPERIENCE,
    STAGE_SCHEMA,
    TEXT,
    VACANCY,
    Entity,
)
from hirevault.session import checkpoint, with_settings
from hirevault.sources.vault import Vault

ROWS_PER_TASK = 500_000


def profile_columns(snapshots: DataFrame) -> DataFrame:
    """Compute null, blank and distinct counts and the null rate trend per run and stage column.

    Each column is scanned and aggregated separately, so a task holds only one column's values.
    Tasks are kept small because values are about 20x larger in memory than in shuffle files.
    """

    def count_values(field: StructField) -> DataFrame:
        is_blank = "trim(value) = ''" if field.dataType == TEXT else "false"
        counts_df = snapshots.groupBy(
            "run_at", *aliased_columns(value=field.name)
        ).count()
        profile_cols = aliased_columns(
            column_name=f"'{field.name}'", is_null="value IS NULL", is_blank=is_blank
        )
        return counts_df.select(
            "run_at", *profile_cols, *aliased_columns(copies="count")
        )

    profile_df = (
        union_all(map(count_values, STAGE_SCHEMA))
        .groupBy("run_at", "column_name")
        .agg(
            *aliased_columns(
                row_count="sum(copies)",
                null_count="sum(IF(is_null, copies, 0))",
                blank_count="sum(IF(is_blank, copies, 0))",
                distinct_count="count_if(NOT is_null)",
            )
        )
    )
    spark = snapshots.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, snapshots.count() // ROWS_PER_TASK
    )
    partition_settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m",
    }
    with with_settings(spark, partition_settings):
        profile_df = checkpoint(
            profile_df.selectExpr("*", "null_count / row_count AS null_share")
        )
    run_window = "OVER (PARTITION BY column_name ORDER BY run_at)"
    return profile_df.selectExpr(
        "*", f"lag(null_share) {run_window} AS previous_null_share"
    )


def find_key_conflicts(snapshots: DataFrame) -> DataFrame:
    """Return business keys with conflicting attribute values within a single run."""

    def find_entity_conflicts(entity: Entity) -> DataFrame:
        attributes = [field.name for field in get_staged_attributes(entity)]
        return (
            snapshots.groupBy(
                "run_at", *aliased_columns(external_id=entity.business_key), *attributes
            )
            .agg(*aliased_columns(copies="count(*)"))
            .filter("external_id IS NOT NULL")
            .groupBy("run_at", *aliased_columns(kind=f"'{entity.name}'"), "external_id")
            .agg(*aliased_columns(versions="count(*)", stage_rows="sum(copies)"))
            .filter("versions > 1")
        )

    return union_all(map(find_entity_conflicts, (VACANCY, EMPLOYER, EXPERIENCE, AREA)))


def find_vacancy_changes(stage_df: DataFrame, vault: Vault) -> DataFrame:
    """Return stored vacancies whose attributes differ from those in the staged batch.

    ``detected`` is false when the default merge would miss the change because the only difference
    is null versus its sentinel value. ``goes_back`` is true when the staged ``published_at`` is
    earlier than the stored one.
    """
    fields = get_staged_attributes(VACANCY)
    struct_sql = struct_of(field.name for field in fields)
    latest_df = select_latest_versions(stage_df, VACANCY).selectExpr(
        "external_id", f"{struct_sql} AS new"
    )
    stored_df = vault.satellite(VACANCY).selectExpr(
        "vacancy_id", f"{struct_sql} AS old"
    )
    changed_cols_sql = ", ".join(
        f"IF(old.{f.name} <=> new.{f.name}, NULL, '{f.name}')" for f in fields
    )
    return (
        latest_df.join(vault.hub(VACANCY), "external_id")
        .join(stored_df, "vacancy_id")
        .filter(differs("old", "new", fields, null_safe=True))
        .selectExpr(
            "vacancy_id",
            "external_id",
            f"array_compact(array({changed_cols_sql})) AS changed",
            f"{differs('old', 'new', fields)} AS detected",
            "coalesce(new.published_at < old.published_at, false) AS goes_back",
        )
    )
