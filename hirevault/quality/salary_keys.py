"""Report the merges and splits caused by migrating from undelimited to delimited salary keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hirevault.functions.expressions import aliased_columns
from hirevault.functions.keys import legacy_salary_key, salary_key


def build_salary_key_map(snapshots: DataFrame) -> DataFrame:
    """Return each pair of legacy and new salary keys with its vacancy count.

    ``collides`` flags a legacy key shared by several salaries; ``splits`` flags a new key that maps
    to several legacy keys. Keys are computed once per distinct salary, not per row.
    """
    salaries = snapshots.groupBy(
        "salary_from",
        "salary_to",
        *aliased_columns(
            salary_currency="coalesce(salary_currency, '')",
            is_gross="is_gross <=> true",
        ),
    ).agg(*aliased_columns(vacancies="count(DISTINCT id)"))
    key_cols = aliased_columns(legacy_key=legacy_salary_key(), salary_key=salary_key())
    return salaries.select(*key_cols, "vacancies").selectExpr(
        "*",
        "count(*) OVER (PARTITION BY legacy_key) > 1 AS collides",
        "count(*) OVER (PARTITION BY salary_key) > 1 AS splits",
    )
