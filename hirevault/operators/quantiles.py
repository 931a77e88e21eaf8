"""Exact percentiles for groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from hirevault.functions.expressions import aliased_columns, struct_of
from hirevault.operators.numbering import sort_into_blocks


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Compute the ``size`` and named, interpolated percentiles of each group's non-null values.

    Spark's built-in ``percentile`` gathers all of a group's values in one task. This function
    counts the occurrences of each value and sorts the counts into blocks, so ranking a block's
    values only requires the sizes of the group's preceding blocks. Decimal inputs give exact
    decimal results.
    """
    value_counts_df = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*group_cols, value_col)
        .agg(*aliased_columns(copies="count(*)"))
        .selectExpr(f"{struct_of(group_cols)} AS _group", value_col, "copies")
    )
    blocks_df = sort_into_blocks(value_counts_df, ["_group", value_col])
    block_offsets_df = (
        blocks_df.groupBy("_group", "_block")
        .agg(*aliased_columns(held="sum(copies)"))
        .selectExpr(
            "_group",
            "_block",
            "sum(held) OVER (PARTITION BY _group ORDER BY _block) - held AS earlier",
            "sum(held) OVER (PARTITION BY _group) AS size",
        )
    )
    ranked_df = blocks_df.join(block_offsets_df, ["_group", "_block"]).selectExpr(
        "*",
        f"earlier + sum(copies) OVER (PARTITION BY _group, _block ORDER BY {value_col}) AS through",
    )

    def percentile_sql(fraction: float) -> str:
        position = f"({fraction:.6f} * (size - 1))"
        lower = f"min(IF(through > floor({position}), {value_col}, NULL))"
        upper = f"min(IF(through > ceil({position}), {value_col}, NULL))"
        return f"{lower} + ({upper} - {lower}) * CAST({position} % 1 AS DECIMAL(7, 6))"

    percentiles_df = ranked_df.groupBy("_group", "size").agg(
        *aliased_columns(
            **{name: percentile_sql(fraction) for name, fraction in fractions.items()}
        )
    )
    return percentiles_df.selectExpr("_group.*", "size", *fractions)
