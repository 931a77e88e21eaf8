"""Distributed id generation and row numbering that avoid a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from hirevault.functions.expressions import literal, sql_literals, aliased_columns
from hirevault.session import checkpoint

NUM_STRIPES = 65_536


def with_new_ids(
    df: DataFrame, id_col: str, key_cols: Sequence[str], above: int
) -> DataFrame:
    """Assign each row an id greater than ``above``, using one shuffle. The ids may have gaps.

    Rows are hashed into stripes, each with its own id sequence in steps of ``NUM_STRIPES``. Ids
    depend only on the set of ``key_cols`` values, so they are deterministic across task retries.
    """
    keys_sql = ", ".join(key_cols)
    row_index_sql = f"row_number() OVER (PARTITION BY _stripe ORDER BY {keys_sql}) - 1"
    new_id_sql = (
        f"{literal(above + 1)} + _stripe + {literal(NUM_STRIPES)} * ({row_index_sql})"
    )
    striped_df = df.selectExpr(
        "*", f"pmod(xxhash64({keys_sql}), {NUM_STRIPES}) AS _stripe"
    )
    return striped_df.selectExpr(f"{new_id_sql} AS {id_col}", "* EXCEPT (_stripe)")


def sort_into_blocks(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Sort rows into range partitions of similar size, numbered in order by ``_block``.

    ``_offset`` is consecutive within a block. Spark samples the data to pick range boundaries, so
    the result is checkpointed to keep the blocks stable across later passes and retries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpoint(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _block",
            "monotonically_increasing_id() AS _offset",
        )
    )


def number_rows(
    df: DataFrame, output_col: str, order_by: Sequence[str | Column], start: int = 1
) -> DataFrame:
    """Sort rows and add consecutive row numbers as the first column.

    Only one count per partition is collected to the driver, to compute each block's first number.
    """
    blocks_df = sort_into_blocks(df, order_by)
    block_stats = (
        blocks_df.groupBy("_block")
        .agg(*aliased_columns(lowest="min(_offset)", size="count(*)"))
        .collect()
    )
    shifts = [0] * (1 + max((block for block, _, _ in block_stats), default=0))
    for block, min_offset, row_count in sorted(block_stats):
        shifts[block] = start - min_offset
        start += row_count
    return blocks_df.selectExpr(
        f"_offset + array({sql_literals(shifts)})[_block] AS {output_col}",
        "* EXCEPT (_block, _offset)",
    )
