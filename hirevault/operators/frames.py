"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hirevault.functions.expressions import aliased_columns, struct_of


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of control or report rows, using Arrow to avoid Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum tuple of the ``order_by`` columns for each key. Nulls sort lowest.

    Partial aggregation reduces a hot key to one row per input partition before the shuffle.
    """
    max_df = rows.groupBy(*keys).agg(
        *aliased_columns(greatest=f"max({struct_of(order_by)})")
    )
    return max_df.selectExpr(*keys, "greatest.*")


def anti_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], candidate_filter: str
) -> DataFrame:
    """Anti-join the rows that meet the SQL ``candidate_filter``, and pass the rest through."""
    # Force a sort-merge join: keys compress so well on disk that Spark would broadcast millions.
    other_df = other_df.select(*keys).hint("merge")
    unmatched_df = rows.where(candidate_filter).join(other_df, list(keys), "left_anti")
    return unmatched_df.unionByName(rows.where(f"({candidate_filter}) IS NOT TRUE"))


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data across all cores. Spark would partition by size."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)


def replicate_rows(
    rows: DataFrame, count_expr: str, index_col: str, chunk: int = 10_000
) -> DataFrame:
    """Replicate each row ``count_expr`` times (must be positive), numbering the copies from 0.

    Rows are first split into chunks and repartitioned, so no task generates all copies of a row.
    """
    chunks_df = rows.selectExpr(
        "*", f"explode(sequence(0L, {count_expr} - 1, {chunk})) AS _start"
    )
    repartitioned_df = repartition_across_cores(chunks_df, *chunks_df.columns)
    indices_expr = f"sequence(_start, least(_start + {chunk}, {count_expr}) - 1)"
    return repartitioned_df.selectExpr(
        "* EXCEPT (_start)", f"explode({indices_expr}) AS {index_col}"
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Partitions on a lost executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
