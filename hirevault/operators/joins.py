"""Join computed lookup tables to DataFrames whose join keys may be heavily skewed.

Spark optimizes joins of stored tables itself: it knows their sizes and splits skewed partitions at
runtime. It can do neither for the result of an aggregation, so these helpers cover that case.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirevault.functions.expressions import aliased_columns
from hirevault.session import checkpoint

# Measured as JSON text, which approximates the size of the rows in Spark's internal format.
MAX_BROADCAST_BYTES = 8 * 2**20
# No key outside the most frequent ones can hold more than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 100_000


@dataclass(frozen=True)
class SizedTable:
    """A materialized table of known size that can be reused across joins."""

    table: DataFrame
    is_empty: bool
    is_small: bool

    def renamed(self, *columns: str) -> SizedTable:
        """Return a copy with the columns renamed."""
        return replace(self, table=self.table.toDF(*columns))

    def onto(
        self,
        rows: DataFrame,
        join_keys: Sequence[str],
        how: str = "inner",
        rows_per_salt: int = ROWS_PER_SALT,
        counts: DataFrame | None = None,
    ) -> DataFrame:
        """Join the table to ``rows``, using a broadcast join if it is small, else a salted join."""
        if self.is_small:
            return rows.join(F.broadcast(self.table), list(join_keys), how)
        return salted_join(rows, self.table, join_keys, how, rows_per_salt, counts)


def materialize_with_size(table: DataFrame, max_bytes: int | None = None) -> SizedTable:
    """Materialize a table and check whether it is small enough to broadcast."""
    table = checkpoint(table)
    size_bytes = (
        table.selectExpr("sum(octet_length(to_json(struct(*))))").collect()[0][0] or 0
    )
    threshold = MAX_BROADCAST_BYTES if max_bytes is None else max_bytes
    if size_bytes <= threshold:
        table = table.coalesce(table.sparkSession.sparkContext.defaultParallelism)
    return SizedTable(table, is_empty=size_bytes == 0, is_small=size_bytes <= threshold)


def broadcast_if_small(table: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Materialize a table and add a broadcast hint if it is small enough."""
    sized_table = materialize_with_size(table, max_bytes)
    return F.broadcast(sized_table.table) if sized_table.is_small else sized_table.table


def skew_safe_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    max_bytes: int | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run an inner, left, semi or anti join without sending all rows of a hot key to one task."""
    return materialize_with_size(table, max_bytes).onto(
        rows, join_keys, how, rows_per_salt
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each hot key of ``rows`` in proportion to its row count.

    Only the hot keys' rows in ``table`` are replicated per salt. A row's salt is a hash of all its
    columns, so exact duplicates should be aggregated first. ``rows`` is scanned twice unless
    ``counts`` provides each repeated key, with its row count in the last column.
    """
    join_keys = list(join_keys)
    counts = (
        rows.groupBy(*join_keys).agg(*aliased_columns(_rows="count(*)"))
        if counts is None
        else counts
    )
    salt_counts_df = counts.select(
        *join_keys,
        *aliased_columns(_salts=f"ceil({counts.columns[-1]} / {rows_per_salt})"),
    )
    top_keys_df = (
        salt_counts_df.filter("_salts > 1")
        .orderBy("_salts", ascending=False)
        .limit(MAX_HOT_KEYS)
    )
    hot_keys_df = F.broadcast(checkpoint(top_keys_df))
    # Null keys never match, so their rows can go to any partition.
    has_null_key = " OR ".join(f"{key} IS NULL" for key in join_keys)
    row_hash = _row_hash(rows)
    salt_expr = f"IF({has_null_key}, {row_hash}, pmod({row_hash}, coalesce(_salts, 1))) AS _salt"
    explode_salts_expr = "explode(sequence(0L, coalesce(_salts, 1) - 1)) AS _salt"
    salted_df = rows.join(hot_keys_df, join_keys, "left").selectExpr(
        "* EXCEPT (_salts)", salt_expr
    )
    replicated_df = table.join(hot_keys_df, join_keys, "left").selectExpr(
        "* EXCEPT (_salts)", explode_salts_expr
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def _row_hash(rows: DataFrame) -> str:
    """Return SQL that hashes all columns. Spark can hash maps and variants only as strings."""

    def to_hashable_expr(name: str, dtype: str) -> str:
        column = "`" + name.replace("`", "``") + "`"
        return f"string({column})" if "map<" in dtype or "variant" in dtype else column

    return f"xxhash64({', '.join(to_hashable_expr(*column) for column in rows.dtypes)})"
