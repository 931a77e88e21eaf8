"""Top-N rows per group, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

NUM_SALTS = 256


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return each group's top ``limit`` rows by the SQL ``order_by``, ranked from 1 in ``place``.

    For small limits, Spark applies the limit within each input partition before the shuffle. For
    larger limits it would sort a whole group in one task, so groups are salted and pruned first.
    """

    def rank_and_limit(
        candidates_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        rank_sql = f"row_number() OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {order_by})"
        return candidates_df.selectExpr("*", f"{rank_sql} AS place").filter(
            f"place <= {limit}"
        )

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted_df = df.selectExpr("*", f"pmod(xxhash64(*), {NUM_SALTS}) AS _salt")
        df = rank_and_limit(salted_df, [*group_cols, "_salt"]).drop("_salt", "place")
    return rank_and_limit(df, group_cols)
