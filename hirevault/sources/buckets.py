"""Bucketed Parquet storage for shuffle-free joins and aggregations on the bucket key.

Spark keeps bucketing metadata only in its catalog, so each folder is temporarily registered as a
randomly named external table while it is written or its scan is planned. Dropping an external
table does not delete its files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirevault.functions.expressions import literal
from hirevault.sources.folders import qualify_path

# Join links on both surrogate keys without a shuffle, and use bucketed scans even in broadcast
# joins so that rewriting a table keeps its file count low.
_BUCKETED_JOIN_CONF = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
}


@contextmanager
def joining_in_buckets(spark: SparkSession) -> Iterator[None]:
    """Temporarily let joins skip the shuffle when their join keys include the bucket key.

    This must not stay enabled: other jobs mitigate skew by adding a second column to the join key.
    """
    previous_settings = {
        setting: spark.conf.get(setting) for setting in _BUCKETED_JOIN_CONF
    }
    try:
        for setting, value in _BUCKETED_JOIN_CONF.items():
            spark.conf.set(setting, value)
        yield
    finally:
        for setting, value in previous_settings.items():
            spark.conf.set(setting, value)


def is_bucketed_join_enabled(spark: SparkSession) -> bool:
    """Return whether the ``joining_in_buckets`` settings are active."""
    return all(
        spark.conf.get(setting) == value
        for setting, value in _BUCKETED_JOIN_CONF.items()
    )


def write_bucketed(df: DataFrame, folder: str, key: str, buckets: int) -> None:
    """Append rows to a bucketed folder. Each task writes one file per bucket it has rows for."""
    with _temp_bucketed_table(
        df.sparkSession, folder, df.schema, key, buckets
    ) as table_name:
        df.write.insertInto(table_name)


def read_bucketed(
    spark: SparkSession, folder: str, columns: StructType, key: str, buckets: int
) -> DataFrame:
    """Read a folder written by ``write_bucketed``."""
    with _temp_bucketed_table(spark, folder, columns, key, buckets) as table_name:
        return spark.table(table_name).toDF(*columns.names)


@contextmanager
def _temp_bucketed_table(
    spark: SparkSession, folder: str, columns: StructType, key: str, buckets: int
) -> Iterator[str]:
    table_name = f"hirevault_{uuid.uuid4().hex}"
    location = literal(qualify_path(spark, folder))
    spark.sql(
        f"CREATE TABLE {table_name} ({columns.toNullable().toDDL()}) USING parquet"
        f" CLUSTERED BY ({key}) INTO {buckets} BUCKETS LOCATION {location}"
    )
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
