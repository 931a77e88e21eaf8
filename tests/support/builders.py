"""Builders for test rows, pages and exports. Columns omitted from a row default to null."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hirevault.schema import CORE_SCHEMAS, PAGE_SCHEMA, SNAPSHOT_SCHEMA, STAGE_SCHEMA
from hirevault.sources.export import FILE_SCHEMAS
from hirevault.sources.vault import Vault


def day(offset: float) -> datetime:
    """Return the timestamp `offset` days after midnight on Monday, 7 April 2025."""
    return datetime(2025, 4, 7) + timedelta(days=offset)


def _to_arrow(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema.toNullable()))


def make_df(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(_to_arrow(rows, schema), schema.toNullable())


def stage(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, STAGE_SCHEMA)


def snapshots(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, ({"run_at": day(0), **row} for row in rows), SNAPSHOT_SCHEMA)


def make_response(*items, pages: int = 1) -> str:
    return json.dumps({"items": items, "pages": pages})


def item(vacancy_id: int, published_at: datetime, **fields) -> dict:
    return {
        "id": str(vacancy_id),
        "published_at": f"{published_at.isoformat()}+0300",
        **fields,
    }


def make_page_rows(
    fetches: Iterable[str | dict | None], first_id: int = 1
) -> list[dict]:
    """Build page rows from response bodies or dicts that override the first-page defaults."""
    defaults = dict(
        run_at=day(0), search_id=1, search_text="a", page_no=0, landed_at=day(0)
    )
    return [
        {
            "page_id": page_id,
            **defaults,
            **(fetch if isinstance(fetch, dict) else {"body": fetch}),
        }
        for page_id, fetch in enumerate(fetches, first_id)
    ]


def pages(
    spark: SparkSession, *fetches: str | dict | None, first_id: int = 1
) -> DataFrame:
    return make_df(spark, make_page_rows(fetches, first_id), PAGE_SCHEMA)


def write_export(export_dir: Path, **tables: Iterable[dict]) -> str:
    """Write a Parquet export and return its path. Unspecified tables are written empty."""
    for name, schema in FILE_SCHEMAS.items():
        pq.write_table(
            _to_arrow(tables.get(name, ()), schema), export_dir / f"{name}.parquet"
        )
    return str(export_dir)


def read_rows(export_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{export_dir}/{table}.parquet").to_pylist()


class InMemoryVault(Vault):
    """A vault backed by in-memory rows for each core table."""

    def __init__(self, spark: SparkSession, **tables: Iterable[dict]):
        self.spark = spark
        self.tables = tables

    def read(self, table: str) -> DataFrame:
        return make_df(self.spark, self.tables.get(table, ()), CORE_SCHEMAS[table])
