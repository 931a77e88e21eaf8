"""Reader for a folder of exported tables, each stored as ``<name>.parquet``.

An export unions the three small hubs into ``hub_lookup`` and the four links into ``link_vacancy``,
with ``kind`` as the discriminator column. It may also contain raw ``search_pages``, one staged
batch (``stage_vacancy``) and historical stage snapshots (``stage_history``).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirevault import schema
from hirevault.schema import BIGINT, TEXT, TIME, optional, required
from hirevault.sources.vault import Vault, filter_links_by_kind

# Run timestamp used to load the exported stage, which has no run column.
STAGED_AT = datetime(2025, 4, 7)

_STACKED_HUBS = (schema.EXPERIENCE.hub, schema.AREA.hub, schema.SALARY.hub)
FILE_SCHEMAS = {
    **{
        name: table_schema
        for name, table_schema in schema.CORE_SCHEMAS.items()
        if name not in (*_STACKED_HUBS, *schema.LINKS)
    },
    "search_pages": schema.PAGE_SCHEMA,
    "stage_vacancy": schema.STAGE_SCHEMA,
    "stage_history": schema.SNAPSHOT_SCHEMA,
    "hub_lookup": StructType(
        required(
            hub_id=BIGINT,
            kind=TEXT,
            record_source=TEXT,
            load_date=TIME,
            external_id=TEXT,
        )
    ),
    "link_vacancy": StructType(
        required(
            link_id=BIGINT,
            kind=TEXT,
            vacancy_id=BIGINT,
            target_id=BIGINT,
            date_from=TIME,
        )
        + optional(date_to=TIME)
    ),
}


class Export(Vault):
    """Reads an export with explicit schemas. Only the files that a job reads need to exist."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def pages(self) -> DataFrame:
        """Read the fetched search pages with their raw response bodies."""
        return self._file("search_pages")

    def stage(self) -> DataFrame:
        """Read the staged batch that has yet to be loaded."""
        return self._file("stage_vacancy")

    def snapshots(self) -> DataFrame:
        """Read the historical stage snapshots, identified by ``run_at``."""
        return self._file("stage_history")

    def read(self, table: str) -> DataFrame:
        if table in schema.LINKS:
            return filter_links_by_kind(self.all_links(), schema.LINKS[table])
        if table in _STACKED_HUBS:
            entity = schema.HUBS[table]
            hub_df = self._file("hub_lookup").filter(f"kind = '{entity.name}'")
            return hub_df.drop("kind").withColumnRenamed("hub_id", entity.surrogate)
        return self._file(table)

    def all_links(self) -> DataFrame:
        return self._file("link_vacancy")

    def _file(self, name: str) -> DataFrame:
        return self.spark.read.schema(FILE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )
