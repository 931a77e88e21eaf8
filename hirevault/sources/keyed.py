"""A merge-on-read table with one row per key. Upserts shuffle and write only the incoming batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hirevault.operators.frames import max_row_per_key
from hirevault.operators.joins import broadcast_if_small
from hirevault.schema import BIGINT, required
from hirevault.sources.warehouse import Warehouse

MAX_UPSERTS = 32


class KeyedTable:
    """Appends upserts as deltas and deduplicates to the latest row per key on read.

    Once there are more than ``max_upserts`` live versions, the deltas are compacted into the base
    version, which is read without aggregation.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        layer: str,
        name: str,
        columns: StructType,
        max_upserts: int = MAX_UPSERTS,
    ):
        self.key, *self._values = columns.names
        self.table = warehouse.table(
            layer, name, StructType([*columns, *required(_upsert=BIGINT)])
        )
        self.name = self.table.name
        self._max_upserts = max_upserts

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        df = self.table.read()
        delta_df = self._newest(df.filter("_upsert > 0"))
        base_df = df.filter("_upsert = 0").drop("_upsert")
        return base_df.join(delta_df, self.key, "left_anti").unionByName(delta_df)

    def read_keys(self, df: DataFrame) -> DataFrame:
        """Return the latest row for each key present in ``df``."""
        keys_df = broadcast_if_small(df.select(self.key).distinct())
        return self._newest(self.table.read().join(keys_df, self.key, "left_semi"))

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert rows unless ``label`` is already committed. Keys in ``df`` must be unique."""
        if label not in self.table.labels():
            version_number = len(self.table.versions()) + 1
            self.table.append(
                df.selectExpr("*", f"{version_number}L AS _upsert"), label
            )
        if len(self.table.live_versions()) > self._max_upserts:
            self.table.replace(self.read().selectExpr("*", "0L AS _upsert"))

    def _newest(self, df: DataFrame) -> DataFrame:
        return max_row_per_key(df, [self.key], ["_upsert", *self._values]).drop(
            "_upsert"
        )
