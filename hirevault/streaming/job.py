"""Checkpointing and exactly-once writes shared by the streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hirevault.sources.tables import Table
from hirevault.sources.warehouse import Warehouse


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with idempotent writes, so Spark can safely replay it after a failure.

    A job that writes several tables must order its writes so that each depends only on the batch,
    on what the batch has already written, and on tables that it has not modified yet.
    """

    rows: DataFrame
    label: str

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append idempotently and return the rows written by this or an earlier attempt."""
        if self.label not in table.labels():
            table.append(rows, self.label)
        return table.read_labelled([self.label])

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the table unless this batch has already written to it."""
        if self.label not in table.labels():
            table.replace(rows, self.label)


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in the warehouse to keep them in sync.

    ``reads`` lists its input columns, because Spark cannot prune columns through ``foreachBatch``.
    """

    name: str
    reads: Sequence[str]

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @abstractmethod
    def process(self, batch: MicroBatch) -> None:
        """Apply one micro-batch to the job's tables."""

    def run_available(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last call, then stop."""

        def process_batch(rows: DataFrame, batch_id: int) -> None:
            self.process(MicroBatch(rows, f"{self.name}-{batch_id}"))

        query = (
            stream_df.select(*self.reads)
            .writeStream.foreachBatch(process_batch)
            .trigger(availableNow=True)
            .option(
                "checkpointLocation", f"{self.warehouse.root}/_progress/{self.name}"
            )
            .start()
        )
        query.awaitTermination()
