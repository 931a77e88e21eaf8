"""The landing folder for fetched search pages.

It holds JSON Lines files with one partition per daily run, e.g. ``run=2025-04-08T000000``. Each
line is one fetch (``PAGE_SCHEMA``). The response is stored as raw text in ``body``, so truncated or
HTML responses are still ingested and can be quarantined.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirevault.schema import PAGE_SCHEMA, TEXT, optional
from hirevault.session import new_scratch_path
from hirevault.sources.folders import list_names, make_folder, format_run_name

_FILE_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    # A malformed line indicates a fetcher error rather than a bad response, so fail the read.
    "mode": "FAILFAST",
}


class Landing:
    """Writes, lists and reads the page files under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @classmethod
    def scratch_copy(cls, pages_df: DataFrame) -> Landing:
        """Create a scratch landing folder in the shared folder and write ``pages_df`` to it."""
        landing = cls(
            pages_df.sparkSession, new_scratch_path(pages_df.sparkSession, "landing")
        )
        landing.land(pages_df)
        return landing

    def land(self, pages_df: DataFrame) -> None:
        """Append fetched pages, partitioned by run."""
        output_df = pages_df.selectExpr(
            *PAGE_SCHEMA.names, "translate(CAST(run_at AS STRING), ' :', 'T') AS run"
        )
        output_df.write.options(**_FILE_OPTIONS).partitionBy("run").json(
            self.folder, mode="append"
        )

    def announce(self, run_at: datetime) -> None:
        """Register a run by creating its partition folder, even if no pages have landed."""
        make_folder(self.spark, self._run_folder(run_at))

    def runs(self) -> list[datetime]:
        """Return sorted run timestamps from the partition names, without reading any pages."""
        return sorted(
            datetime.fromisoformat(name.removeprefix("run="))
            for name in list_names(self.spark, self.folder)
            if name.startswith("run=")
        )

    def read(self, run_at: datetime) -> DataFrame:
        """Read the pages of a single run."""
        reader = self.spark.read.schema(PAGE_SCHEMA).options(**_FILE_OPTIONS)
        return reader.json(self._run_folder(run_at))

    def count_files(self, run_at: datetime) -> int:
        """Count the page files currently in a run's partition."""
        filenames = list_names(self.spark, self._run_folder(run_at))
        return sum(not name.startswith(("_", ".")) for name in filenames)

    def stream(self) -> DataFrame:
        """Read the pages of all runs as a streaming file source."""
        stream_schema = StructType(PAGE_SCHEMA.fields + optional(run=TEXT))
        reader = self.spark.readStream.schema(stream_schema).options(**_FILE_OPTIONS)
        return reader.json(self.folder).drop("run")

    def _run_folder(self, run_at: datetime) -> str:
        return f"{self.folder}/run={format_run_name(run_at)}"
