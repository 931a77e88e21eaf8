"""Versioned Parquet tables that can be written safely while they are being read.

Spark cannot overwrite a folder that the same job reads, and a failed append leaves partial output.
Each write therefore goes to a new subfolder, e.g. ``sat_area/version=5f0c...``, and becomes visible
only when committed to the log. Only appends may run concurrently. This module never deletes files;
see ``obsolete_folders``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from hirevault.operators.frames import create_local_df
from hirevault.sources.buckets import (
    is_bucketed_join_enabled,
    read_bucketed,
    write_bucketed,
)
from hirevault.sources.folders import list_names, qualify_path
from hirevault.sources.log import Log, StoredLog, Version

APPEND = "append"
REPLACE = "replace"


@dataclass
class Table:
    """A versioned Parquet table with an explicit schema.

    ``initial`` supplies the table's rows before its first write. It lets a warehouse bootstrap
    from an export without first copying tables that the next load rewrites anyway.

    If ``buckets`` is set, overwrites are bucketed by ``bucket_by``, and later overwrites inherit
    the bucketing. ``name`` identifies the table in a shared commit ``log``; if no log is given,
    the table uses its own.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    initial: Callable[[], DataFrame] | None = None
    bucket_by: str | None = None
    buckets: int = 0
    log: Log | None = None
    name: str = "the table"

    def __post_init__(self):
        self.log = self.log or StoredLog(self.spark, f"{self.path}/_log")

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return self.log.versions(self.name)

    def live_versions(self) -> list[Version]:
        """Return the last overwrite and subsequent appends, keeping the latest append per label."""
        base, appends = [], {}
        for version in self.versions():
            if version.mode == REPLACE:
                base, appends = [version], {}
            else:
                appends[version.label or version.name] = version
        return [*base, *appends.values()]

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.versions())

    def labels(self) -> set[str]:
        """Return the labels of all committed versions."""
        return {version.label for version in self.versions()}

    def read(self) -> DataFrame:
        """Read a snapshot of the current rows, unaffected by later writes."""
        versions = self.live_versions()
        if not versions and self.initial:
            return self.initial()
        return self.scan(versions)

    def read_labelled(self, labels: Collection[str]) -> DataFrame:
        """Read only the current rows written under the given labels."""
        return self.scan(
            [version for version in self.live_versions() if version.label in labels]
        )

    def scan(
        self, versions: Sequence[Version], extra: Sequence[StructField] = ()
    ) -> DataFrame:
        """Read the given versions, whether or not they are committed."""
        read_schema = self._columns(extra)
        if not versions:
            return create_local_df(self.spark, [], read_schema)
        folders = [f"{self.path}/{version.folder}" for version in versions]
        if len(versions) == 1 and versions[0].buckets and self.bucket_by:
            bucket_spec = self.bucket_by, versions[0].buckets
            return read_bucketed(self.spark, folders[0], read_schema, *bucket_spec)
        reader = self.spark.read.schema(read_schema)
        if not self.partition_by:
            return reader.option("recursiveFileLookup", True).parquet(*folders)
        return reader.option("basePath", self.path).parquet(*folders).to(read_schema)

    def as_sql(self) -> str:
        """Build a session-independent subquery for the current rows. The table must exist."""
        folders = ",".join(version.folder for version in self.live_versions())
        path_glob = f"{qualify_path(self.spark, self.path)}/{{{folders}}}".replace(
            "`", "``"
        )
        return f"(SELECT {', '.join(self.schema.names)} FROM parquet.`{path_glob}`)"

    def create(self) -> None:
        """Create the table if it does not exist, populating it with any initial rows."""
        if not self.exists():
            self.replace(self.read())

    def replace(self, rows: DataFrame, label: str = "", **notes) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self.publish(self.draft(rows, REPLACE, label), **notes)

    def append(self, rows: DataFrame, label: str = "", **notes) -> None:
        """Append rows, superseding any earlier append with the same non-empty label."""
        draft = self.draft(rows, APPEND, label)
        self.publish(
            replace(draft, number=None) if draft.mode == APPEND else draft, **notes
        )

    def draft(
        self,
        rows: DataFrame,
        mode: str,
        label: str = "",
        extra: Sequence[StructField] = (),
        in_buckets: bool = False,
    ) -> Version:
        """Write a draft: an uncommitted version that is not yet visible to readers.

        Set ``in_buckets`` when the rows come from joining this table on its bucket key and
        therefore need no further shuffle.
        """
        committed_versions = self.versions()
        if mode == APPEND and not committed_versions and self.initial:
            rows = rows.unionByName(self.initial(), allowMissingColumns=True)
            mode = REPLACE
        num_buckets = self.next_buckets() if mode == REPLACE else 0
        draft = Version(
            self.name,
            len(committed_versions) + 1,
            mode,
            uuid.uuid4().hex,
            num_buckets,
            label,
        )
        buckets_match = (
            in_buckets
            and num_buckets
            and [v.buckets for v in self.live_versions()] == [num_buckets]
        )
        self.extend(
            draft,
            rows,
            extra,
            bool(buckets_match) and is_bucketed_join_enabled(self.spark),
        )
        return draft

    def extend(
        self,
        draft: Version,
        rows: DataFrame,
        extra: Sequence[StructField] = (),
        in_buckets: bool = False,
    ) -> None:
        """Append rows to a draft. They may be derived from the draft's existing rows."""
        rows = rows.to(self._columns(extra))
        folder = f"{self.path}/{draft.folder}"
        if draft.buckets:
            rows = (
                rows if in_buckets else rows.repartition(draft.buckets, self.bucket_by)
            )
            write_bucketed(rows, folder, self.bucket_by, draft.buckets)
        else:
            rows.write.parquet(
                folder, "append", partitionBy=list(self.partition_by) or None
            )

    def publish(self, draft: Version, **notes) -> None:
        """Commit a draft atomically, unless the table has changed since the draft was started."""
        self.log.commit([replace(draft, notes=notes)])

    def next_buckets(self) -> int:
        """Return the bucket count for the next overwrite, or 0 if it will not be bucketed."""
        if not self.bucket_by:
            return 0
        return self.buckets or max(
            (version.buckets for version in self.live_versions()), default=0
        )

    def obsolete_folders(self) -> list[str]:
        """List superseded version and abandoned draft folders, safe to delete while no job runs."""
        live_folders = {version.folder for version in self.live_versions()}
        return [
            f"{self.path}/{name}"
            for name in list_names(self.spark, self.path)
            if name.startswith("version=") and name not in live_folders
        ]

    def _columns(self, extra: Sequence[StructField]) -> StructType:
        return StructType([*self.schema.fields, *extra]).toNullable()
