"""Warehouse storage, with tables in the ``proc``, ``stage``, ``core`` and ``mart`` layers."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirevault import schema
from hirevault.session import run_concurrently, new_scratch_path
from hirevault.sources.export import Export
from hirevault.sources.folders import list_names
from hirevault.sources.log import Log, StoredLog
from hirevault.sources.tables import Table
from hirevault.sources.vault import Vault
from hirevault.sources.views import create_views, refresh_views

LAYERS = ("proc", "stage", "core", "mart")

# The 16 tables in every warehouse, keyed by (layer, name). Others are created on first write.
DECLARED_TABLES = {
    ("proc", "settings"): schema.SETTINGS_SCHEMA,
    ("stage", "vacancy"): schema.STAGE_SCHEMA,
    **{
        ("core", name): table_schema
        for name, table_schema in schema.CORE_SCHEMAS.items()
    },
}
# Tables that grow with the number of vacancies and are rewritten on every load.
TABLES_BY_VACANCY = (schema.VACANCY.satellite, *schema.LINKS)


class Warehouse(Vault):
    """The tables under ``root``. ``initial`` supplies a table's seed rows until its first write.

    ``buckets`` buckets the large tables by vacancy, starting with their next write. Loads and marts
    can then join them without a shuffle, but a bucket cannot be split across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        initial: Mapping[tuple[str, str], Callable[[], DataFrame]] | None = None,
        buckets: int = 0,
        log: Log | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._initial = initial or {}
        self._buckets = buckets
        self._log = log or StoredLog(spark, f"{self.root}/_log", self._announce)
        self._followers: dict[str, Callable[[], None]] = {}
        self.settings = self.table("proc", "settings", schema.SETTINGS_SCHEMA)
        self.loaded_runs = self.table("proc", "loaded_runs", schema.LOADED_RUNS_SCHEMA)
        self.surrogate_map = self.table(
            "proc", "surrogate_map", schema.SURROGATE_MAP_SCHEMA
        )
        self.seen_pages = self.table("proc", "seen_pages", schema.SEEN_PAGES_SCHEMA)
        self.late_pages = self.table("stage", "late_pages", schema.PAGE_SCHEMA)
        self.stage = self.table("stage", "vacancy", schema.STAGE_SCHEMA)
        self.snapshots = self.table("stage", "snapshots", schema.SNAPSHOT_SCHEMA)
        self.quarantine = self.table("stage", "quarantine", schema.QUARANTINE_SCHEMA)

    @classmethod
    def taking_over(
        cls,
        export: Export,
        root: str,
        core_tables: Collection[str] = schema.CORE_TABLES,
        buckets: int = 0,
    ) -> Warehouse:
        """Return a warehouse that seeds missing tables from the export's stage and core tables.

        A table is copied on its first write or by ``create_tables``, whichever comes first.
        """
        initial = {("core", name): partial(export.read, name) for name in core_tables}
        return cls(
            export.spark, root, {("stage", "vacancy"): export.stage, **initial}, buckets
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @classmethod
    def scratch_copy(
        cls, export: Export, core_tables: Collection[str] = schema.CORE_TABLES
    ) -> Warehouse:
        """Create a warehouse in the shared scratch directory, seeded from an export."""
        return cls.taking_over(
            export, new_scratch_path(export.spark, "warehouse"), core_tables
        )

    def table(
        self,
        layer: str,
        name: str,
        table_schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> Table:
        """Return the named table in the given layer."""
        path = f"{self.root}/{layer}/{name}"
        initial = self._initial.get((layer, name))
        bucket_key = (
            schema.VACANCY.surrogate
            if layer == "core" and name in TABLES_BY_VACANCY
            else None
        )
        table_args = partition_by, initial, bucket_key, self._buckets
        return Table(
            self.spark,
            path,
            table_schema,
            *table_args,
            log=self._log,
            name=f"{layer}/{name}",
        )

    def core(self, name: str) -> Table:
        """Return a hub, satellite or link table."""
        return self.table("core", name, schema.CORE_SCHEMAS[name])

    def read(self, table: str) -> DataFrame:
        return self.core(table).read()

    def snapshot(self) -> Warehouse:
        return Warehouse(
            self.spark, self.root, self._initial, self._buckets, self._log.fork()
        )

    def follow(self, name: str, callback: Callable[[], None]) -> None:
        self._followers[name] = callback

    @contextmanager
    def transaction(self) -> Iterator[Warehouse]:
        """Yield a snapshot whose writes are committed atomically if the block succeeds."""
        txn = self.snapshot()
        yield txn
        if txn._log.committed:
            self._log.commit(txn._log.committed)

    def create_views(self, definitions: Mapping[str, str]) -> None:
        """Create persistent views that track the declared tables, referenced as ``{name}``."""
        create_views(
            self.spark, f"{self.root}/_views", definitions, self._view_sources()
        )

    def declared_tables(self) -> dict[tuple[str, str], Table]:
        """Return the tables that ``create_tables`` creates, keyed by (layer, name)."""
        return {
            key: self.table(*key, table_schema)
            for key, table_schema in DECLARED_TABLES.items()
        }

    def create_tables(self) -> None:
        """Create each declared table if it does not already exist."""
        run_concurrently(
            self.spark, [table.create for table in self.declared_tables().values()]
        )

    def publish(self, layer: str, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a derived table and read it back."""
        table = self.table(layer, name, rows.schema)
        table.replace(rows)
        return table.read()

    def obsolete_folders(self) -> list[str]:
        """List the directories that are no longer used by any table."""
        return [
            folder
            for layer in LAYERS
            for name in list_names(self.spark, f"{self.root}/{layer}")
            for folder in self.table(layer, name, StructType()).obsolete_folders()
        ]

    def _view_sources(self) -> dict[str, Table]:
        return {
            name: table
            for (_, name), table in self.snapshot().declared_tables().items()
        }

    def _announce(self, changed_tables: Collection[str]) -> None:
        refresh_views(
            self.spark, f"{self.root}/_views", self._view_sources(), changed_tables
        )
        if any(name.startswith("core/") for name in changed_tables):
            run_concurrently(self.spark, self._followers.values())
