"""Streaming jobs that track employers across stage snapshots, which may arrive out of order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hirevault.functions.expressions import literal, aliased_columns
from hirevault.operators.joins import materialize_with_size
from hirevault.operators.sessions import sessionize_slots, time_slot_sql
from hirevault.schema import BIGINT, EMPLOYER, TEXT, TIME, optional, required
from hirevault.sources.warehouse import Warehouse
from hirevault.streaming.job import MicroBatch, StreamJob


class NewEmployers(StreamJob):
    """Track hiring employers missing from the hub, with their first-seen name and vacancy count."""

    name = "new_employers"
    reads = ("employer_id", "employer_name", "id", "run_at")

    def __init__(self, warehouse: Warehouse, hub_df: DataFrame):
        super().__init__(warehouse)
        self.hub = hub_df
        employer_fields = (
            required(employer_id=BIGINT)
            + optional(employer_name=TEXT)
            + required(first_run_at=TIME, last_run_at=TIME, vacancies=BIGINT)
        )
        vacancy_fields = required(employer_id=BIGINT, id=BIGINT)
        self.employers = warehouse.table("mart", self.name, StructType(employer_fields))
        self.counted = warehouse.table(
            "proc", "new_employer_vacancies", StructType(vacancy_fields)
        )

    def process(self, batch: MicroBatch) -> None:
        unmatched_df = (
            batch.rows.filter("employer_id IS NOT NULL")
            .selectExpr("*", f"{EMPLOYER.business_key} AS external_id")
            .join(self.hub, "external_id", "left_anti")
        )
        join_keys = ["employer_id", "id"]
        uncounted_df = (
            unmatched_df.select(*join_keys)
            .distinct()
            .join(self.counted.read(), join_keys, "left_anti")
        )
        increments_df = batch.append(self.counted, uncounted_df).selectExpr(
            "employer_id", "1L AS vacancies"
        )
        updates_df = unmatched_df.selectExpr(
            "employer_id",
            "employer_name",
            "run_at AS first_run_at",
            "run_at AS last_run_at",
        )
        earliest_name_expr = """min(struct(
            first_run_at IS NULL, first_run_at, employer_name IS NULL, employer_name
        )).employer_name"""
        merged_df = (
            self.employers.read()
            .unionByName(updates_df, allowMissingColumns=True)
            .unionByName(increments_df, allowMissingColumns=True)
            .groupBy("employer_id")
            .agg(
                *aliased_columns(
                    employer_name=earliest_name_expr,
                    first_run_at="min(first_run_at)",
                    last_run_at="max(last_run_at)",
                    vacancies="sum(vacancies)",
                )
            )
        )
        batch.replace(self.employers, merged_df)

    def result(self) -> DataFrame:
        """Return the new employers found so far."""
        return self.employers.read()


class HiringBursts(StreamJob):
    """Sessionize each employer's publications into bursts, split by gaps of at least ``pause``.

    A late publication may extend a burst or merge two, so bursts of every size are stored. Each
    batch recomputes an employer's bursts only from the first one its new publications can affect.
    """

    name = "hiring_bursts"
    reads = ("employer_id", "id", "published_at")

    def __init__(
        self,
        warehouse: Warehouse,
        pause: timedelta = timedelta(hours=2),
        min_vacancies: int = 3,
    ):
        super().__init__(warehouse)
        self.max_gap = pause - timedelta(microseconds=1)
        self.min_vacancies = min_vacancies
        burst_fields = required(
            employer_id=BIGINT,
            first_published=TIME,
            last_published=TIME,
            vacancies=BIGINT,
        )
        publication_fields = required(employer_id=BIGINT, id=BIGINT, published_at=TIME)
        self.bursts = warehouse.table("mart", self.name, StructType(burst_fields))
        self.publications = warehouse.table(
            "proc", "publications", StructType(publication_fields)
        )

    def process(self, batch: MicroBatch) -> None:
        incoming_df = batch.rows.dropna()
        min_published_at = incoming_df.selectExpr("min(published_at)").first()[0]
        existing_df = self.publications.read().filter(
            f"published_at >= {literal(min_published_at)}"
        )
        appended_df = batch.append(self.publications, incoming_df.subtract(existing_df))
        bursts_df = self.bursts.read()
        cutoffs = materialize_with_size(self._horizons(appended_df, bursts_df))
        unchanged_df = cutoffs.onto(bursts_df, ["employer_id"], "left").filter(
            "horizon IS NULL OR last_published < horizon"
        )
        # Filter on the minimum cutoff so Parquet can skip publications from earlier batches.
        min_cutoff = cutoffs.table.selectExpr("min(horizon)").first()[0]
        candidates_df = self.publications.read().filter(
            f"published_at >= {literal(min_cutoff)}"
        )
        affected_df = cutoffs.onto(candidates_df, ["employer_id"]).filter(
            "published_at >= horizon"
        )
        batch.replace(
            self.bursts,
            unchanged_df.drop("horizon").unionByName(self._bursts(affected_df)),
        )

    def result(self) -> DataFrame:
        """Return the bursts with at least ``min_vacancies`` distinct vacancies."""
        return self.bursts.read().filter(f"vacancies >= {self.min_vacancies}")

    def _horizons(self, appended_df: DataFrame, bursts_df: DataFrame) -> DataFrame:
        """Return the cutoff to recompute bursts from, for each employer with new publications."""
        is_affected = f"last_published >= earliest - {literal(self.max_gap)}"
        start_times = materialize_with_size(
            appended_df.groupBy("employer_id").agg(
                *aliased_columns(earliest="min(published_at)")
            )
        )
        affected_df = start_times.onto(bursts_df, ["employer_id"]).filter(is_affected)
        return (
            start_times.table.union(
                affected_df.select("employer_id", "first_published")
            )
            .groupBy("employer_id")
            .agg(*aliased_columns(horizon="min(earliest)"))
        )

    def _bursts(self, publications_df: DataFrame) -> DataFrame:
        slots_df = sessionize_slots(
            publications_df, ["employer_id"], "published_at", self.max_gap
        )
        return (
            publications_df.selectExpr(
                "*", f"{time_slot_sql('published_at', self.max_gap)} AS slot"
            )
            .join(slots_df, ["employer_id", "slot"])
            .groupBy("employer_id", *aliased_columns(first_published="session_start"))
            .agg(
                *aliased_columns(
                    last_published="max(published_at)", vacancies="count(DISTINCT id)"
                )
            )
        )
