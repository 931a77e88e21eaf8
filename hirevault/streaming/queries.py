"""Queries that replay exported tables through the streaming jobs into a scratch warehouse."""

from __future__ import annotations

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from hirevault.operators.frames import union_all
from hirevault.schema import EMPLOYER, LINKED_ENTITIES
from hirevault.session import new_scratch_path
from hirevault.sources.export import Export
from hirevault.sources.landing import Landing
from hirevault.sources.warehouse import Warehouse
from hirevault.streaming.employers import HiringBursts, NewEmployers
from hirevault.streaming.job import StreamJob
from hirevault.streaming.pages import StageAppender, VaultLoader
from hirevault.streaming.replay import NUM_DELIVERIES, replay_pages, replay_snapshots
from hirevault.streaming.vacancies import DailyDemand, LatestVacancies, PayChanges

Job = TypeVar("Job", bound=StreamJob)


def stream_vault_load(spark: SparkSession, export_folder: str) -> DataFrame:
    """Build a vault from streamed pages and return all its links by business key."""
    warehouse = Warehouse.scratch(spark)
    _run_on_pages(VaultLoader(warehouse), export_folder, deliveries=2)
    return union_all(
        warehouse.keyed_link(entity).selectExpr(
            f"'{entity.name}' AS kind",
            "vacancy_key",
            f"{entity.name}_key AS target_key",
            "date_from",
            "date_to",
        )
        for entity in LINKED_ENTITIES
    )


def stream_stage_from_pages(spark: SparkSession, export_folder: str) -> DataFrame:
    """Stage pages as they arrive and return the staged rows."""
    return _run_on_pages(
        StageAppender(Warehouse.scratch(spark)), export_folder
    ).result()


def stream_new_employers(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return the employers in the stream that are missing from the exported hub."""
    job = NewEmployers(
        Warehouse.scratch(spark), Export(spark, export_folder).hub(EMPLOYER)
    )
    return _run_on_snapshots(job, export_folder).result()


def stream_latest_vacancy(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return the latest record for each vacancy, upserted as snapshots arrive."""
    return _run_on_snapshots(
        LatestVacancies(Warehouse.scratch(spark)), export_folder
    ).result()


def stream_daily_demand(spark: SparkSession, export_folder: str) -> DataFrame:
    """Count published vacancies per day and type as snapshots arrive."""
    return _run_on_snapshots(
        DailyDemand(Warehouse.scratch(spark)), export_folder
    ).result()


def stream_pay_changes(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return an event for each change in a vacancy's salary between runs."""
    return _run_on_snapshots(
        PayChanges(Warehouse.scratch(spark)), export_folder
    ).result()


def stream_hiring_bursts(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return bursts in which an employer published three or more vacancies in quick succession."""
    return _run_on_snapshots(
        HiringBursts(Warehouse.scratch(spark)), export_folder
    ).result()


def _run_on_pages(
    job: Job, export_folder: str, deliveries: int = NUM_DELIVERIES
) -> Job:
    spark = job.warehouse.spark
    landing = Landing(spark, new_scratch_path(spark, "landing"))
    replay_pages(job, Export(spark, export_folder).pages(), landing, deliveries)
    return job


def _run_on_snapshots(job: Job, export_folder: str) -> Job:
    spark = job.warehouse.spark
    replay_snapshots(
        job, Export(spark, export_folder).snapshots(), new_scratch_path(spark, "inbox")
    )
    return job
