"""Hot keys are split, and incremental jobs shuffle the incoming batch rather than stored data."""

from functools import partial

import pytest

from hirevault.functions.expressions import literal
from hirevault.marts.stored import StoredEmployerMart
from hirevault.operators.batches import Batches
from hirevault.operators.quantiles import exact_percentiles
from hirevault.plans.vault_load import load_vault
from hirevault.schema import SNAPSHOT_SCHEMA
from hirevault.streaming.employers import HiringBursts
from hirevault.streaming.job import MicroBatch
from hirevault.streaming.vacancies import LatestVacancies, PayChanges
from tests.support.builders import day
from tests.support.shuffles import get_shuffle_keys, measure_shuffle_rows

NUM_STORED_ROWS = 5000


def make_run(spark, run_number, num_vacancies):
    """Build a snapshot with a distinct employer per vacancy and a salary that varies by run."""
    df = spark.range(num_vacancies, numPartitions=2).selectExpr(
        "id",
        "id AS employer_id",
        "string(id) AS employer_name",
        "'Data Analyst' AS vacancy_name",
        "'none' AS experience_id",
        f"{run_number} AS salary_from",
        *(
            f"{literal(day(run_number))} AS {column}"
            for column in ("run_at", "published_at")
        ),
    )
    return df.to(SNAPSHOT_SCHEMA)


def test_incremental_load_and_refresh_do_not_shuffle_stored_tables(spark, warehouse):
    load_vault(warehouse, Batches(make_run(spark, 1, NUM_STORED_ROWS), [day(1)]))
    mart = StoredEmployerMart(warehouse, ["Data Analyst"])
    assert measure_shuffle_rows(spark, mart.build) > NUM_STORED_ROWS
    load = partial(load_vault, warehouse, Batches(make_run(spark, 2, 5), [day(2)]))
    assert measure_shuffle_rows(spark, load) < NUM_STORED_ROWS / 10
    assert (
        measure_shuffle_rows(spark, partial(mart.refresh, since=day(2)))
        < NUM_STORED_ROWS / 10
    )


@pytest.mark.usefixtures("several_partitions")
@pytest.mark.parametrize("job_class", [LatestVacancies, PayChanges, HiringBursts])
def test_small_micro_batch_does_not_shuffle_state(spark, warehouse, job_class):
    job = job_class(warehouse)
    job.process(
        MicroBatch(make_run(spark, 1, NUM_STORED_ROWS).select(*job.reads), "first")
    )
    small_batch = MicroBatch(make_run(spark, 2, 5).select(*job.reads), "second")
    assert (
        measure_shuffle_rows(spark, partial(job.process, small_batch))
        < NUM_STORED_ROWS / 10
    )


@pytest.mark.usefixtures("several_partitions")
def test_hiring_bursts_and_percentiles_split_hot_keys(spark, warehouse):
    publications_df = make_run(spark, 1, 50).selectExpr(
        "id % 2 AS employer_id", "id", "published_at"
    )
    shuffle_keys = get_shuffle_keys(
        HiringBursts(warehouse)._bursts(publications_df.checkpoint())
    )
    assert (
        shuffle_keys.count("employer_id, slot") >= 2
        and shuffle_keys.count("employer_id") == 1
    )
    shuffle_keys = get_shuffle_keys(
        exact_percentiles(publications_df, ["employer_id"], "id", {"median": 0.5})
    )
    assert (
        shuffle_keys.count("_group, _block") >= 3 and shuffle_keys.count("_group") == 1
    )
