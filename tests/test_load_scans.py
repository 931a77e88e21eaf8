"""Vault loads avoid repeated scans and still handle edge-case rows correctly."""

from decimal import Decimal
from functools import partial

import pytest

from hirevault.functions.expressions import literal
from hirevault.operators.batches import Batches
from hirevault.operators.hubs import staged_keys
from hirevault.plans.backfill import backfill
from hirevault.plans.control import record_loaded_runs
from hirevault.plans.replay import ReplayError, replay
from hirevault.plans.vault_load import load_vault
from hirevault.schema import AREA, CORE_SCHEMAS, SNAPSHOT_SCHEMA, STAGE_SCHEMA, VACANCY
from hirevault.session import materialize_as_parquet
from hirevault.sources.landing import Landing
from tests.support.builders import (
    day,
    make_df,
    item,
    pages,
    make_response,
    snapshots,
    stage,
)
from tests.support.compare import assert_same_rows
from tests.support.shuffles import measure_input_rows
from tests.support.vault_model import VaultModel

NUM_ROWS = 6000


def stage_row(**values):
    return dict.fromkeys(STAGE_SCHEMA.names) | values


def test_hubs_and_small_satellites_share_snapshot_scans(spark, warehouse):
    df = spark.range(NUM_ROWS, numPartitions=2).selectExpr(
        *(f"id % 5 AS {key}" for key in ("id", "employer_id", "area_id")),
        "'none' AS experience_id",
        f"IF(id < 5, {literal(day(0))}, {literal(day(1))}) AS run_at",
    )
    snapshots_df = materialize_as_parquet(df.to(SNAPSHOT_SCHEMA), "snapshots")
    assert (
        measure_input_rows(spark, partial(backfill, warehouse, snapshots_df))
        < 11 * NUM_ROWS
    )


def test_backfill_matches_daily_loads_with_nulls_duplicates_and_name_conflicts(
    spark, warehouse
):
    def named_row(name, published_at):
        names = {"area_name": name, "experience_name": name}
        return stage_row(
            id=1, area_id=7, experience_id="", published_at=published_at, **names
        )

    salary_row = partial(stage_row, id=2, salary_from=Decimal("5.00"))
    runs = {
        day(0): [
            stage_row(id=3),
            stage_row(id=3),
            salary_row(),
            salary_row(is_gross=False),
        ],
        day(1): [
            named_row("b", day(0)),
            named_row("a", day(-1)),
            named_row("a", day(1)),
        ],
        day(2): [
            named_row(None, day(2)),
            named_row("a", None),
            salary_row(salary_currency=""),
        ],
        day(3): [
            named_row("a", None),
            stage_row(id=4, area_name="no id", employer_id=9),
        ],
    }
    model = VaultModel()
    for run_at, rows in runs.items():
        model.load(rows, run_at)
    snapshot_rows = [
        {**row, "run_at": run_at} for run_at, rows in runs.items() for row in rows
    ]
    backfill(warehouse, snapshots(spark, *snapshot_rows))
    model.assert_matches(warehouse)


def test_replay_derives_hub_load_dates_without_extra_scans(
    spark, warehouse, monkeypatch
):
    def staged_keys_spy(df, entity):
        input_files.append(df.inputFiles())
        return staged_keys(df, entity)

    input_files = []
    monkeypatch.setattr("hirevault.plans.replay.staged_keys", staged_keys_spy)
    monkeypatch.setattr("hirevault.plans.replay.load_vault", lambda *_: [])
    record_loaded_runs(warehouse, [day(0)], "board")
    replay(
        Landing.scratch_copy(pages(spark, make_response(item(1, day(0))))), warehouse
    )
    assert input_files == [[]] * 5


@pytest.mark.parametrize(
    "oddity",
    [
        {"external_id": None},
        {"external_id": "2"},
        {"record_source": "b"},
        {"load_date": day(-1)},
    ],
)
def test_replay_fails_without_publishing_on_unexpected_hub_row(
    spark, warehouse, oddity
):
    row = {
        "vacancy_id": 1,
        "record_source": "board",
        "load_date": day(0),
        "external_id": "1",
    }
    hub = warehouse.core(VACANCY.hub)
    hub.replace(
        make_df(
            spark, [row, row | {"vacancy_id": 2} | oddity], CORE_SCHEMAS[VACANCY.hub]
        )
    )
    record_loaded_runs(warehouse, [day(0)], "board")
    with pytest.raises(ReplayError, match=VACANCY.hub):
        replay(
            Landing.scratch_copy(pages(spark, make_response(item(1, day(0))))),
            warehouse,
        )
    assert len(hub.versions()) == 1


def test_rewritten_table_is_read_back_once(spark, warehouse):
    def load(num_vacancies, run_at):
        df = spark.range(num_vacancies).selectExpr("id % 5 AS id", "7L AS area_id")
        tables = [VACANCY.hub, AREA.hub, AREA.link]
        return load_vault(warehouse, Batches.single(df, run_at), tables)

    load(NUM_ROWS, day(0))
    assert measure_input_rows(spark, partial(load, 1, day(1))) < 2.5 * NUM_ROWS
    assert load(2, day(2))[-1] == (AREA.link, NUM_ROWS, 0, 0, NUM_ROWS * 3 // 5)


def test_load_counts_match_model_with_nulls_duplicates_and_empty_runs(spark, warehouse):
    vacancy_row = partial(stage_row, id=1, area_id=7, published_at=day(0))
    runs = {
        day(0): [vacancy_row(), vacancy_row(), vacancy_row(id=2), stage_row(id=3)],
        day(1): [
            vacancy_row(vacancy_name="a", employer_id=9),
            vacancy_row(id=2, area_id=8),
            vacancy_row(id=4),
        ],
        day(40): [],
    }
    model = VaultModel()
    for run_at, rows in runs.items():
        counts = load_vault(warehouse, Batches.single(stage(spark, *rows), run_at))
        assert_same_rows(counts, model.load(rows, run_at))
    model.assert_matches(warehouse)
