"""Test late pages, replay, retention, reconciliation and multi-source loads against VaultModel."""

import re
from collections import Counter, defaultdict
from datetime import datetime
from functools import partial

import pytest

from hirevault.definitions import load_sql_definition
from hirevault.functions.titles import TYPE_KEYWORDS
from hirevault.operators.batches import LoadRules
from hirevault.plans import daily, queries
from hirevault.plans.facts import get_id_high_water_marks, vault_facts
from hirevault.plans.replay import ReplayError, replay
from hirevault.plans.retention import archive_vacancies
from hirevault.schema import CORE_SCHEMAS, VACANCY
from hirevault.sources.export import STAGED_AT, Export
from hirevault.sources.landing import Landing
from hirevault.sources.warehouse import Warehouse
from hirevault.streaming.pages import VaultLoader
from tests.support.background import make_collect_job, started
from tests.support.builders import (
    day,
    item,
    make_page_rows,
    pages,
    read_rows,
    make_response,
    write_export,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.vault_model import (
    CHANGES,
    KINDS,
    LINK_KINDS,
    VaultModel,
    business_key,
    read_staged_runs,
)


def make_fetch(run_day, *items, hours_late=0):
    return {
        "run_at": day(run_day),
        "landed_at": day(run_day + hours_late / 24),
        "body": make_response(*items),
    }


ON_TIME_FETCHES = [
    make_fetch(0, item(1, day(0)), item(2, day(0), archived=True)),
    make_fetch(1, item(3, day(1))),
]
LATE_FETCHES = [
    make_fetch(0, item(3, day(-9)), item(4, day(0)), hours_late=1),
    make_fetch(2, {}, hours_late=30),
]


def replayed_twice(spark, folder):
    landing = Landing(spark, folder / "landing")
    warehouse = Warehouse(spark, folder / "warehouse")
    landing.land(pages(spark, *ON_TIME_FETCHES))
    landing.announce(day(2))
    daily.load_pending_runs(landing, warehouse)
    snapshots = [warehouse.snapshot()]
    landing.land(pages(spark, *LATE_FETCHES, first_id=10))
    for _ in range(2):
        replay(landing, warehouse)
        snapshots.append(warehouse.snapshot())
    return snapshots


@pytest.fixture(scope="module")
def late_export(tmp_path_factory):
    return write_export(
        tmp_path_factory.mktemp("late"),
        search_pages=make_page_rows(ON_TIME_FETCHES + LATE_FETCHES),
    )


@pytest.fixture(scope="module")
def results(spark, hostile_export, late_export, tmp_path_factory):
    fuzz_queries = (
        queries.warehouse_sql_catalog,
        queries.load_reconciliation,
        queries.vault_retention,
        queries.vault_load_second_source,
    )
    jobs = {
        replay: partial(replayed_twice, spark, tmp_path_factory.mktemp("replay")),
        queries.vault_replay: make_collect_job(
            queries.vault_replay, spark, late_export
        ),
        **{job: make_collect_job(job, spark, hostile_export) for job in fuzz_queries},
    }
    with started(jobs) as futures:
        for future in futures.values():
            future.exception()
        return lambda job: futures[job].result()


@pytest.fixture(scope="module")
def phases(hostile_export):
    before = VaultModel(hostile_export)
    after = VaultModel(hostile_export)
    after.load(read_rows(hostile_export, "stage_vacancy"), STAGED_AT)
    return {"before": before, "after": after}


def test_replay_reports_change_status_per_vacancy(results):
    assert_same_rows(
        results(queries.vault_replay),
        [
            ("1", "same", None, day(0), False, day(0), None, None, 1, 0),
            ("2", "changed", None, day(0), True, day(0), None, None, 1, 0),
            ("3", "changed", None, day(1), False, day(0), day(1), None, 1, 0),
            ("4", "added", None, day(0), False, day(0), None, None, 1, 0),
        ],
    )


def test_replay_rebuilds_vault_and_preserves_surrogate_keys(results, late_export):
    original, first_replay, second_replay = results(replay)
    model = VaultModel()
    for run_at, rows in read_staged_runs(late_export, first_window_days=30).items():
        model.load(rows, run_at)
    model.assert_matches(first_replay)
    keys = [
        set(collect_sorted_rows(v.hub(VACANCY), "vacancy_id", "external_id"))
        for v in (original, first_replay)
    ]
    assert keys[0] < keys[1]
    assert collect_sorted_rows(second_replay.all_links()) == collect_sorted_rows(
        first_replay.all_links()
    )
    assert collect_sorted_rows(second_replay.late_pages.read(), "page_id") == [
        (10,),
        (11,),
    ]
    assert collect_sorted_rows(
        second_replay.quarantine.read(), "page_id", "reason"
    ) == [(11, "bad_id")]


def test_sql_catalog_reflects_load_from_another_session(
    results, phases, hostile_export, tmp_path
):
    def build_sql_for_all_types(report):
        replacement = ", ".join(rf"\1'{label}')" for label in TYPE_KEYWORDS)
        return re.sub(
            r"(\('.*, )'Data \w+'\)", replacement, load_sql_definition(report), count=1
        )

    marts = {
        f"get_vacancies_by_{dimension}": build_sql_for_all_types(f"mart_by_{dimension}")
        for dimension in ("region", "employer")
    }
    marts["get_vacancies"] = load_sql_definition("mart_by_type")
    expected = []
    staged_count = len(read_rows(hostile_export, "stage_vacancy"))
    for phase, model in phases.items():
        row_counts = {
            ("proc", "settings"): int(phase == "after"),
            ("stage", "vacancy"): staged_count,
        }
        row_counts |= {("core", name): len(rows) for name, rows in model.tables.items()}
        expected += [
            (phase, *name, row_count, None, None)
            for name, row_count in row_counts.items()
        ]
        for name, sql in marts.items():
            totals_sql = f"SELECT count(*), sum(cnt_open), sum(cnt_salary) FROM ({sql})"
            expected.append(
                (
                    phase,
                    "mart",
                    name,
                    *run_sql(model.write_export(tmp_path), totals_sql)[1][0],
                )
            )
    assert_same_rows(results(queries.warehouse_sql_catalog), expected)


def outcome(model, kind, row):
    def get_surrogate_keys(hub_kind):
        return {
            hub_id
            for hub_id, key in model.keys(hub_kind).items()
            if key == business_key(hub_kind, row)
        }

    def normalize_attributes(version):
        shared_columns = [
            name for name in CORE_SCHEMAS[f"sat_{kind}"].names[3:] if name in row
        ]
        return [
            None if version[name] == datetime(1900, 1, 1) else version[name] or None
            for name in shared_columns
        ]

    target_ids = get_surrogate_keys(kind)
    vacancy_ids = get_surrogate_keys("vacancy")
    versions = [r for r in model.tables[f"sat_{kind}"] if r[f"{kind}_id"] in target_ids]
    link_end_dates = [
        link["date_to"]
        for link in model.tables.get(f"link_vacancy_{kind}", [])
        if link["vacancy_id"] in vacancy_ids and link[f"{kind}_id"] in target_ids
    ]
    conditions = {
        "no_key": business_key(kind, row) is None,
        "no_hub": not target_ids,
        "no_satellite": not versions,
        "differs": normalize_attributes(row) not in map(normalize_attributes, versions),
        "no_link": kind != "vacancy" and not link_end_dates,
        "closed_link": kind != "vacancy" and all(link_end_dates),
    }
    return next(filter(conditions.get, conditions), "ok")


def test_reconciliation_counts_rows_by_first_matching_outcome(
    results, phases, hostile_export
):
    ids_by_outcome = defaultdict(list)
    for row in read_rows(hostile_export, "stage_vacancy"):
        for phase, model in phases.items():
            for kind in KINDS:
                ids_by_outcome[phase, kind, outcome(model, kind, row)].append(row["id"])
    expected = [(*key, len(ids), len(set(ids))) for key, ids in ids_by_outcome.items()]
    assert_same_rows(results(queries.load_reconciliation), expected)


def test_retention_archives_expired_vacancies_and_copies_link_targets(results, phases):
    tables = phases["before"].tables
    deleted = [
        row
        for row in tables["sat_vacancy"]
        if row["deleted_at"] and row["published_at"]
    ]
    archived_ids = {
        "vacancy": {
            row["vacancy_id"] for row in deleted if row["published_at"] <= day(-31)
        }
    }
    for kind in LINK_KINDS:
        links = tables[f"link_vacancy_{kind}"]
        archived_ids[kind] = {
            link[f"{kind}_id"]
            for link in links
            if link["vacancy_id"] in archived_ids["vacancy"]
        }
    expected = []
    for name, rows in tables.items():
        kind = name.split("_")[1]
        archived_count = sum(row[f"{kind}_id"] in archived_ids[kind] for row in rows)
        expected.append(
            (
                name,
                len(rows),
                len(rows) - archived_count * (kind == "vacancy"),
                archived_count,
            )
        )
    assert archived_ids["vacancy"]
    assert_same_rows(results(queries.vault_retention), expected)


def test_second_source_load_does_not_modify_first_source_rows(results, hostile_export):
    model = VaultModel(hostile_export, source="agency", match_source=True)
    model.load(read_rows(hostile_export, "stage_vacancy"), STAGED_AT)
    sources = {
        row["vacancy_id"]: row["record_source"] for row in model.tables["hub_vacancy"]
    }

    def count_by_source(rows):
        return Counter(
            row.get("record_source") or sources.get(row["vacancy_id"]) for row in rows
        )

    expected = [
        (
            name,
            source,
            row_count,
            *(
                count_by_source(model.changes[name, change_type])[source]
                for change_type in CHANGES
            ),
        )
        for name, rows in model.tables.items()
        for source, row_count in count_by_source(rows).items()
    ]
    assert_same_rows(results(queries.vault_load_second_source), expected)


def test_archived_surrogate_keys_are_not_reused(spark, tmp_path):
    timestamps = {"published_at": day(-5), "deleted_at": day(0)}
    export = Export(
        spark, write_export(tmp_path, sat_vacancy=[{"vacancy_id": 70, **timestamps}])
    )
    active = Warehouse.scratch_copy(export, [VACANCY.satellite])
    archive = Warehouse.scratch(spark)
    archive_vacancies(active, archive, day(0), min_age_days=5)
    assert [vault.satellite(VACANCY).count() for vault in (active, archive)] == [0, 1]
    assert get_id_high_water_marks(vault_facts(active))[VACANCY.hub] == 70


@pytest.mark.parametrize("by_stream", [False, True])
def test_late_arriving_pages_are_stored_without_duplicates(
    spark, warehouse, tmp_path, monkeypatch, by_stream
):
    monkeypatch.setattr(daily, "load_vault", lambda *_: [])
    landing = Landing(spark, tmp_path / "landing")
    rules = LoadRules(boolean_archived=True)
    for first_id, fetches in (
        (1, ON_TIME_FETCHES[:1]),
        (10, LATE_FETCHES[:1]),
        (10, LATE_FETCHES[:1]),
    ):
        landing.land(pages(spark, *fetches, first_id=first_id))
        if by_stream:
            VaultLoader(warehouse, rules).run_available(landing.stream())
        else:
            daily.load_pending_runs(landing, warehouse, rules)
    assert collect_sorted_rows(warehouse.late_pages.read(), "page_id", "body") == [
        (10, LATE_FETCHES[0]["body"])
    ]
    assert collect_sorted_rows(warehouse.stage.read(), "id", "is_archive") == [
        (1, False),
        (2, True),
    ]


def test_replay_rejects_vault_initialized_from_export(
    spark, hostile_export, monkeypatch
):
    monkeypatch.setattr(daily, "load_vault", lambda *_: [])
    warehouse = Warehouse.scratch_copy(Export(spark, hostile_export), [VACANCY.hub])
    landing = Landing.scratch_copy(pages(spark, ON_TIME_FETCHES[0]))
    daily.load_pending_runs(landing, warehouse)
    with pytest.raises(ReplayError):
        replay(landing, warehouse)
    assert not warehouse.core(VACANCY.satellite).exists()
