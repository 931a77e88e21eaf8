"""Test vault batch loads against the row-by-row reference model and handwritten cases."""

import re

import pytest

from hirevault.marts.pay_marts import vacancies_by_type
from hirevault.operators.batches import Batches, LoadRules
from hirevault.plans import queries
from hirevault.plans.backfill import backfill
from hirevault.plans.control import RunOrderError
from hirevault.plans.facts import ConstraintError, get_id_high_water_marks, vault_facts
from hirevault.plans.repair import rekey_salary_hub, repair_duplicates
from hirevault.plans.vault_load import ChangedBatchError, load_vault
from hirevault.schema import CORE_SCHEMAS, CORE_TABLES, EMPLOYER, HUBS, VACANCY
from hirevault.sources.export import STAGED_AT, Export
from hirevault.sources.warehouse import TABLES_BY_VACANCY, Warehouse
from tests.support.background import make_collect_job, started
from tests.support.builders import day, make_df, read_rows, snapshots, stage
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
)
from tests.support.vault_model import KINDS, LINK_KINDS, VaultModel

EMPLOYER_TABLES = [
    VACANCY.hub,
    VACANCY.satellite,
    EMPLOYER.hub,
    EMPLOYER.satellite,
    EMPLOYER.link,
]


@pytest.fixture(scope="module")
def loaded_model(hostile_export):
    model = VaultModel(hostile_export)
    model.load(read_rows(hostile_export, "stage_vacancy"), STAGED_AT)
    return model


@pytest.fixture(scope="module")
def single_tables(spark, hostile_export):
    """Return the output rows of each single-table job, keyed by name (e.g. ``hub_area``)."""
    jobs = {
        name.rsplit("_", 1)[0]: make_collect_job(job, spark, hostile_export)
        for name, job in vars(queries).items()
        if re.fullmatch(r"(hub|sat|link)_[a-z]+_(load|merge|insert)", name)
    }
    with started(jobs) as futures:
        return {name: future.result() for name, future in futures.items()}


def build_backfilled_model(export_dir):
    model = VaultModel(export_dir)
    history = read_rows(export_dir, "stage_history")
    runs = sorted({row["run_at"] for row in history})
    for run_at in runs:
        model.load([row for row in history if row["run_at"] == run_at], run_at)
    return model, runs


def get_row_timestamps(row):
    inserted_at = row.get("load_date") or row["date_from"]
    return (
        inserted_at,
        row.get("updated_at"),
        row.get("deleted_at") or row.get("date_to"),
    )


def write_core_tables(warehouse, **tables):
    for name, rows in tables.items():
        rows = [{"record_source": "board", "load_date": day(-9), **row} for row in rows]
        warehouse.core(name).replace(make_df(warehouse.spark, rows, CORE_SCHEMAS[name]))


def test_load_counts_match_model(spark, small_export):
    expected = VaultModel(small_export).load(
        read_rows(small_export, "stage_vacancy"), STAGED_AT
    )
    assert_same_rows(queries.vault_load(spark, small_export).collect(), expected)


@pytest.mark.usefixtures("several_partitions")
def test_rows_and_counts_match_model_on_edge_case_data(spark, hostile_export):
    warehouse = Warehouse.scratch_copy(Export(spark, hostile_export))
    model = VaultModel(hostile_export)
    counts = load_vault(warehouse, Batches.single(warehouse.stage.read(), STAGED_AT))
    assert_same_rows(
        counts, model.load(read_rows(hostile_export, "stage_vacancy"), STAGED_AT)
    )
    model.assert_matches(warehouse)


def test_batch_load_is_idempotent(spark, hostile_export, loaded_model, tmp_path):
    loaded_export = loaded_model.write_export(tmp_path)
    warehouse = Warehouse.scratch_copy(Export(spark, loaded_export))
    counts = load_vault(
        warehouse, Batches.single(Export(spark, hostile_export).stage(), STAGED_AT)
    )
    assert {(table.inserted, table.updated) for table in counts} == {(0, 0)}
    VaultModel(loaded_export).assert_matches(warehouse)


@pytest.mark.usefixtures("several_partitions")
def test_bucketed_vault_matches_model_and_joins_without_shuffle(
    spark, hostile_export, loaded_model, tmp_path, capsys
):
    root = tmp_path / "bucketed vault"
    Warehouse.taking_over(
        Export(spark, hostile_export), root, buckets=3
    ).create_tables()
    warehouse = Warehouse(spark, root)
    load_vault(warehouse, Batches.single(warehouse.stage.read(), STAGED_AT))
    loaded_model.assert_matches(warehouse)
    # Each bucket has one file for existing rows and at most one more for new links.
    assert all(
        len(warehouse.read(name).inputFiles()) <= 2 * 3 for name in TABLES_BY_VACANCY
    )
    warehouse.satellite(VACANCY).join(warehouse.link(EMPLOYER), "vacancy_id").explain()
    assert "Exchange" not in capsys.readouterr().out
    loaded_export = loaded_model.write_export(tmp_path)
    assert_matches_sql(vacancies_by_type(warehouse), "mart_by_type", loaded_export)


@pytest.mark.parametrize("kind", KINDS)
def test_single_hub_load_matches_model(
    single_tables, hostile_export, loaded_model, kind
):
    rows = single_tables[f"hub_{kind}"]
    columns = ("record_source", "load_date", "external_id")
    expected = [
        [row[column] for column in columns]
        for row in loaded_model.tables[f"hub_{kind}"]
    ]
    assert_same_rows([row[1:] for row in rows], expected)
    business_keys = {row[0]: row.external_id for row in rows}
    assert len(business_keys) == len(rows)
    assert VaultModel(hostile_export).keys(kind).items() <= business_keys.items()


@pytest.mark.parametrize("kind", KINDS)
def test_single_satellite_load_matches_model(single_tables, loaded_model, kind):
    key_column, *columns = CORE_SCHEMAS[f"sat_{kind}"].names
    expected = [
        [
            loaded_model.keys(kind).get(row[key_column]),
            *(row[column] for column in columns),
        ]
        for row in loaded_model.tables[f"sat_{kind}"]
    ]
    assert_same_rows([row[1:] for row in single_tables[f"sat_{kind}"]], expected)


@pytest.mark.parametrize("kind", LINK_KINDS)
def test_single_link_load_matches_model(single_tables, loaded_model, kind):
    rows = single_tables[f"link_{kind}"]
    vacancy_keys = loaded_model.keys("vacancy")
    target_keys = loaded_model.keys(kind)
    expected = [
        (
            vacancy_keys.get(r["vacancy_id"]),
            target_keys.get(r[f"{kind}_id"]),
            r["date_from"],
            r["date_to"],
        )
        for r in loaded_model.tables[f"link_vacancy_{kind}"]
    ]
    assert_same_rows([row[1:] for row in rows], expected)
    assert len({row.link_id for row in rows}) == len(rows)


def test_restart_counts_match_uninterrupted_load(spark, hostile_export, loaded_model):
    def count_changes(rows):
        return [
            sum(get_row_timestamps(row)[i] == STAGED_AT for row in rows)
            for i in range(3)
        ]

    expected = [
        (attempt, name, len(rows), *count_changes(rows))
        for attempt in (2, 3)
        for name, rows in loaded_model.tables.items()
    ]
    assert_same_rows(
        queries.vault_load_restart(spark, hostile_export).collect(), expected
    )


def test_backfill_summary_matches_model(spark, small_export):
    model, _ = build_backfilled_model(small_export)
    expected = []
    for name, rows in model.tables.items():
        row_timestamps = [get_row_timestamps(row) for row in rows]
        for inserted_at in {timestamp for timestamp, _, _ in row_timestamps}:
            cohort = [row for row in row_timestamps if row[0] == inserted_at]
            update_times, end_times = (
                [row[i] for row in cohort if row[i]] for i in (1, 2)
            )
            earliest_times = min(update_times, default=None), min(
                end_times, default=None
            )
            expected.append(
                (
                    name,
                    inserted_at,
                    len(cohort),
                    len(update_times),
                    len(end_times),
                    *earliest_times,
                )
            )
    assert_same_rows(queries.vault_backfill(spark, small_export).collect(), expected)


@pytest.mark.usefixtures("several_partitions")
def test_backfill_matches_daily_loads_after_partial_load(spark, hostile_export):
    export = Export(spark, hostile_export)
    warehouse = Warehouse.scratch_copy(export)
    model, runs = build_backfilled_model(hostile_export)
    preloaded_tables = [*HUBS, "sat_employer", "link_vacancy_area"]
    load_vault(
        warehouse, Batches(export.snapshots(), runs).only(runs[:3]), preloaded_tables
    )
    published_rows = collect_sorted_rows(warehouse.hub(VACANCY))

    assert backfill(warehouse, export.snapshots()) == runs
    assert backfill(warehouse, export.snapshots()) == []
    model.assert_matches(warehouse)
    assert set(published_rows) <= set(collect_sorted_rows(warehouse.hub(VACANCY)))
    with pytest.raises(RunOrderError):
        backfill(warehouse, snapshots(spark, {"id": 1, "run_at": day(7)}))


def test_links_for_skewed_key_are_written_by_multiple_tasks(spark, warehouse):
    row_count = 1_000_001
    skewed_df = spark.range(row_count).selectExpr("1L AS id", "5L AS employer_id")
    tables = ["hub_vacancy", "hub_employer", EMPLOYER.link]
    counts = load_vault(warehouse, Batches.single(skewed_df, day(0)), tables)
    assert [table.inserted for table in counts] == [1, 1, row_count]
    counts_per_file = (
        warehouse.link(EMPLOYER).groupBy("_metadata.file_name").count().collect()
    )
    assert max(link_count for _, link_count in counts_per_file) < row_count / 3

    counts = load_vault(warehouse, Batches.single(skewed_df, day(1)), tables)
    assert counts[-1] == (EMPLOYER.link, row_count, 0, 0, 0)


def test_null_vacancy_id_fails_load_before_publishing(spark, warehouse):
    with pytest.raises(ConstraintError, match="hub_vacancy"):
        load_vault(warehouse, Batches.single(stage(spark, {"employer_id": 1}), day(0)))
    assert not any(warehouse.core(name).exists() for name in CORE_TABLES)


def test_loaded_run_is_skipped_only_if_rows_are_unchanged(spark, warehouse):
    def load_batch(*rows):
        return load_vault(
            warehouse, Batches.single(stage(spark, *rows), day(0)), ["hub_vacancy"]
        )

    assert load_batch({"id": 1, "salary_from": 5}, {"id": 2})
    assert load_batch({"id": 2}, {"id": 1, "salary_from": 5}) == []
    with pytest.raises(ChangedBatchError):
        load_batch({"id": 1, "salary_to": 5}, {"id": 2})


def test_duplicate_surrogate_key_fails_load(spark, warehouse):
    write_core_tables(
        warehouse, hub_vacancy=[{"vacancy_id": 1, "external_id": key} for key in "12"]
    )
    with pytest.raises(ConstraintError, match="1 repeat"):
        load_vault(
            warehouse, Batches.single(stage(spark, {"id": 3}), day(0)), ["hub_vacancy"]
        )


@pytest.mark.parametrize(
    ("null_safe", "expected"), [(False, ("", None)), (True, (None, day(1)))]
)
def test_empty_to_null_change_is_detected_only_when_null_safe(
    spark, warehouse, null_safe, expected
):
    snapshots_df = snapshots(
        spark,
        {"id": 1, "employer_id": 5, "employer_name": "", "run_at": day(0)},
        {"id": 1, "employer_id": 5, "employer_name": None, "run_at": day(1)},
    )
    batches = Batches(snapshots_df, [day(0), day(1)], LoadRules(null_safe=null_safe))
    load_vault(warehouse, batches, ["hub_employer", "sat_employer"])
    assert collect_sorted_rows(
        warehouse.satellite(EMPLOYER), "employer_name", "updated_at"
    ) == [expected]


@pytest.mark.parametrize(("restamp", "ended_at"), [(True, day(41)), (False, day(40))])
def test_empty_runs_end_date_rows_and_optionally_update_end_dates(
    spark, warehouse, restamp, ended_at
):
    snapshots_df = snapshots(spark, {"id": 1, "employer_id": 5, "published_at": day(0)})
    batches = Batches(
        snapshots_df, [day(0), day(40), day(41)], LoadRules(restamp=restamp)
    )
    load_vault(
        warehouse,
        batches,
        ["hub_vacancy", "hub_employer", "sat_vacancy", EMPLOYER.link],
    )
    assert collect_sorted_rows(warehouse.link(EMPLOYER), "date_to") == [(ended_at,)]
    assert collect_sorted_rows(warehouse.satellite(VACANCY), "deleted_at") == [
        (ended_at,)
    ]


def test_match_source_isolates_rows_and_links_by_record_source(spark, warehouse):
    for source, name in (("board", "Acme"), ("agency", "Other")):
        batch_df = stage(spark, {"id": 1, "employer_id": 5, "employer_name": name})
        rules = LoadRules(source=source, match_source=True)
        load_vault(warehouse, Batches.single(batch_df, day(0), rules), EMPLOYER_TABLES)
    satellite_rows = collect_sorted_rows(
        warehouse.keyed_satellite(EMPLOYER), "record_source", "employer_name"
    )
    assert satellite_rows == [("agency", "Other"), ("board", "Acme")]
    assert collect_sorted_rows(warehouse.link(EMPLOYER), "date_to") == [
        (None,),
        (None,),
    ]

    load_vault(warehouse, Batches.single(stage(spark), day(1), rules), EMPLOYER_TABLES)
    links_df = warehouse.link(EMPLOYER).join(warehouse.hub(VACANCY), "vacancy_id")
    assert collect_sorted_rows(links_df, "record_source", "date_to") == [
        ("agency", day(1)),
        ("board", None),
    ]


def test_second_source_inserts_keys_even_if_present_in_first_source(
    spark, hostile_export
):
    batch_rows = read_rows(hostile_export, "stage_vacancy")
    expected = []
    for kind, column in (("vacancy", "id"), ("employer", "employer_id")):
        hub_rows = read_rows(hostile_export, f"hub_{kind}")
        existing_keys = {(row["record_source"], row["external_id"]) for row in hub_rows}
        expected += [
            (kind, key, "agency", STAGED_AT, ("board", key) in existing_keys)
            for key in {
                str(row[column]) for row in batch_rows if row[column] is not None
            }
            if ("agency", key) not in existing_keys
        ]
    inserted_df = queries.second_source_load(spark, hostile_export)
    assert_same_rows(inserted_df.drop("hub_id").collect(), expected)


def test_in_place_repair_deduplicates_satellite_and_retires_surrogate_keys(warehouse):
    business_keys = {1: "10", 2: "10", 3: "20", 9: "20"}
    employer_names = {1: "own", 2: "duplicate", 9: "inherited"}
    write_core_tables(
        warehouse,
        hub_employer=[
            {"employer_id": n, "external_id": key} for n, key in business_keys.items()
        ],
        sat_employer=[
            {"employer_id": n, "employer_name": name}
            for n, name in employer_names.items()
        ],
        link_vacancy_employer=[
            {"link_id": n, "vacancy_id": 7, "employer_id": n, "date_from": day(-n)}
            for n in (1, 2)
        ],
    )
    repair_duplicates(warehouse, warehouse)
    rerun_df = repair_duplicates(warehouse, warehouse)
    assert collect_sorted_rows(rerun_df, "merged_links") == [(1,)]
    assert collect_sorted_rows(warehouse.hub(EMPLOYER), "employer_id") == [(1,), (3,)]
    assert collect_sorted_rows(warehouse.attributes(EMPLOYER)) == [
        (1, "own", None),
        (3, "inherited", None),
    ]
    assert collect_sorted_rows(warehouse.link(EMPLOYER)) == [(1, 7, 1, day(-2), None)]
    assert collect_sorted_rows(warehouse.surrogate_map.read()) == [
        ("employer", 2, 1),
        ("employer", 9, 3),
    ]
    assert get_id_high_water_marks(vault_facts(warehouse))["hub_employer"] == 9


def test_legacy_salary_keys_are_rebuilt_from_satellite(warehouse):
    legacy_keys = {1: "9000.0RUBf", 2: "x"}
    write_core_tables(
        warehouse,
        hub_salary=[
            {"salary_id": n, "external_id": key} for n, key in legacy_keys.items()
        ],
        sat_salary=[
            {
                "salary_id": 1,
                "salary_from": 900,
                "salary_to": 0,
                "salary_currency": "RUB",
            }
        ],
    )
    rekey_salary_hub(warehouse)
    keys = collect_sorted_rows(warehouse.read("hub_salary"), "salary_id", "external_id")
    assert keys == [(1, "900.00|0.00|RUB|f"), (2, "x")]
