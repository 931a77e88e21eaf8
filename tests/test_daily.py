"""Test the jobs that load landed pages into the vault against the reference model."""

from collections import Counter

import pytest

from hirevault.definitions import load_sql_definition
from hirevault.marts.queries import employer_mart_refresh
from hirevault.plans import queries
from hirevault.sources.export import STAGED_AT
from hirevault.streaming.queries import stream_vault_load
from tests.support.background import make_collect_job, started
from tests.support.builders import read_rows
from tests.support.compare import assert_same_rows, run_sql
from tests.support.vault_model import LINK_KINDS, VaultModel, read_staged_runs


@pytest.fixture(scope="module")
def results(spark, small_export, hostile_export):
    export_dirs = {
        queries.first_load: hostile_export,
        stream_vault_load: hostile_export,
        queries.daily_load: small_export,
        queries.pages_to_type_mart: hostile_export,
        employer_mart_refresh: small_export,
    }
    with started(
        {job: make_collect_job(job, spark, path) for job, path in export_dirs.items()}
    ) as futures:
        yield lambda job: futures[job].result()


@pytest.fixture(scope="module")
def built_from_nothing(hostile_export):
    model = VaultModel()
    for run_at, rows in read_staged_runs(hostile_export, first_window_days=30).items():
        model.load(rows, run_at)
    return model


def test_first_load(results, built_from_nothing):
    tables = built_from_nothing.tables
    keys = built_from_nothing.keys("vacancy")
    links = [link for kind in LINK_KINDS for link in tables[f"link_vacancy_{kind}"]]
    link_counts = Counter(link["vacancy_id"] for link in links)
    open_link_counts = Counter(
        link["vacancy_id"] for link in links if link["date_to"] is None
    )
    columns = (
        "vacancy_name published_at type grade created_at updated_at deleted_at".split()
    )
    expected = [
        (
            keys[hub_id],
            *(row[column] for column in columns),
            link_counts[hub_id],
            open_link_counts[hub_id],
        )
        for row in tables["sat_vacancy"]
        for hub_id in [row["vacancy_id"]]
    ]
    assert_same_rows(results(queries.first_load), expected)


def test_streaming_load_links_match_reference_model(results, built_from_nothing):
    keys = {kind: built_from_nothing.keys(kind) for kind in ("vacancy", *LINK_KINDS)}
    expected = [
        (
            kind,
            keys["vacancy"][link["vacancy_id"]],
            keys[kind][link[f"{kind}_id"]],
            link["date_from"],
            link["date_to"],
        )
        for kind in LINK_KINDS
        for link in built_from_nothing.tables[f"link_vacancy_{kind}"]
    ]
    assert_same_rows(results(stream_vault_load), expected)


def test_daily_load_counts(results, small_export):
    model = VaultModel(small_export)
    expected = [
        (run_at, *counts)
        for run_at, rows in read_staged_runs(small_export).items()
        for counts in model.load(rows, run_at)
    ]
    assert_same_rows(results(queries.daily_load), expected)


def test_pages_to_type_mart(results, hostile_export, tmp_path):
    model = VaultModel(hostile_export)
    for run_at, rows in read_staged_runs(hostile_export).items():
        model.load(rows, run_at)
    _, expected = run_sql(
        model.write_export(tmp_path), load_sql_definition("mart_by_type")
    )
    assert_same_rows(results(queries.pages_to_type_mart), expected)


def test_employer_mart_refresh_matches_full_rebuild(results, small_export, tmp_path):
    model = VaultModel(small_export)
    model.load(read_rows(small_export, "stage_vacancy"), STAGED_AT)
    _, rebuilt = run_sql(
        model.write_export(tmp_path), load_sql_definition("mart_by_employer")
    )
    assert_same_rows(results(employer_mart_refresh), [row[1:] for row in rebuilt])
