"""Tests for versioned tables and the warehouse, landing and shared directories."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from hirevault.schema import BIGINT, optional
from hirevault.session import run_concurrently, new_scratch_path, get_shared_folder
from hirevault.sources.keyed import KeyedTable
from hirevault.sources.landing import Landing
from hirevault.sources.tables import REPLACE, Table
from tests.support.builders import pages
from tests.support.compare import collect_sorted_rows

ID_SCHEMA = StructType(optional(id=BIGINT))


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/my numbers", ID_SCHEMA)


def test_replace_accepts_rows_derived_from_same_table(spark, table):
    table.append(spark.range(2))
    table.append(spark.range(1))
    original_df = table.read()
    table.replace(original_df.selectExpr("id + 10 AS id"))
    assert collect_sorted_rows(table.read()) == [(10,), (10,), (11,)]
    assert collect_sorted_rows(original_df) == [(0,), (0,), (1,)]
    assert len(table.obsolete_folders()) == 2


def test_append_overwrites_rows_with_same_label(spark, table):
    table.append(spark.range(1, 2), "a, or/else")
    table.append(spark.range(2, 3), "b")
    table.append(spark.range(3, 4), "a, or/else")
    assert collect_sorted_rows(table.read()) == [(2,), (3,)]
    assert collect_sorted_rows(table.read_labelled(["b"])) == [(2,)]
    assert table.labels() == {"a, or/else", "b"}


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(1))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('lost')) AS id")
        )
    assert collect_sorted_rows(table.read()) == [(0,)]


def test_publish_rejects_draft_after_concurrent_write(spark, table):
    draft = table.draft(spark.range(1), REPLACE)
    assert not table.exists()
    table.append(spark.range(5, 6))
    with pytest.raises(RuntimeError, match="Another job"):
        table.publish(draft)


def test_keyed_table_keeps_latest_rows_after_compaction(spark, warehouse):
    keyed_table = KeyedTable(
        warehouse, "mart", "k", StructType(optional(id=BIGINT, n=BIGINT)), 2
    )
    for n in (9, 8, 7, 6, 9):
        keyed_table.upsert(
            spark.range(n - 5).selectExpr("id", f"{n}L AS n"), label=str(n)
        )
    assert len(keyed_table.table.live_versions()) == 2
    assert collect_sorted_rows(keyed_table.read()) == [(0, 6), (1, 7), (2, 8), (3, 9)]
    assert collect_sorted_rows(keyed_table.read_keys(spark.range(0, 9, 3))) == [
        (0, 6),
        (3, 9),
    ]


def test_first_append_copies_initial_rows(spark, table):
    Table(spark, table.path, ID_SCHEMA, initial=lambda: spark.range(1)).append(
        spark.range(5, 6)
    )
    assert collect_sorted_rows(table.read()) == [(0,), (5,)]


def test_create_tables_is_idempotent_and_uses_declared_schemas(spark, warehouse):
    warehouse.create_tables()
    files = sorted(Path(warehouse.root).rglob("*"))
    warehouse.create_tables()
    assert sorted(Path(warehouse.root).rglob("*")) == files
    assert len(warehouse.declared_tables()) == 16
    for declared_table in warehouse.declared_tables().values():
        stored_df = spark.read.parquet(declared_table.path).drop("version")
        assert stored_df.schema == declared_table.schema.toNullable()


def test_pages_round_trip_through_landing_directory(spark, tmp_path):
    runs = [datetime(2025, 3, 9, 2, 30), datetime(2025, 4, 1, 0, 0, 0, 120)]
    # Synthetic response bodies that the file format must preserve exactly.
    page_rows = [
        {"run_at": run, "body": body}
        for run in runs
        for body in (None, "", '{\n"я\\":\0')
    ]
    landing = Landing(spark, tmp_path / "landing")
    assert landing.runs() == []
    landing.land(pages(spark, *page_rows))
    assert landing.runs() == runs
    landed_df = landing.read(runs[0]).union(landing.read(runs[1]))
    assert collect_sorted_rows(landed_df) == collect_sorted_rows(
        pages(spark, *page_rows)
    )


def test_scratch_path_is_under_configured_shared_directory(spark):
    assert new_scratch_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_configured_shared_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    job_results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: job_results.append(spark.range(3).count())]
        )
    assert job_results == [3]
