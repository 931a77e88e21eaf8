"""End-to-end CLI tests, from warehouse initialization to report output."""

import pytest

from hirevault.cli import main
from hirevault.sources.landing import Landing
from tests.support.builders import day, item, pages, make_response
from tests.support.compare import assert_matches_sql, collect_sorted_rows


def test_builds_sql_report_from_landed_pages(spark, tmp_path, capsys):
    def run_cli(*args):
        return main([*map(str, args), "--warehouse", str(tmp_path / "warehouse")])

    vacancy = item(
        1,
        day(-3),
        name="Junior Data Analyst",
        experience={"id": "none", "name": "Нет опыта"},
        area={"id": "1", "name": "North"},
        salary={"from": 100, "to": 200},
    )
    Landing(spark, tmp_path / "landing").land(pages(spark, make_response(vacancy)))
    assert run_cli("init", "--buckets", 2) == 0
    assert (
        run_cli("daily", "--landing", tmp_path / "landing", "--run-at", "2025-04-07")
        == 0
    )
    query = "SELECT area_name, junior_avg FROM get_vacancies_by_region(array('Data Analyst'))"
    assert run_cli("sql", query, "--output", tmp_path / "report") == 0
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "report"))) == [
        ("North", 200.0)
    ]
    assert run_cli("audit") == 0
    assert run_cli("obsolete") == 0
    assert "core/sat_vacancy/version=" in capsys.readouterr().out


def test_initializes_warehouse_from_export(spark, hostile_export, tmp_path, capsys):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    report_path = str(tmp_path / "report")
    assert main(["init", "--export", hostile_export, *warehouse_args]) == 0
    mart_args = ["mart", "employer", "--types", "Data Analyst"]
    assert main([*mart_args, "--output", report_path, *warehouse_args]) == 0
    assert_matches_sql(
        spark.read.parquet(report_path), "mart_by_employer", hostile_export
    )
    assert main(["audit", *warehouse_args]) == 1
    assert "rows break business_key" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_audit_fails_when_vault_is_missing(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["audit", "--warehouse", str(tmp_path)])
    assert "there is no vault" in capsys.readouterr().err
