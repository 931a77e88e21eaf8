"""Tests for mart aggregation rules, using vaults small enough to verify by hand."""

from itertools import count

import pytest

from hirevault.marts.cells import BY_EMPLOYER, MartRules, mart_cells
from hirevault.marts.pay_marts import (
    legacy_layout,
    build_unnumbered_mart,
    vacancies_by_employer,
    vacancies_by_region,
    vacancies_by_type,
)
from hirevault.marts.sql_functions import register_mart_functions
from hirevault.marts.stored import StoredEmployerMart
from hirevault.sources.export import Export
from hirevault.sources.warehouse import Warehouse
from tests.support.builders import InMemoryVault, day
from tests.support.compare import collect_sorted_rows
from tests.support.shuffles import measure_shuffle_rows

ENGINEERS = ["Data Engineer"]
OFFERS = {1: (100, 0), 2: (0, 100), 3: (0, 0), 4: (100, 200)}
OVERALL_COLUMNS = ("cnt_open", "cnt_salary", "avg_salary", "min_salary", "max_salary")


def make_vault(spark, *vacancies, names=("A",)):
    """Build a vault of open intern vacancies from link targets. Area/employer IDs start at 1."""
    link_ids = count()
    tables = {
        "sat_vacancy": [
            {
                "vacancy_id": n,
                "type": "Data Engineer",
                "grade": "Intern",
                "is_open": True,
                **overrides,
            }
            for n, overrides in enumerate(vacancies)
        ],
        "sat_area": [
            {"area_id": n, "area_name": name} for n, name in enumerate(names, 1)
        ],
        "sat_employer": [
            {"employer_id": n, "employer_name": name} for n, name in enumerate(names, 1)
        ],
        "sat_experience": [{"experience_id": 1, "experience_name": "Нет опыта"}],
        "sat_salary": [
            {"salary_id": n, "salary_from": low, "salary_to": high}
            for n, (low, high) in OFFERS.items()
        ],
    }
    target_fields = {
        "area": "places",
        "employer": "places",
        "experience": "bands",
        "salary": "pay",
    }
    for entity, field in target_fields.items():
        tables[f"link_vacancy_{entity}"] = [
            {
                "link_id": next(link_ids),
                "vacancy_id": n,
                f"{entity}_id": target_id,
                **overrides,
            }
            for n, overrides in enumerate(vacancies)
            for target_id in overrides.get(field, [1])
        ]
    return InMemoryVault(spark, **tables)


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (MartRules(), (4, 2, 87.5, 0, 200)),
        (MartRules(true_midpoint=True), (4, 2, 87.5, 0, 150)),
        (MartRules(exclude_unpaid=True), (4, 2, 350 / 3, 50, 200)),
    ],
)
def test_aggregates_one_sided_and_missing_salary_ranges(spark, rules, expected):
    vault = make_vault(spark, *({"pay": [salary_id]} for salary_id in OFFERS))
    assert collect_sorted_rows(vacancies_by_type(vault, rules), *OVERALL_COLUMNS) == [
        expected
    ]


def test_link_fan_out_is_counted_without_joining_links(spark):
    vault = make_vault(
        spark, {"places": [1] * 1000, "bands": [1] * 1000, "pay": [1, 2] * 500}
    )
    mart_df = vacancies_by_region(vault, ENGINEERS)
    assert collect_sorted_rows(mart_df, *OVERALL_COLUMNS, "intern_cnt") == [
        (10**12, 10**12 // 2, 75, 50, 100, 1)
    ]


def test_role_metrics_are_zero_for_null_names_and_missing_salaries(spark):
    vault = make_vault(
        spark, {"places": [1]}, {"places": [2], "pay": []}, names=(None, "B")
    )
    mart_df = vacancies_by_region(vault, ENGINEERS)
    assert collect_sorted_rows(
        mart_df, "id", "area_name", "cnt_open", "ratio", "intern_cnt", "no_exp_avg"
    ) == [
        (1, "B", 1, 0, 0, 0),
        (2, None, 1, 1, 0, 0),
    ]


def test_current_only_excludes_deleted_vacancies_and_closed_links(spark):
    vault = make_vault(spark, {}, {"deleted_at": day(0)}, {"date_to": day(0)})
    assert collect_sorted_rows(vacancies_by_type(vault), "cnt_open") == [(3,)]
    assert collect_sorted_rows(
        vacancies_by_type(vault, MartRules(current_only=True)), "cnt_open"
    ) == [(1,)]


def test_legacy_layout_swaps_min_and_max_column_names(spark):
    mart_df = legacy_layout(
        vacancies_by_type(make_vault(spark, {"pay": [1]}, {"pay": [4]}))
    )
    assert collect_sorted_rows(mart_df, "intern_max", "intern_min", "no_exp_max") == [
        (100, 200, 200)
    ]


@pytest.mark.usefixtures("several_partitions")
@pytest.mark.parametrize(
    ("collation", "names"),
    [
        (None, ["B", "a", "Ёлка", "Арка", None]),
        ("UNICODE", ["a", "B", "Арка", "Ёлка", None]),
    ],
)
def test_python_and_sql_marts_return_sorted_numbered_rows(spark, collation, names):
    vault = make_vault(spark, {"places": range(1, 6)}, names=names[::-1])
    rules = MartRules(collation=collation)
    register_mart_functions(vault, rules)
    for dimension, build_mart in (
        ("region", vacancies_by_region),
        ("employer", vacancies_by_employer),
    ):
        rows = build_mart(vault, ENGINEERS, rules).collect()
        assert [row[:2] for row in rows] == list(enumerate(names, 1))
        query_prefix = f"SELECT * FROM get_vacancies_by_{dimension}"
        assert (
            spark.sql(f"{query_prefix}(array('Data Engineer', NULL))").collect() == rows
        )
        assert spark.sql(f"{query_prefix}(array())").collect() == []


def test_sql_functions_are_lazy_and_reflect_vault_updates(spark, tmp_path):
    vault = make_vault(spark, {}, {})
    initial_tables = {
        ("core", name): lambda name=name: vault.read(name) for name in vault.tables
    }
    warehouse = Warehouse(spark, tmp_path, initial_tables)
    assert measure_shuffle_rows(spark, lambda: register_mart_functions(warehouse)) == 0
    warehouse.core("sat_vacancy").replace(
        warehouse.read("sat_vacancy").filter("vacancy_id = 0")
    )
    assert collect_sorted_rows(spark.sql("SELECT cnt_open FROM get_vacancies()")) == [
        (1,)
    ]


def test_rejects_string_as_type_list(spark):
    with pytest.raises(TypeError):
        vacancies_by_region(make_vault(spark), "Data Engineer")


def test_type_filter_and_column_pruning_are_pushed_down(spark, small_export, capsys):
    vacancies_by_region(Export(spark, small_export), ENGINEERS).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(type,Data Engineer)" in plan
    assert "vacancy_name" not in plan


def test_name_filter_on_unnumbered_mart_is_pushed_down(spark, small_export, capsys):
    cells = mart_cells(Export(spark, small_export), BY_EMPLOYER)
    build_unnumbered_mart(cells, BY_EMPLOYER).filter("employer_name = 'Acme'").explain(
        "formatted"
    )
    assert "EqualTo(employer_name,Acme)" in capsys.readouterr().out


def test_refresh_recomputes_only_affected_names(spark, tmp_path):
    names = ("kept", "renamed", "retitled", "described", None)
    vacancies = [{"places": [n], "pay": [9 if n == 4 else 1]} for n in range(1, 6)]
    vault = make_vault(spark, *vacancies, names=names)
    initial_tables = {
        ("core", name): lambda name=name: vault.read(name) for name in vault.tables
    }
    mart = StoredEmployerMart(Warehouse(spark, tmp_path, initial_tables), ENGINEERS)
    mart.build()

    vault.tables["sat_employer"][1].update(employer_name=None, updated_at=day(0))
    vault.tables["sat_vacancy"][2].update(type="Data Analyst", updated_at=day(0))
    vault.tables["sat_salary"].append(
        {"salary_id": 9, "salary_from": 7, "salary_to": 0, "load_date": day(0)}
    )
    assert {name for (name,) in mart.stale_names(day(0)).collect()} == set(names) - {
        "kept"
    }
    expected = collect_sorted_rows(vacancies_by_employer(vault, ENGINEERS).drop("id"))
    for _ in range(2):
        mart.refresh(since=day(0))
        assert collect_sorted_rows(mart.read()) == expected
