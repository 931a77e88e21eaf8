"""Check each report that has a SQL definition against DuckDB's result for that SQL."""

import importlib
import inspect
from functools import partial

import pytest

from hirevault.definitions import has_sql_definition
from tests.support.background import CLUSTER_LIKE_CONF, started
from tests.support.compare import assert_matches_sql

PACKAGES = (
    "ingest",
    "plans",
    "marts",
    "quality",
    "history",
    "market",
    "matching",
    "streaming",
)
REPORTS = {
    name: function
    for package in PACKAGES
    for name, function in inspect.getmembers(
        importlib.import_module(f"hirevault.{package}.queries"), inspect.isfunction
    )
    if function.__module__.endswith(".queries") and has_sql_definition(name)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, small_export, hostile_export):
    cluster_like_session = spark.newSession()
    for key, value in CLUSTER_LIKE_CONF.items():
        cluster_like_session.conf.set(key, value)
    environments = {
        "sample": (spark, small_export),
        "hostile": (cluster_like_session, hostile_export),
    }

    def compare_report(name, tables):
        session, export_dir = environments[tables]
        assert_matches_sql(REPORTS[name](session, export_dir), name, export_dir)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with started(
        {
            (p["name"], p["tables"]): partial(compare_report, **p)
            for p in selected_params
        }
    ) as futures:
        yield futures


@pytest.mark.parametrize("tables", ["sample", "hostile"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_definition(comparisons, name, tables):
    comparisons[name, tables].result()
