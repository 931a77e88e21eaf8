"""Sketch estimates match exact results within their error bounds."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import mean

import pytest

from hirevault.market import queries
from hirevault.market.sketches import find_frequent_titles
from tests.support.builders import read_rows


@pytest.fixture(params=["medium_export", "hostile_export"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_rolling_distinct_counts_are_within_tolerance(spark, folder):
    rows_by_area = defaultdict(list)
    for row in read_rows(folder, "stage_history"):
        rows_by_area[row["area_id"]].append(row)
    estimates = queries.approx_market_reach(spark, folder).collect()
    expected_keys = {
        (area, row["run_at"].date())
        for area, rows in rows_by_area.items()
        for row in rows
    }
    assert Counter(row[:2] for row in estimates) == Counter(expected_keys)
    for area, day, *approx_counts in estimates:
        window_rows = [
            row
            for row in rows_by_area[area]
            if 0 <= (day - row["run_at"].date()).days < 7
        ]
        for column, estimate in zip(("id", "employer_id"), approx_counts):
            exact_count = len({row[column] for row in window_rows} - {None})
            assert estimate == pytest.approx(exact_count, rel=0.05)


def test_salary_quantiles_are_within_rank_error(spark, folder):
    amounts = defaultdict(list)
    for row in read_rows(folder, "stage_history"):
        if bounds := [b for b in (row["salary_from"], row["salary_to"]) if b and b > 0]:
            for rollup_key in ((False, row["area_id"]), (True, None)):
                amounts[*rollup_key, row["salary_currency"]].append(float(mean(bounds)))
    estimates = queries.approx_offer_quantiles(spark, folder).collect()
    assert {row[:3]: row.amounts for row in estimates} == {
        k: len(v) for k, v in amounts.items()
    }
    for row in estimates:
        values = sorted(amounts[row[:3]])
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[4:]):
            assert bisect_left(values, estimate) <= (quantile + 0.01) * len(values) + 1
            assert bisect_right(values, estimate) >= (quantile - 0.01) * len(values) - 1


def test_frequent_title_counts_are_within_error_bounds(spark, folder):
    titles = (row["vacancy_name"] or "" for row in read_rows(folder, "stage_history"))
    exact_counts = Counter(
        filter(None, (re.sub(" +", " ", title.lower()).strip(" ") for title in titles))
    )
    total = exact_counts.total()
    estimates = queries.approx_frequent_titles(spark, folder).collect()
    assert {row.title for row in estimates} >= {
        t for t in exact_counts if exact_counts[t] >= 0.002 * total
    }
    for title, estimate, total_rows in estimates:
        assert total_rows == total
        assert (
            exact_counts[title] >= 0.001 * total >= abs(estimate - exact_counts[title])
        )


def test_finds_frequent_titles_when_cardinality_exceeds_sketch_capacity(spark):
    title_expr = (
        "IF(id % 500 = 0, 'Frequent', IF(id % 1100 = 1, 'Rare', 'Title ' || id))"
    )
    titles_df = spark.range(100_000).selectExpr(f"{title_expr} AS vacancy_name")
    [(frequent_title, estimate, _)] = find_frequent_titles(titles_df).collect()
    assert frequent_title == "frequent"
    assert estimate == pytest.approx(200, abs=100)
