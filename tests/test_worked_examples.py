"""Test reports on small synthetic edge cases against manually calculated results."""

from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial

import pytest

from hirevault.history import queries as history
from hirevault.ingest import queries as ingest
from hirevault.market import queries as market
from hirevault.marts import queries as marts
from hirevault.quality import queries as quality
from hirevault.streaming import queries as streaming
from tests.support.background import started
from tests.support.builders import (
    day,
    item,
    make_page_rows,
    make_response,
    write_export,
)
from tests.support.compare import assert_same_rows

HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)
EXAMPLES = {}


def example(report, expected, where="true", **tables):
    EXAMPLES[report.__name__] = report, tables, where, expected


def rows(columns, *values, **defaults):
    return [
        {**defaults, **dict(zip(columns.split(), row, strict=True))} for row in values
    ]


def make_snapshot_rows(columns, *values, **defaults):
    return rows(columns, *values, **{"id": 1, "run_at": day(0), **defaults})


def links(*values, columns="kind vacancy_id target_id"):
    link_rows = rows(columns, *values, date_from=day(-99))
    return [{"link_id": link_id, **link} for link_id, link in enumerate(link_rows, 1)]


def date(day_offset):
    return day(day_offset).date()


OFFERS = rows(
    "salary_id salary_from salary_to",
    *[(1, 100, 0), (2, 100, 300), (3, 0, 400), (4, 0, 0)],
    load_date=day(0),
)

example(
    history.vacancy_versions,
    stage_history=make_snapshot_rows(
        "run_at vacancy_name",
        (day(0), "a"),
        (day(1), None),
        (day(1), "a"),
        (day(3), None),
        (day(4), "a"),
    ),
    expected=[
        (1, 1, "a", *[None] * 6, day(0), day(3)),
        (1, 2, None, *[None] * 6, day(3), day(4)),
        (1, 3, "a", *[None] * 6, day(4), None),
    ],
)
example(
    history.employer_renames,
    stage_history=make_snapshot_rows(
        "run_at id employer_name",
        (day(0), 1, "Ac Me"),
        (day(1), 1, ""),
        *[(day(2), 1, "Zed")] * 3,
        (day(2), 2, "ACME"),
        (day(3), 1, "Zed"),
        employer_id=5,
    ),
    expected=[
        (5, day(2), day(0), "Ac Me", "ACME", True),
        (5, day(3), day(2), "ACME", "Zed", False),
    ],
)
example(
    history.link_validity_spans,
    stage_history=make_snapshot_rows(
        "run_at area_id", (day(0), 7), (day(2), 7), (day(3), None), (day(4), 7)
    ),
    expected=[
        ("area", 1, "7", day(0), day(3), 2),
        ("area", 1, "7", day(4), None, 1),
        ("salary", 1, "0.00|0.00||f", day(0), None, 4),
    ],
)
example(
    history.run_churn,
    stage_history=make_snapshot_rows(
        "run_at id", (day(0), 1), (day(0), 1), (day(0), 2), (day(5), 2), (day(6), 1)
    ),
    expected=[
        (day(0), 2, 2, 0, 0, 0),
        (day(5), 1, 0, 1, 0, 1),
        (day(6), 1, 0, 0, 1, 1),
    ],
)
example(
    history.live_vacancies_daily,
    stage_history=make_snapshot_rows(
        "published_at", (day(0.9),), (day(31),), (day(63),), (None,)
    ),
    expected=[(None, date(n), 1, int(n in (0, 63))) for n in range(94) if n != 62],
)
example(
    history.repost_chains,
    stage_history=make_snapshot_rows(
        "id vacancy_name published_at",
        (2, "Data\xa0 Analyst", day(0)),
        (1, " data analyst", day(30)),
        (3, "data analyst", day(60) + TICK),
        (3, "data analyst", day(61)),
        employer_id=5,
        area_id=7,
    ),
    expected=[(5, 7, "data analyst", 2, 2, day(0), day(30))],
)
example(
    history.listing_cohorts,
    stage_history=make_snapshot_rows(
        "id published_at experience_id",
        (1, day(1), None),
        (1, day(1) + 168 * HOUR, "later"),
        (2, day(6), None),
        (2, day(6) + 168 * HOUR - TICK, None),
    ),
    expected=[(date(0), None, 0, 1, 2, 1.0), (date(0), None, 1, 1, 1, 0.5)],
)
example(
    quality.stage_profile,
    stage_history=make_snapshot_rows(
        "run_at area_name",
        (day(0), None),
        (day(0), "  "),
        (day(2), "\t"),
        (day(2), ""),
        (day(2), ""),
    ),
    where="column_name = 'area_name'",
    expected=[
        (day(0), "area_name", 2, 1, 1, 1, 0.5, None),
        (day(2), "area_name", 3, 0, 2, 2, 0.0, 0.5),
    ],
)
example(
    quality.stage_key_conflicts,
    stage_history=make_snapshot_rows(
        "area_id area_name", (7, None), (7, ""), (7, ""), (None, "a"), (None, "b")
    ),
    expected=[(day(0), "area", "7", 2, 3)],
)
example(
    quality.vacancy_change_feed,
    stage_vacancy=rows(
        "id vacancy_name published_at",
        (10, "", None),
        (20, "b", day(-1)),
        (30, "c", None),
    ),
    hub_vacancy=rows("vacancy_id external_id", (1, "10"), (2, "20")),
    sat_vacancy=rows(
        "vacancy_id vacancy_name published_at", (1, None, None), (2, "a", day(0))
    ),
    expected=[
        (1, "10", ["vacancy_name"], False, False),
        (2, "20", ["vacancy_name", "published_at"], True, True),
    ],
)
BROKEN_VAULT = {
    "hub_vacancy": rows(
        "vacancy_id", (1,), (2,), external_id="1", record_source="a", load_date=day(0)
    ),
    "sat_vacancy": rows(
        "vacancy_id record_source", (1, "a"), (3, None), load_date=day(0)
    ),
    "hub_lookup": rows(
        "hub_id kind", (8, "area"), external_id="8", record_source="a", load_date=day(0)
    ),
    "link_vacancy": links(("salary", 3, 8)),
}
example(
    quality.vault_constraint_audit,
    **BROKEN_VAULT,
    where="NOT passed",
    expected=[
        ("hub_vacancy", "business_key", 2, 2, False),
        ("sat_vacancy", "not_null", 2, 1, False),
        ("sat_vacancy", "hub_exists", 2, 1, False),
        ("link_vacancy_salary", "vacancy_exists", 1, 1, False),
        ("link_vacancy_salary", "target_exists", 1, 1, False),
    ],
)
example(
    quality.vault_orphans,
    **BROKEN_VAULT,
    expected=[
        ("vacancy", "hub_without_satellite", 2, 2),
        ("vacancy", "satellite_without_hub", 3, 3),
        ("area", "hub_without_satellite", 8, 8),
        ("salary", "link_without_vacancy", 1, 3),
        ("salary", "link_without_target", 1, 8),
    ],
)
example(
    quality.salary_key_migration,
    stage_history=make_snapshot_rows(
        "salary_from salary_to",
        (1, 23),
        (12, 3),
        (Decimal("1.5"), None),
        (Decimal("1.5"), 0),
    ),
    expected=[
        ("123f", "1.00|23.00||f", 1, True, False),
        ("123f", "12.00|3.00||f", 1, True, False),
        ("1.50.0f", "1.50|0.00||f", 1, False, True),
        ("1.50f", "1.50|0.00||f", 1, False, True),
    ],
)
example(
    quality.label_drift,
    sat_vacancy=rows("vacancy_name type grade", ("Data Analyst", None, None)),
    expected=[
        ("type", None, "Data Analyst", 1, "Data Analyst", True),
        ("grade", None, None, 1, "Data Analyst", False),
    ],
)
example(
    quality.revived_vacancies,
    sat_vacancy=rows(
        "vacancy_id published_at",
        (1, day(-31)),
        (2, day(-31) + TICK),
        deleted_at=day(0),
    ),
    expected=[(2, None, None, day(-31) + TICK, day(0))],
)
example(
    market.weekly_demand_trend,
    sat_vacancy=rows(
        "type published_at",
        (None, day(7) - TICK),
        *[(None, day(7))] * 3,
        ("T", day(8)),
        (None, day(28)),
    ),
    expected=[
        (None, None, date(0), 1, 1.0, 0, None, 0.25),
        (None, None, date(7), 3, 0.75, 1, 3.0, 1.0),
        ("T", None, date(7), 1, 0.25, 0, None, 0.25),
        (None, None, date(28), 1, 1.0, 0, None, 1.0),
    ],
)
example(
    market.top_employers_by_region,
    sat_vacancy=rows("vacancy_id", *zip(range(1, 11)), type="T"),
    link_vacancy=links(
        *[
            link
            for n in range(1, 11)
            for link in (("area", n, 7), ("employer", n, min(n, 6)))
        ]
        * 2
    ),
    expected=[(7, None, "T", 1, 6, None, 5, 0.5, 0.3)]
    + [(7, None, "T", n + 1, n, None, 1, 0.1, 0.3) for n in range(1, 5)],
)
example(
    market.unclassified_title_terms,
    sat_vacancy=rows(
        "vacancy_name type", ("QA, qa-Ёж", None), ("ёж", "T"), (None, None)
    ),
    expected=[
        (1, 1, "qa", 1, 0, 1.0),
        (1, 2, "ёж", 1, 1, 0.5),
        (2, 1, "qa qa", 1, 0, 1.0),
        (2, 2, "qa ёж", 1, 0, 1.0),
    ],
)
example(
    market.offer_percentiles,
    sat_vacancy=rows("vacancy_id", (1,), (2,)),
    sat_salary=OFFERS,
    link_vacancy=links(
        *[("salary", 1, salary_id) for salary_id in (1, 1, 2, 3, 4)], ("salary", 2, 1)
    ),
    expected=[(None, None, None, None, 4, 100.0, 150.0, 250.0, 340.0)],
)
example(
    market.accreditation_pay_gap,
    sat_vacancy=rows("vacancy_id type", (1, None), (2, None), (3, "T"), (4, None)),
    sat_employer=rows("employer_id is_accredited_it_employer", (1, True), (2, None)),
    sat_salary=OFFERS,
    link_vacancy=links(
        *[("employer", *pair) for pair in ((1, 1), (1, 2), (2, 2), (3, 2), (4, 9))],
        *[
            ("salary", *pair)
            for pair in ((1, 2), (1, 3), (1, 3), (2, 1), (3, 1), (4, 1))
        ],
    ),
    expected=[
        (None, None, None, 2, 1, 300.0, 100.0, 3.0),
        ("T", None, None, 0, 1, None, 100.0, None),
    ],
)
example(
    market.pay_disclosure_totals,
    sat_vacancy=rows("vacancy_id", (1,), (2,)),
    sat_experience=rows("experience_id experience_name", (1, "E")),
    sat_salary=OFFERS,
    link_vacancy=links(
        ("experience", 1, 1), ("experience", 1, 9), ("salary", 1, 3), ("salary", 2, 4)
    ),
    expected=[(level, None, None, None, 2, 1, 0.5) for level in range(8)]
    + [(level, None, None, "E", 1, 1, 1.0) for level in (0, 2, 4, 6)],
)
PAY_DISTRIBUTION_SNAPSHOTS = make_snapshot_rows(
    "id salary_from salary_to published_at",
    *[(n, amount, None, day(0)) for n, amount in enumerate((9, 9, 10, 100, 100))],
    (5, 300, 100, day(7)),
    *[(6, None, 1000, day(7))] * 2,
    (7, 1001, 0, day(7)),
    (8, 5000, 0, day(14)),
)
example(
    market.offer_outliers,
    stage_history=PAY_DISTRIBUTION_SNAPSHOTS,
    expected=[
        *[(n, None, None, 9, None, 9.0, 100.0, "too_low") for n in (0, 1)],
        (5, None, None, 300, 100, 200.0, 100.0, "reversed"),
        (7, None, None, 1001, 0, 1001.0, 100.0, "too_high"),
        (8, None, None, 5000, 0, 5000.0, 100.0, "too_high"),
    ],
)
example(
    market.weekly_pay_index,
    stage_history=PAY_DISTRIBUTION_SNAPSHOTS,
    expected=[
        (None, date(0), 5, 2, 100 * 0.1 ** (1 / 3)),
        (None, date(7), 3, 1, 100 * 20**0.5),
        (None, date(14), 1, 1, None),
    ],
)
example(
    streaming.stream_hiring_bursts,
    stage_history=make_snapshot_rows(
        "id published_at run_at",
        (1, day(0), day(1)),
        (3, day(0) + 4 * HOUR - 2 * TICK, day(1)),
        *[(n, day(0) + 6 * HOUR - 2 * TICK, day(1)) for n in (4, 5, 5)],
        (2, day(0) + 2 * HOUR - TICK, day(9)),
        employer_id=5,
    ),
    expected=[(5, day(0), day(0) + 4 * HOUR - 2 * TICK, 3)],
)
example(
    streaming.stream_daily_demand,
    stage_history=make_snapshot_rows(
        "id published_at run_at",
        (1, day(0.5), day(7.5)),
        *[(2, day(0.5) - TICK, day(7.5))] * 2,
    ),
    expected=[(date(0), None, 1, 2)],
)
example(
    streaming.stream_latest_vacancy,
    stage_history=make_snapshot_rows(
        "published_at run_at area_id", (day(0), day(1), None), (day(-1), day(2), 7)
    ),
    expected=[(1, day(0), day(1), *[None] * 7, day(1))],
)
example(
    streaming.stream_new_employers,
    stage_history=make_snapshot_rows(
        "employer_id employer_name run_at",
        (5, None, day(0)),
        (5, "A", day(1)),
        (6, "B", day(1)),
    ),
    hub_employer=rows("external_id", ("05",), ("6",)),
    expected=[(5, None, day(0), day(1), 1)],
)
example(
    streaming.stream_pay_changes,
    stage_history=make_snapshot_rows(
        "run_at salary_from salary_to salary_currency",
        (day(0), 0, None, "RUB"),
        (day(1), 200, None, None),
        (day(2), 100, 300, None),
        (day(3), 300, None, "RUB"),
        (day(4), 299, None, "RUB"),
        (day(99), None, None, "RUB"),
    ),
    expected=[
        (1, day(1), day(0), "disclosed", None, 200.0, None, None),
        (1, day(3), day(2), "currency", 200.0, 300.0, None, "RUB"),
        (1, day(4), day(3), "cut", 300.0, 299.0, "RUB", "RUB"),
        (1, day(99), day(4), "hidden", 299.0, None, "RUB", None),
    ],
)
example(
    ingest.load_window_counts,
    stage_history=make_snapshot_rows(
        "id published_at",
        (1, day(-1)),
        (1, day(-1) + TICK),
        (2, day(-30)),
        (3, None),
        (4, day(0) + TICK),
    ),
    expected=[(day(0), 5, 2, 3, 1, 1, 1, 2)],
)
TWO_SEARCH_PAGES = make_page_rows(
    [
        make_response(item(1, day(0)), item(1, day(0)), item(2, day(-1)), None),
        {"search_text": "B", "body": make_response(item("01", day(0)))},
    ]
)
example(
    ingest.ingest_funnel,
    search_pages=TWO_SEARCH_PAGES,
    expected=[(day(0), 5, 1, 2, 1, 1)],
)
example(
    ingest.search_overlap,
    search_pages=TWO_SEARCH_PAGES,
    expected=[(day(0), ["B", "a"], 1, 3), (day(0), ["a"], 1, 1)],
)
example(
    ingest.search_paging_audit,
    search_pages=make_page_rows(
        rows(
            "search_id page_no body",
            (1, 0, make_response(pages=3)),
            (1, 1, '{"pages": "3"}'),
            (1, 3, make_response(pages=2)),
            (2, 0, '{"pages": 1.0}'),
            *[(3, page_no, make_response(pages=10**20)) for page_no in range(1, 26)],
        )
    ),
    expected=[
        (day(0), 1, 3, 1, 3, 3, [1, 2], 1, False),
        (day(0), 2, 1, 1, None, 1, [0], 0, False),
        (day(0), 3, 25, 0, 2**63 - 1, 25, [0], 1, True),
    ],
)
# Intentional edge cases: a JSON object encoded as a string, signed IDs and a duplicate key.
EDGE_CASE_PAGES = make_page_rows(
    [
        r"""{"pages": 99999999999999999999, "items": [
            "{\"id\":\"2\"}", {"id": -0}, "{\"id\":3}", [{"id": 4}],
            {"id": "5", "name": "a: -0, \"{", "x": {"y": {"z": 1e-0, "z": 2}, "w": null}}]}"""
    ]
)
example(
    ingest.ingest_rejects,
    search_pages=EDGE_CASE_PAGES,
    expected=[(1, item_no, day(0), "bad_id") for item_no in range(4)],
)
example(
    ingest.stage_from_pages,
    search_pages=EDGE_CASE_PAGES,
    expected=[
        (
            day(0),
            5,
            'a: -0, "{',
            None,
            False,
            False,
            None,
            None,
            False,
            *[None] * 7,
            False,
        )
    ],
)
example(
    ingest.page_schema_drift,
    search_pages=EDGE_CASE_PAGES,
    expected=[
        (day(0), *field.split(), 1, 0.5)
        for field in (
            "id number",
            "id string",
            "name string",
            "x object",
            "x.y object",
            "x.w null",
        )
    ],
)
RELINKED_TABLES = {
    "sat_vacancy": rows("vacancy_id type", (1, "T"), (2, "T"), (3, None), is_open=True),
    "sat_area": rows("area_id area_name", (1, "A"), (2, "B"), load_date=day(0)),
    "sat_experience": rows("experience_id experience_name", (1, "E"), load_date=day(0)),
    "sat_salary": OFFERS,
    "link_vacancy": links(
        *[("area", *pair) for pair in ((1, 1), (1, 2), (2, 1), (2, 9))],
        *[("salary", 1, salary_id) for salary_id in (9, 1, 2)],
        ("experience", 1, 1),
    ),
}
example(
    marts.mart_current_market,
    **RELINKED_TABLES,
    expected=[(2, "B", "T", None, 1, 1, 1, 200.0, 200.0, 200.0)],
)
example(
    marts.mart_fanout_report,
    **RELINKED_TABLES,
    expected=[(1, "T", 2, 0, 1, 3, 2, 12, 0)],
)
example(
    marts.mart_coverage,
    **RELINKED_TABLES,
    expected=[
        ("region", "T", "counted", 1),
        ("region", "T", "no_experience", 1),
        ("employer", "T", "no_employer", 2),
        *[(mart, None, "no_type", 1) for mart in ("region", "employer")],
    ],
)
example(
    marts.vacancy_wide_table,
    **RELINKED_TABLES,
    where="type IS NOT NULL",
    expected=[
        (
            1,
            None,
            None,
            None,
            True,
            "T",
            None,
            None,
            None,
            None,
            "E",
            "B",
            100,
            300,
            None,
            None,
        ),
        (2, None, None, None, True, "T", *[None] * 10),
    ],
)
example(
    marts.vault_point_in_time,
    hub_vacancy=rows(
        "vacancy_id external_id load_date", (1, "1", datetime(2025, 3, 1))
    ),
    link_vacancy=links(
        ("area", 1, 7, datetime(2025, 3, 1), datetime(2025, 3, 15)),
        ("area", 1, 8, datetime(2025, 3, 15) + TICK, None),
        columns="kind vacancy_id target_id date_from date_to",
    ),
    expected=[
        (datetime(2025, 3, day_of_month), 1, "1", None, None, area, None)
        for day_of_month, area in ((1, 7), (15, None), (31, 8))
    ],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    def run_example(name, export_dir):
        report, tables, where, _ = EXAMPLES[name]
        return report(spark, write_export(export_dir, **tables)).filter(where).collect()

    selected_names = [
        i.callspec.params["name"]
        for i in request.session.items
        if i.path == request.path
    ]
    with started(
        {
            name: partial(run_example, name, tmp_path_factory.mktemp(name))
            for name in selected_names
        }
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][-1])
