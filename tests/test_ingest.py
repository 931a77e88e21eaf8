"""Test page parsing, business keys and title classification with handwritten cases."""

from datetime import datetime
from decimal import Decimal

from hirevault.functions.keys import legacy_salary_key, salary_key
from hirevault.ingest.pages import validate_pages, get_rejected_rows, get_staged_rows
from hirevault.ingest.searches import match_searches
from hirevault.ingest.staging import stage_run
from hirevault.ingest.windows import filter_to_load_window
from hirevault.operators.satellites import with_labels
from tests.support.builders import day, item, pages, make_response, snapshots, stage
from tests.support.compare import assert_same_rows, collect_sorted_rows


def test_page_body_must_be_single_valid_json_object(spark):
    # Synthetic, deliberately malformed response bodies.
    bodies = [
        '{"pages": 1} {"pages": 1}',
        '{"pages": 1}, {"pages": 1}',
        '{"pages": 1}]',
        '[{"pages": 1}]',
        "{'pages': 1}",
        '{"pages": 1, "found": NaN}',
        '{"pages": 1,}',
    ]
    validated_df = validate_pages(pages(spark, *bodies, ' \n{"pages": 1}\n'))
    rejected = collect_sorted_rows(get_rejected_rows(validated_df), "reason", "content")
    assert_same_rows(rejected, [("not_json", body) for body in bodies])


def test_rejects_invalid_timestamps_and_preserves_local_time(spark):
    timestamps = [
        "2025-03-09T02:30:00-0800",
        "2025-02-29T10:00:00+0300",
        "2025-04-07T24:00:00+0300",
        "2025-04-07T10:00:00+03:00",
        "2025-04-07T10:00:00+0300\n",
        "0000-01-01T00:00:00+0300",
        "",
    ]
    body = make_response(*({"id": "1", "published_at": ts} for ts in timestamps))
    validated_df = validate_pages(pages(spark, body))
    assert collect_sorted_rows(get_staged_rows(validated_df), "published_at") == [
        (datetime(2025, 3, 9, 2, 30),)
    ]
    rejected = collect_sorted_rows(get_rejected_rows(validated_df), "item_no", "reason")
    assert rejected == [(item_no, "bad_time") for item_no in range(1, len(timestamps))]


def test_field_type_mismatch_preserves_item_and_other_fields(spark):
    mistyped_fields = {
        "salary": {"from": "much", "to": 5},
        "employer": "Acme",
        "type": [1],
    }
    staged_df = get_staged_rows(
        validate_pages(
            pages(spark, make_response({**mistyped_fields, "id": 7, "name": "X"}))
        )
    )
    assert collect_sorted_rows(
        staged_df, "id", "vacancy_name", "salary_from", "salary_to"
    ) == [(7, "X", None, 5)]


def test_boolean_archived_parsing_is_opt_in(spark):
    pages_df = pages(
        spark, make_response({"id": 1, "archived": "true"}, {"id": 2, "archived": True})
    )
    assert collect_sorted_rows(validate_pages(pages_df), "id", "is_archive") == [
        (1, True),
        (2, False),
    ]
    lenient_df = validate_pages(pages_df, boolean_archived=True)
    assert collect_sorted_rows(lenient_df, "id", "is_archive") == [(1, True), (2, True)]


def test_restaging_run_overwrites_only_that_run(spark, warehouse):
    def stage_items(run_at, *items):
        stage_run(
            warehouse,
            run_at,
            pages(spark, {"run_at": run_at, "body": make_response(*items)}),
        )

    stage_items(day(0), item(1, day(0)), {"id": "x"})
    stage_items(day(1), item(2, day(1)), {"id": "y"})
    stage_items(day(0))
    assert collect_sorted_rows(warehouse.snapshots.read(), "run_at", "id") == [
        (day(1), 2)
    ]
    assert collect_sorted_rows(warehouse.quarantine.read(), "content") == [
        ('{"id":"y"}',)
    ]


def test_load_window_lower_bound_is_exclusive(spark):
    timestamps = [day(1), day(-0.99), day(-1), day(-29.99), day(-30), None]
    snapshots_df = snapshots(
        spark, *({"id": n, "published_at": ts} for n, ts in enumerate(timestamps))
    )
    assert collect_sorted_rows(filter_to_load_window(snapshots_df), "id") == [
        (0,),
        (1,),
    ]
    assert collect_sorted_rows(
        filter_to_load_window(snapshots_df, full_run=day(0)), "id"
    ) == [(0,), (1,), (2,), (3,)]


def test_search_returns_latest_hits_up_to_page_limit(spark):
    hits = (
        {"id": n, "vacancy_name": "Data Scientist", "published_at": day(n)}
        for n in range(9)
    )
    results_df = match_searches(snapshots(spark, *hits), max_pages=2, page_size=2)
    assert collect_sorted_rows(results_df, "position", "page_no", "id", "found") == [
        (1, 0, 8, 9),
        (2, 0, 7, 9),
        (3, 1, 6, 9),
        (4, 1, 5, 9),
    ]


def test_title_is_labeled_by_first_matching_keyword(spark):
    expected = [
        ("Data Scientist / Инженер данных", "Data Engineer", None),
        ("Senior/Middle Аналитик данных", "Data Analyst", "Middle"),
        ("International Sales", None, "Intern"),
        ("Ведущий data engineer", None, "Senior"),
        ("Руководитель группы, Data Scientist", "Data Scientist", "Team Lead"),
        (None, None, None),
    ]
    titles_df = stage(spark, *({"vacancy_name": title} for title, _, _ in expected))
    assert_same_rows(
        collect_sorted_rows(with_labels(titles_df), "vacancy_name", "type", "grade"),
        expected,
    )


def test_salary_keys(spark):
    salaries_df = stage(
        spark,
        {"salary_from": 90000, "salary_currency": "RUB"},
        {"salary_from": 0, "salary_to": Decimal("12.5"), "is_gross": True},
    )
    assert collect_sorted_rows(salaries_df, salary_key(), legacy_salary_key()) == [
        ("0.00|12.50||t", "012.5t"),
        ("90000.00|0.00|RUB|f", "900000.0RUBf"),
    ]
