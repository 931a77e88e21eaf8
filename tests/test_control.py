"""Tests for the control tables that drive the daily job."""

import pytest

from hirevault.plans import control, daily
from hirevault.sources.landing import Landing
from tests.support.builders import day, item, pages, make_response
from tests.support.compare import collect_sorted_rows


@pytest.fixture
def landing(spark, tmp_path):
    """Create a landing zone with two runs, each with a recent and a ten-day-old vacancy."""
    landing = Landing(spark, tmp_path / "landing")
    fetches = [
        {
            "run_at": day(n),
            "body": make_response(
                item(n + 10, day(n - 0.5)), item(n + 20, day(n - 10))
            ),
        }
        for n in (1, 2)
    ]
    landing.land(pages(spark, *fetches))
    return landing


def test_rejects_out_of_order_run(landing, warehouse):
    with pytest.raises(control.RunOrderError, match="must be loaded before"):
        daily.run_daily(landing, warehouse, day(2))


def test_failed_initial_load_is_retried_with_full_window(
    landing, warehouse, monkeypatch
):
    def fail(*_):
        raise OSError("storage is down")

    monkeypatch.setattr(daily, "load_vault", fail)
    with pytest.raises(OSError):
        daily.run_daily(landing, warehouse, day(1))
    assert control.read_settings(warehouse) == {}

    monkeypatch.setattr(daily, "load_vault", lambda *_: ["loaded"])
    assert daily.run_daily(landing, warehouse, day(1)) == ["loaded"]
    assert collect_sorted_rows(warehouse.stage.read(), "id") == [(11,), (21,)]
    assert collect_sorted_rows(warehouse.settings.read()) == [(1, "is_init", "False")]
    assert daily.run_daily(landing, warehouse, day(1)) == []

    daily.run_daily(landing, warehouse, day(2))
    assert collect_sorted_rows(warehouse.stage.read(), "id") == [(12,)]
    assert collect_sorted_rows(warehouse.snapshots.read(), "id") == [
        (11,),
        (12,),
        (21,),
        (22,),
    ]


def test_settings_upsert_preserves_ids(warehouse):
    for name, value in (("a", "1"), ("b", "2"), ("a", "3")):
        control.set_setting(warehouse, name, value)
    assert collect_sorted_rows(warehouse.settings.read()) == [
        (1, "a", "3"),
        (2, "b", "2"),
    ]
    assert control.get_setting(warehouse, "a") == "3"
    assert control.get_setting(warehouse, "c") is None
