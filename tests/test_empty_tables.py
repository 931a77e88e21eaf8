"""Test empty-table handling in jobs that inspect their input while building the query plan."""

import pytest

from hirevault.history import queries as history
from hirevault.ingest import queries as ingest
from hirevault.market import queries as market
from hirevault.marts import queries as marts
from hirevault.matching import queries as matching
from hirevault.models import queries as models
from hirevault.plans import queries as plans
from hirevault.streaming import queries as streaming

JOBS = [
    history.run_churn,
    ingest.stage_from_pages,
    market.approx_frequent_titles,
    market.offer_outliers,
    marts.mart_by_employer,
    matching.employer_identity_groups,
    matching.similar_employer_names,
    models.demand_forecast,
    models.employer_segments,
    models.grade_model,
    models.offer_model,
    models.pay_level_factors,
    plans.daily_load,
    plans.hub_serial_keys,
    plans.vault_backfill,
    streaming.stream_pay_changes,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(spark, empty_export, job):
    assert job(spark, empty_export).collect() == []
