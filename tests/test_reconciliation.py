"""Reconciliation is computed once and gives the same results with shuffle or broadcast joins."""

from hirevault.operators import joins
from hirevault.quality.reconciliation import reconcile
from hirevault.sources.export import Export
from tests.support.compare import assert_same_rows
from tests.support.shuffles import measure_shuffle_rows


def test_shuffle_join_result_is_materialized_and_matches_broadcast(
    spark, hostile_export, monkeypatch
):
    export = Export(spark, hostile_export)
    expected = reconcile(export.stage(), export).collect()
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    result_df = reconcile(export.stage(), export)
    assert measure_shuffle_rows(spark, result_df.collect) == 0
    assert_same_rows(result_df.collect(), expected)
