"""Stage profiling aggregates each column separately."""

from hirevault.quality import stage
from hirevault.sources.export import Export
from tests.support.shuffles import get_shuffle_keys


def test_each_task_counts_values_for_one_column(spark, hostile_export, monkeypatch):
    monkeypatch.setattr(stage, "checkpoint", lambda df: df, raising=False)
    original_conf = spark.conf.getAll
    shuffle_keys = get_shuffle_keys(
        stage.profile_columns(Export(spark, hostile_export).snapshots())
    )
    assert max(len(key.split(", ")) for key in shuffle_keys) == 2
    assert spark.conf.getAll == original_conf
