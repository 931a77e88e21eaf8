"""A multi-run load shuffles each staged row once per table and validates IDs using bitmaps."""

import pytest

from hirevault.operators.batches import Batches
from hirevault.operators.links import get_staged_pairs
from hirevault.operators.runs import collect_run_times
from hirevault.operators.satellites import get_staged_versions
from hirevault.plans.facts import (
    ConstraintError,
    summarize_and_validate,
    prepare_summary_input,
)
from hirevault.schema import AREA, VACANCY
from hirevault.sources.export import Export
from tests.support.shuffles import get_shuffle_keys, measure_shuffle_rows


def test_staged_rows_are_not_shuffled_by_run(spark, hostile_export):
    export = Export(spark, hostile_export)
    batches = Batches(export.snapshots(), collect_run_times(export.snapshots()))
    hub_df = export.hub(VACANCY)
    shuffle_keys = get_shuffle_keys(
        get_staged_pairs(batches, AREA, hub_df, export.hub(AREA))
    )
    shuffle_keys += get_shuffle_keys(get_staged_versions(batches, VACANCY, hub_df))
    assert shuffle_keys and not any("run_at" in key for key in shuffle_keys)


def test_validation_shuffles_few_rows_and_detects_all_duplicate_ids(spark):
    def validate_hub(ids_df):
        placeholder_cols = (
            f"'x' AS {name}" for name in ("record_source", "load_date", "external_id")
        )
        hub_df = ids_df.selectExpr("id AS vacancy_id", *placeholder_cols)
        return summarize_and_validate(
            [prepare_summary_input(VACANCY.hub, hub_df, "true", "false", "false")]
        )

    ids_df = spark.range(-3200, 3200, numPartitions=2)
    assert measure_shuffle_rows(spark, lambda: validate_hub(ids_df)) < 200
    with pytest.raises(ConstraintError, match=" 4 repeat"):
        validate_hub(ids_df.union(ids_df.filter("id IN (-64, -1, 0, 63)")))
