"""Replay stored runs through a streaming job in their original order.

This backfills a new job with history. The runs are delivered as files in a few batches, and the
job is restarted for each delivery, so it always resumes from its checkpoint.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from hirevault.operators.runs import filter_by_runs, collect_run_times
from hirevault.sources.landing import Landing
from hirevault.streaming.job import StreamJob

NUM_DELIVERIES = 3


def split_into_deliveries(
    df: DataFrame, num_deliveries: int = NUM_DELIVERIES
) -> list[DataFrame]:
    """Split the rows into at most ``num_deliveries`` batches of complete runs, in run order."""
    runs = collect_run_times(df)
    batch_size = max(1, math.ceil(len(runs) / num_deliveries))
    return [
        filter_by_runs(df, runs[start : start + batch_size])
        for start in range(0, len(runs), batch_size)
    ]


def replay_pages(
    job: StreamJob,
    pages_df: DataFrame,
    landing: Landing,
    num_deliveries: int = NUM_DELIVERIES,
) -> None:
    """Write the pages to the landing zone in batches, running the job after each."""
    for delivery_df in split_into_deliveries(pages_df, num_deliveries):
        landing.land(delivery_df)
        job.run_available(landing.stream())


def replay_snapshots(
    job: StreamJob,
    snapshots_df: DataFrame,
    input_dir: str,
    num_deliveries: int = NUM_DELIVERIES,
) -> None:
    """Write the snapshots to ``input_dir`` in batches, running the job after each."""
    for delivery_df in split_into_deliveries(snapshots_df, num_deliveries):
        input_df = delivery_df.select(*job.reads)
        input_df.write.parquet(input_dir, mode="append")
        job.run_available(
            input_df.sparkSession.readStream.schema(input_df.schema).parquet(input_dir)
        )
