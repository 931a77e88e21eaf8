"""Helpers for reading the shuffle and I/O metrics that Spark records for a job."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def measure_shuffle_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the total shuffle records written by its stages."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, job)
    )


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the total shuffle bytes written by its stages."""
    return sum(
        stage.shuffleWriteBytes() for stage in _collect_stage_metrics(spark, job)
    )


def measure_result_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the total size of its task results in bytes."""
    return sum(stage.resultSize() for stage in _collect_stage_metrics(spark, job))


def measure_input_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the total input records read by its stages."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, job))


def _collect_stage_metrics(spark: SparkSession, job: Callable[[], object]) -> list:
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        job()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    job_infos = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    # Skipped stages may already have been evicted from Spark's status store.
    stage_ids = filter(
        tracker.getStageInfo,
        {stage_id for info in job_infos for stage_id in info.stageIds},
    )
    return [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def get_shuffle_keys(df: DataFrame) -> list[str]:
    """Collect a DataFrame and return the partition keys of each hash shuffle in its final plan."""
    df.collect()
    plan = (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    partition_keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    return [re.sub(r"#\d+L?", "", keys) for keys in partition_keys]
