"""Run a test module's Spark jobs concurrently, since a small job leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

# Disable partition coalescing and automatic broadcast joins so small inputs shuffle as at scale.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def started(jobs: Mapping[Hashable, Callable]) -> Iterator[dict[Hashable, Future]]:
    """Submit jobs in order and yield futures, so each test gets its own job's result or error."""
    pool = ThreadPoolExecutor(5)
    try:
        yield {key: pool.submit(job) for key, job in jobs.items()}
    finally:
        pool.shutdown(cancel_futures=True)


def make_collect_job(report_fn: Callable, *args) -> Callable[[], list]:
    """Return a callable that runs a report and collects its rows."""
    return lambda: report_fn(*args).collect()
