"""Vacancy lifecycle metrics: live counts, reposts and cohort survival."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from hirevault.functions.expressions import aliased_columns
from hirevault.functions.periods import LIVE_DAYS, split_into_ranges, week_start
from hirevault.functions.text import BLANKS, normalize_text
from hirevault.operators.sessions import sessionize_slots

MAX_REPOST_GAP = timedelta(days=30)


def count_live_vacancies(snapshots: DataFrame) -> DataFrame:
    """Count live and newly live vacancies per region and day.

    Each vacancy's publications are merged into live periods. A running sum over the period
    boundaries gives the live count, which avoids exploding each publication into 31 daily rows.
    """
    periods = (
        snapshots.filter("published_at IS NOT NULL")
        .groupBy("area_id", "id")
        .agg(
            *aliased_columns(
                days="sort_array(collect_set(unix_date(to_date(published_at))))"
            )
        )
        .selectExpr(
            "area_id", f"inline({split_into_ranges('days', max_step=LIVE_DAYS + 1)})"
        )
    )
    area_window = "OVER (PARTITION BY area_id ORDER BY since)"
    live_counts = (
        periods.selectExpr(
            "area_id",
            f"stack(2, first, 1, last + {LIVE_DAYS + 1}, -1) AS (since, change)",
        )
        .groupBy("area_id", "since")
        .agg(*aliased_columns(net="sum(change)", starts="count_if(change > 0)"))
        .selectExpr(
            "*",
            f"sum(net) {area_window} AS live",
            f"lead(since) {area_window} AS until",
        )
    )
    return (
        live_counts.filter("live > 0")
        .selectExpr("*", "explode(sequence(since, until - 1)) AS day_no")
        .selectExpr(
            "area_id",
            "date_from_unix_date(day_no) AS day",
            "live",
            "IF(day_no = since, starts, 0) AS started",
        )
    )


def find_reposts(
    snapshots: DataFrame, max_gap: timedelta = MAX_REPOST_GAP
) -> DataFrame:
    """Find chains of two or more vacancy ids with the same employer, region and title."""
    job_keys = ["employer_id", "area_id", "title"]
    # Aggregate first to normalize each title once per id rather than once per republication.
    first_publications = (
        snapshots.dropna(
            subset=["employer_id", "area_id", "published_at", "vacancy_name"]
        )
        .groupBy("employer_id", "area_id", "vacancy_name", "id")
        .agg(*aliased_columns(start="min(published_at)"))
        .groupBy(
            "employer_id",
            "area_id",
            *aliased_columns(title=normalize_text("vacancy_name", BLANKS)),
            "id",
        )
        .agg(*aliased_columns(start="min(start)"))
    )
    slots = sessionize_slots(
        first_publications,
        job_keys,
        "start",
        max_gap,
        ids="count(*)",
        opener="min(struct(start, id))",
    )
    chains = slots.groupBy(*job_keys, "session_start").agg(
        *aliased_columns(
            first_id="min(opener).id",
            vacancies="sum(ids)",
            first_start="min(first_time)",
            last_start="max(last_time)",
        )
    )
    # A separate title predicate would be pushed down to the scan and normalize every row again.
    return chains.filter("IF(vacancies > 1, title <> '', false)").drop("session_start")


def cohort_survival(snapshots: DataFrame) -> DataFrame:
    """Compute how many weeks vacancies keep being republished, by first week and experience."""
    first_experience = (
        "min(struct(first, experience_id IS NULL, experience_id)).experience_id"
    )
    lifetimes = (
        snapshots.filter("published_at IS NOT NULL")
        .groupBy("id", "experience_id")
        .agg(*aliased_columns(first="min(published_at)", last="max(published_at)"))
        .groupBy("id")
        .agg(
            *aliased_columns(
                cohort_week=week_start("min(first)"),
                experience_id=first_experience,
                age_weeks="int((max(last) - min(first)) DIV INTERVAL 7 DAYS)",
            )
        )
    )
    cohort_partition = "PARTITION BY cohort_week, experience_id"
    return (
        lifetimes.groupBy("cohort_week", "experience_id", "age_weeks")
        .agg(*aliased_columns(vacancies="count(*)"))
        .selectExpr(
            "*",
            f"sum(vacancies) OVER ({cohort_partition} ORDER BY age_weeks DESC) AS lasting",
        )
        .selectExpr(
            "*", f"lasting / sum(vacancies) OVER ({cohort_partition}) AS lasting_share"
        )
    )
