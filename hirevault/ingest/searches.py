"""Phrase matching, overlap analysis and pagination audits for the recurring searches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from hirevault.functions.expressions import aliased_columns
from hirevault.functions.titles import TYPE_KEYWORDS, contains_any
from hirevault.ingest.pages import (
    MAX_PAGES,
    PAGE_SIZE,
    get_accepted_items,
    validate_pages,
    expected_pages,
    parse_responses,
)
from hirevault.operators.joins import skew_safe_join
from hirevault.operators.ranking import top_per_group
from hirevault.operators.sessions import time_slot_sql

# One search per vacancy type, matching any of that type's phrases.
DEFAULT_SEARCHES = tuple(TYPE_KEYWORDS.values())


def match_searches(
    snapshots: DataFrame,
    searches: Sequence[Sequence[str]] = DEFAULT_SEARCHES,
    max_pages: int = MAX_PAGES,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Paginate hits per run and search as the service does: newest first, up to its page limit.

    ``found`` is the hit count before the limit is applied, so it shows how much was truncated.
    """
    match_exprs = ", ".join(
        f"IF({contains_any('vacancy_name', phrases)}, {search_no}, NULL)"
        for search_no, phrases in enumerate(searches, start=1)
    )
    hits = (
        snapshots.selectExpr(
            "run_at", "id", "published_at", f"explode(array({match_exprs})) search_no"
        )
        .filter("search_no IS NOT NULL")
        .groupBy("run_at", "search_no", "id")
        .agg(*aliased_columns(published_at="max(published_at)"))
    )
    search_keys = ["run_at", "search_no"]
    limit = max_pages * page_size
    candidates = _prune_to_latest_hours(hits, search_keys, limit)
    top_hits = top_per_group(
        candidates, search_keys, "published_at DESC NULLS LAST, id", limit
    )
    return top_hits.selectExpr(
        "run_at",
        "search_no",
        "place AS position",
        f"int((place - 1) DIV {page_size}) AS page_no",
        "id",
        "published_at",
        "found",
    )


def _prune_to_latest_hours(
    hits: DataFrame, search_keys: list[str], limit: int
) -> DataFrame:
    """Keep only the latest hourly buckets needed to reach ``limit``, so fewer rows are sorted."""
    window_spec = f"OVER (PARTITION BY {', '.join(search_keys)} ORDER BY hour DESC)"
    hits = hits.selectExpr(
        "*", f"coalesce({time_slot_sql('published_at', timedelta(hours=1))}, -1) hour"
    )
    cutoffs = (
        hits.groupBy(*search_keys, "hour")
        .agg(*aliased_columns(hits="count(*)"))
        .selectExpr("*", f"sum(hits) {window_spec} - hits < {limit} AS needed")
        .groupBy(*search_keys)
        .agg(
            *aliased_columns(found="sum(hits)", last_hour="min(IF(needed, hour, NULL))")
        )
    )
    return skew_safe_join(hits, cutoffs, search_keys).filter("hour >= last_hour")


def compute_search_overlap(pages: DataFrame) -> DataFrame:
    """Count distinct vacancies and total hits per run and exact combination of searches."""
    vacancy_searches = (
        get_accepted_items(validate_pages(pages))
        .groupBy("run_at", "id")
        .agg(
            *aliased_columns(
                searches="sort_array(collect_set(search_text))", hits="count(*)"
            )
        )
    )
    return vacancy_searches.groupBy("run_at", "searches").agg(
        *aliased_columns(vacancies="count(*)", hits="sum(hits)")
    )


def audit_paging(pages: DataFrame) -> DataFrame:
    """Report missing, unreadable, surplus and over-limit pages per run and search."""
    page_stats = (
        parse_responses(pages)
        .groupBy("run_at", "search_id", "page_no")
        .agg(
            *aliased_columns(
                fetches="count(*)",
                readable="count(declared_pages)",
                said="max(declared_pages)",
            )
        )
    )
    # Only collect page numbers under the limit; later ones are surplus regardless of the declared count.
    is_valid_page = f"readable > 0 AND page_no BETWEEN 0 AND {MAX_PAGES - 1}"
    search_stats = page_stats.groupBy("run_at", "search_id").agg(
        *aliased_columns(
            fetches="sum(fetches)",
            unreadable="sum(fetches - readable)",
            declared_pages="max(said)",
            expected_pages=expected_pages("max(said)"),
            seen=f"collect_list(struct(page_no, readable)) FILTER (WHERE {is_valid_page})",
            beyond_limit=f"sum(IF(page_no >= {MAX_PAGES}, readable, 0))",
        )
    )
    return search_stats.selectExpr(
        "* EXCEPT (seen, beyond_limit)",
        "array_except(sequence(0, expected_pages - 1), seen.page_no) AS missing_pages",
        "aggregate(seen, beyond_limit, (n, page) ->"
        " n + IF(page.page_no >= expected_pages, page.readable, 0)) AS surplus",
        f"coalesce(declared_pages > {MAX_PAGES}, false) AS capped",
    )
