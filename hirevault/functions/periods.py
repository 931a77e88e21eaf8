"""Expressions for warehouse date rules and gaps-and-islands grouping of sorted arrays."""

from __future__ import annotations

# A vacancy stays live for this many full days after its latest publication.
LIVE_DAYS = 30


def is_expired(published_at: str, as_of: str) -> str:
    """Check if more than ``LIVE_DAYS`` full days have passed. Undated vacancies never expire."""
    return f"coalesce({published_at} <= {as_of} - INTERVAL {LIVE_DAYS + 1} DAYS, false)"


def week_start(timestamp: str) -> str:
    """Get the Monday on or before the timestamp."""
    return f"date_sub(to_date({timestamp}), weekday(to_date({timestamp})))"


def split_into_ranges(numbers: str, max_step: int = 1) -> str:
    """Split a sorted array column where consecutive values differ by more than ``max_step``.

    Produces an array of ``(first, last)`` structs: ``[1, 2, 3, 7]`` becomes ``[(1, 3), (7, 7)]``.
    """
    starts = f"filter({numbers}, (n, i) -> coalesce(n - get({numbers}, i - 1) > {max_step}, true))"
    ends = f"filter({numbers}, (n, i) -> coalesce(get({numbers}, i + 1) - n > {max_step}, true))"
    return f"zip_with({starts}, {ends}, (a, b) -> named_struct('first', a, 'last', b))"
