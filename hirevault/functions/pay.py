"""Expressions that reduce the ``salary_from`` to ``salary_to`` range to a single value.

They multiply by 0.5 instead of dividing by 2 to keep decimal arithmetic exact.
"""

from __future__ import annotations


def has_salary() -> str:
    """Check whether either salary bound is positive."""
    return "coalesce(salary_from > 0 OR salary_to > 0, false)"


def salary_midpoint() -> str:
    """Compute the mean of the positive bounds, or null if there are none."""
    return """CASE
        WHEN salary_from > 0 AND salary_to > 0 THEN (salary_from + salary_to) * 0.5
        WHEN salary_from > 0 THEN salary_from
        WHEN salary_to > 0 THEN salary_to
    END"""


def mart_salary() -> str:
    """Compute the salary metric that mart consumers expect: the lower bound plus half the upper."""
    return "(coalesce(salary_from, salary_to, 0) + coalesce(salary_to, salary_from, 0) * 0.5)"
