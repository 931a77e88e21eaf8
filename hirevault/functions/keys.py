"""Business key expressions for the vacancy, employer, region and salary hubs."""

from __future__ import annotations

_SALARY_BOUND_COLUMNS = ("salary_from", "salary_to")
_CURRENCY = "coalesce(salary_currency, '')"
_TAX_FLAG = "IF(is_gross, 't', 'f')"


def id_key(column: str) -> str:
    """Cast a numeric search API id to a string key."""
    return f"CAST({column} AS STRING)"


def salary_key() -> str:
    """Build the salary key, e.g. ``90000.00|0.00|RUB|f``. A missing salary also gets a key."""
    bounds = [
        f"coalesce(CAST({bound} AS STRING), '0.00')" for bound in _SALARY_BOUND_COLUMNS
    ]
    return f"concat_ws('|', {', '.join(bounds)}, {_CURRENCY}, {_TAX_FLAG})"


def legacy_salary_key() -> str:
    """The key of older vaults, like ``900000.0RUBf``. It cannot tell 1 to 23 from 12 to 3."""
    bounds = [
        f"coalesce(trim(TRAILING '.' FROM trim(TRAILING '0' FROM CAST({bound} AS STRING))), '0.0')"
        for bound in _SALARY_BOUND_COLUMNS
    ]
    return f"concat({', '.join(bounds)}, {_CURRENCY}, {_TAX_FLAG})"
