"""Reference DuckDB SQL for the reports, used to validate the Spark jobs independently.

Each package stores its queries in its ``sql`` folder. They are named after what they compute and
run against exported tables. A ``${name}`` placeholder expands to the contents of ``name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether the report has a SQL definition."""
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Load a report's SQL, recursively expanding ``${name}`` includes."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)}", lambda match: load_sql_definition(match[1]), template)
