"""Detect schema drift in landed vacancies: added fields, removed fields and type changes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hirevault.functions.expressions import aliased_columns
from hirevault.functions.json_text import outline
from hirevault.ingest.pages import parse_responses


def _parse_object_fields(json: str) -> str:
    """Parse a JSON object into key-value entries, leaving nested values as unparsed strings."""
    return f"map_entries(from_json({json}, 'MAP<STRING, STRING>'))"


def _json_type(value: str) -> str:
    """Infer the JSON type of a field value from ``outline``, where all string values are empty."""
    return f"""CASE left(coalesce({value}, 'null'), 1)
        WHEN '' THEN 'string' WHEN '{{' THEN 'object' WHEN '[' THEN 'array'
        WHEN 'n' THEN 'null' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean'
        ELSE 'number'
    END"""


def profile_field_types(pages: DataFrame) -> DataFrame:
    """Count items per run, field path and JSON type, for fields up to two levels deep."""
    items = (
        parse_responses(pages)
        .selectExpr("run_at", "explode(items) AS item")
        .filter("startswith(item, '{')")
    )
    # Most items are identical once their values are stripped, so parse only the distinct outlines.
    outlines = (
        items.groupBy("run_at", *aliased_columns(outline=outline("item")))
        .agg(*aliased_columns(items="count(*)"))
        .selectExpr(
            "*", f"coalesce({_parse_object_fields('outline')}, array()) AS members"
        )
    )
    nested_fields = f"IF(startswith(member.value, '{{'), {_parse_object_fields('member.value')}, NULL)"
    fields = f"""flatten(transform(members, member -> concat(
        array(named_struct('path', member.key, 'json_type', {_json_type("member.value")})),
        coalesce(transform({nested_fields}, part -> named_struct(
            'path', concat(member.key, '.', part.key), 'json_type', {_json_type("part.value")}
        )), array())
    )))"""
    # Append a null sentinel field to every item so that its count is the run's total item count.
    counts = (
        outlines.selectExpr(
            "run_at", "items", f"inline(concat(array_distinct({fields}), array(NULL)))"
        )
        .groupBy("run_at", "path", "json_type")
        .agg(*aliased_columns(item_count="sum(items)"))
    )
    shares = counts.selectExpr(
        "*", "item_count / max(item_count) OVER (PARTITION BY run_at) AS share"
    )
    return shares.filter("path IS NOT NULL")
