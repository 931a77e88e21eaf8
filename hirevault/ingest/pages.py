"""Parse search responses into staging rows and flag invalid records for quarantine.

The response envelope is parsed first and then each item separately, so a malformed item never
affects other items on the page. ``from_json`` is wrapped in ``explode(array(...))`` to stop the
optimizer from inlining it into downstream filters and parsing the same text several times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hirevault.functions.expressions import aliased_columns
from hirevault.functions.json_text import (
    may_lose_types,
    preserve_json_types,
    blank_string_values,
)
from hirevault.schema import QUARANTINE_SCHEMA, SNAPSHOT_SCHEMA

# Pagination limits of the search API.
MAX_PAGES = 25
PAGE_SIZE = 100

STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
RESPONSE_FIELDS = "pages: BIGINT, items: ARRAY<STRING>"
ITEM_SCHEMA = """STRUCT<
    id: STRING,
    name: STRING,
    published_at: STRING,
    archived: VARIANT,
    type: STRUCT<id: STRING>,
    employer: STRUCT<id: STRING, name: STRING, accredited_it_employer: BOOLEAN>,
    experience: STRUCT<id: STRING, name: STRING>,
    area: STRUCT<id: STRING, name: STRING>,
    salary: STRUCT<`from`: DECIMAL(18,2), `to`: DECIMAL(18,2), currency: STRING, gross: BOOLEAN>
>"""

_ID_PATTERN = r"r'\A[0-9]{1,18}\z'"
_TIMESTAMP_PATTERN = r"r'\A(?!0000)(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)[+-]\d{4}\z'"
_PUBLISHED_AT_NTZ = f"try_cast(regexp_extract(item.published_at, {_TIMESTAMP_PATTERN}, 1) AS TIMESTAMP_NTZ)"
_PAGES_TOKEN = f"get_json_object({blank_string_values('body')}, '$.pages')"
_CLAMPED_PAGE_COUNT = f"""CASE regexp_replace({_PAGES_TOKEN}, '[0-9]+', '9')
    WHEN '9' THEN {2**63 - 1}L WHEN '-9' THEN {1 - 2**63}L
END"""
_ITEM_REJECTION_REASON = f"""CASE
    WHEN item.id IS NULL OR item.id NOT RLIKE {_ID_PATTERN} THEN 'bad_id'
    WHEN item.employer.id NOT RLIKE {_ID_PATTERN} THEN 'bad_employer_id'
    WHEN item.area.id NOT RLIKE {_ID_PATTERN} THEN 'bad_area_id'
    WHEN item.published_at IS NOT NULL AND published_at IS NULL THEN 'bad_time'
END"""


def expected_pages(declared_pages: str) -> str:
    """Build SQL for the number of pages to read for a search. The first page is always read."""
    return f"int(greatest(1, least(coalesce({declared_pages}, 1), {MAX_PAGES})))"


def parse_responses(pages: DataFrame) -> DataFrame:
    """Parse each body, adding ``declared_pages``, ``items`` (JSON strings) and ``page_fault``.

    Spark's parser ignores trailing content after the first JSON value. To detect it, the body is
    wrapped in an array ending in a sentinel, which is parsed as the second element only if the
    body is exactly one value. Page counts that overflow bigint are clamped to its range.
    """
    wrapped_body = """concat('[', body, ',{"end_mark":', octet_length(body), '}]')"""
    schema_sql = f"ARRAY<STRUCT<{RESPONSE_FIELDS}, end_mark: INT>>"
    parsed = pages.selectExpr(
        "*",
        f"explode(array(from_json({wrapped_body}, '{schema_sql}', {STRICT_JSON_OPTIONS}))) AS parsed",
    )
    is_single_value = (
        "size(parsed) = 2 AND get(parsed, 1).end_mark = octet_length(body)"
    )
    responses = parsed.selectExpr(
        "* EXCEPT (parsed)", f"IF({is_single_value}, get(parsed, 0), NULL) AS response"
    )
    schema_sql = f"'STRUCT<{RESPONSE_FIELDS}>', {STRICT_JSON_OPTIONS}"
    typed_items = f"from_json({preserve_json_types('body')}, {schema_sql}).items"
    extracted = responses.selectExpr(
        "*",
        f"IF(response IS NULL, NULL, coalesce(response.pages, {_CLAMPED_PAGE_COUNT})) AS declared_pages",
        f"IF(size(response.items) > 0 AND {may_lose_types('body')}, {typed_items}, response.items)"
        " AS items",
    )
    return extracted.selectExpr(
        "* EXCEPT (response)",
        "CASE WHEN response IS NULL THEN 'not_json' WHEN declared_pages IS NULL THEN 'no_pages' END"
        " AS page_fault",
    )


def validate_pages(pages: DataFrame, boolean_archived: bool = False) -> DataFrame:
    """Return one row per malformed page and one per item within the search's page range.

    Rows with a ``reason`` are rejected and include their raw ``content``; valid rows hold the
    staging columns. A vacancy is archived if its ``archived`` field is the string "true". With
    ``boolean_archived``, the JSON boolean ``true`` also counts.
    """
    contents = f"""CASE
        WHEN page_fault IS NOT NULL THEN array(body)
        WHEN page_no < {expected_pages("declared_pages")} THEN items
    END"""
    lineage_columns = ["page_id", "run_at", "search_text"]
    items = (
        parse_responses(pages)
        .selectExpr(
            *lineage_columns,
            "page_fault",
            f"posexplode({contents}) AS (position, content)",
        )
        .selectExpr("*", f"explode(array(from_json(content, '{ITEM_SCHEMA}'))) AS item")
        .selectExpr("*", f"{_PUBLISHED_AT_NTZ} AS published_at")
        .selectExpr("*", f"coalesce(page_fault, {_ITEM_REJECTION_REASON}) AS reason")
    )
    archived_literals = """'"true"', 'true'""" if boolean_archived else """'"true"'"""
    return items.select(
        *lineage_columns,
        *aliased_columns(
            item_no="IF(page_fault IS NULL, position, -1)",
            reason="reason",
            content="IF(reason IS NULL, NULL, content)",
            id="try_cast(item.id AS BIGINT)",
            vacancy_name="item.name",
            published_at="published_at",
            is_archive=f"coalesce(to_json(item.archived) IN ({archived_literals}), false)",
            is_open="item.type.id <=> 'open'",
            employer_id="try_cast(item.employer.id AS BIGINT)",
            employer_name="item.employer.name",
            is_accredited_it_employer="coalesce(item.employer.accredited_it_employer, false)",
            experience_id="item.experience.id",
            experience_name="item.experience.name",
            # Existing vaults store a region only for vacancies that also specify experience.
            area_id="IF(item.experience.id IS NULL, NULL, try_cast(item.area.id AS BIGINT))",
            area_name="IF(item.experience.name IS NULL, NULL, item.area.name)",
            salary_from="item.salary.`from`",
            salary_to="item.salary.`to`",
            salary_currency="item.salary.currency",
            is_gross="coalesce(item.salary.gross, false)",
        ),
    )


def get_accepted_items(validated: DataFrame) -> DataFrame:
    """Return all valid items, including duplicates."""
    return validated.filter("reason IS NULL")


def get_staged_rows(validated: DataFrame) -> DataFrame:
    """Return each run's staging rows, deduplicated across all searches."""
    return get_accepted_items(validated).selectExpr(*SNAPSHOT_SCHEMA.names).distinct()


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rejected rows for the quarantine table."""
    return validated.filter("reason IS NOT NULL").selectExpr(*QUARANTINE_SCHEMA.names)
