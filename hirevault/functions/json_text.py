"""Regex rewrites of valid JSON that expose type information Spark's parser discards.

When parsed as a string, the JSON string ``"{}"`` is identical to the object ``{}``, and ``-0`` to
``0``. These patterns consume each JSON string as a single token, so they never match inside one.
"""

from __future__ import annotations

from hirevault.functions.expressions import literal

_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_STRING_PATTERN = f'"{_STRING_CONTENT_PATTERN}"'


def blank_string_values(json: str) -> str:
    """Replace every JSON string value with an empty string, leaving keys unchanged."""
    return _regexp_replace(
        json, rf'({_STRING_PATTERN}\s*:)|("){_STRING_CONTENT_PATTERN}(")', "$1$2$3"
    )


def outline(json: str) -> str:
    """Reduce JSON to its keys and types by emptying strings and truncating numbers to one digit."""
    return _regexp_replace(
        blank_string_values(json), rf"({_STRING_PATTERN})|(?<=[0-9])[-+.0-9eE]++", "$1"
    )


def may_lose_types(json: str) -> str:
    """Build a cheap prefilter for ``preserve_json_types``, with rare false positives only."""
    pattern = r'[\[,]\s*+"[\s\\{]|:\s*+-0'
    return f"{json} RLIKE {literal(pattern)}"


def preserve_json_types(json: str) -> str:
    """Rewrite JSON so that parsing keeps the quotes of string array elements and the sign of -0."""
    element_pattern = rf'([\[,]\s*+)"({_STRING_CONTENT_PATTERN})"(?!\s*+:)'
    quoted = _regexp_replace(
        json, _outside_strings_pattern(element_pattern), r'$1$4"\\"$5\\""'
    )
    return _regexp_replace(
        quoted, _outside_strings_pattern("(?<![eE])-0(?![.eE])"), "$1-0.0"
    )


def _outside_strings_pattern(pattern: str) -> str:
    """Build a regex for the next match outside a string, capturing preceding text as group 1."""
    return rf'\G((?:(?!{pattern})(?:{_STRING_PATTERN}|[^"]))*+){pattern}'


def _regexp_replace(text: str, pattern: str, replacement: str) -> str:
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"
