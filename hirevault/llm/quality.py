"""Text quality rules: per-document metrics and per-host boilerplate line removal.

Only DataFrame and SQL functions are used. Line hashes are shuffled; full texts are shuffled only if
the caller selects the cleaned text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from hirevault.functions.expressions import aliased_columns
from hirevault.llm.columns import (
    DOCUMENT_KEY,
    UTF8_TEXT,
    WORD_PATTERN,
    covered_length,
    let,
    restore_columns,
    stash_columns,
    window_hashes,
    window_starts,
    with_struct_fields,
    remove_lines,
)
from hirevault.operators.joins import skew_safe_join
from hirevault.session import materialize_as_parquet


@dataclass(frozen=True)
class LineLimits:
    """When a line is a host's boilerplate, and when a document has too little else.

    A line goes if it is in more than ``max_documents`` of a host's documents and also in more than
    ``max_share`` of them. A document is depleted if fewer than ``min_words`` of its words remain,
    or less than ``min_remaining_share`` of them.
    """

    max_documents: int = 5
    max_share: float = 0.001
    min_words: int = 10
    min_remaining_share: float = 0.3


def with_text_metrics(docs: DataFrame, repeat_window: int = 8) -> DataFrame:
    """Add quality metrics for each text. Words are split on ASCII whitespace; null text has none.

    * ``n_words`` and ``word_chars``: number of words and their total length in code points.
    * ``n_symbols``: number of occurrences of the characters ``# * $ % & | < >``.
    * ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: number of words covered by repeated n-grams of ``repeat_window`` words.

    Metrics are computed per row, so duplicate rows and null ids need no special handling.
    """
    metrics_expr = let(
        f"""named_struct(
            'n_words', bigint(size(words)),
            'word_chars', bigint(length(concat_ws('', words))),
            'n_symbols', bigint(regexp_count(text, '[#*$%&|<>]')),
            'n_dup_lines', bigint(size(lines) - size(array_distinct(lines))),
            'n_repeat_words', {_repeated_words("words", repeat_window)})""",
        words=_words("text"),
        lines=rf"filter(split(text, '\n'), line -> line RLIKE {WORD_PATTERN})",
    )
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    rows = with_struct_fields(stash_columns(docs, text=UTF8_TEXT), metrics_expr)
    return restore_columns(rows, docs, **{name: name for name in metric_names})


def remove_frequent_lines(
    docs: DataFrame, limits: LineLimits = LineLimits(), host: str = "source"
) -> DataFrame:
    """Remove each host's boilerplate lines and flag documents with too little text left.

    Lines are compared by their lowercased letters, or by their trimmed text if they have none. Adds
    ``clean_text``, ``removed_lines``, ``remaining_words`` and ``depleted``. ``host`` is a column
    name or SQL expression.

    Documents with a null host are grouped as one host. Blank lines are preserved. A null text
    yields an empty ``clean_text`` and is flagged as ``depleted``. Duplicate rows count once, and
    each gets the same result.
    """
    rows = stash_columns(
        docs, doc=DOCUMENT_KEY, host=f"xxhash64({host})", text=UTF8_TEXT
    )
    fingerprints = materialize_as_parquet(_fingerprint_documents(rows), "line-outlines")
    lines = fingerprints.selectExpr("doc", "host", "inline(lines)").filter("words > 0")
    frequent_lines = _find_frequent_lines(fingerprints, limits)
    removals = (
        skew_safe_join(lines, frequent_lines, ["host", "line"], "left_semi")
        .groupBy("doc", "host")
        .agg(
            *aliased_columns(
                removed="collect_list(line_no)", removed_words="sum(words)"
            )
        )
    )
    doc_stats = fingerprints.join(removals, ["doc", "host"], "left").selectExpr(
        "doc",
        "host",
        "all_words",
        "coalesce(removed, array()) AS removed",
        "all_words - coalesce(removed_words, 0) AS remaining",
    )
    min_words_expr = (
        f"greatest({limits.min_words}, {limits.min_remaining_share} * all_words)"
    )
    return restore_columns(
        rows.join(doc_stats, ["doc", "host"]),
        docs,
        clean_text=remove_lines("text", "removed"),
        removed_lines="bigint(size(removed))",
        remaining_words="remaining",
        depleted=f"remaining < {min_words_expr}",
    )


def _words(text: str) -> str:
    """Build a SQL expression that splits ``text`` into words.

    Splitting on a single literal character is several times faster than matching each word.
    """
    return rf"array_remove(split(regexp_replace({text}, r'[\x09-\x0D]', ' '), ' '), '')"


def _repeated_words(words: str, width: int) -> str:
    """Build a SQL expression that counts the words covered by repeated n-grams.

    Sorting makes equal n-grams adjacent. Checking for duplicate hashes first lets most texts skip
    the sort.
    """
    ngram = f"slice({words}, start, {width})"
    repeated_ngrams = """filter(sorted, (this, place) ->
        this.run = get(sorted, place - 1).run OR this.run = get(sorted, place + 1).run)"""
    span = f"named_struct('start', this.start, 'stop', this.start + {width})"
    ngram_struct = f"named_struct('run', concat_ws(' ', {ngram}), 'start', start)"
    covered_count = let(
        covered_length(f"transform({repeated_ngrams}, this -> {span})"),
        sorted=f"sort_array(transform(starts, start -> {ngram_struct}))",
    )
    distinct_count = f"size(array_distinct({window_hashes(words, width)}))"
    return let(
        f"IF({distinct_count} = size(starts), 0L, {covered_count})",
        starts=window_starts(words, width),
    )


def _fingerprint_documents(rows: DataFrame) -> DataFrame:
    """Return one row per document with the index, hash and word count of each of its ``lines``."""
    letters = r"regexp_replace(replace(lower(line), ' '), r'[^\p{L}\p{M}]+', '')"
    lines_expr = rf"""transform(split(text, '\n'), (line, line_no) -> named_struct(
        'line_no', line_no,
        'line', {let("xxhash64(IF(letters = '', trim(line), letters))", letters=letters)},
        'words', size({_words("line")})))"""
    fingerprints = rows.selectExpr("doc", "host", f"{lines_expr} AS lines").distinct()
    return fingerprints.selectExpr(
        "*", "aggregate(lines.words, 0L, (a, b) -> a + b) AS all_words"
    )


def _find_frequent_lines(fingerprints: DataFrame, limits: LineLimits) -> DataFrame:
    repeated_lines = (
        fingerprints.selectExpr("host", "explode(array_distinct(lines.line)) AS line")
        .groupBy("host", "line")
        .agg(*aliased_columns(documents="count(*)"))
        .filter(f"documents > {limits.max_documents}")
    )
    host_counts = fingerprints.groupBy("host").agg(
        *aliased_columns(host_documents="count(*)")
    )
    return (
        skew_safe_join(
            repeated_lines,
            host_counts.filter(f"host_documents > {limits.max_documents}"),
            ["host"],
        )
        .filter(f"documents > {limits.max_share} * host_documents")
        .select("host", "line")
    )
