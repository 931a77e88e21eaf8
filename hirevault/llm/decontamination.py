"""Detect benchmark contamination in training documents by winnowing (Schleimer et al., 2003).

Documents and benchmark items are fingerprinted by hashing their word k-grams and keeping the
minimum hash in every span of words. A shared span has the same minimum on both sides, so joining on
fingerprints has no false negatives. Each hit is then expanded to the full windows around it, which
are compared word for word. The result is exact, while only about a quarter of the k-grams reach the
join. Only DataFrame and SQL functions are used.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from hirevault.functions.expressions import aliased_columns
from hirevault.llm.columns import (
    DOCUMENT_KEY,
    UTF8_TEXT,
    covered_length,
    let,
    restore_columns,
    stash_columns,
    window_hashes,
    window_starts,
)
from hirevault.operators.joins import broadcast_if_small, skew_safe_join
from hirevault.session import checkpoint

# Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
_WORD_PATTERN = r"r'[\p{Alnum}\P{ASCII}]+'"
_LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_WORDS = f"regexp_extract_all({_LOWER_CASE}, {_WORD_PATTERN}, 0)"


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_hit_share: float = 0.05
) -> DataFrame:
    """Flag every sequence of ``window`` words that a document shares with a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. Items shorter than ``window`` must match in full;
    items with null text or no words match nothing. Adds:

    * ``n_words`` and ``n_hit``: the total and matched word counts;
    * ``hit_spans``: the matches, as half-open ranges of 1-based word positions;
    * ``item_ids``: the distinct matched item ids, as sorted strings, excluding nulls;
    * ``contaminated``: whether any words match and their share is at least ``min_hit_share``.

    Null text has no words and is never contaminated. Duplicate rows each get the same result.
    """
    keyed_docs = stash_columns(docs, doc=DOCUMENT_KEY, text=UTF8_TEXT)
    with_counts = keyed_docs.selectExpr(
        "* EXCEPT (text)", f"bigint(regexp_count(text, {_WORD_PATTERN})) AS n_words"
    )
    return restore_columns(
        with_counts.join(
            _score_contamination(keyed_docs, benchmark, window, min_hit_share),
            "doc",
            "left",
        ),
        docs,
        n_words="n_words",
        n_hit="coalesce(covered, 0)",
        hit_spans="coalesce(sort_array(spans), array())",
        item_ids="coalesce(sort_array(items), array())",
        contaminated="coalesce(contaminated, false)",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_hit_share: float = 0.05
) -> DataFrame:
    """Drop the rows that ``with_contamination`` flags as contaminated; return the rest unchanged."""
    keyed_docs = stash_columns(docs, doc=DOCUMENT_KEY, text=UTF8_TEXT)
    contaminated = (
        _score_contamination(keyed_docs, benchmark, window, min_hit_share)
        .filter("contaminated")
        .select("doc")
    )
    return restore_columns(
        keyed_docs.join(broadcast_if_small(contaminated), "doc", "left_anti"), docs
    )


def winnow(texts: DataFrame, spans: Iterable[int]) -> DataFrame:
    """Replace ``words`` with fingerprints, selecting one from every window of ``span`` words.

    Adjacent spans usually share their minimum k-gram hash and collapse into one row: the ``span``,
    that ``fingerprint``, and the 1-based ``first`` and ``last`` possible start positions. The
    per-position step avoids lambdas, so Spark compiles it to a single loop that reads the hashes
    in place.
    """

    def build_kgram_struct(span: int) -> str:
        k = min(span, max(3, (span + 1) // 2))
        kgram_hashes = window_hashes("words", k)
        return f"named_struct('span', {span}, 'reach', {span - k + 1}, 'grams', {kgram_hashes})"

    passthrough_columns = texts.drop("words").columns
    outgoing_hash = "get(grams, first - 2)"
    incoming_hash = "get(grams, first + reach - 2)"
    overlap_min = "array_min(slice(grams, first, reach - 1))"
    return (
        texts.selectExpr(
            *passthrough_columns,
            f"inline(array({', '.join(map(build_kgram_struct, spans))}))",
        )
        .selectExpr("*", f"explode({window_starts('grams', 'reach')}) AS first")
        .filter(
            f"first = 1 OR reach = 1 OR least({outgoing_hash}, {incoming_hash}) <= {overlap_min}"
        )
        .selectExpr(
            *passthrough_columns,
            "span",
            "xxhash64(array_min(slice(grams, first, reach)), span) AS fingerprint",
            "first",
            "least(first + reach - 1, size(grams) - reach + 1) AS last",
        )
    )


def _score_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int, min_hit_share: float
) -> DataFrame:
    """Return one row per document with a benchmark match, including its ``contaminated`` flag."""
    items = _prepare_benchmark_items(benchmark, window)
    return (
        _verify_hits(_find_fingerprint_hits(docs, items, window), docs, items)
        .groupBy("doc", "length")
        .agg(
            *aliased_columns(
                spans="collect_set(struct(start, stop))", items="collect_set(item_id)"
            )
        )
        .selectExpr("*", f"{covered_length('spans')} AS covered")
        .selectExpr("*", f"covered >= {min_hit_share}BD * length AS contaminated")
    )


def _prepare_benchmark_items(benchmark: DataFrame, window: int) -> DataFrame:
    """Tokenize each item into ``words`` and add its window ``width`` and winnowing ``span``.

    Documents are winnowed once per distinct span, so short items round theirs down to a power of two.
    """
    items = benchmark.selectExpr("string(item_id) AS item_id", f"{_WORDS} AS words")
    with_width = items.filter("size(words) > 0").selectExpr(
        "*", f"least(size(words), {window}) AS width"
    )
    span_expr = (
        f"IF(width = {window}, width, shiftleft(1, length(bin(width)) - 1)) AS span"
    )
    return checkpoint(with_width.selectExpr("*", span_expr))


def _find_fingerprint_hits(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Return candidate window start ranges and widths for each document with a fingerprint match."""
    spans = sorted(row.span for row in items.select("span").distinct().collect()) or [
        window
    ]
    item_fingerprints = winnow(
        items.selectExpr("width", "span AS own", "words"), spans
    ).filter("span = own")
    doc_fingerprints = winnow(docs.selectExpr("doc", f"{_WORDS} AS words"), spans)
    return (
        skew_safe_join(
            doc_fingerprints,
            item_fingerprints.select("fingerprint", "width").distinct(),
            ["fingerprint"],
        )
        .groupBy("doc")
        .agg(*aliased_columns(hits="collect_set(struct(first, last, width))"))
    )


def _verify_hits(hits: DataFrame, docs: DataFrame, items: DataFrame) -> DataFrame:
    """Return the candidate windows around each hit that exactly match a benchmark passage."""
    window_struct = """named_struct(
        'length', size(words),
        'start', start,
        'stop', start + hit.width,
        'width', hit.width,
        'passage', concat_ws(' ', slice(words, start, hit.width)))"""
    hit_windows = f"transform(hits, hit -> transform(sequence(hit.first, hit.last), start -> {window_struct}))"
    candidates = docs.join(broadcast_if_small(hits), "doc").selectExpr(
        "doc", f"inline({let(f'flatten({hit_windows})', words=_WORDS)})"
    )
    passages = f"""transform({window_starts("words", "width")},
        start -> concat_ws(' ', slice(words, start, width)))"""
    benchmark_passages = items.selectExpr(
        "item_id", "width", f"explode({passages}) AS passage"
    ).distinct()
    return skew_safe_join(candidates, benchmark_passages, ["width", "passage"])
