"""License detection using the Dice coefficient of word bigrams.

A license may span a whole document or a single sentence, so the full text and each paragraph, line
and sentence are compared with the templates. Bigram sets of size ``a`` and ``b`` can reach a
coefficient of ``t`` only if ``2 * min(a, b) >= t * (a + b)``. This bound prunes candidates twice
with no false negatives: a document is split into passages only if it shares enough bigrams with a
template, and a passage is scored only against templates of similar size. Only DataFrame and SQL
functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hirevault.functions.expressions import aliased_columns
from hirevault.llm.columns import (
    DOCUMENT_KEY,
    UTF8_TEXT,
    restore_columns,
    stash_columns,
    window_hashes,
)
from hirevault.llm.license_templates import standard_templates
from hirevault.operators.frames import create_local_df
from hirevault.operators.joins import broadcast_if_small, materialize_with_size

_EMPTY_LINE_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
_LIST_ITEM_PATTERN = r"[^\p{L}\p{N}\n]*?(?:\d++[.)]|[*-])[ \t]"
# Delimiters for, in order: paragraphs (a line without letters or digits), paragraphs including
# their list of clauses, lines and sentences.
_PASSAGE_DELIMITERS = (
    f"r'{_EMPTY_LINE_PATTERN}'",
    f"r'{_EMPTY_LINE_PATTERN}(?!{_LIST_ITEM_PATTERN})'",
    r"'\n'",
    r"r'[.!?]\s++(?=\p{Lu})'",
)
_WORDS = (
    r"regexp_extract_all(replace(lower(text), 'licenc', 'licens'), r'[\p{L}\p{N}]+', 0)"
)
_BIGRAMS = window_hashes(_WORDS, 2)


def with_licenses(
    docs: DataFrame, templates: DataFrame | None = None, min_dice: float = 0.8
) -> DataFrame:
    """Add all detected ``licenses``, the best-matching ``license`` and its ``dice`` score.

    ``templates`` has ``license`` and ``text`` columns and defaults to common notices and headers.
    Matching ignores case, punctuation and the "licence"/"license" spelling. Each passage is assigned
    its best-matching license if it scores at least ``min_dice``, with ties broken alphabetically.

    Unmatched documents, including null and single-word texts, get an empty array and two nulls.
    Duplicate rows get the same result. Templates containing a null are ignored.
    """
    if templates is None:
        schema = StructType.fromDDL("license STRING, text STRING")
        templates = create_local_df(docs.sparkSession, standard_templates(), schema)
    keyed_docs = stash_columns(docs, doc=DOCUMENT_KEY, text=UTF8_TEXT)
    matches = (
        _match_templates(keyed_docs, templates, min_dice)
        .groupBy("doc", "passage")
        .agg(*aliased_columns(best="min(struct(-dice AS distance, license))"))
        .groupBy("doc")
        .agg(*aliased_columns(closest="min(best)", stated="collect_set(best.license)"))
    )
    return restore_columns(
        keyed_docs.join(matches, "doc", "left"),
        docs,
        licenses="coalesce(sort_array(stated), array())",
        license="closest.license",
        dice="-closest.distance",
    )


def _match_templates(
    docs: DataFrame, templates: DataFrame, min_dice: float
) -> DataFrame:
    def meets_threshold(overlap: str, size: str) -> str:
        return f"2 * {overlap} >= {min_dice}BD * ({size} + template_size)"

    keyed_templates = templates.selectExpr(
        "license", "text", "xxhash64(text) AS template"
    )
    bigram_index = materialize_with_size(
        _explode_bigrams(keyed_templates.dropna().distinct(), size="template_size")
    )
    template_cols = ["license", "template", "template_size"]
    overlap_expr = "size(collect_set(bigram))"
    candidate_pairs = (
        bigram_index.onto(
            docs.selectExpr("doc", f"explode({_BIGRAMS}) AS bigram"), ["bigram"]
        )
        .groupBy("doc", *template_cols)
        .agg(*aliased_columns(shared=overlap_expr))
        .filter(meets_threshold("shared", "shared"))
    )
    candidate_docs = docs.join(
        broadcast_if_small(candidate_pairs.select("doc").distinct()), "doc", "left_semi"
    )
    split_exprs = ", ".join(
        f"split(text, {pattern})" for pattern in _PASSAGE_DELIMITERS
    )
    passages = candidate_docs.selectExpr(
        "doc",
        f"posexplode(array_distinct(concat(array(text), {split_exprs}))) AS (passage, text)",
    )
    return (
        bigram_index.onto(_explode_bigrams(passages, size="passage_size"), ["bigram"])
        .filter(meets_threshold("least(passage_size, template_size)", "passage_size"))
        .groupBy("doc", "passage", "passage_size", *template_cols)
        .agg(*aliased_columns(shared=overlap_expr))
        .filter(meets_threshold("shared", "passage_size"))
        .selectExpr("*", "2 * shared / (passage_size + template_size) AS dice")
    )


def _explode_bigrams(df: DataFrame, size: str) -> DataFrame:
    """Explode ``text`` into one row per distinct ``bigram``; ``size`` names the count column."""
    with_bigrams = df.selectExpr(
        "*", f"explode(array(array_distinct({_BIGRAMS}))) AS bigrams"
    )
    with_size = with_bigrams.selectExpr("*", f"size(bigrams) AS {size}")
    return with_size.selectExpr(
        "* EXCEPT (text, bigrams)", "explode(bigrams) AS bigram"
    )
