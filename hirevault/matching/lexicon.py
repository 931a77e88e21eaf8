"""Learn a lexicon of spelling corrections and translations from job titles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hirevault.functions.expressions import aliased_columns
from hirevault.functions.wording import (
    TitleTokenizer,
    is_russian,
    strip_location_and_team,
)
from hirevault.operators.joins import skew_safe_join, materialize_with_size
from hirevault.session import checkpoint

# Shorter words that are one edit apart produce too many false positives.
MIN_MISSPELT_LENGTH = 6
# A correction must be at least this many times as frequent as the misspelling.
MIN_SPELLING_RATIO = 4
MIN_TRANSLATION_DICE = 0.5


def learn_lexicon(titles: DataFrame, tokenizer: TitleTokenizer) -> DataFrame:
    """Learn a mapping of ``word`` to canonical ``meaning`` from ``title`` and ``uses`` columns."""
    translations = materialize_with_size(_find_translations(titles, tokenizer))
    misspellings = _find_misspellings(titles, tokenizer).join(
        translations.table, "word", "left_anti"
    )
    translated = translations.renamed("meaning", "translation").onto(
        misspellings, ["meaning"], "left"
    )
    corrections = translated.selectExpr(
        "word", "coalesce(translation, meaning) AS meaning"
    )
    return corrections.union(translations.table)


def apply_lexicon(titles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Map the ``words`` of each distinct ``title`` to a sorted set of their canonical forms."""
    replacements = (
        skew_safe_join(
            titles.selectExpr("title", "explode(words) AS word"), lexicon, ["word"]
        )
        .groupBy("title")
        .agg(*aliased_columns(old="collect_list(word)", new="collect_list(meaning)"))
    )
    return titles.join(replacements, "title", "left").selectExpr(
        "* EXCEPT (words, old, new)",
        "coalesce(sort_array(array_union(array_except(words, old), new)), words) AS words",
    )


def find_mutual_best_matches(
    scores: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Return pairs in which each side is the other's best match by ``score``, excluding ties."""
    scores = matches = checkpoint(
        scores.selectExpr(left_col, right_col, "round(score, 6) AS score")
    )
    for key_col, match_col in ((left_col, right_col), (right_col, left_col)):
        top_matches = scores.groupBy(key_col).agg(
            *aliased_columns(
                **{match_col: f"max(struct(score, {match_col})).{match_col}"}
            ),
            *aliased_columns(rival=f"min(struct(-score, {match_col})).{match_col}"),
        )
        matches = matches.join(
            top_matches.filter(f"{match_col} = rival"),
            [key_col, match_col],
            "left_semi",
        )
    return matches


def _find_misspellings(titles: DataFrame, tokenizer: TitleTokenizer) -> DataFrame:
    """Map likely misspellings to much more frequent words using symmetric delete matching.

    Words that differ by one deletion, insertion, substitution or transposition become equal after
    deleting at most one letter from each.
    """
    word_counts = (
        titles.selectExpr(f"explode({tokenizer.concepts('title')}) AS word", "uses")
        .filter(rf"length(word) >= {MIN_MISSPELT_LENGTH} AND word NOT RLIKE r'\d'")
        .groupBy("word")
        .agg(*aliased_columns(uses="sum(uses)"))
    )
    deletion_hashes = "transform(sequence(1, length(word) + 1), at -> xxhash64(overlay(word, '', at, 1)))"
    variants = checkpoint(
        word_counts.selectExpr("*", f"explode({deletion_hashes}) AS variant")
    )
    variant_stats = variants.groupBy("variant").agg(
        *aliased_columns(usual="max(struct(uses, word))", rarest="min(uses)")
    )
    is_rare = "usual.uses >= {} * " + str(MIN_SPELLING_RATIO)
    return (
        skew_safe_join(
            variants, variant_stats.filter(is_rare.format("rarest")), ["variant"]
        )
        .filter(is_rare.format("uses"))
        .groupBy("word")
        .agg(*aliased_columns(meaning="max(usual).word"))
    )


def _find_translations(titles: DataFrame, tokenizer: TitleTokenizer) -> DataFrame:
    """Map Russian words to English by their co-occurrence (Dice score) in bilingual titles."""
    sides_expr = (
        f"transform(split(part, '[/|]'), side -> {tokenizer.profession('side')})"
    )
    in_russian = f"forall(side, word -> {is_russian('word')})"
    in_english = f"NOT exists(side, word -> {is_russian('word')})"
    bilingual = (
        titles.selectExpr(
            f"explode(split({strip_location_and_team('title')}, '[(),;]')) AS part",
            "uses",
        )
        .filter("part RLIKE '[/|]'")
        .selectExpr(f"explode(array({sides_expr})) AS sides", "uses")
        .selectExpr(
            f"flatten(filter(sides, side -> {in_russian})) AS word",
            f"flatten(filter(sides, side -> {in_english})) AS meaning",
            "uses",
        )
    )
    bilingual = checkpoint(
        bilingual.filter("size(word) > 0 AND size(word) = size(meaning)")
    )
    cooccurrences = (
        bilingual.selectExpr("explode(word) AS word", "meaning", "uses")
        .selectExpr("word", "explode(meaning) AS meaning", "uses")
        .groupBy("word", "meaning")
        .agg(*aliased_columns(together="sum(uses)"))
    )
    for column in ("word", "meaning"):
        counts = (
            bilingual.selectExpr(f"explode({column}) AS {column}", "uses")
            .groupBy(column)
            .sum()
        )
        cooccurrences = skew_safe_join(
            cooccurrences, counts.toDF(column, f"{column}_uses"), [column]
        )
    scores = cooccurrences.selectExpr(
        "*", "2 * together / (word_uses + meaning_uses) AS score"
    )
    candidates = scores.filter(f"score >= {MIN_TRANSLATION_DICE}")
    return find_mutual_best_matches(candidates, "word", "meaning").select(
        "word", "meaning"
    )
