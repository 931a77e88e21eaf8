"""Cluster job titles into families without using the stored labels or the keyword rules.

A title's profession is its set of words, excluding bracketed text and seniority. The words are
normalized with spelling corrections and translations learned from the titles. Two rules then link
professions:

* A profession links to a more frequent one whose words are a subset of its own: "tower crane
  fitter" is a "crane fitter". A single word matches only if it is rare enough to outweigh the other
  words, so that a generic "engineer" does not merge all engineers into one family.
* A Russian and an English profession are linked if their postings list nearly the same specialties
  in brackets and each is the other's unique best match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hirevault.functions.expressions import aliased_columns
from hirevault.functions.text import BLANKS, normalize_text
from hirevault.functions.wording import (
    TitleTokenizer,
    is_russian,
    strip_bracketed_text,
    strip_location_and_team,
)
from hirevault.matching.lexicon import (
    learn_lexicon,
    find_mutual_best_matches,
    apply_lexicon,
)
from hirevault.operators.components import with_component_ids
from hirevault.operators.joins import skew_safe_join
from hirevault.operators.similarity import find_similar_pairs
from hirevault.session import checkpoint

# Minimum share of a profession's specialty mentions for a specialty to count as typical.
MIN_SPECIALTY_SHARE = 0.03
MIN_TYPICAL_SPECIALTIES = 2
MIN_SPECIALTY_OVERLAP = 0.7
# Relative weight of words that only describe the location or team ("in the risk team").
PLACE_WORD_WEIGHT = 0.2


def find_title_families(
    vacancies: DataFrame, tokenizer: TitleTokenizer = TitleTokenizer()
) -> DataFrame:
    """Return one row per title with its family.

    Each family is named after its most frequent title, ignoring bracketed text. A high
    ``family_untyped_share`` indicates a profession that the keyword rules do not cover.
    """
    titles = checkpoint(
        vacancies.groupBy(
            *aliased_columns(title=normalize_text("vacancy_name", BLANKS))
        )
        .agg(*aliased_columns(uses="count(*)", untyped="count_if(type IS NULL)"))
        .filter("title <> ''")
        .selectExpr("*", f"{strip_bracketed_text('title')} AS headline")
        .selectExpr(
            "*",
            f"{tokenizer.profession('headline')} AS words",
            f"{tokenizer.profession(strip_location_and_team('headline'))} AS own_words",
            f"{tokenizer.specialties('title')} AS specialties",
        )
        .selectExpr(
            "* EXCEPT (own_words)", "array_except(words, own_words) AS place_words"
        )
    )
    normalized = apply_lexicon(titles, learn_lexicon(titles, tokenizer))
    titles = checkpoint(normalized.selectExpr("*", "xxhash64(words) AS profession"))
    professions = checkpoint(
        titles.groupBy("profession", "words").agg(
            *aliased_columns(size="sum(uses)", place_words="max(place_words)")
        )
    )
    parent_edges = checkpoint(_link_broader_professions(professions))
    roots = professions.join(
        parent_edges.selectExpr("a AS profession"), "profession", "left_anti"
    )
    edges = parent_edges.union(_match_across_languages(titles, roots))
    groups = with_component_ids(professions.select("profession"), "profession", edges)
    members = skew_safe_join(titles, groups, ["profession"])
    families = (
        members.groupBy("group_id", "headline")
        .agg(*aliased_columns(uses="sum(uses)", untyped="sum(untyped)"))
        .groupBy("group_id")
        .agg(
            *aliased_columns(
                family="min(struct(-uses, headline)).headline",
                family_vacancies="sum(uses)",
                family_untyped_share="sum(untyped) / sum(uses)",
            )
        )
    )
    return skew_safe_join(members, families, ["group_id"]).selectExpr(
        "title",
        "uses AS vacancies",
        "group_id AS family_id",
        "family",
        "family_vacancies",
        "family_untyped_share",
    )


def _link_broader_professions(professions: DataFrame) -> DataFrame:
    """Link each profession to the most frequent one whose words are a subset of its own.

    The broader profession's two rarest words serve as the blocking key.
    """
    profession_words = professions.selectExpr("*", "explode(words) AS word")
    doc_frequencies = profession_words.groupBy("word").agg(
        *aliased_columns(holders="count(*)")
    )
    idf_expr = f"ln(1 + {professions.count()} / holders)"
    weight_expr = (
        f"{idf_expr} * IF(array_contains(place_words, word), {PLACE_WORD_WEIGHT}, 1)"
    )
    ranked = checkpoint(
        skew_safe_join(profession_words, doc_frequencies, ["word"])
        .groupBy("profession", "size")
        .agg(
            *aliased_columns(
                parts=f"sort_array(collect_list(struct(holders, word, {weight_expr} AS weight)))"
            )
        )
        .selectExpr(
            "profession", "size", "parts.word AS words", "parts.weight AS weights"
        )
    )
    blocking_index = ranked.selectExpr(
        "words[0] AS first",
        "coalesce(get(words, 1), words[0]) AS second",
        "struct(size, -size(words) AS brevity, profession, words) AS broader",
    )
    is_dominant_word = (
        "2.000001 * weights[place] >= aggregate(weights, 0D, (a, b) -> a + b)"
    )
    probe_keys = (
        ranked.selectExpr("*", "posexplode(words) AS (place, first)")
        .selectExpr("*", "explode(slice(words, place + 1, size(words))) AS second")
        .filter(f"first <> second OR {is_dominant_word}")
        .select("profession", "first", "second")
    )
    return (
        skew_safe_join(probe_keys, blocking_index, ["first", "second"])
        .filter("broader.profession <> profession")
        .join(ranked, "profession")
        .filter("broader.size >= size AND size(array_except(broader.words, words)) = 0")
        .groupBy(*aliased_columns(a="profession"))
        .agg(*aliased_columns(b="max(broader).profession"))
    )


def _match_across_languages(titles: DataFrame, professions: DataFrame) -> DataFrame:
    specialty_counts = checkpoint(
        titles.selectExpr("profession", "explode(specialties) AS specialty", "uses")
        .groupBy("profession", "specialty")
        .agg(*aliased_columns(uses="sum(uses)"))
    )
    totals = specialty_counts.groupBy("profession").agg(
        *aliased_columns(total="sum(uses)")
    )
    language_expr = f"exists(words, word -> {is_russian('word')}) AS russian"
    profiles = (
        skew_safe_join(specialty_counts, totals, ["profession"])
        .filter(f"uses >= {MIN_SPECIALTY_SHARE} * total")
        .groupBy("profession")
        .agg(*aliased_columns(typical="sort_array(collect_list(specialty))"))
        .filter(f"size(typical) >= {MIN_TYPICAL_SPECIALTIES}")
        .join(
            professions.filter("size(words) > 0").selectExpr(
                "profession", language_expr
            ),
            "profession",
        )
    )
    # Drop specialty profiles shared by several professions in one language, as they are ambiguous.
    unique_profiles = (
        profiles.groupBy("russian", "typical")
        .agg(
            *aliased_columns(
                owner="struct(russian, max(profession) AS profession)",
                owners="count(*)",
            )
        )
        .filter("owners = 1")
    )
    scores = (
        find_similar_pairs(unique_profiles, "owner", "typical", MIN_SPECIALTY_OVERLAP)
        .filter("owner_a.russian <> owner_b.russian")
        .selectExpr(
            "owner_a.profession AS a", "owner_b.profession AS b", "similarity AS score"
        )
    )
    return find_mutual_best_matches(scores, "a", "b").select("a", "b")
