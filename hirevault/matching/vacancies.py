"""Detect duplicate vacancies posted under reworded or translated titles."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from hirevault.functions.expressions import sql_literals, aliased_columns
from hirevault.functions.pay import has_salary
from hirevault.functions.wording import SENIORITY_WORDS, TitleTokenizer
from hirevault.matching.lexicon import learn_lexicon, apply_lexicon
from hirevault.operators.components import with_component_ids
from hirevault.operators.frames import max_row_per_key
from hirevault.operators.joins import skew_safe_join
from hirevault.operators.sessions import sessionize_slots, time_slot_sql
from hirevault.session import checkpoint

MAX_GAP = timedelta(days=30)
# Maximum number of concepts in a generic title such as "data engineer".
GENERIC_TITLE_CONCEPTS = 2
# Minimum share of a title's IDF weight that must remain after dropping one word.
MIN_TITLE_SIMILARITY = 0.6

_SENIORITY_ARRAY = f"array({sql_literals(SENIORITY_WORDS)})"
_IS_SPECIFIC_TITLE = (
    f"size(array_except(words, {_SENIORITY_ARRAY})) > {GENERIC_TITLE_CONCEPTS}"
)


def group_duplicate_vacancies(
    snapshots: DataFrame,
    max_gap: timedelta = MAX_GAP,
    wording: TitleTokenizer = TitleTokenizer(),
) -> DataFrame:
    """Return one row per vacancy id with its group; filter on ``is_first`` to deduplicate.

    Two vacancies match if any of their past or current titles match, they share a region and
    experience band, and they were published within ``max_gap`` of each other. Titles are normalized
    with spelling corrections and translations learned from all titles, and one of the two may have
    an extra low-weight word.

    These conditions are sufficient within one employer. Across employers, as with agencies and
    anonymous employers, the vacancies must also state an identical salary, and the posting must be
    distinctive: it has a non-generic title and appears in no other region.
    """
    salary_key = "concat_ws('|', greatest(salary_from, 0), greatest(salary_to, 0), upper(salary_currency))"
    posting_columns = aliased_columns(
        title="vacancy_name", pay=f"IF({has_salary()}, {salary_key}, NULL)"
    )
    postings = checkpoint(
        snapshots.dropna(subset=["vacancy_name", "published_at"])
        .groupBy("id", "employer_id", "area_id", "experience_id", *posting_columns)
        .agg(*aliased_columns(start="min(published_at)"))
    )
    variants = skew_safe_join(
        postings, _expand_title_variants(postings, wording), ["title"]
    )
    by_employer = _compute_fingerprints(
        variants.filter("employer_id IS NOT NULL"), "employer_id"
    )
    by_salary = _compute_fingerprints(_filter_distinctive_postings(variants), "pay")
    edges = _build_session_edges(
        checkpoint(by_employer.unionByName(by_salary)), max_gap
    )
    latest = max_row_per_key(
        snapshots, ["id"], ["published_at", "vacancy_name", "employer_id"]
    )
    groups = with_component_ids(latest.drop("published_at"), "id", edges)
    return groups.selectExpr("*", "id = group_id AS is_first")


def _expand_title_variants(postings: DataFrame, wording: TitleTokenizer) -> DataFrame:
    """Hash each title's full word set (``is_whole``) and variants that omit one low-weight word."""
    title_counts = postings.groupBy("title").agg(*aliased_columns(uses="count(*)"))
    titles = checkpoint(
        title_counts.selectExpr("*", f"{wording.concepts('title')} AS words")
    )
    titles = checkpoint(
        apply_lexicon(titles, learn_lexicon(titles, wording)).filter("size(words) > 0")
    )
    title_words = titles.selectExpr("title", "explode(words) AS word")
    idf_weights = title_words.groupBy("word").agg(
        *aliased_columns(weight=f"ln(1 + {titles.count()} / count(*))")
    )
    partial_variants = (
        skew_safe_join(title_words, idf_weights, ["word"])
        .groupBy("title")
        .agg(
            *aliased_columns(
                parts="sort_array(collect_list(struct(word, weight)))",
                total="sum(weight)",
            )
        )
        .selectExpr("title", "total", "parts.word AS words", "inline(parts)")
        .filter(f"weight <= (1 - {MIN_TITLE_SIMILARITY}) * total")
        .filter(f"NOT array_contains({_SENIORITY_ARRAY}, word)")
        .selectExpr("title", "array_remove(words, word) AS words", "false AS is_whole")
    )
    full_variants = titles.selectExpr("title", "words", "true AS is_whole")
    return full_variants.union(partial_variants.filter(_IS_SPECIFIC_TITLE)).selectExpr(
        "title",
        "xxhash64(words) AS reading",
        "is_whole",
        f"{_IS_SPECIFIC_TITLE} AS is_detailed",
    )


def _filter_distinctive_postings(postings: DataFrame) -> DataFrame:
    candidates = postings.filter(
        "pay IS NOT NULL AND area_id IS NOT NULL AND is_detailed"
    )
    multi_region_keys = (
        candidates.groupBy("reading", "pay")
        .agg(*aliased_columns(widespread="min(area_id) < max(area_id)"))
        .filter("widespread")
    )
    return skew_safe_join(
        candidates, multi_region_keys, ["reading", "pay"], "left_anti"
    )


def _compute_fingerprints(postings: DataFrame, match_col: str) -> DataFrame:
    digest = f"unhex(sha2(to_json(struct(reading, area_id, experience_id, {match_col})), 256))"
    return postings.selectExpr("id", "start", "is_whole", f"{digest} AS fingerprint")


def _build_session_edges(fingerprints: DataFrame, max_gap: timedelta) -> DataFrame:
    """Build edges from each vacancy to the smallest id in its fingerprint's session.

    The target's fingerprint must come from its full title, because two titles that each contain a
    word the other lacks describe different jobs.
    """
    session_window = "OVER (PARTITION BY fingerprint, session_start)"
    id_aggregates = {
        "whole": "min(IF(is_whole, id, NULL))",
        "low": "min(id)",
        "high": "max(id)",
    }
    shared_slots = (
        sessionize_slots(
            fingerprints, ["fingerprint"], "start", max_gap, **id_aggregates
        )
        .selectExpr(
            "fingerprint", "slot", "low", "high", f"min(whole) {session_window} AS b"
        )
        .filter("low < b OR b < high")
    )
    vacancy_slots = fingerprints.selectExpr(
        "id AS a", "fingerprint", f"{time_slot_sql('start', max_gap)} AS slot"
    )
    return skew_safe_join(vacancy_slots, shared_slots, ["fingerprint", "slot"])
