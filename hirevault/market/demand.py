"""Hiring demand reports: weekly trends, top employers and unclassified title terms."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hirevault.functions.expressions import aliased_columns
from hirevault.functions.periods import week_start
from hirevault.functions.text import word_bigrams, words
from hirevault.operators.ranking import top_per_group
from hirevault.schema import AREA, EMPLOYER, VACANCY
from hirevault.session import checkpoint
from hirevault.sources.vault import Vault


def compute_weekly_trend(vault: Vault) -> DataFrame:
    """Count vacancies per type, grade and week, with market share, growth and a four-week mean."""
    window = "PARTITION BY type, grade ORDER BY unix_date(week_start) RANGE BETWEEN"
    return (
        vault.satellite(VACANCY)
        .filter("published_at IS NOT NULL")
        .groupBy(
            "type", "grade", *aliased_columns(week_start=week_start("published_at"))
        )
        .agg(*aliased_columns(vacancies="count(*)"))
        .selectExpr(
            "*",
            "vacancies / sum(vacancies) OVER (PARTITION BY week_start) AS share",
            f"sum(vacancies) OVER ({window} 7 PRECEDING AND 7 PRECEDING) AS week_before",
            f"sum(vacancies) OVER ({window} 21 PRECEDING AND CURRENT ROW) AS four_weeks",
        )
        .selectExpr(
            "* EXCEPT (week_before, four_weeks)",
            "coalesce(week_before, 0) AS previous_vacancies",
            "vacancies / week_before AS growth",
            "four_weeks / 4 AS avg_4_weeks",
        )
    )


def rank_top_employers(vault: Vault, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` employers by vacancy count for each region and type.

    ``concentration`` is the Herfindahl index: the sum of all employers' squared market shares.
    """
    areas, employers = (
        vault.link(entity).select("vacancy_id", entity.surrogate).distinct()
        for entity in (AREA, EMPLOYER)
    )
    vacancy_counts = checkpoint(
        vault.satellite(VACANCY)
        .filter("type IS NOT NULL")
        .join(areas, "vacancy_id")
        .join(employers, "vacancy_id")
        .groupBy("area_id", "type", "employer_id")
        .agg(*aliased_columns(vacancies="count(*)"))
    )
    market_keys = ["area_id", "type"]
    market_totals = vacancy_counts.groupBy(*market_keys).agg(
        *aliased_columns(market="sum(vacancies)", squares="sum(power(vacancies, 2))")
    )
    return (
        top_per_group(vacancy_counts, market_keys, "vacancies DESC, employer_id", top_n)
        .join(market_totals, market_keys)
        .join(vault.attributes(AREA), "area_id", "left")
        .join(vault.attributes(EMPLOYER), "employer_id", "left")
        .selectExpr(
            "area_id",
            "area_name",
            "type",
            "place",
            "employer_id",
            "employer_name",
            "vacancies",
            "vacancies / market AS share",
            "squares / power(market, 2) AS concentration",
        )
    )


def find_unclassified_terms(vault: Vault, top_n: int = 100) -> DataFrame:
    """Return the top words and bigrams in unclassified titles, to find keywords the rules miss."""
    terms = (
        vault.satellite(VACANCY)
        .groupBy("vacancy_name")
        .agg(*aliased_columns(untyped="count_if(type IS NULL)", typed="count(type)"))
        .selectExpr("*", f"explode(array({words('vacancy_name')})) AS tokens")
        .selectExpr(
            "*",
            f"explode(array_distinct(concat(tokens, {word_bigrams('tokens')}))) AS term",
        )
        .groupBy("term")
        .agg(*aliased_columns(untyped="sum(untyped)", typed="sum(typed)"))
        .filter("untyped > 0")
        .selectExpr("IF(contains(term, ' '), 2, 1) AS words", "*")
    )
    return top_per_group(terms, ["words"], "untyped DESC, term", top_n).selectExpr(
        "words",
        "place",
        "term",
        "untyped",
        "typed",
        "untyped / (untyped + typed) AS untyped_share",
    )
