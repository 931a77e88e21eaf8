"""Detect duplicate employers that the employer mart splits across several rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hirevault.functions.text import normalize_text, trigrams
from hirevault.operators.components import build_star_edges, with_component_ids
from hirevault.operators.similarity import find_similar_pairs
from hirevault.session import checkpoint


def resolve_employer_identities(snapshots: DataFrame) -> DataFrame:
    """Group employer accounts into connected components by shared names and vacancy ids."""
    employer_vacancies = checkpoint(
        snapshots.filter("employer_id IS NOT NULL")
        .select("employer_id", "employer_name", "id")
        .distinct()
    )
    names = checkpoint(
        employer_vacancies.select("employer_id", "employer_name")
        .distinct()
        .selectExpr("employer_id", f"{normalize_text('employer_name')} AS name")
    )
    edges = build_star_edges(
        names.filter("name <> ''"), "employer_id", "name"
    ).unionByName(build_star_edges(employer_vacancies, "employer_id", "id"))
    return with_component_ids(
        employer_vacancies.select("employer_id").distinct(), "employer_id", edges
    )


def find_similar_names(employers: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return pairs of names with a trigram similarity of at least ``threshold``.

    Case and extra whitespace are ignored.
    """
    names = (
        employers.selectExpr(f"{normalize_text('employer_name')} AS name")
        .filter("length(name) >= 3")
        .distinct()
        .selectExpr("name", f"{trigrams('name')} AS trigrams")
    )
    return find_similar_pairs(names, "name", "trigrams", threshold)
