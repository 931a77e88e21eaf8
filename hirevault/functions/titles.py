"""Keyword-based classification of job titles by vacancy type and grade."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from hirevault.functions.expressions import literal

# Labels mapped to their English and Russian keywords, in order of precedence.
TYPE_KEYWORDS = {
    "Data Engineer": ("Data Engineer", "Инженер данных", "Дата Инженер"),
    "Data Analyst": ("Data Analyst", "Аналитик данных"),
    "Data Scientist": ("Data Scientist",),
}
GRADE_KEYWORDS = {
    "Intern": ("Intern", "Стажер"),
    "Junior": ("Junior", "Младший"),
    "Middle": ("Middle", "Старший"),
    "Senior": ("Senior", "Ведущий"),
    "Team Lead": ("Team Lead", "Руководитель группы"),
}


def contains_any(text: str, phrases: Iterable[str]) -> str:
    """Check whether any phrase is a case-sensitive substring, ignoring word boundaries."""
    return (
        "("
        + " OR ".join(f"contains({text}, {literal(phrase)})" for phrase in phrases)
        + ")"
    )


def first_matching_label(text: str, keywords: Mapping[str, Iterable[str]]) -> str:
    """Select the first label with a keyword in the text, or null if none matches."""
    branches = [
        f"WHEN {contains_any(text, phrases)} THEN {literal(label)}"
        for label, phrases in keywords.items()
    ]
    return f"CASE {' '.join(branches)} END"


def vacancy_type(title: str = "vacancy_name") -> str:
    """Classify the title by profession."""
    return first_matching_label(title, TYPE_KEYWORDS)


def vacancy_grade(title: str = "vacancy_name") -> str:
    """Classify the title by seniority."""
    return first_matching_label(title, GRADE_KEYWORDS)
