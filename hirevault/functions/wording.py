"""Normalize job titles to ignore language, word order, spelling variants and promotional text."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from hirevault.functions.expressions import sql_literals

# Maps Russian words and abbreviations in job titles to canonical English terms.
GLOSSARY = {
    "администратор": "administrator",
    "аналитик": "analyst",
    "архитектор": "architect",
    "данных": "data",
    "дата": "data",
    "инженер": "engineer",
    "исследователь": "scientist",
    "менеджер": "manager",
    "оператор": "operator",
    "писатель": "writer",
    "поддержки": "support",
    "программист": "developer",
    "продукта": "product",
    "продуктовый": "product",
    "разработчик": "developer",
    "системный": "system",
    "специалист": "specialist",
    "тестировщик": "tester",
    "технический": "technical",
    "стажер": "intern",
    "trainee": "intern",
    "младший": "junior",
    "jr": "junior",
    "старший": "middle",
    "ведущий": "senior",
    "sr": "senior",
    "главный": "principal",
    "опытный": "experienced",
    "руководитель": "lead",
    "teamlead": "lead",
}
SENIORITY_WORDS = (
    "intern",
    "junior",
    "middle",
    "senior",
    "principal",
    "experienced",
    "lead",
)
# Words that do not distinguish jobs: function words, work arrangements and promotional terms.
STOP_WORDS = (
    "and in of the team remote hybrid urgent в и по группы команда команду удалённо гибрид срочно"
).split()

# Confusable Cyrillic letters and the characters they are normalized to.
_CONFUSABLE = "аеёйорсух"
_READ_AS = "aeeиopcyx"
# The symbols in "C++" and "C#" are part of the token.
_WORD_PATTERN = r"r'[\p{L}\p{Nd}]+(?:\+\+|#)?'"


def _normalize_confusables(word: str) -> str:
    return word.translate(str.maketrans(_CONFUSABLE, _READ_AS))


@dataclass(frozen=True)
class TitleTokenizer:
    """Builds SQL to tokenize titles. The ``glossary`` supplies known synonyms and may be empty."""

    glossary: Mapping[str, str] = field(default_factory=GLOSSARY.copy)

    def concepts(self, text: str) -> str:
        """Extract sorted, distinct tokens without stop words, for matching rather than display."""
        unaccented = rf"regexp_replace(lower({text}), r'\p{{M}}', '')"
        normalized = f"translate({unaccented}, '{_CONFUSABLE}', '{_READ_AS}')"
        tokens = f"regexp_extract_all({normalized}, {_WORD_PATTERN}, 0)"
        if self.glossary:
            glossary = f"map({sql_literals(map(_normalize_confusables, chain.from_iterable(self.glossary.items())))})"
            tokens = f"transform({tokens}, word -> coalesce({glossary}[word], word))"
        return f"sort_array(array_except({tokens}, array({sql_literals(map(_normalize_confusables, STOP_WORDS))})))"

    def profession(self, text: str) -> str:
        """Extract normalized tokens, excluding seniority terms."""
        return f"array_except({self.concepts(text)}, array({sql_literals(SENIORITY_WORDS)}))"

    def specialties(self, title: str) -> str:
        """Extract normalized tokens from the title's parenthesized text."""
        return self.concepts(
            rf"array_join(regexp_extract_all({title}, r'\(([^()]*)\)'), ' ')"
        )


def strip_bracketed_text(title: str) -> str:
    """Remove parenthesized text from the title."""
    return rf"trim(regexp_replace({title}, r' ?\([^()]*\)', ''))"


def strip_location_and_team(title: str) -> str:
    """Remove title segments that start with "in" (English or Russian) or "team" (Russian)."""
    return rf"regexp_replace({title}, r'(?iu) (в|in|команда) [^,;]*', '')"


def is_russian(word: str) -> str:
    """Check whether a token contains a Cyrillic letter."""
    return rf"{word} RLIKE r'\p{{IsCyrillic}}'"
