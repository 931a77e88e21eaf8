"""Text normalization and tokenization for titles and names."""

from __future__ import annotations

SPACES = " +"
# Space, tab, line feed, carriage return and no-break space.
BLANKS = r"[ \t\n\r\xA0]+"


def normalize_text(text: str, separators: str = SPACES) -> str:
    """Lowercase and trim the text, collapsing consecutive separators into a single space."""
    return f"trim(regexp_replace(lower({text}), r'{separators}', ' '))"


def words(text: str) -> str:
    """Tokenize the lowercased text into sequences of Unicode letters and digits."""
    return rf"regexp_extract_all(lower({text}), r'[\p{{L}}\p{{Nd}}]+', 0)"


def word_bigrams(word_column: str) -> str:
    """Build space-separated bigrams from an array column of words."""
    next_words = f"slice({word_column}, 2, size({word_column}))"
    return f"transform({next_words}, (word, i) -> concat({word_column}[i], ' ', word))"


def trigrams(text: str) -> str:
    """Extract the distinct character trigrams (three code points each)."""
    return f"""IF(
        length({text}) < 3,
        array(),
        array_distinct(transform(sequence(1, length({text}) - 2), i -> substring({text}, i, 3)))
    )"""
