"""Tests for text metrics against a Python reference and for per-host frequent-line removal."""

import re
from collections import Counter
from random import Random

import pytest

from hirevault.llm.quality import LineLimits, remove_frequent_lines, with_text_metrics
from hirevault.llm.queries import quality_rules
from tests.llm.corpus import assert_keeps_other_columns, documents, make_text
from tests.support.compare import assert_matches_sql, assert_same_rows


def expected_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_reference_implementation(spark):
    rng = Random(1)
    texts = [None, "", " \n \n", "a b\v😀\x1c|<", "x\r\nx\nx\n \n ", "a " * 8, "a " * 9]
    texts += [
        "".join(rng.choices(["a ", "b\t", "a\n"], k=size)) for size in range(5, 60, 3)
    ]
    texts.append(
        f"{make_text(30_000, 1)} {make_text(20_000, 1)} {make_text(10_000, 2)}"
    )
    rows = with_text_metrics(
        documents(spark, [(None, text) for text in texts * 2])
    ).collect()
    assert_keeps_other_columns(rows)
    assert_same_rows(
        [(row.text, *row[-5:]) for row in rows],
        [(t, *expected_metrics(t)) for t in texts * 2],
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_removes_lines_above_per_host_distinct_document_limit(spark):
    unique_texts = [make_text(12, seed) for seed in range(9)]
    cases = [
        (
            1,
            f"Cookie notice, 2024!\n\n{unique_texts[1]}",
            "a",
            f"\n{unique_texts[1]}",
            False,
        ),
        (
            2,
            f"{unique_texts[2]}\ncookie  NOTICE 2025\ncookie notice",
            "a",
            unique_texts[2],
            False,
        ),
        (3, "Cookie notice\ntoo little else", "a", "too little else", True),
        (
            4,
            f"Cookie notice\n{unique_texts[4]}",
            "b",
            f"Cookie notice\n{unique_texts[4]}",
            False,
        ),
        *[
            (
                5,
                f"Cookie notice\n{unique_texts[5]}",
                "b",
                f"Cookie notice\n{unique_texts[5]}",
                False,
            )
        ]
        * 3,
        *[
            (
                None,
                f"Menu\n{n}\n{unique_texts[n]}",
                None,
                f"{n}\n{unique_texts[n]}",
                False,
            )
            for n in (6, 7, 8)
        ],
        (9, None, "a", "", True),
    ]
    docs_df = documents(spark, [case[:3] for case in cases], "source STRING")
    rows = remove_frequent_lines(docs_df, LineLimits(max_documents=2)).collect()
    assert_keeps_other_columns(rows)
    assert_same_rows([(*row[:3], row.clean_text, row.depleted) for row in rows], cases)


def test_removes_lines_only_above_max_share_of_host_documents(spark):
    texts = [f"{make_text(12, n)}\n{'rare' if n < 3 else 'common'}" for n in range(10)]
    docs_df = documents(spark, enumerate(texts)).selectExpr("*", "'stale' AS depleted")
    rows = remove_frequent_lines(
        docs_df, LineLimits(2, max_share=0.3), host="'one'"
    ).collect()
    assert sorted((row.doc_id, row.removed_lines, row.depleted) for row in rows) == [
        (n, int(n >= 3), False) for n in range(10)
    ]


def test_quality_rules_match_sql_definition(spark, small_export):
    assert_matches_sql(
        quality_rules(spark, small_export), "quality_rules", small_export
    )
