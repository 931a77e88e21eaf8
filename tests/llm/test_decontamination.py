"""Tests for winnowing-based decontamination against a brute-force n-gram comparison."""

import re
from random import Random

import pytest

from hirevault.llm.decontamination import drop_contaminated, winnow, with_contamination
from hirevault.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    assert_keeps_other_columns,
    documents,
    make_text,
    table,
    words,
)
from tests.support.compare import assert_matches_sql, assert_same_rows

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def split(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def expected_contamination(text, items):
    doc_words = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split(item_text)) for item_id, item_text in items
    ):
        width = min(13, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        }
        for start in range(len(doc_words) - width + 1):
            if width and tuple(doc_words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    item_ids = sorted(map(str, matched_ids - {None}))
    return (
        len(doc_words),
        len(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
    )


def test_finds_all_shared_ngrams(spark):
    rng, question = Random(5), words(30, 1)

    def make_random_text(size):
        return " ".join(rng.choices("ab", k=size))

    items = [(9, " ".join(question)), (10, " ".join(question[5:])), (9, "École Straße")]
    items += [(None, "lonely"), (3, None), (4, "?!"), (5, "z " * 20)]
    items += [(20 + size, make_random_text(size)) for size in (7, 12, 13, 60)]
    texts = [
        None,
        "",
        "ÉCOLE, straße",
        "école straße",
        "a LONELY-word",
        "z " * 12,
        "z " * 500,
    ]
    texts += [
        f"x {' '.join(question[i : i + size]).upper()}."
        for i in range(9)
        for size in (12, 13)
    ]
    texts += [
        f"{make_text(size, 2)} {','.join(question[:13])}" for size in (247, 248, 40_000)
    ]
    texts += [make_random_text(size) for size in range(5, 300, 20)]
    docs_df = documents(
        spark, [*enumerate(texts), (4, texts[4]), (None, texts[6]), (None, texts[5])]
    )
    rows = with_contamination(docs_df, table(spark, ITEMS_SCHEMA, items * 2)).collect()
    assert len(rows) == len(texts) + 3
    assert_keeps_other_columns(rows)
    for row in rows:
        actual = row.n_words, row.n_hit, row.item_ids, row.contaminated
        assert actual == expected_contamination(row.text, items)


def test_winnowing_keeps_about_a_quarter_of_ngrams(spark):
    words_df = table(spark, "words ARRAY<STRING>", [(words(4000, 1),)])
    assert 800 < winnow(words_df, [13]).count() < 1200


def test_identical_spans_have_same_fingerprint_at_any_position(spark):
    tokens = Random(2).choices("ab", [9, 1], k=600)
    spans = (1, 2, 4, 8, 13)
    rows = (
        winnow(table(spark, "words ARRAY<STRING>", [(tokens,)]), spans)
        .orderBy("first")
        .collect()
    )
    for span in spans:
        span_rows = (row for row in rows if row.span == span)
        fingerprints = {
            start: row.fingerprint
            for row in span_rows
            for start in range(row.first - 1, row.last)
        }
        assert sorted(fingerprints) == list(range(len(tokens) - span + 1))
        pairs = {
            (tuple(tokens[start : start + span]), fingerprint)
            for start, fingerprint in fingerprints.items()
        }
        assert len(pairs) == len(dict(pairs))


def test_position_explode_uses_whole_stage_codegen(spark, capsys):
    winnow(table(spark, "words ARRAY<STRING>", [(words(20, 1),)]), [2, 13]).explain()
    assert re.search(r"\*\(\d+\) Generate explode", capsys.readouterr().out)


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("has_items", [True, False])
def test_drops_only_contaminated_rows(spark, has_items):
    clean_rows = [
        (1, make_text(50, 1)),
        (1, make_text(50, 1)),
        (2, None),
        (3, f"{make_text(13, 9)} {make_text(300, 3)}"),
    ]
    contaminated_rows = [(4, make_text(20, 9))]
    docs_df = documents(spark, clean_rows + contaminated_rows)
    filtered_df = drop_contaminated(
        docs_df, table(spark, ITEMS_SCHEMA, [(1, make_text(20, 9))] * has_items)
    )
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        [row[:2] for row in filtered_df.collect()],
        clean_rows if has_items else clean_rows + contaminated_rows,
    )


def test_contamination_report_matches_reference_sql(spark, small_export):
    report_df = benchmark_contamination(spark, small_export)
    assert_matches_sql(report_df, "benchmark_contamination", small_export)
