"""Tests for patience diff alignment and line-level deduplication across documents."""

from itertools import combinations, pairwise
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirevault.llm.line_dedup import drop_shared_blocks, remove_shared_blocks
from hirevault.llm.patience import align, iter_matching_blocks
from tests.llm.corpus import assert_keeps_other_columns, documents, make_text
from tests.support.compare import assert_same_rows
from tests.support.shuffles import measure_shuffle_rows


def longest_common_subsequence(old, new):
    row = [0] * (len(new) + 1)
    for old_line in old:
        prev_row, row = row, [0]
        for i, new_line in enumerate(new):
            row.append(
                prev_row[i] + 1
                if old_line == new_line
                else max(row[-1], prev_row[i + 1])
            )
    return row[-1]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 12)), st.lists(st.integers(0, 12)))
def test_alignment_is_monotonic_and_optimal_on_unique_lines(old, new):
    matches = sorted(align(old, new).items())
    assert all(new[new_index] == old[old_index] for new_index, old_index in matches)
    assert all(a[1] < b[1] for a, b in pairwise(matches))
    old, new = list(dict.fromkeys(old)), list(dict.fromkeys(new))
    assert len(align(old, new)) == longest_common_subsequence(old, new)


def test_unique_lines_anchor_adjacent_repeated_lines():
    assert list(iter_matching_blocks(align("x}a}}b}y", "}}}z}a}}b}w"))) == [
        range(4, 10)
    ]


def test_removes_aligned_and_moved_blocks_from_later_documents(spark):
    a, b, c = (make_text(12, seed) for seed in "abc")
    short_lines = "\n".join(make_text(4, n) for n in range(10))
    phrase = make_text(12, "phrase")
    passage = make_text(60, "passage")
    long_text = make_text(20_000, 1)
    long_text = long_text.replace(" ", "\n")
    cases = [
        (1, f"{a}\nYes.\n{b}\n{c}\nNo.\n{short_lines}", ..., None),
        (2, f"own\n {a}\n\nYes.\n{b}\nown too\nNo.", "own\nown too\nNo.", 1),
        (3, f"{c}\nbetween\n{a}\nand\n{a}", "between\nand", 1),
        *[(4, f"first\n{short_lines}\n", "first\n", 1)] * 2,
        *[(5, make_text(40, "repeated row"), ..., None)] * 2,
        (10, f"{phrase}\nown10", ..., None),
        *[(n, f"{phrase}\nown{n}", f"own{n}", 10) for n in range(11, 15)],
        (20, f"{passage}\nsource", ..., None),
        *[(n, f"own{n}\n{passage}", f"own{n}", 20) for n in range(21, 60)],
        (None, long_text, ..., None),
        (61, f"{long_text}\nend", "end", None),
        *[
            (62 + n, text, ..., None)
            for n, text in enumerate([None, None, "", "", "\n\n"])
        ],
    ]
    docs_df = documents(spark, [case[:2] for case in cases])
    rows = remove_shared_blocks(docs_df).collect()
    assert_keeps_other_columns(rows)
    expected = [
        (n, text if deduped_text is ... else deduped_text, source_id)
        for n, text, deduped_text, source_id in cases
    ]
    assert_same_rows(
        [(row.doc_id, row.text, row.copied_from) for row in rows], expected
    )
    assert [(r.removed_lines, r.removed_words) for r in rows if r.doc_id == 2] == [
        (4, 25)
    ]


def test_removes_duplicate_line_regardless_of_document_frequency(spark):
    rows, expected = [], []
    for doc_count in (20, 21, 3000):
        first_id, line = len(rows), make_text(10, doc_count)
        rows += [(n, f"{line}\nown{n}") for n in range(first_id, first_id + doc_count)]
        expected += [
            (*rows[first_id], None),
            *((n, f"own{n}", first_id) for n, _ in rows[first_id + 1 :]),
        ]
    deduped_df = remove_shared_blocks(documents(spark, rows)).select(
        "doc_id", "text", "copied_from"
    )
    assert_same_rows(deduped_df.collect(), expected)


def test_short_line_block_removal_matches_brute_force(spark):
    rng = Random(3)
    sizes = (6, 6, 5, 5, 1, 9, 0, 0, 1, 2, 3, 10, 12)
    line_pool = [make_text(size, n) for n, size in enumerate(sizes)]
    doc_lines = [line_pool[:3], line_pool[3:6], line_pool[8:11]] * 2
    doc_lines += [rng.choices(line_pool, k=rng.randint(1, 12)) for _ in range(200)]
    first_doc_by_block, expected = {}, []
    for doc_id, lines in enumerate(doc_lines):
        nonblank_indices, removed_indices, source_ids = (
            [n for n, line in enumerate(lines) if line],
            set(),
            [],
        )
        for start, stop in combinations(range(len(nonblank_indices) + 1), 2):
            block = "\n".join(lines[n] for n in nonblank_indices[start:stop])
            if (
                len(block.split()) >= 10
                and first_doc_by_block.setdefault(block, doc_id) < doc_id
            ):
                removed_indices.update(
                    range(nonblank_indices[start], nonblank_indices[stop - 1] + 1)
                )
                source_ids.append(first_doc_by_block[block])
        deduped_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed_indices
        )
        expected.append((doc_id, deduped_text, min(source_ids, default=None)))
    assert expected[3:6] == [
        (3, "", 0),
        (4, "", 1),
        (5, "\n".join(line_pool[8:11]), None),
    ]
    deduped_df = remove_shared_blocks(
        documents(spark, enumerate(map("\n".join, doc_lines)))
    )
    assert_same_rows(
        deduped_df.select("doc_id", "text", "copied_from").collect(), expected
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_keeps_long_lines_only_in_first_containing_document(spark):
    rng = Random(7)
    line_pool = [make_text(30, n) for n in range(60)]
    doc_lines = [rng.choices(line_pool, k=rng.randint(1, 6)) for _ in range(50)]
    seen, expected = set(), []
    for doc_id, lines in enumerate(doc_lines):
        if deduped_text := "\n".join(line for line in lines if line not in seen):
            expected.append((doc_id, deduped_text, len(deduped_text)))
        seen.update(lines)
    rows = [(n, text, len(text)) for n, text in enumerate(map("\n".join, doc_lines))]
    docs_df = documents(spark, [*rows, (99, None, None)], "n_chars BIGINT")
    deduped_df = drop_shared_blocks(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(
        [row[:3] for row in deduped_df.collect()], [*expected, (99, None, None)]
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_unique_anchors_are_shuffled_at_most_twice(spark):
    texts = [
        "\n".join(make_text(10, (n, line)) for line in range(100)) for n in range(30)
    ]
    docs_df = documents(spark, enumerate([*texts, make_text(10, (0, 0))]))
    anchor_count = 30 * (100 + 99)
    assert (
        measure_shuffle_rows(spark, lambda: remove_shared_blocks(docs_df).collect())
        < 2.2 * anchor_count
    )
