"""Tests for bin-packing local search and lossless round trips between texts and sequences."""

import zlib
from collections import defaultdict
from itertools import accumulate, pairwise
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hirevault.llm.bins import best_fit_decreasing, improve_packing
from hirevault.llm.packing import build_sequences, place_pieces
from hirevault.llm.queries import packed_pieces, tokenizer_file
from tests.llm.corpus import documents, make_text, table
from tests.support.compare import assert_same_rows, collect_sorted_rows

FRAGMENTS = [*"ab.,' \n\t ́İΣß字😀7\x1c", "'s", "<|endoftext|>", "word", "é"]


def make_edge_case_texts():
    rng = Random(17)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))) for _ in range(200)
    ]
    return [
        None,
        "",
        " ",
        "a " * 2047,
        "a " * 2048,
        make_text(20_000, 1),
        "x" * 5000,
        *random_texts,
    ]


def assert_gapless(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 50), max_size=40))
def test_local_search_preserves_items_and_never_worsens_packing(sizes):
    for initial_bins in (
        best_fit_decreasing(sizes, 50),
        [[item] for item in range(len(sizes))],
    ):
        bins = improve_packing(initial_bins, sizes, 50)
        loads_before, loads_after = (
            [sum(sizes[item] for item in items) for items in b]
            for b in (initial_bins, bins)
        )
        assert sorted(item for items in bins for item in items) == list(
            range(len(sizes))
        )
        assert max(loads_after, default=0) <= 50 and len(loads_after) <= len(
            loads_before
        )
        assert np.square(loads_after).sum() >= np.square(loads_before).sum()


def test_local_search_uses_fewer_bins_than_best_fit():
    rng = Random(19)
    sizes = [rng.randint(500, 900) for _ in range(600)]
    initial_bins = best_fit_decreasing(sizes, 2048)
    lower_bound = sum(sizes) / 2048
    assert len(initial_bins) > 1.08 * lower_bound
    assert len(improve_packing(initial_bins, sizes, 2048)) < 1.05 * lower_bound


def test_packed_pieces_match_tokenizer_ids(spark):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    texts = make_edge_case_texts()
    docs = [*enumerate(texts), (None, "no id"), (None, "none either")]
    expected = []
    for doc_id, text in docs:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), 2048)):
            piece_tokens = token_ids[start : start + 2048]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    rows = packed_pieces(documents(spark, docs + docs[:5])).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    assert assert_gapless(rows, 2048) <= sum(row.length for row in rows) // 2048 + 2


def test_sequences_decode_to_original_documents(spark):
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    texts = [f"{make_text(n % 9, n)} é\n" for n in range(40)]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    decoded_texts = {}
    docs_df = documents(spark, [*enumerate(texts), (0, texts[0])])
    for row in build_sequences(
        docs_df, tokenizer_path, capacity=64, end_id=50256
    ).collect():
        assert len(row.input_ids) <= 64
        for doc_id, (start, stop) in zip(
            row.doc_ids, pairwise([*row.offsets, len(row.input_ids)])
        ):
            assert doc_id not in decoded_texts and row.input_ids[stop - 1] == 50256
            decoded_texts[doc_id] = tokenizer.decode(row.input_ids[start:stop])
    assert decoded_texts == dict(enumerate(texts))


def test_sharded_packing_is_near_optimal_and_order_independent(spark):
    rng = Random(23)
    rows = [(n, 0, 0, min(100, 1 + int(rng.expovariate(1 / 20)))) for n in range(2000)]
    schema = "doc_id BIGINT, digest BIGINT, piece INT, length BIGINT"
    forward_df, reversed_df = (
        place_pieces(table(spark, schema, r), 100, 500) for r in (rows, rows[::-1])
    )
    assert (
        assert_gapless(forward_df.collect(), 100)
        <= sum(row[3] for row in rows) / 100 + 4
    )
    assert collect_sorted_rows(forward_df) == collect_sorted_rows(reversed_df)
