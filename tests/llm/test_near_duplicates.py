"""Tests for ProbMinHash signatures, similarity and clustering against an all-pairs reference."""

import math
from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from hirevault.llm import near_duplicates
from hirevault.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from hirevault.llm.probminhash import probability_jaccard, shingle, signatures
from tests.llm.corpus import assert_keeps_other_columns, documents, make_text, words
from tests.support.compare import assert_same_rows, collect_sorted_rows


def weights(text, shingle_size=5):
    tokens = text.lower().split()
    shingle_counts = Counter(
        tuple(tokens[n : n + shingle_size])
        for n in range(max(1, len(tokens) - shingle_size + 1))
    )
    return {ngram: 1 + math.log(count) for ngram, count in shingle_counts.items()}


def similarity(x, y):
    def compute_denominator(weight_pair):
        return sum(
            max(x.get(j, 0) / weight_pair[0], y.get(j, 0) / weight_pair[1])
            for j in x | y
        )

    weight_pair_counts = Counter((x[i], y[i]) for i in x.keys() & y.keys())
    return sum(
        n / compute_denominator(weight_pair)
        for weight_pair, n in weight_pair_counts.items()
    )


def brute_force_clusters(texts):
    cluster_ids, doc_weights = list(range(len(texts))), [
        t is not None and weights(t) for t in texts
    ]
    for (a, x), (b, y) in combinations(enumerate(doc_weights), 2):
        if (
            x
            and y
            and cluster_ids[a] != cluster_ids[b]
            and similarity(x, y) >= 0.8 - 1e-9
        ):
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


def replace_words(base_words, positions, seed):
    return " ".join(
        f"edit{seed}" if i in positions else word for i, word in enumerate(base_words)
    )


def test_register_match_rate_approximates_probability_jaccard():
    rng = Random(2)
    texts = [" ".join(rng.choices("abcdef", k=size)) for size in (1, 3, 10, 40, 300)]
    shingles = shingle(pa.array(texts), 2)
    registers = signatures(shingles, 4096)
    for a, b in combinations(range(len(texts)), 2):
        expected = similarity(weights(texts[a], 2), weights(texts[b], 2))
        assert probability_jaccard(shingles.of(a), shingles.of(b)) == pytest.approx(
            expected
        )
        assert (registers[a] == registers[b]).mean() == pytest.approx(
            expected, abs=0.03
        )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["", "one", make_text(7, 1), " ", make_text(5000, 2), ""]
    batch_signatures = signatures(shingle(pa.array(texts), 5), 64)
    for text, registers in zip(texts, batch_signatures):
        assert (signatures(shingle(pa.array([text]), 5), 64) == registers).all()


def test_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FIRST_PIVOTS", 1)
    monkeypatch.setattr(near_duplicates, "PIVOT_GROWTH", 6)
    rng = Random(3)
    base_words = words(120, 1)
    long_doc_words = words(30_000, 4)
    texts = [None, None, "", " \n", "Two words", "two\nWORDS", "two words more"]
    # One pair exactly at the 0.8 similarity threshold, and one just below it.
    texts += [
        make_text(size, seed) for size, seed in ((44, 2), (54, 2), (43, 3), (54, 3))
    ]
    texts += [
        " ".join(long_doc_words),
        replace_words(long_doc_words, {29_000}, 0),
        " ".join(long_doc_words[:15_000] + words(15_000, 5)),
    ]
    # Variants of one text where only some pairs match, and a transitive chain with disjoint ends.
    texts += [
        replace_words(base_words, rng.sample(range(120), rng.randint(1, 4)), n)
        for n in range(40)
    ]
    texts += [
        " ".join(words(300, 6)[start : start + 100]) for start in range(0, 200, 10)
    ]
    texts += texts[20:25] * 3
    rng.shuffle(texts)
    docs_df = documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[1])])
    assert collect_sorted_rows(
        cluster_near_duplicates(docs_df)
    ) == brute_force_clusters(texts)


def test_comparison_count_is_bounded_for_large_buckets(spark, monkeypatch):
    original_verify = near_duplicates._verified
    pair_counts = []

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.select("doc_id", "pivot").distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    overlapping_texts = [
        f"{make_text(100, 'passage')} {make_text(20, n)}" for n in range(500)
    ]
    near_duplicate_texts = [f"{make_text(100, 'copied')} number{n}" for n in range(500)]
    docs_df = documents(
        spark,
        enumerate(
            [*overlapping_texts, *near_duplicate_texts, overlapping_texts[499] + " too"]
        ),
    )
    expected = [*range(500), *[500] * 500, 499]
    assert collect_sorted_rows(
        cluster_near_duplicates(docs_df), "doc_id", "class_id"
    ) == list(enumerate(expected))
    assert sum(pair_counts) < 10 * len(expected)


@pytest.mark.usefixtures("nothing_is_small")
def test_keeps_one_row_per_cluster(spark):
    text_a = make_text(60, 1)
    text_b = make_text(60, 2)
    expected = [(1, text_a), (4, text_b), (5, None), (6, None), (None, text_a)]
    docs_df = documents(
        spark, [*expected, (1, text_a), (2, text_a), (3, f"{text_a} more"), (4, text_b)]
    )
    rows = drop_near_duplicates(docs_df, SimilarityConfig()).collect()
    assert_keeps_other_columns(rows)
    assert_same_rows([row[:2] for row in rows], expected)
