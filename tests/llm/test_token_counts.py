"""Tests for token counts against exhaustive segmentation and an independent unigram model."""

from itertools import product

import pytest
from tokenizers.models import Unigram

from hirevault.llm.queries import tokenizer_file
from hirevault.llm.token_counts import (
    SCORE_UNIT,
    PrefixTrie,
    count_tokens,
    load_zipf_vocabulary,
)
from tests.llm.corpus import documents, words
from tests.support.compare import assert_same_rows

PIECES = {"▁": -3, "a": -2, "b": -2, "▁a": -4, "ab": -4, "bab": -3, "aab": -7, "éa": -1}
BYTE_SCORE = -17


def score_segmentations(word):
    """Yield the score and negated token count for every segmentation of a word."""
    if not word:
        yield 0, 0
    for end in range(1, len(word) + 1):
        prefix = word[:end]
        byte_count = len(word[:end].encode())
        if prefix in PIECES or end == 1:
            score, token_count = (
                (PIECES[prefix], 1)
                if prefix in PIECES
                else (byte_count * BYTE_SCORE, byte_count)
            )
            yield from (
                (score + suffix_score, negated_count - token_count)
                for suffix_score, negated_count in score_segmentations(word[end:])
            )


@pytest.mark.parametrize("max_trie_nodes", [5, 10_000])
def test_token_counts_match_optimal_segmentation(spark, max_trie_nodes):
    all_words = [
        "".join(word) for size in range(1, 6) for word in product("abé", repeat=size)
    ]
    texts = [
        None,
        "",
        " \n",
        "😀 a\ta",
        "😀 a\ta",
        " ".join(all_words),
        *all_words[::9],
    ]
    expected = []
    for text in texts:
        best_per_word = [
            max(score_segmentations(f"▁{word}")) for word in (text or "").split()
        ]
        expected.append(
            (
                None,
                len(best_per_word),
                -sum(b[1] for b in best_per_word),
                float(sum(b[0] for b in best_per_word)),
            )
        )
    docs_df = documents(spark, [(None, text) for text in texts] + [(7, "b" * 100_000)])
    counts_df = count_tokens(docs_df, PIECES, max_trie_nodes)
    assert_same_rows(counts_df.collect(), [*expected, (7, 1, 100_001, -200_003.0)])


def test_shared_prefix_is_scored_once():
    trie = PrefixTrie(PIECES, 100)
    for word in ("abab", "abb", "ab", "abab"):
        trie.insert(word)
    assert len(trie) == len({"a", "ab", "aba", "abab", "abb"})


def test_real_vocabulary_scores_match_tokenizers_library():
    vocabulary = load_zipf_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    trie = PrefixTrie(vocabulary, 10_000)
    model = Unigram(list(vocabulary.items()), 0, False)
    for word in ("▁" + word for word in words(500, 1, "etaoinshrdléü")):
        tokens = [token.value for token in model.tokenize(word)]
        count, score = trie.insert(word)
        assert score / SCORE_UNIT == pytest.approx(
            sum(map(vocabulary.get, tokens)), abs=1e-4
        )
        assert count == len(tokens)
