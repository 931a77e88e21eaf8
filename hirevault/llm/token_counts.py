"""Count tokens under a unigram model without materializing them.

The best segmentation of a prefix does not depend on the rest of the word. Each task therefore
inserts its distinct words into a trie whose nodes store the forward (Viterbi) score of their
prefix. Shared prefixes are scored once, and a word's terminal node holds its token count. Counting
is partition-local and needs no shuffle.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from hirevault.llm.arrays import split_words, slice_batches
from hirevault.llm.columns import UTF8_TEXT

WORD_START = "▁"
# Scores are integer millionths of a nat, so ties are exact and sums are order-independent.
SCORE_UNIT = 1_000_000
# Per-byte penalty for out-of-vocabulary characters, in nats, added to the rarest piece's cost.
BYTE_PENALTY = 10
SLICE_BYTES = 8 * 2**20


def load_zipf_vocabulary(model_file: str) -> dict[str, float]:
    """Load a SentencePiece vocabulary and assign log-probabilities using Zipf's law.

    This derives a unigram model from a BPE vocabulary, whose scores only encode merge order.
    """
    model = SentencePieceProcessor(model_file=model_file)
    pieces = [
        model.id_to_piece(piece_id)
        for piece_id in range(len(model))
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    ]
    harmonic_sum = sum(1 / rank for rank in range(1, len(pieces) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(pieces, 1)
    }


def count_tokens(
    docs: DataFrame, vocab: Mapping[str, float], max_trie_nodes: int = 1_000_000
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``log_prob`` for each row.

    ``vocab`` maps pieces to log-probabilities. Text is pre-tokenized on ASCII whitespace, and each
    word is prefixed with a word-start marker. Out-of-vocabulary characters fall back to one token
    per UTF-8 byte. The most likely segmentation is used, with ties broken by fewest tokens. Null or
    blank text yields zeros; duplicate rows and null ids get no special handling.
    ``max_trie_nodes`` only limits memory use: the trie is cleared when it is full.
    """
    vocab = dict(vocab)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PrefixTrie(vocab, max_trie_nodes)
        for batch in slice_batches(batches, SLICE_BYTES):
            words, word_indices, row_indices = split_words(batch["text"])
            word_stats = [
                trie.insert(WORD_START + word) for word in words.to_numpy(False)
            ]
            counts, scores = np.array(word_stats, np.int64).reshape(-1, 2).T
            n_rows = batch.num_rows
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.bincount(row_indices, minlength=n_rows),
                    "n_tokens": np.bincount(
                        row_indices, counts[word_indices], n_rows
                    ).astype(np.int64),
                    "log_prob": np.bincount(row_indices, scores[word_indices], n_rows)
                    / SCORE_UNIT,
                }
            )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"{UTF8_TEXT} AS text")
    return texts.mapInArrow(
        count_partition,
        "doc_id BIGINT, n_words BIGINT, n_tokens BIGINT, log_prob DOUBLE",
    )


class PrefixTrie:
    """A trie of pre-tokens that caches the Viterbi score and token count of each prefix."""

    def __init__(self, vocab: Mapping[str, float], max_nodes: int):
        # Map every suffix of a piece to its score, or to None if it is not a piece itself. The
        # backward search from a node stops at the first suffix missing from this map.
        self._endings = {
            piece[start:]: None for piece in vocab for start in range(len(piece))
        }
        self._endings |= {
            piece: round(score * SCORE_UNIT) for piece, score in vocab.items()
        }
        self._byte_score = round(
            (min(vocab.values(), default=0) - BYTE_PENALTY) * SCORE_UNIT
        )
        self._max_nodes = max_nodes
        self._clear()

    def __len__(self) -> int:
        return len(self._children)

    def insert(self, word: str) -> tuple[int, int]:
        """Insert any new prefixes of ``word`` and return its token count and score."""
        if len(self) >= self._max_nodes:
            self._clear()
        children, node, path = self._children, 0, []
        for character in word:
            path.append(node)
            edge = node * 0x110003 + ord(character)
            node = children.get(edge)
            if node is None:
                node = children[edge] = self._new_node(word, path)
        return self._tokens[node], self._scores[node]

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._scores, self._tokens = array("q", [0]), array("q", [0])

    def _new_node(self, word: str, ancestors: list[int]) -> int:
        """Add a node below ``ancestors`` with the best sum of ancestor and final-piece scores."""
        suffixes = self._endings
        scores = self._scores
        counts = self._tokens
        end = len(ancestors)
        best_score, best_count = -math.inf, 0
        if suffixes.get(word[end - 1]) is None:
            n_bytes = len(word[end - 1].encode())
            best_score = scores[ancestors[-1]] + n_bytes * self._byte_score
            best_count = counts[ancestors[-1]] + n_bytes
        for start in range(end - 1, -1, -1):
            suffix = word[start:end]
            if suffix not in suffixes:
                break
            if suffixes[suffix] is not None:
                ancestor = ancestors[start]
                score = scores[ancestor] + suffixes[suffix]
                if score > best_score or (
                    score == best_score and counts[ancestor] + 1 < best_count
                ):
                    best_score = score
                    best_count = counts[ancestor] + 1
        scores.append(best_score)
        counts.append(best_count)
        return len(scores) - 1
