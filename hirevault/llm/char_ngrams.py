"""Sparse TF-IDF vectors of hashed character n-grams."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hirevault.llm.arrays import lengths_to_offsets, run_starts

# The row and feature indices are packed into one 32-bit key, so counting takes a single fast sort.
FEATURE_BITS = 18
FEATURES = 2**FEATURE_BITS
MAX_TEXTS = 2 ** (32 - FEATURE_BITS)
_SPACE = ord(" ")
_MULTIPLIER = np.uint32(0x9E3779B1)


class SparseRows(NamedTuple):
    """A CSR matrix with one row per text. Rows are never empty because every text is padded."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def of(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature indices and values of one row."""
        row_slice = slice(self.offsets[row], self.offsets[row + 1])
        return self.features[row_slice], self.values[row_slice]

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` by row, given one term per stored entry."""
        return np.add.reduceat(terms, self.offsets[:-1])

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each text's vector with each row of ``weights``."""
        return np.stack(
            [self.sums(row[self.features] * self.values) for row in weights], axis=1
        )


def count_ngrams(texts: pa.Array, max_n: int) -> SparseRows:
    """Count each text's n-grams of up to ``max_n`` characters. Requires fewer than ``MAX_TEXTS`` texts.

    Texts are lowercased and space-padded, and runs of non-word characters collapse to one space.
    """
    codes, row_indices = _normalized_code_points(texts)
    keys, hashes = [], np.zeros(len(codes), np.uint32)
    for offset in range(min(max_n, len(codes))):
        size = len(codes) - offset
        hashes = (
            (hashes[:size] ^ (hashes[:size] >> 15)) + codes[offset:]
        ) * _MULTIPLIER
        key = (row_indices[:size] << FEATURE_BITS) | (hashes >> (32 - FEATURE_BITS))
        keys.append(key[row_indices[:size] == row_indices[offset:]])
    keys = np.concatenate(keys)
    keys.sort()
    starts = run_starts(keys)
    unique_keys = keys[starts]
    counts = np.diff(starts, append=len(keys))
    offsets = np.searchsorted(
        unique_keys, np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    )
    return SparseRows(
        offsets, (unique_keys % FEATURES).astype(np.intp), counts.astype(np.float32)
    )


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Weight the square root of each count by its feature's ``idf``, then L2-normalize each row.

    Square-root scaling weights the parts of a text in proportion to their length. With log scaling,
    a foreign-language quotation would count nearly as much as the long text around it.
    """
    values = np.sqrt(counts.values) * idf[counts.features]
    norms = np.sqrt(counts.sums(values * values))
    return counts._replace(values=values / np.repeat(norms, np.diff(counts.offsets)))


def _normalized_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the normalized texts and the row index of each code point."""
    padded = [f" {text} " for text in texts.to_pylist()]
    lengths = np.array(list(map(len, padded)))
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(np.intp)
    code_counts = np.bincount(codes)
    translation_table = np.full(len(code_counts), _SPACE, np.uint32)
    for code in np.flatnonzero(code_counts).tolist():
        if unicodedata.category(chr(code))[0] in "LM":
            translation_table[code] = ord(chr(code).lower()[0])
    codes = translation_table[codes]
    keep_mask = codes != _SPACE
    keep_mask[1:] |= codes[:-1] != _SPACE
    keep_mask[lengths_to_offsets(lengths)[:-1]] = True
    return (
        codes[keep_mask],
        np.repeat(np.arange(len(padded), dtype=np.uint32), lengths)[keep_mask],
    )
