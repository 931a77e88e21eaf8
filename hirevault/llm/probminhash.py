"""Weighted shingling, ProbMinHash signatures and probability Jaccard similarity.

See Ertl, "ProbMinHash" (2020), and Moulton and Jiang, "Maximally consistent sampling and the
Jaccard index of probability distributions" (2018).
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hirevault.llm.arrays import (
    GOLDEN_RATIO,
    hash_windows,
    hash_words,
    mix_hashes,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)

# Bits of each random number used to select a register. The rest give the inter-arrival time.
_REGISTER_BITS = 24


class Shingles(NamedTuple):
    """The distinct shingles of a batch of texts, grouped by text and sorted by hash within each."""

    offsets: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    def of(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes and counts of one text."""
        row_slice = slice(self.offsets[row], self.offsets[row + 1])
        return self.hashes[row_slice], self.counts[row_slice]

    def rows(self) -> np.ndarray:
        """Return the index of the text that each shingle belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def weight(counts: np.ndarray) -> np.ndarray:
    """Return log-scaled shingle weights, so that one repeated line cannot dominate a text."""
    return 1 + np.log(counts)


def shingle(texts: pa.Array, width: int) -> Shingles:
    """Count shingles of ``width`` lowercased words. A shorter text with words is one shingle."""
    words, word_ids, rows = split_words(texts)
    lengths = np.bincount(rows, minlength=len(texts))
    text_offsets = lengths_to_offsets(lengths + width)
    stream = np.zeros(text_offsets[-1], np.uint64)
    stream[concat_ranges(text_offsets[:-1], lengths)] = hash_words(
        pc.utf8_lower(words)
    )[word_ids]
    num_shingles = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    hashes = hash_windows(stream, width)[concat_ranges(text_offsets[:-1], num_shingles)]
    offsets = lengths_to_offsets(num_shingles)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_run_start = np.ones(len(hashes) + 1, bool)
    is_run_start[1:-1] = hashes[1:] != hashes[:-1]
    is_run_start[offsets] = True
    run_offsets = np.flatnonzero(is_run_start)
    return Shingles(
        np.searchsorted(run_offsets, offsets),
        hashes[run_offsets[:-1]],
        np.diff(run_offsets),
    )


def signatures(shingles: Shingles, size: int) -> np.ndarray:
    """Compute a ProbMinHash signature of ``size`` registers for each text.

    The chance that two texts agree in a register equals their probability Jaccard similarity.

    Each shingle is a Poisson process, seeded by its hash and with its weight as the rate, whose
    arrivals are assigned to random registers. A register stores the shingle that arrives first. A
    shingle stops once its arrival time passes the minimum in every register of its text, so a text
    with n shingles needs about ``n + size * log(size)`` arrivals instead of ``n * size``.
    """
    num_texts = len(shingles.offsets) - 1
    min_times = np.full(num_texts * size, np.inf)
    min_hashes = np.zeros(num_texts * size, np.uint64)
    rows = shingles.rows()
    hashes = shingles.hashes
    rates = weight(shingles.counts)
    last_times, num_draws = np.zeros(len(hashes)), 0
    while len(hashes):
        draw_indices = np.arange(
            num_draws + 1, num_draws + 2 + num_draws // 2, dtype=np.uint64
        )[:, None]
        random_bits = mix_hashes(hashes + draw_indices * GOLDEN_RATIO)
        uniform = ((random_bits >> _REGISTER_BITS).view(np.int64) + 0.5) / 2 ** (
            64 - _REGISTER_BITS
        )
        times = last_times - np.cumsum(np.log(uniform), axis=0) / rates
        register_offsets = (
            random_bits.view(np.int64) & (2**_REGISTER_BITS - 1)
        ) * size >> _REGISTER_BITS
        registers = (rows * size + register_offsets).ravel()
        np.minimum.at(min_times, registers, times.ravel())
        min_indices = np.flatnonzero(times.ravel() == min_times[registers])
        min_hashes[registers[min_indices]] = hashes[min_indices % len(hashes)]
        active = np.flatnonzero(
            times[-1] < min_times.reshape(num_texts, size).max(axis=1)[rows]
        )
        rows = rows[active]
        hashes = hashes[active]
        rates = rates[active]
        last_times = times[-1][active]
        num_draws += len(draw_indices)
    return min_hashes.reshape(num_texts, size)


def band_hashes(registers: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and hash each with its index."""
    hashes = np.tile(np.arange(num_bands, dtype=np.uint64), (len(registers), 1))
    for part in np.split(registers, registers.shape[1] // num_bands, axis=1):
        hashes = mix_hashes(hashes + part)
    return hashes.view(np.int64)


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the exact probability Jaccard similarity of two texts.

    For weights x and y, it is ``1 / sum_j max(x_j / x_i, y_j / y_i)`` summed over shared shingles
    i. Without repeated shingles this is the standard Jaccard index. When sorted by ``x / y``, the
    maximum switches sides only once, so cumulative sums replace the inner sum.
    """
    _, left_indices, right_indices = np.intersect1d(
        left[0], right[0], True, return_indices=True
    )
    all_x, all_y = weight(left[1]), weight(right[1])
    order = np.argsort(all_x[left_indices] / all_y[right_indices])
    x = all_x[left_indices[order]]
    y = all_y[right_indices[order]]
    x_suffix_sums = all_x.sum() - np.cumsum(x)
    y_prefix_sums = all_y.sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_suffix_sums / x + y_prefix_sums / y)))
