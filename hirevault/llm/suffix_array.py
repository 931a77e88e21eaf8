"""Suffix arrays over token streams, used to find long substrings repeated across pages."""

from __future__ import annotations

import numpy as np

from hirevault.llm.arrays import run_starts


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of non-negative ``tokens`` by their first ``depth`` tokens (at least 2).

    Returns the sorted suffix offsets and the rank of each offset: the lowest sorted position of any
    suffix with the same ``depth``-token prefix. Uses Larsson-Sadakane prefix doubling: each pass
    doubles the sorted depth and only sorts the suffixes that are still tied.
    """
    size = len(tokens)
    order, tied = np.arange(size), np.arange(size)
    ranks = np.concatenate([tokens, np.full(depth, -1)]).astype(np.int64)
    base = max(size, int(tokens.max(initial=0))) + 2
    sorted_depth = 1
    while sorted_depth < depth and len(tied):
        step = min(sorted_depth, depth - sorted_depth)
        starts = order[tied]
        keys = ranks[starts] * base + ranks[starts + step]
        key_order = np.argsort(keys)
        order[tied] = starts = starts[key_order]
        run_offsets = run_starts(keys[key_order])
        run_lengths = np.diff(run_offsets, append=len(tied))
        ranks[starts] = np.repeat(tied[run_offsets], run_lengths)
        tied = tied[np.repeat(run_lengths > 1, run_lengths)]
        sorted_depth = sorted_depth + step
    return order, ranks[:size]


def find_shared_substrings(
    tokens: np.ndarray, page_ids: np.ndarray, length: int, min_pages: int
) -> np.ndarray:
    """Return one offset per ``length``-token substring found on at least ``min_pages`` pages.

    ``page_ids`` gives the page of each token. The occurrences of a substring form a contiguous
    interval of the suffix array. Longer repeats appear as chains of overlapping substrings.
    """
    order, ranks = build_suffix_array(tokens, length)
    candidates = np.flatnonzero(np.bincount(ranks)[ranks] >= min_pages)
    page_counts = count_pages(ranks[candidates], page_ids[candidates], len(tokens))
    return order[page_counts >= min_pages]


def count_pages(
    group_ids: np.ndarray, page_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Count the distinct pages in each of ``n_groups`` groups."""
    base = int(page_ids.max(initial=0)) + 1
    pairs = np.sort(group_ids.astype(np.int64) * base + page_ids)
    return np.bincount(pairs[run_starts(pairs)] // base, minlength=n_groups)
