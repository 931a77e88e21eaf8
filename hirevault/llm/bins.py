"""Bin packing with best-fit decreasing, refined by a local search of swaps and moves."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

import numpy as np


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign each item, largest first, to the fullest bin it fits in. Return item indices per bin."""
    bins = []
    residuals = []
    bins_by_residual = defaultdict(list)
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        best_idx = bisect_left(residuals, sizes[item])
        if best_idx == len(residuals):
            residual, target_bin = capacity, []
            bins.append(target_bin)
        else:
            residual = residuals[best_idx]
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[best_idx]
        target_bin.append(item)
        residual -= sizes[item]
        if not bins_by_residual[residual]:
            insort(residuals, residual)
        bins_by_residual[residual].append(target_bin)
    return bins


def improve_packing(
    bins: list[list[int]], sizes: Sequence[int], capacity: int
) -> list[list[int]]:
    """Exchange items between underfull bins while that increases the sum of squared bin loads.

    An exchange moves one or two items, or swaps one or two for one or two. The sum increases if the
    target bin ends up fuller than the source was, so the least loaded bins are gradually emptied.
    The search stops at a local optimum, or when the bin count reaches its lower bound.
    """
    search = _LocalSearch(bins, sizes, capacity)
    lower_bound = max(
        -(-sum(sizes) // capacity), sum(2 * size > capacity for size in sizes)
    )
    improved = True
    while improved and np.count_nonzero(search.fills) > lower_bound:
        improved = False
        for source in np.argsort(search.fills, kind="stable").tolist():
            while search.is_underfull(source) and search.drain(source):
                improved = True
    return [items for items in search.bins if items]


class _LocalSearch:
    """Local search state: the bins and an index of the bundle sizes each underfull bin can exchange."""

    def __init__(self, bins: list[list[int]], sizes: Sequence[int], capacity: int):
        self.bins = [list(items) for items in bins]
        self.sizes = sizes
        self.capacity = capacity
        self.fills = np.array(
            [sum(sizes[item] for item in items) for items in bins], np.int32
        )
        self.bundles = [self._bundles(bin_idx) for bin_idx in range(len(bins))]
        self.owners = np.repeat(np.arange(len(bins)), list(map(len, self.bundles)))
        self.offers = np.array(
            [size for bundles in self.bundles for size in bundles], np.int32
        )

    def is_underfull(self, bin_idx: int) -> bool:
        return 0 < self.fills[bin_idx] < self.capacity

    def drain(self, source: int) -> bool:
        """Apply the best improving exchange that reduces the source bin's load, if there is one."""
        source_sizes = list(self.bundles[source])
        size_lookup = np.zeros(self.capacity + 1, np.int32)
        size_lookup[source_sizes] = source_sizes
        target_loads = self.fills[self.owners]
        outgoing_sizes = np.maximum.accumulate(size_lookup)[
            self.offers + self.capacity - target_loads
        ]
        deltas = np.where(
            self.owners == source, 0, np.maximum(outgoing_sizes - self.offers, 0)
        )
        gains = deltas.astype(np.int64) * (target_loads + deltas - self.fills[source])
        best_idx = int(gains.argmax())
        if gains[best_idx] <= 0:
            return False
        target = int(self.owners[best_idx])
        self._move(self.bundles[source][outgoing_sizes[best_idx]], source, target)
        self._move(self.bundles[target][self.offers[best_idx]], target, source)
        self._index(source, target)
        return True

    def _move(self, items: tuple[int, ...], source: int, target: int) -> None:
        for item in items:
            self.bins[source].remove(item)
            self.bins[target].append(item)
            self.fills[source] -= self.sizes[item]
            self.fills[target] += self.sizes[item]

    def _bundles(self, bin_idx: int) -> dict[int, tuple[int, ...]]:
        """Return bundles of up to two items from an underfull bin, keyed by total size."""
        if not self.is_underfull(bin_idx):
            return {}
        items_by_size = defaultdict(list)
        for item in self.bins[bin_idx]:
            items_by_size[self.sizes[item]].append(item)
        candidates = [item for items in items_by_size.values() for item in items[:2]]
        pairs = {
            self.sizes[a] + self.sizes[b]: (a, b)
            for a, b in combinations(candidates, 2)
        }
        return pairs | {self.sizes[item]: (item,) for item in candidates} | {0: ()}

    def _index(self, source: int, target: int) -> None:
        unchanged = (self.owners != source) & (self.owners != target)
        owners = [self.owners[unchanged]]
        offers = [self.offers[unchanged]]
        for bin_idx in (source, target):
            self.bundles[bin_idx] = self._bundles(bin_idx)
            owners.append(np.full(len(self.bundles[bin_idx]), bin_idx))
            offers.append(np.fromiter(self.bundles[bin_idx], np.int32))
        self.owners, self.offers = np.concatenate(owners), np.concatenate(offers)
