"""Align two sequences of lines with patience diff."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterator, Mapping, Sequence
from itertools import groupby


def align(old: Sequence[Hashable], new: Sequence[Hashable]) -> dict[int, int]:
    """Map each matched line's index in ``new`` to its index in ``old``. Matches preserve order.

    The common prefix and suffix are matched first. Among the remaining lines that are unique on
    both sides, the longest common subsequence is matched, and the gaps are aligned the same way.
    """
    matches, gaps = {}, [(0, len(old), 0, len(new))]
    while gaps:
        old_start, old_end, new_start, new_end = gaps.pop()
        while (
            old_start < old_end
            and new_start < new_end
            and old[old_start] == new[new_start]
        ):
            matches[new_start] = old_start
            old_start = old_start + 1
            new_start = new_start + 1
        while (
            old_start < old_end
            and new_start < new_end
            and old[old_end - 1] == new[new_end - 1]
        ):
            old_end, new_end = old_end - 1, new_end - 1
            matches[new_end] = old_end
        if old_start == old_end or new_start == new_end:
            continue
        old_unique, new_unique = _index_unique_lines(
            old, old_start, old_end
        ), _index_unique_lines(new, new_start, new_end)
        anchors = _longest_increasing_subsequence(
            [
                (old_unique[line], new_unique[line])
                for line in new_unique
                if line in old_unique
            ]
        )
        for old_index, new_index in anchors:
            matches[new_index] = old_index
            gaps.append((old_start, old_index, new_start, new_index))
            old_start = old_index + 1
            new_start = new_index + 1
        if anchors:
            gaps.append((old_start, old_end, new_start, new_end))
    return matches


def iter_matching_blocks(matches: Mapping[int, int]) -> Iterator[range]:
    """Yield runs of matched lines consecutive on both sides, as index ranges in ``new``."""
    enumerated = enumerate(sorted(matches))
    for _, run in groupby(
        enumerated, lambda item: (item[1] - item[0], matches[item[1]] - item[1])
    ):
        indices = [index for _, index in run]
        yield range(indices[0], indices[-1] + 1)


def _index_unique_lines(
    lines: Sequence[Hashable], start: int, stop: int
) -> dict[Hashable, int]:
    counts = Counter(lines[start:stop])
    return {
        lines[index]: index for index in range(start, stop) if counts[lines[index]] == 1
    }


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return a longest increasing subsequence of ``pairs`` using patience sorting."""
    tails, predecessors = [], {}
    for pair in pairs:
        index = bisect_left(tails, pair)
        predecessors[pair] = tails[index - 1] if index else None
        tails[index : index + 1] = [pair]
    subsequence = []
    pair = tails[-1] if tails else None
    while pair:
        subsequence.append(pair)
        pair = predecessors[pair]
    return subsequence[::-1]
