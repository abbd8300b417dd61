"""Sorted suffixes of long sequences with array operations: order, common prefixes, and ranges of the sorted order."""

from __future__ import annotations

import numpy as np


class SortedSuffixes:
    """The suffixes of a sequence of numbers in sorted order, by doubling the prefix they are sorted by.

    ``order`` lists where the suffixes begin. ``levels[k]`` holds a rank for each suffix, equal for those
    whose first 2**k numbers are equal; the last level has no equal ranks and so is the inverse of ``order``.
    A level takes 4 bytes a number, and there are as many as the longest repeat has binary digits, and one.
    """

    def __init__(self, sequence: np.ndarray) -> None:
        size = len(sequence)
        at, keys = np.arange(size), sequence
        self.order = np.empty(size, np.int64)
        slots, width = np.arange(size), 0
        rank = np.full(size + 1, -1, np.int32)
        self.levels: list[np.ndarray] = []
        while len(slots) or not self.levels:
            if width:
                at = self.order[slots]
                keys = rank[at].astype(np.int64) * (size + 1) + rank[np.minimum(at + width, size)] + 1
            by = np.argsort(keys, kind="stable")
            at, keys = at[by], keys[by]
            self.order[slots] = at
            begins = np.ones(len(keys) + 1, bool)
            begins[1:-1] = keys[1:] != keys[:-1]
            rank = rank.copy()
            rank[at] = slots[np.maximum.accumulate(np.where(begins[:-1], np.arange(len(keys)), 0))]
            self.levels.append(rank)
            slots = slots[~(begins[:-1] & begins[1:])]
            width = 2 * width or 1
        self.place = rank

    def common_prefix(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers from ``a`` on equal those from ``b`` on, for arrays of different places."""
        length, end = np.zeros(len(a), np.int64), len(self.order)
        for level in reversed(range(len(self.levels))):
            rank = self.levels[level]
            length += (rank[np.minimum(a + length, end)] == rank[np.minimum(b + length, end)]).astype(np.int64) << level
        return length

    def common_suffix(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers before ``a`` equal those before ``b``, for arrays with ``a`` less than ``b``."""
        length = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.levels))):
            rank, back = self.levels[level], length + (1 << level)
            same = (back <= a) & (rank[np.maximum(a - back, 0)] == rank[np.maximum(b - back, 0)])
            length[same] = back[same]
        return length


def next_lower(values: np.ndarray, places: np.ndarray, or_equal: bool = False) -> np.ndarray:
    """The next place after each of ``places`` with a lower value (or an equal one); the last value must be such."""
    limits = values[places] + or_equal
    blocks = [values]
    while len(blocks[-1]) > 1:
        if len(blocks[-1]) % 2:
            blocks[-1] = np.append(blocks[-1], np.iinfo(values.dtype).max)
        blocks.append(np.minimum(blocks[-1][::2], blocks[-1][1::2]))
    # Up through blocks of doubling size until one holds a lower value, then down to its first.
    found, height = places + 1, np.zeros(len(places), np.int8)
    seeking = np.arange(len(places))
    for level, lowest in enumerate(blocks):
        seeking = seeking[lowest[found[seeking]] >= limits[seeking]]
        if not len(seeking):
            break
        found[seeking] = (found[seeking] + 1) // 2
        height[seeking] = level + 1
    for level in reversed(range(int(height.max(initial=0)))):
        inside = np.flatnonzero(height > level)
        first = 2 * found[inside]
        found[inside] = first + (blocks[level][first] >= limits[inside])
    return found
