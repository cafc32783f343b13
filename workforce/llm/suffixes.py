"""Suffix arrays in linear time: group suffixes by their Lyndon prefix, then read off the order.

The longest Lyndon word at the start of a suffix ends where the next smaller
suffix begins. Suffixes that share it form a group, and groups sort like their
words. Within a group, two suffixes sort like the smaller suffixes that follow
them, so one pass from the smallest suffix on puts everything in its place.
"""

from __future__ import annotations

from collections import Counter

import numpy as np


def lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """For every suffix, the first rank of its group, and the nearest smaller suffix before it (-1: none).

    Starts from groups of equal first symbols and takes them from the highest
    down. Each member lengthens the word of the smaller suffix before it;
    those with equally many followers move up together to the end of the range
    of their old group.
    """
    order = np.argsort(symbols, kind="stable")
    ranked = symbols[order]
    heads = np.searchsorted(ranked, ranked)
    group = np.empty(len(symbols), np.int64)
    group[order] = heads
    place = np.empty(len(symbols), np.int64)
    place[order] = np.arange(len(symbols))
    end = np.zeros(len(symbols), np.int64)
    end[heads] = np.searchsorted(ranked, ranked, side="right")
    order, group, place, end = order.tolist(), group.tolist(), place.tolist(), end.tolist()
    before = [-1] * len(order)

    high = len(order)
    while high:
        low = group[order[high - 1]]
        followers = Counter()
        for i in sorted(order[low:high]) if high - low > 1 else order[low:high]:
            j = i - 1
            while j >= 0 and group[j] >= low:
                j = before[j]
            before[i] = j
            if j >= 0:
                followers[j] += 1
        high = low
        if not followers:
            continue
        by_count = {}
        for j, n in followers.items():
            by_count.setdefault(n, []).append(j)
        for n in sorted(by_count, reverse=True):
            moved = {}
            for j in by_count[n]:
                moved.setdefault(group[j], []).append(j)
            for old, members in moved.items():
                last = end[old]
                first = last - len(members)
                if first == old:
                    continue
                at = last
                for j in members:
                    at -= 1
                    other, hole = order[at], place[j]
                    order[at], order[hole] = j, other
                    place[j], place[other] = at, hole
                for j in members:
                    group[j] = first
                end[old], end[first] = first, last
    return group, before


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of an integer sequence in ascending order; a suffix sorts before its extensions."""
    free, before = lyndon_groups(symbols)
    group, n = free, len(symbols)
    filled = [0] * (n + 1)
    ordered, placed = [-1] * n, bytearray(n)
    for rank in range(-1, n):
        j = (ordered[rank] if rank >= 0 else n) - 1
        while j >= 0 and not placed[j]:
            g = group[j]
            ordered[g + filled[g]] = j
            filled[g] += 1
            placed[j] = 1
            j = before[j]
    return np.array(ordered, np.int64)
