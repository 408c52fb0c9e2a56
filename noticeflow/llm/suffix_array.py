"""Suffix arrays by linear grouping.

A Lyndon word is smaller than all its proper suffixes. Every suffix starts with
a longest Lyndon word, its Lyndon prefix, which ends where the next smaller
suffix begins. The construction has two phases:

1. Suffixes are grouped by first symbol. The groups are then taken in
   descending order. Each member hands its (by now complete) Lyndon prefix to the
   previous suffix of a smaller group, and the suffixes that received the same
   number of them leave their group for a new one right above it. In the end the
   groups are ordered by Lyndon prefix.
2. Within a group the order is that of the next smaller suffixes. Going through
   the array from the start, each suffix therefore settles the next free places of
   all suffixes whose next smaller suffix it is. Nothing is renamed or sorted again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """Start positions of the suffixes of text (symbols above 0) in order."""
    symbols = [*text, 0]  # the end is smaller than every symbol
    n = len(symbols)
    array = sorted(range(n), key=symbols.__getitem__)
    place = [0] * n
    group = [0] * n  # where the group of a suffix starts in the array
    size = [0] * n
    start = 0
    for i, s in enumerate(array):
        if symbols[s] != symbols[array[start]]:
            start = i
        place[s], group[s] = i, start
        size[start] += 1

    smaller = [-1] * n  # the previous suffix of a smaller group
    end = n
    while end > 1:
        start = group[array[end - 1]]
        end = start
        received: Counter[int] = Counter()
        for s in sorted(array[start:start + size[start]]):
            p = s - 1
            while p >= 0 and group[p] >= start:
                p = smaller[p]
            smaller[s] = p
            if p >= 0:
                received[p] += 1
        by_count: dict[int, list[int]] = {}
        for p, k in received.items():
            by_count.setdefault(k, []).append(p)
        for k in sorted(by_count, reverse=True):
            moved = by_count[k]
            for p in moved:
                g = group[p]
                size[g] -= 1
                to, at = g + size[g], place[p]
                other = array[to]
                array[to], array[at] = p, other
                place[p], place[other] = to, at
            # What is left of a group ends where the new one starts; an emptied group starts anew.
            starts = [group[p] + size[group[p]] for p in moved]
            for p, g in zip(moved, starts):
                group[p] = g
                size[g] += 1

    result = [-1] * n
    result[0] = n - 1
    free = list(range(n))  # next free place of each group, by its start
    done = [False] * n
    done[n - 1] = True
    for i in range(n):
        p = result[i] - 1
        while p >= 0 and not done[p]:
            result[free[group[p]]] = p
            free[group[p]] += 1
            done[p] = True
            p = smaller[p]
    return result[1:]
