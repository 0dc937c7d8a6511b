"""Suffix order of a sequence of numbers by linear grouping.

Suffixes that begin with the same number form a group.  Groups are taken from the last to the first.  Before
each suffix of the group at hand, the nearest one in an earlier group is looked up (its previous smaller suffix);
that one's known beginning now grows by the group's, so it moves to a new group right above those it was with.
In the end every suffix is grouped by its longest Lyndon prefix.  A second pass emits the order: each suffix that
has its place gives places to those that it follows, at the front of their groups.  Nothing is renamed and no
smaller problem is solved on the way.
"""

from __future__ import annotations


def _group(symbols: list[int]) -> tuple[list[int], list[int]]:
    """Start of each suffix's final group, and its previous smaller suffix (-1: none)."""
    n = len(symbols)
    order = sorted(range(n), key=symbols.__getitem__)
    place, group, end = [0] * n, [0] * n, [0] * (n + 1)
    start = 0
    for at, i in enumerate(order):
        if symbols[i] != symbols[order[start]]:
            end[start], start = at, at
        place[i], group[i] = at, start
    if n:
        end[start] = n
    # Neighbours among the suffixes that are still to be taken; the list is closed by entry n (also known as -1).
    left, right = list(range(-1, n)), [*range(1, n + 1), 0]
    smaller = [-1] * n
    top = n
    while top:
        taken = group[order[top - 1]]
        grown = []
        for i in order[taken:top]:
            before = left[i]
            if before >= 0 and group[before] == taken:
                continue  # its run is followed from the run's first suffix
            repeats = 0
            while i < n and group[i] == taken:
                smaller[i] = before
                repeats += 1
                i = right[i]
            left[i], right[before] = before, i
            if before >= 0:
                grown.append((repeats, before))
        top = taken
        if len(grown) > 1:
            grown.sort(reverse=True)
        at = 0
        while at < len(grown):  # more repeats come later in the order, so they move to the top first
            repeats = grown[at][0]
            moved: dict[int, list[int]] = {}
            while at < len(grown) and grown[at][0] == repeats:
                i = grown[at][1]
                old = group[i]
                moved.setdefault(old, [end[old]]).append(i)
                end[old] -= 1
                other, here = order[end[old]], place[i]
                order[here], place[other] = other, here
                order[end[old]], place[i] = i, end[old]
                at += 1
            for old, (stop, *suffixes) in moved.items():
                new = end[old]
                end[new] = stop
                for i in suffixes:
                    group[i] = new
    return group, smaller


def sort_suffixes(symbols: list[int]) -> list[int]:
    """Starts of all suffixes in order; a suffix comes before those that it begins."""
    n = len(symbols)
    group, smaller = _group(symbols)
    order, front, placed = [0] * n, list(range(n)), bytearray(n)
    for at in range(-1, n):
        i = order[at] - 1 if at >= 0 else n - 1  # the empty suffix comes first
        while i >= 0 and (at < 0 or not placed[i]):
            order[front[group[i]]] = i
            front[group[i]] += 1
            placed[i] = 1
            i = smaller[i]
    return order
