"""Suffix arrays by grouping, in linear time.

Suffixes are first grouped by their longest Lyndon prefix. Groups are taken from the
highest down; each suffix in a group points to the nearest one before it that is smaller,
and what is pointed at moves to a new group just above its old one, further up the more
often it is pointed at. Once all groups stand, one ascending pass over the order found so
far fills each group from its start, so no ranks are renamed and nothing is recursive.
"""

from __future__ import annotations

from collections.abc import Sequence


def lyndon_groups(text: Sequence[int]) -> tuple[list[list[int]], list[int]]:
    """Groups of suffix positions in ascending order, and each suffix's previous smaller one (-1: none)."""
    symbols: dict[int, list[int]] = {}
    for i, symbol in enumerate(text):
        symbols.setdefault(symbol, []).append(i)
    members = [symbols[s] for s in sorted(symbols)]
    group_of = [0] * len(text)
    for g, positions in enumerate(members):
        for i in positions:
            group_of[i] = g
    below = list(range(-1, len(members) - 1))
    above = list(range(1, len(members) + 1))
    above[-1:] = [-1] * bool(above)
    open_at = list(range(len(text)))  # the nearest position up to here whose group is still to come
    smaller = [-1] * len(text)
    finished, g = [], len(members) - 1
    while g >= 0:
        own = [i for i in members[g] if group_of[i] == g]
        for i in own:
            open_at[i] = i - 1
        pointed: dict[int, int] = {}
        for i in own:
            j = i - 1
            while j >= 0 and open_at[j] != j:
                j = open_at[j]
            k = i
            while k > j and k >= 0:
                open_at[k], k = j, open_at[k]
            smaller[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for j, times in pointed.items():
            moves.setdefault((-times, group_of[j]), []).append(j)
        for (_, old), moved in sorted(moves.items()) if len(moves) > 1 else moves.items():
            new = len(members)
            members.append(moved)
            below.append(old)
            above.append(above[old])
            if above[old] >= 0:
                below[above[old]] = new
            above[old] = new
            for j in moved:
                group_of[j] = new
        if own:
            finished.append(own)
        g = below[g]
    return finished[::-1], smaller


def suffix_array(text: Sequence[int]) -> list[int]:
    """Positions of all suffixes in ascending order; the end of the text is smaller than any symbol."""
    groups, smaller = lyndon_groups(text)
    free, group_of, start = [], [0] * len(text), 0
    for g, positions in enumerate(groups):
        free.append(start)
        start += len(positions)
        for i in positions:
            group_of[i] = g
    order, placed = [-1] * len(text), [False] * len(text)
    for turn in range(-1, len(text)):
        j = (order[turn] if turn >= 0 else len(text)) - 1
        while j >= 0 and not placed[j]:
            g = group_of[j]
            order[free[g]] = j
            free[g] += 1
            placed[j] = True
            j = smaller[j]
    return order
