"""Linear-time, non-recursive suffix array construction (GSACA, Baier 2016).

Phase 1 groups the suffixes by their longest Lyndon prefix. Phase 2 sorts within each group in a single scan.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import chain


def suffix_array(text: Sequence[int]) -> list[int]:
    """Return the start positions of all suffixes in lexicographic order."""
    group_ids, previous_smaller = _lyndon_groups(text)
    order = [0] * len(text)
    next_free = list(range(len(text)))
    # Induced sorting: within a group, suffixes are ordered by the suffix after their Lyndon prefix. The chain of
    # previous smaller suffixes gives the prefixes that end just before a suffix. Start from the empty suffix.
    for successor in chain([len(text)], order):
        suffix = successor - 1
        while suffix >= 0 and (group := group_ids[suffix]) >= 0:
            order[next_free[group]] = suffix
            next_free[group] += 1
            group_ids[suffix] = -1
            suffix = previous_smaller[suffix]
    return order


def repeated_starts(text: Sequence[int], length: int) -> list[int]:
    """Return the sorted start positions of substrings of `length` symbols that occur more than once.

    Suffixes with a common prefix are adjacent in the suffix array. A suffix's longest common prefix (LCP) with its
    predecessor decreases by at most one from each text position to the next (Kasai et al. 2001).
    """
    order = suffix_array(text)
    predecessors = [len(text)] * len(text)
    for prev_suffix, suffix in zip(order, order[1:], strict=False):
        predecessors[suffix] = prev_suffix
    terminated_text = [*text, None]
    starts = set()
    lcp = 0
    for suffix, predecessor in enumerate(predecessors):
        while (
            lcp < length
            and terminated_text[suffix + lcp] == terminated_text[predecessor + lcp]
        ):
            lcp += 1
        if lcp == length:
            starts.update((suffix, predecessor))
        if lcp:
            lcp -= 1
    return sorted(starts)


def _lyndon_groups(text: Sequence[int]) -> tuple[list[int], list[int]]:
    """Return each suffix's group id and its previous smaller suffix (-1 if there is none).

    A group's id is its start index in the suffix array. Groups start as one per symbol and are processed in
    descending order. When a group is processed, its common prefix is a complete Lyndon prefix. This extends the
    prefix of each member's previous smaller suffix, which therefore moves to a new group right after its old one.
    """
    group_ids = [0] * len(text)
    previous_smaller = [-1] * len(text)
    # Member lists are in text order and keep stale entries for suffixes that have moved to another group.
    members: list[Sequence[int]] = [()] * len(text)
    sizes = [0] * len(text)

    def split_group(old_group: int, suffixes: Sequence[int]) -> None:
        sizes[old_group] -= len(suffixes)
        new_group = old_group + sizes[old_group]
        members[new_group], sizes[new_group] = suffixes, len(suffixes)
        for suffix in suffixes:
            group_ids[suffix] = new_group

    by_symbol = defaultdict(list)
    for suffix, symbol in enumerate(text):
        by_symbol[symbol].append(suffix)
    sizes[:1] = [len(text)]
    for symbol in sorted(by_symbol, reverse=True):
        split_group(0, by_symbol[symbol])

    for group in range(len(text) - 1, -1, -1):
        extended = []
        for suffix in members[group]:
            if group_ids[suffix] == group:
                smaller = suffix - 1
                while smaller >= 0 and group_ids[smaller] >= group:
                    smaller = previous_smaller[smaller]
                previous_smaller[suffix] = smaller
                if smaller >= 0 and sizes[group_ids[smaller]] > 1:
                    extended.append(smaller)
        if len(extended) == 1:
            split_group(group_ids[extended[0]], extended)
        elif extended:
            # A suffix extended by more copies of the prefix is lexicographically larger, so split it off first.
            moves = defaultdict(list)
            for suffix, copies in Counter(extended).items():
                moves[copies, group_ids[suffix]].append(suffix)
            for copies, old_group in sorted(moves, reverse=True):
                split_group(old_group, moves[copies, old_group])
    return group_ids, previous_smaller
