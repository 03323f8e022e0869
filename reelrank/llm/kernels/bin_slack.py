"""Minimum bin slack packing (Gupta and Ho, 1999; Fleszar and Hindi, 2002) over a length histogram."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping


def generate_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (item counts by length) with the number of bins that use it.

    Each bin takes the longest remaining item plus the combination that best fills the rest. That
    pattern stays optimal until its items run out, so all of its bins are emitted at once and the
    runtime depends on the capacity rather than the number of items.
    """
    remaining = dict(histogram)
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = solve_subset_sum(lengths, remaining, capacity - longest) + Counter(
            [longest]
        )
        remaining[longest] += 1
        n_bins = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= n_bins * count
            if not remaining[length]:
                lengths.remove(length)
        yield pattern, n_bins


def solve_subset_sum(
    lengths: list[int], available: Mapping[int, int], capacity: int
) -> Counter:
    """Return the combination of ``lengths`` (sorted ascending) with the largest sum up to ``capacity``.

    Solves subset sum with a bitset in which bit ``s`` is set if the sum ``s`` is reachable. Long
    items are tried first and the search stops at an exact fit, which leaves the short items, the
    easiest to place, for later bins.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length in reversed(lengths[: bisect_right(lengths, capacity)]):
        for _ in range(min(available[length], capacity // length)):
            history.append((length, reachable))
            reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break

    selected = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected
