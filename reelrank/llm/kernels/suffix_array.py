"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

Suffixes starting at covered positions, about a fifth of the total, are ranked first. For any two
positions, a common shift of less than one period maps both to covered positions. Suffixes that match
for a full period can therefore be ordered by comparing two ranks, regardless of their common prefix
length. This allows each bucket of the suffix array to be sorted, consumed and discarded independently.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# A perfect difference cover: every residue modulo the period is the difference of two members.
PERIOD = 31
COVER = np.array([0, 1, 3, 8, 12, 18])

# Padding byte, chosen so that the end of the text sorts last.
SENTINEL = 0xFF

BUCKET_SUFFIXES = 1 << 15

_RESIDUES = np.arange(PERIOD)
_COVERED_AFTER = np.isin((_RESIDUES[:, None] + _RESIDUES) % PERIOD, COVER)
_COMMON_SHIFT = (_COVERED_AFTER[:, None] & _COVERED_AFTER).argmax(axis=2)
_COVER_INDEX = np.searchsorted(COVER, _RESIDUES)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of each sliding 8-byte window as a little-endian integer."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)


class _SortState:
    """Partial sort state: the items, the start of each group of equal keys, and the indices still tied."""

    def __init__(self, items: np.ndarray, is_head: np.ndarray):
        self.items, self.is_head = items, is_head
        self.tied = np.arange(len(items))
        self._drop_singles(is_head)

    def groups(self) -> np.ndarray:
        """Return the zero-based group id of each tied item."""
        return np.cumsum(self.is_head[self.tied]) - 1

    def refine(self, keys: np.ndarray) -> None:
        """Sort the tied items by ``keys``, which must increase from one group to the next."""
        order = np.argsort(keys)
        keys = keys[order]
        self.items[self.tied] = self.items[self.tied[order]]
        self.is_head[self.tied] = is_head = np.append(True, keys[1:] != keys[:-1])
        self._drop_singles(is_head)

    def _drop_singles(self, is_head: np.ndarray) -> None:
        self.tied = self.tied[np.flatnonzero(~(is_head & np.append(is_head[1:], True)))]


class SuffixSorter:
    """Sorts suffixes of a byte string, keeping only the text, the cover ranks and one bucket in memory."""

    def __init__(self, text: np.ndarray, bucket_suffixes: int = BUCKET_SUFFIXES):
        padded = np.append(text, np.full(2 * PERIOD + 8, SENTINEL, np.uint8))
        self._octets = sliding_uint64_view(padded)
        self._pairs = np.ndarray(len(padded) - 1, "<u2", padded, strides=1)
        self._bucket_suffixes = bucket_suffixes
        self._ranks = self._rank_cover(len(text) + PERIOD)

    def buckets(self, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield indices into ``starts`` in suffix order, one bucket at a time.

        ``starts`` must be distinct. Suffixes with the same first two bytes are in the same bucket.
        """
        for indices in self._split(starts):
            state = self._sort_by_period(starts, indices)
            self._break_ties(starts, state)
            yield state.items

    def agree(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the suffix pairs whose first ``length`` bytes match. Requires ``length >= 8``."""
        last_offset = length - 8
        pairs = np.flatnonzero(
            self._octets[left + last_offset] == self._octets[right + last_offset]
        )
        for depth in range(0, last_offset, 8):
            pairs = pairs[
                self._octets[left[pairs] + depth] == self._octets[right[pairs] + depth]
            ]
        is_match = np.zeros(len(left), bool)
        is_match[pairs] = True
        return is_match

    def _split(self, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Range-partition suffixes by two-byte prefix into buckets of roughly equal size."""
        prefixes = self._pairs[starts].byteswap()
        counts = np.bincount(prefixes)
        prefix_to_bucket = (
            (np.cumsum(counts) - counts) // self._bucket_suffixes
        ).astype(np.uint16)
        bucket_ids = prefix_to_bucket[prefixes]
        for bucket_id in np.unique(prefix_to_bucket[counts > 0]):
            yield np.flatnonzero(bucket_ids == bucket_id)

    def _sort_by_period(self, starts: np.ndarray, indices: np.ndarray) -> _SortState:
        """Sort by at least the first period, packing the group id and as many bytes as fit into each key."""
        state = _SortState(indices, np.arange(len(indices)) == 0)
        depth = 0
        while len(state.tied) and depth < PERIOD:
            group_ids = state.groups().view(np.uint64)
            bits = (64 - int(group_ids[-1]).bit_length()) // 8 * 8
            next_bytes = self._octets[
                starts[state.items[state.tied]] + depth
            ].byteswap()
            state.refine(group_ids << bits | next_bytes >> (64 - bits))
            depth += bits // 8
        return state

    def _break_ties(self, starts: np.ndarray, state: _SortState) -> None:
        """Quicksort all tied groups at once, comparing cover ranks instead of reading the text."""
        rng = np.random.default_rng(0)
        while len(state.tied):
            group_ids = state.groups()
            suffixes = starts[state.items[state.tied]]
            sizes = np.bincount(group_ids)
            pivots = suffixes[np.cumsum(sizes) - 1 - rng.integers(sizes)][group_ids]
            shifts = _COMMON_SHIFT[suffixes % PERIOD, pivots % PERIOD]
            comparisons = np.sign(
                self._rank_at(suffixes + shifts) - self._rank_at(pivots + shifts)
            )
            state.refine(3 * group_ids + comparisons)

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        periods = positions // PERIOD
        return self._ranks[
            periods * len(COVER) + _COVER_INDEX[positions - periods * PERIOD]
        ]

    def _rank_cover(self, length: int) -> np.ndarray:
        """Rank the covered suffixes by their first period, then break ties by prefix doubling."""
        positions = np.add.outer(np.arange(0, length + 1, PERIOD), COVER).ravel()
        positions = positions[positions <= length]
        ranks = np.empty(len(positions), np.int32)
        n_ranked = 0
        tied = []
        for indices in self._split(positions):
            state = self._sort_by_period(positions, indices)
            ranks[state.items] = n_ranked + _group_start_indices(state.is_head)
            tied.append(state.items[state.tied])
            n_ranked += len(indices)

        unresolved = np.concatenate(tied)
        stride = len(COVER)
        while len(unresolved):
            old_ranks = ranks[unresolved].astype(np.int64)
            state = _SortState(
                unresolved, np.append(True, old_ranks[1:] != old_ranks[:-1])
            )
            old_group_starts = _group_start_indices(state.is_head)
            shifted = unresolved + stride
            state.refine(
                old_ranks << 32
                | np.where(
                    shifted < len(ranks), ranks.take(shifted, mode="clip"), shifted
                )
            )
            ranks[state.items] = (
                old_ranks + _group_start_indices(state.is_head) - old_group_starts
            )
            unresolved = state.items[state.tied]
            stride = 2 * stride
        return ranks


def _group_start_indices(is_head: np.ndarray) -> np.ndarray:
    """Return the start index of each element's group."""
    return np.maximum.accumulate(np.arange(len(is_head)) * is_head)
