"""Vectorized union-find. ``roots[i]`` is always the smallest row index in the component of row ``i``."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from reelrank.functions.arrays import find_runs

# Takes two arrays of row indices and returns a mask of the pairs that match.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each pair of rows and return the updated roots."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def link_within_tiles(
    tiles: np.ndarray, predicate: PairPredicate, sides: np.ndarray | None = None
) -> np.ndarray:
    """Link matching rows within each run of ``tiles`` and return the roots.

    If ``sides`` is given, only rows on different sides are compared. Rows are compared at distance 1,
    then 2, and so on, in all tiles at once. Pairs that are already connected are skipped, so a tile
    of near-duplicates needs about one comparison per row.
    """
    starts, sizes = find_runs(tiles)
    ends = np.repeat(starts + sizes, sizes)
    rows = roots = np.arange(len(tiles))
    for distance in range(1, sizes.max(initial=0)):
        rows = rows[rows + distance < ends[rows]]
        left = rows[roots[rows] != roots[rows + distance]]
        if sides is not None:
            left = left[sides[left] != sides[left + distance]]
        if len(left):
            left = left[predicate(left, left + distance)]
            roots = union_components(roots, left, left + distance)
    return roots
