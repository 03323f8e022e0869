"""MaxScore (Turtle and Flood, 1995) over shards of integer vectors.

Each dimension is a term. Its posting list stores the shard's weights by row index, which allows
sequential scans and constant-time lookups. Weights may be negative, so a term's upper bound uses
its maximum or minimum weight, depending on the sign of the query weight.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

# The initial threshold is seeded from the top-weighted rows of the query's highest-impact terms.
SEED_TERMS = 8
CANDIDATES_PER_TERM = 16

# float64 represents every integer up to this limit exactly. Larger scores need Python integers.
_FLOAT64_EXACT_LIMIT = 2.0**52

# Search results as (ids, scores), sorted by descending score.
Hits = tuple[np.ndarray, np.ndarray]


class IndexShard:
    """An inverted index over vectors with distinct ids. ``n_read`` counts the postings read by searches."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self._vectors = vectors
        self.n_read = 0
        self._postings = np.ascontiguousarray(vectors.T, np.float64)
        self._highest = vectors.max(axis=0, initial=0)
        self._lowest = vectors.min(axis=0, initial=0)
        self._magnitudes = np.abs(self._postings).max(axis=1)
        by_weight = np.argsort(self._postings, axis=1)
        self._leaders = np.stack(
            [by_weight[:, :CANDIDATES_PER_TERM], by_weight[:, -CANDIDATES_PER_TERM:]]
        )

    def search(self, query: np.ndarray, k: int, min_score: float = -np.inf) -> Hits:
        """Return the top ``k`` rows scoring at least ``min_score``, breaking ties by smaller id."""
        fits_float64 = (
            np.abs(query.astype(np.float64)) @ self._magnitudes < _FLOAT64_EXACT_LIMIT
        )
        weights = query.astype(np.float64 if fits_float64 else object)
        postings = self._postings if fits_float64 else self._vectors.T
        upper_bounds = np.maximum(weights * self._highest, weights * self._lowest)
        terms = np.flatnonzero(query)
        terms = terms[np.argsort(upper_bounds[terms])]
        # cumulative_bounds[i] is the maximum score contribution of the i lowest-impact terms.
        cumulative_bounds = np.append(0, np.cumsum(upper_bounds[terms]))

        seed_terms = terms[-SEED_TERMS:]
        seeds = np.unique(
            self._leaders[(query[seed_terms] > 0).astype(int), seed_terms]
        )
        threshold = (
            max(np.sort(self._vectors[seeds] @ weights)[-k], min_score)
            if len(seeds) >= k
            else min_score
        )
        if cumulative_bounds[-1] < threshold:
            return self.ids[:0], np.empty(0, np.int64)

        # Non-essential terms cannot reach the threshold on their own, so only the rest are scanned in full.
        n_nonessential = int(np.searchsorted(cumulative_bounds[1:], threshold))
        scores = np.zeros(len(self.ids), weights.dtype)
        for term in terms[n_nonessential:]:
            scores += weights[term : term + 1] * postings[term]
        self.n_read += len(scores) * (len(terms) - n_nonessential)

        rows = np.arange(len(scores))
        for n_remaining in range(n_nonessential, -1, -1):
            competitive = np.flatnonzero(
                scores >= threshold - cumulative_bounds[n_remaining]
            )
            rows = rows[competitive]
            scores = scores[competitive]
            if n_remaining:
                term = terms[n_remaining - 1]
                scores += weights[term : term + 1] * postings[term][rows]
                self.n_read += len(rows)

        top_k = np.lexsort((self.ids[rows], -scores))[:k]
        limits = np.iinfo(np.int64)
        return self.ids[rows[top_k]], np.clip(
            scores[top_k], limits.min, limits.max
        ).astype(np.int64)


def search_shards(
    shards: Iterable[IndexShard], queries: np.ndarray, k: int
) -> list[Hits]:
    """Return each query's top ``k`` rows across shards, pruning each shard with the k-th score so far."""
    top_hits = [(np.empty(0, np.int64),) * 2] * len(queries)
    for shard in shards:
        for query_index, query in enumerate(queries):
            scores = top_hits[query_index][1]
            has_threshold = (
                len(scores) == k and abs(float(scores[-1])) < _FLOAT64_EXACT_LIMIT
            )
            shard_hits = shard.search(
                query, k, int(scores[-1]) if has_threshold else -np.inf
            )
            ids, scores = map(np.concatenate, zip(top_hits[query_index], shard_hits))
            order = np.lexsort((ids, ~scores))[:k]
            top_hits[query_index] = ids[order], scores[order]
    return top_hits
