"""Task-local similarity search between query and item vectors using blocked matrix multiplication.

Scores are computed and filtered one slab (a block of the score matrix) at a time, so task memory is
bounded and only matches are materialized as rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import groupby
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.functions.arrays import (
    lookup_indices,
    positions_in_runs,
    find_runs,
    to_list_array,
    to_matrix,
    normalize_rows,
)
from reelrank.functions.cells import MAX_AFFINITIES_IN_MEMORY, KMeansCells
from reelrank.functions.scores import SCORE_SCALE, TIE_MARGIN, MAX_ROUNDABLE_SCORE

# Values of a tile's "role" column.
ITEM, QUERY, EXCLUDED = range(3)

# Maximum columns and entries per slab of scores, chosen so that it fits in the CPU cache.
SLAB_ITEMS = 1_024
SLAB_SCORES = 250_000

# Results without a top-k limit are flushed before they can exceed this many entries.
MATCHES_IN_MEMORY = 4_000_000

# Safety factor that keeps the product of two norms an upper bound on the score despite rounding.
NORM_MARGIN = 1 + 1e-12

# If more than this fraction of a slab passes the float32 prefilter, scoring it all exactly is faster.
MAX_SCREENED_FRACTION = 1 / 32

# Queries per batch and maximum items per block in a full scan.
SCAN_QUERY_BATCH_SIZE = 768
ITEM_BLOCK_SIZE = 256

# A full scan is faster if norm-based pruning leaves more than this fraction of scores to compute.
MIN_FULL_SCAN_FRACTION = 1 / 3

# A chunk stores entries of one list as binary, so Spark can sort without per-entry conversion.
CHUNK_SCHEMA = "id bigint, mids binary, scores binary"

# Merged lists are flushed once they reach this many entries.
ENTRIES_PER_BATCH = 500_000


class MatchRule(NamedTuple):
    """Match criteria: keep scores greater than ``above``, at most ``k`` per query.

    Scores are dot products or, with ``cosine``, cosine similarities excluding self-matches. If
    ``recall`` is set, a query stops early once its estimated recall reaches that target.
    """

    above: float
    k: int | None = None
    cosine: bool = False
    recall: float | None = None

    @property
    def floor(self) -> float:
        """The threshold a raw score must exceed to be greater than ``above`` at nine decimal places."""
        return self.above + 0.5 / SCORE_SCALE


class TopKBuffer:
    """Tracks the running top-k matches and score threshold of each query in a batch."""

    def __init__(self, floors: np.ndarray, item_ids: np.ndarray, k: int | None):
        self.k = k
        self.item_ids = item_ids
        self.floors = floors.copy()
        self._last_keys = np.full(len(floors), -np.inf)
        self._last_ids = np.zeros(len(floors), np.int64)
        self._found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self._n_found = 0

    def offer(self, queries: np.ndarray, item_offset: int, scores: np.ndarray) -> None:
        """Add the matches in a query-by-item score matrix whose columns start at ``item_offset``."""
        is_match = scores > self.floors[queries, None]
        if self.k and np.count_nonzero(is_match) > 2 * self.k * len(queries):
            self._raise_floors(
                queries, np.partition(scores, -self.k, axis=1)[:, -self.k]
            )
            is_match = scores > self.floors[queries, None]
        rows, columns = np.divmod(np.flatnonzero(is_match), scores.shape[1])
        self.add(queries[rows], item_offset + columns, scores[rows, columns])

    def ranked(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, item indices and scores, sorted by query, descending score, then item id."""
        queries, items, scores = map(np.concatenate, zip(*self._found))
        sort_keys = np.rint(scores * SCORE_SCALE)
        ids = self.item_ids[items]
        order = np.lexsort((ids, -sort_keys, queries))
        if self.k:
            ranks = positions_in_runs(queries[order])
            order, kth_idx = order[ranks < self.k], order[ranks == self.k - 1]
            self._last_keys[queries[kth_idx]], self._last_ids[queries[kth_idx]] = (
                sort_keys[kth_idx],
                ids[kth_idx],
            )
            self._raise_floors(queries[kth_idx], scores[kth_idx])
        return queries[order], items[order], scores[order]

    def add(self, queries: np.ndarray, items: np.ndarray, scores: np.ndarray) -> None:
        """Buffer matches, dropping those that lose the tie-break at rank ``k``, as ties can be unbounded."""
        is_better = np.rint(scores * SCORE_SCALE) > self._last_keys[queries]
        keep_mask = is_better | (self.item_ids[items] < self._last_ids[queries])
        self._found.append((queries[keep_mask], items[keep_mask], scores[keep_mask]))
        self._n_found += np.count_nonzero(keep_mask)
        if self.k and self._n_found > 3 * self.k * len(self.floors):
            self._found = [self.ranked()]
            self._n_found = len(self._found[0][0])

    def _raise_floors(self, queries: np.ndarray, kth_best: np.ndarray) -> None:
        tie_thresholds = np.nextafter(kth_best - TIE_MARGIN, -np.inf)
        self.floors[queries] = np.maximum(self.floors[queries], tie_thresholds)


class ItemIndex:
    """A tile's item vectors, sorted by cell and then by descending norm. Exact search uses one cell."""

    def __init__(self, rows: pa.Table, rule: MatchRule):
        ids = np.asarray(rows["id"])
        vectors = _vectors(rows, rule.cosine)
        norms = np.linalg.norm(vectors, axis=1)
        self.cells = KMeansCells(vectors) if rule.recall else None
        cell_ids = self.cells.of_item if self.cells else np.zeros(len(ids), int)
        order = np.lexsort((-norms, cell_ids))
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.norms = norms[order]
        self.cell_bounds = np.append(0, np.cumsum(np.bincount(cell_ids)))
        self.n_strips = ceil(len(ids) / ITEM_BLOCK_SIZE)
        can_full_scan = not self.cells and self.n_strips > 2 * (rule.k or 1)
        # Whether to use a full scan. None until a search shows that norm-based pruning is ineffective.
        self.are_swept = None if can_full_scan and np.isfinite(norms).all() else False

    @cached_property
    def rough(self) -> np.ndarray:
        """The vectors as float32, scaled so that the first has unit norm."""
        return (self.vectors / self.norms[0]).astype(np.float32)

    @cached_property
    def strips(self) -> list[np.ndarray]:
        """The float32 vectors split round-robin into blocks, so a query's top items rarely share a block."""
        return [
            self.rough[offset :: self.n_strips].copy()
            for offset in range(self.n_strips)
        ]


class SimilaritySearch:
    """Finds matches for a batch of queries, skipping ``excluded_pairs`` (indices sorted by item)."""

    def __init__(
        self,
        query_rows: pa.Table,
        item_index: ItemIndex,
        excluded_pairs: tuple[np.ndarray, ...],
        rule: MatchRule,
    ):
        self.items, self.rule = item_index, rule
        self.vectors = _vectors(query_rows, rule.cosine)
        self.reach = np.linalg.norm(self.vectors, axis=1) * NORM_MARGIN
        self.barred_queries, self.barred_items = excluded_pairs
        self.shortlists = TopKBuffer(
            np.asarray(query_rows["floor"]), item_index.ids, rule.k
        )
        self.share_computed = 0.0

    def matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return query indices, item ids and scores, sorted by query and rank."""
        if self.items.cells:
            self._visit_promising(self.items.cells)
        else:
            self._visit(np.arange(len(self.vectors)), cell=0)
        return self._listed()

    def sweep(self) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
        """Like ``matches``, but run a float32 full scan that keeps only each query's maximum per block.

        At least ``k`` items reach the ``k``-th highest block maximum, so blocks well below it are not
        rescanned. Returns None if too many candidates need exact rescoring or the norms are too extreme.
        """
        queries = np.flatnonzero(
            self.reach * self.items.norms[0] > self.shortlists.floors
        )
        k = self.rule.k
        if (active_thresholds := self._bars(queries)) is None:
            return None
        block_maxima = self._peaks()
        thresholds = np.full(len(self.vectors), np.inf, np.float32)
        if k:
            tie_margin = TIE_MARGIN / (self.reach[queries] * self.items.norms[0])
            kth_max = np.partition(block_maxima.T[queries], -k, axis=1)[:, -k]
            active_thresholds = np.maximum(
                active_thresholds,
                kth_max - tie_margin - 3 * float32_error_bound(self.vectors.shape[1]),
            )
        thresholds[queries] = active_thresholds

        n_items = len(self.items.ids)
        candidates = [np.empty(0, np.int64)]
        rescore_budget = min(
            MATCHES_IN_MEMORY, MAX_SCREENED_FRACTION * n_items * len(thresholds)
        )
        has_candidates = block_maxima > thresholds
        for block_id in np.flatnonzero(has_candidates.any(axis=1)):
            (block_queries,), block = (
                has_candidates[block_id].nonzero(),
                self.items.strips[block_id],
            )
            hits = np.flatnonzero(
                self._rough[block_queries] @ block.T > thresholds[block_queries, None]
            )
            if (rescore_budget := rescore_budget - len(hits)) < 0:
                return None
            rows, columns = np.divmod(hits, len(block))
            candidates.append(
                block_queries[rows] * n_items + columns * self.items.n_strips + block_id
            )
        pair_keys = np.concatenate(candidates)
        excluded_keys = self.barred_queries * n_items + self.barred_items
        if len(excluded_keys):
            pair_keys = pair_keys[~lookup_indices(excluded_keys, pair_keys)[1]]
        self._confirm(*np.divmod(pair_keys, n_items))
        return self._listed()

    def _peaks(self) -> np.ndarray:
        """Return each query's maximum float32 score per item block, ignoring excluded pairs."""
        rows, block_ids = np.divmod(self.barred_items, self.items.n_strips)
        counts = np.bincount(block_ids, minlength=self.items.n_strips)
        transposed_queries = np.ascontiguousarray(self._rough.T)
        block_maxima = []
        score_buffer = np.empty((ITEM_BLOCK_SIZE, len(self.vectors)), np.float32)
        for block, excluded_idx in zip(
            self.items.strips, np.split(np.argsort(block_ids), np.cumsum(counts))
        ):
            approx_scores = np.matmul(
                block, transposed_queries, out=score_buffer[: len(block)]
            )
            approx_scores[rows[excluded_idx], self.barred_queries[excluded_idx]] = (
                -np.inf
            )
            block_maxima.append(approx_scores.max(axis=0))
        return np.array(block_maxima)

    def _listed(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        queries, matched_items, _ = self.shortlists.ranked()
        scores = paired_dot_products(
            self.vectors, queries, self.items.vectors, matched_items
        )
        return queries, self.items.ids[matched_items], scores

    def _visit_promising(self, cells: KMeansCells) -> None:
        """Probe cells in rounds of increasing size until each query's estimated recall meets the target."""
        means, stds = cells.forecast(self.vectors)
        queries = np.arange(len(self.vectors))
        n_probes = 2
        while len(queries):
            thresholds = self.shortlists.floors[queries]
            expected_counts = cells.expected_above(
                thresholds, means[queries], stds[queries]
            )
            n_found = np.bincount(
                self.shortlists.ranked()[0], minlength=len(self.vectors)
            )[queries]
            is_active = expected_counts.sum(axis=1) > (
                1 - self.rule.recall
            ) * np.maximum(n_found, 1)
            queries = queries[is_active]
            expected_counts = expected_counts[is_active]
            cutoffs = np.sort(expected_counts, axis=1)[:, -n_probes:][:, :1]
            should_probe = (expected_counts >= cutoffs) & (expected_counts > 0)
            for cell in np.flatnonzero(should_probe.any(axis=0)):
                self._visit(queries[should_probe[:, cell]], cell)
                means[queries[should_probe[:, cell]], cell] = -np.inf
            n_probes += n_probes // 2

    def _visit(self, queries: np.ndarray, cell: int) -> None:
        cell_start, cell_stop = self.items.cell_bounds[cell : cell + 2]
        for start in range(cell_start, cell_stop, SLAB_ITEMS):
            # Prune by Cauchy-Schwarz: no score exceeds the product of the norms, and item norms only decrease.
            queries = queries[
                self.reach[queries] * self.items.norms[start]
                > self.shortlists.floors[queries]
            ]
            if not len(queries):
                break
            stop = min(start + SLAB_ITEMS, cell_stop)
            self.share_computed += (
                len(queries) / len(self.vectors) * (stop - start) / len(self.items.ids)
            )
            # The first slab fills the top-k lists. Few later scores qualify, so prefiltering pays off.
            if self.items.cells or start == 0 or not self._screen(queries, start, stop):
                scores = self.vectors[queries] @ self.items.vectors[start:stop].T
                self.shortlists.offer(
                    queries, start, self._without_barred(scores, queries, start)
                )

    def _screen(self, queries: np.ndarray, start: int, stop: int) -> bool:
        """Prefilter a slab in float32, then rescore the candidate matches at full precision.

        Returns False without adding matches if there are too many candidates or the norms are too extreme.
        """
        if (thresholds := self._bars(queries)) is None:
            return False
        approx_scores = self._without_barred(
            self._rough[queries] @ self.items.rough[start:stop].T, queries, start
        )
        (candidate_rows,) = (approx_scores.max(axis=1) > thresholds).nonzero()
        hits = np.flatnonzero(
            approx_scores[candidate_rows] > thresholds[candidate_rows, None]
        )
        if len(hits) > MAX_SCREENED_FRACTION * approx_scores.size:
            return False
        rows, columns = np.divmod(hits, stop - start)
        self._confirm(queries[candidate_rows[rows]], start + columns)
        return True

    def _bars(self, queries: np.ndarray) -> np.ndarray | None:
        """Return each query's float32 prefilter threshold, or None if extreme norms make it unreliable."""
        scales = self.reach[queries] * self.items.norms[0]
        if (
            not ((scales > 1e-100) & (scales < 1e100)).all()
            or not 1e-50 < self.items.norms[0] < 1e50
        ):
            return None
        margin = float32_error_bound(self.vectors.shape[1])
        return (
            (self.shortlists.floors[queries] / scales - margin)
            .clip(-2, 2)
            .astype(np.float32)
        )

    def _confirm(self, queries: np.ndarray, items: np.ndarray) -> None:
        scores = paired_dot_products(self.vectors, queries, self.items.vectors, items)
        is_match = scores > self.shortlists.floors[queries]
        self.shortlists.add(queries[is_match], items[is_match], scores[is_match])

    @cached_property
    def _rough(self) -> np.ndarray:
        return normalize_rows(self.vectors).astype(np.float32)

    def _without_barred(
        self, scores: np.ndarray, queries: np.ndarray, start: int
    ) -> np.ndarray:
        in_slab = slice(
            *np.searchsorted(self.barred_items, [start, start + scores.shape[1]])
        )
        if in_slab.start < in_slab.stop:
            rows, is_active = lookup_indices(queries, self.barred_queries[in_slab])
            scores[rows[is_active], self.barred_items[in_slab][is_active] - start] = (
                -np.inf
            )
        return scores


def float32_error_bound(n_factors: int) -> float:
    """Return an upper bound on the float32 error in a dot product of vectors with norm at most 1."""
    return (n_factors + 4) * float(np.finfo(np.float32).eps)


def match_tiles(
    batches: Iterable[pa.RecordBatch], rule: MatchRule, page_size: int
) -> Iterator[pa.RecordBatch]:
    """Apply ``match_tile`` to each tile in a stream whose rows are contiguous by ``tile``."""
    tile_batches = (
        batch.slice(*run)
        for batch in batches
        for run in zip(*find_runs(np.asarray(batch["tile"])))
    )
    for _, tile in groupby(
        tile_batches, lambda tile_batch: tile_batch["tile"][0].as_py()
    ):
        yield from match_tile(tile, rule, page_size)


def match_tile(
    tile: pa.Table | Iterable[pa.RecordBatch], rule: MatchRule, page_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``(id, first_rank, recs)`` pages of the matches above each query's ``floor`` threshold.

    For a stream, only the items stay in memory. They must come first, sorted by id, followed by the
    queries sorted by id, each preceded by its exclusions. A table may be in any order.
    """
    if isinstance(tile, pa.Table):
        roles = np.asarray(tile["role"])
        tile = tile.take(
            np.lexsort((-roles, np.asarray(tile["id"]), roles != ITEM))
        ).to_batches()
    item_index = None
    item_batches = []
    exclusion_batches = []
    for batch in tile:
        new_items, queries, excluded = (
            batch.filter(pc.equal(batch["role"], role))
            for role in (ITEM, QUERY, EXCLUDED)
        )
        item_batches += [new_items] if new_items.num_rows else []
        exclusion_batches.append(excluded)
        if not queries.num_rows:
            if excluded.num_rows:
                # Drop exclusions for earlier ids: they had no query row, so they do not search this tile.
                pending = pa.Table.from_batches(exclusion_batches)
                exclusion_batches = pending.filter(
                    pc.equal(pending["id"], excluded["id"][-1])
                ).to_batches()
            continue
        if item_batches:
            item_index = ItemIndex(pa.Table.from_batches(item_batches), rule)
            item_batches = []
        exclusions = pa.Table.from_batches(exclusion_batches)
        if item_index:
            yield from _match_queries(queries, item_index, exclusions, rule, page_size)
        exclusion_batches = exclusions.filter(
            pc.greater_equal(exclusions["id"], queries["id"][-1])
        ).to_batches()


def _match_queries(
    query_rows: pa.RecordBatch,
    item_index: ItemIndex,
    exclusions: pa.Table,
    rule: MatchRule,
    page_size: int,
) -> Iterator[pa.RecordBatch]:
    query_ids = np.asarray(query_rows["id"])
    excluded_queries, excluded_items = _find_excluded_pairs(
        query_ids, item_index.ids, exclusions, rule.cosine
    )

    start = 0
    while start < len(query_ids):
        batch_size = (
            SCAN_QUERY_BATCH_SIZE
            if item_index.are_swept
            else _query_batch_size(item_index, rule)
        )
        in_batch = (excluded_queries >= start) & (excluded_queries < start + batch_size)
        excluded_pairs = excluded_queries[in_batch] - start, excluded_items[in_batch]
        search = SimilaritySearch(
            query_rows.slice(start, batch_size), item_index, excluded_pairs, rule
        )
        matches = search.sweep() if item_index.are_swept else search.matches()
        if matches is None:
            item_index.are_swept = False
            continue
        if (
            item_index.are_swept is None
            and search.share_computed > MIN_FULL_SCAN_FRACTION
        ):
            item_index.are_swept = True
        queries, item_ids, scores = matches
        yield _build_pages(query_ids[start + queries], item_ids, scores, page_size)
        start += batch_size


def best_entries(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Reduce each ``(id, recs)`` row of unsorted entries to a single page of its top ``k``."""
    for batch in batches:
        for start in range(0, len(batch), SCAN_QUERY_BATCH_SIZE):
            rows = batch.slice(start, SCAN_QUERY_BATCH_SIZE)
            row_idx = np.repeat(
                np.arange(len(rows)), pc.list_value_length(rows["recs"])
            )
            item_ids, scores = map(np.asarray, rows["recs"].flatten().flatten())
            order = np.lexsort((item_ids, -_round_scores(scores), row_idx))[
                positions_in_runs(row_idx) < k
            ]
            yield _build_pages(
                np.asarray(rows["id"])[row_idx[order]],
                item_ids[order],
                scores[order],
                k,
            )


def pages_to_chunks(pages: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each ``(id, recs)`` page as a binary chunk matching ``CHUNK_SCHEMA``."""
    for batch in filter(len, pages):
        split_points = np.cumsum(pc.list_value_length(batch["recs"]))[:-1]
        mids, scores = (
            [part.tobytes() for part in np.split(np.asarray(field), split_points)]
            for field in batch["recs"].flatten().flatten()
        )
        yield pa.record_batch({"id": batch["id"], "mids": mids, "scores": scores})


def join_pieces(
    batches: Iterable[pa.RecordBatch], k: int | None, page_size: int
) -> Iterator[pa.RecordBatch]:
    """Merge chunks that are contiguous by ``id`` into ranked pages, keeping at most ``k`` entries per id."""
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    merged, n_entries = [], 0
    for query_id, query_chunks in groupby(chunks, lambda chunk: chunk["id"]):
        mids, scores = map(
            b"".join, zip(*((chunk["mids"], chunk["scores"]) for chunk in query_chunks))
        )
        mids = np.frombuffer(mids, np.int64)
        scores = np.frombuffer(scores, np.float64)
        order = np.lexsort((mids, -_round_scores(scores)))[:k]
        merged.append((np.full(len(order), query_id), mids[order], scores[order]))
        if (n_entries := n_entries + len(order)) >= ENTRIES_PER_BATCH:
            yield _build_pages(*map(np.concatenate, zip(*merged)), page_size)
            merged, n_entries = [], 0
    if merged:
        yield _build_pages(*map(np.concatenate, zip(*merged)), page_size)


def _round_scores(scores: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.where(
            abs(scores) < MAX_ROUNDABLE_SCORE,
            np.rint(scores * SCORE_SCALE) / SCORE_SCALE,
            scores,
        )


def _build_pages(
    query_ids: np.ndarray, item_ids: np.ndarray, scores: np.ndarray, page_size: int
) -> pa.RecordBatch:
    ranks = positions_in_runs(query_ids)
    starts = np.flatnonzero(ranks % page_size == 0)
    entries = pa.StructArray.from_arrays([item_ids, scores], ["mid", "score"])
    return pa.record_batch(
        {
            "id": query_ids[starts],
            "first_rank": (ranks[starts] + 1).astype(np.int32),
            "recs": to_list_array(entries, np.diff(starts, append=len(query_ids))),
        }
    )


def paired_dot_products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each pair ``(left[rows[i]], right[columns[i]])``.

    In a matrix multiplication, the last bit of a score depends on the vector's position. Per-pair
    scores are identical for equal vectors, symmetric, and deterministic across runs.
    """
    products = np.empty(len(rows))
    for start in range(0, len(rows), SLAB_ITEMS):
        batch = slice(start, start + SLAB_ITEMS)
        products[batch] = np.einsum(
            "ij,ij->i", left[rows[batch]], right[columns[batch]]
        )
    return products


def _vectors(rows: pa.Table, cosine: bool) -> np.ndarray:
    vectors = to_matrix(rows["features"])
    return normalize_rows(vectors) if cosine else vectors


def _query_batch_size(item_index: ItemIndex, rule: MatchRule) -> int:
    """Return a batch size that keeps slabs, cell estimates and worst-case matches within memory limits."""
    cell_sizes = np.diff(item_index.cell_bounds)
    slab_limit = SLAB_SCORES // min(cell_sizes.max(), SLAB_ITEMS)
    estimate_limit = MAX_AFFINITIES_IN_MEMORY // len(cell_sizes)
    return max(
        1,
        min(
            slab_limit,
            estimate_limit,
            MATCHES_IN_MEMORY // (rule.k or cell_sizes.sum()),
        ),
    )


def _find_excluded_pairs(
    query_ids: np.ndarray,
    item_ids: np.ndarray,
    exclusions: pa.Table,
    exclude_self: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and item indices of each excluded pair, sorted by item index."""
    self_ids = query_ids if exclude_self else query_ids[:0]
    queries, has_query = lookup_indices(
        query_ids, np.concatenate([np.asarray(exclusions["id"]), self_ids])
    )
    items, has_item = lookup_indices(
        item_ids, np.concatenate([np.asarray(exclusions["item_id"]), self_ids])
    )
    valid_idx = np.flatnonzero(has_query & has_item)
    order = valid_idx[np.argsort(items[valid_idx])]
    return queries[order], items[order]
