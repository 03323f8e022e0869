"""Lower size thresholds so small test datasets exercise the large-scale code paths."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

# Size thresholds for paging, blocking, slicing, bucketing and compaction.
SMALL_LIMITS = {
    "functions.least_squares.BATCH_NUMBERS": 2_000,
    "functions.products.SLAB_ITEMS": 9,
    "functions.products.SLAB_SCORES": 60,
    "operators.content.SLICE_MOVIES": 5,
    "operators.gathering.REQUESTS_PER_RANGE": 300,
    "operators.lists.PAGE_SIZE": 23,
    "operators.live.BLOCK_TRIGGERS": 30,
    "operators.live.SHORT_LIST": 20,
    "operators.live.STRETCH_EVENTS": 25,
    "operators.matching.BLOCK_ROWS": 23,
    "operators.ranking.MAX_SHORT_LIST": 20,
    "operators.retrieval.FEW_PAIRS": 0,
    "operators.retrieval.MIN_TILE_QUERIES": 30,
    "operators.retrieval.SHARD_POSTINGS": 300,
    "operators.sparse.TERM_BLOCK_ROWS": 3,
    "sources.keyed.ROWS_PER_BUCKET": 150,
    "sources.tables.MAX_PARTS": 3,
    "streaming.ratings.CONTENDERS": 12,
}


@contextmanager
def lowered_limits() -> Iterator[pytest.MonkeyPatch]:
    with pytest.MonkeyPatch.context() as patch:
        for name, value in SMALL_LIMITS.items():
            patch.setattr(f"reelrank.{name}", value)
        yield patch
