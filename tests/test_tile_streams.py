"""Tests for matching a tile streamed as Arrow record batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from reelrank.functions import products
from reelrank.functions.products import EXCLUDED, ITEM, QUERY, MatchRule
from tests.test_matching import make_tile


@pytest.mark.parametrize("batch_rows", [1, 7, 64])
def test_queries_are_matched_incrementally_with_all_exclusions_applied(batch_rows):
    rng = np.random.default_rng(batch_rows)
    rule = MatchRule(0.0, 5)
    queries = rng.normal(size=(60, 4))
    items = rng.normal(size=(30, 4))
    excluded_pairs = set(map(tuple, rng.integers(0, (65, 30), (500, 2)).tolist()))
    expected = {}
    for q, scores in enumerate(queries @ items.T):
        expected[q] = [
            i
            for i in np.argsort(-scores)
            if scores[i] > 0 and (q, i) not in excluded_pairs
        ][:5]

    tile = make_tile(queries, items, excluded_pairs)
    roles = np.asarray(tile["role"])
    batches = tile.take(
        np.lexsort((-roles, np.asarray(tile["id"]), roles != ITEM))
    ).to_batches(batch_rows)
    actual = pa.Table.from_batches(products.match_tile(batches, rule, 20)).to_pylist()
    assert {
        row["id"]: [rec["mid"] for rec in row["recs"]] for row in actual
    } == expected

    remaining_batches = iter(batches)
    next(products.match_tile(remaining_batches, rule, 20))
    assert len(list(remaining_batches)) > len(batches) / 2


def test_exclusions_are_not_buffered_for_users_without_queries():
    rule, allocated_bytes = MatchRule(0.0, 5), []

    def make_batch(
        role: int, ids: np.ndarray, item_ids: np.ndarray, vector: list[float]
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "role": np.full(len(ids), role),
                "id": ids,
                "features": pa.array([vector] * len(ids), pa.list_(pa.float64())),
                "floor": np.full(len(ids), rule.floor),
                "item_id": item_ids,
            }
        )

    def generate_batches():
        yield make_batch(ITEM, np.arange(4), np.zeros(4, int), [1.0])
        for pair_indices in np.array_split(
            np.arange(300_000), [*range(2_000, 300_000, 2_000), 299_999]
        ):
            yield make_batch(EXCLUDED, *np.divmod(pair_indices, 3), [])
            allocated_bytes.append(pa.total_allocated_bytes())
        yield make_batch(QUERY, np.array([99_999]), np.zeros(1, int), [1.0])

    actual = pa.Table.from_batches(
        products.match_tile(generate_batches(), rule, 20)
    ).to_pylist()
    assert actual == [
        {"id": 99_999, "first_rank": 1, "recs": [{"mid": 3, "score": 1.0}]}
    ]
    assert max(allocated_bytes) - allocated_bytes[0] < 500_000
