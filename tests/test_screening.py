"""Test that single-precision dot products only select candidates for exact scoring."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from reelrank.functions import products
from reelrank.functions.products import MatchRule
from tests.test_matching import make_tile


@pytest.mark.parametrize("scale", [1.0, 1e45])
def test_top_k_is_exact_when_float32_scores_are_indistinguishable(monkeypatch, scale):
    rng = np.random.default_rng(7)
    exact_score_counts = []
    original_offer = products.TopKBuffer.offer
    users = rng.normal(size=(200, 16)) * scale
    movies = np.tile(rng.normal(size=(2_500, 16)), (4, 1))
    movies *= 1 + 1e-8 * np.repeat(np.arange(4), 2_500)[:, None]

    def spy_offer(buffer, queries, first_item, scores):
        exact_score_counts.append(scores.size)
        original_offer(buffer, queries, first_item, scores)

    monkeypatch.setattr(products.TopKBuffer, "offer", spy_offer)
    pages = pa.Table.from_batches(
        products.match_tile(make_tile(users, movies), MatchRule(0.0, 18), 20)
    )
    actual = [[rec["mid"] for rec in recs] for recs in pages["recs"].to_pylist()]
    assert actual == np.argsort(-users @ movies.T)[:, :18].tolist()
    assert sum(exact_score_counts) < 0.15 * len(users) * len(movies)
