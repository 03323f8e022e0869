"""Tests for exact matching when movie vector norms allow no pruning."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from reelrank.functions import products
from reelrank.functions.arrays import normalize_rows
from reelrank.functions.products import MatchRule
from reelrank.operators import factors, lists, matching
from tests.comparison import assert_same_rows
from tests.test_matching import make_vector_df, make_tile


def extract_pairs(batches) -> list[list[int]]:
    return [
        [row["id"], rec["mid"]]
        for batch in batches
        for row in batch.to_pylist()
        for rec in row["recs"]
    ]


def expected_top_k_pairs(scores: np.ndarray, k: int) -> list[list[int]]:
    sort_keys = np.rint(scores * 1e9)
    top_k = np.argsort(-sort_keys, axis=1, kind="stable")[:, :k].tolist()
    return [
        [uid, mid]
        for uid, mids in enumerate(top_k)
        for mid in mids
        if sort_keys[uid, mid] > 0
    ]


def test_top_k_buffer_receives_few_extra_candidates(monkeypatch):
    rng = np.random.default_rng(1)
    candidate_counts = []
    original_add = products.TopKBuffer.add
    users = rng.normal(size=(1_500, 16))
    movies = normalize_rows(rng.normal(size=(4_000, 16)))

    def spy_add(buffer, queries, items, scores):
        candidate_counts.append(len(scores))
        original_add(buffer, queries, items, scores)

    monkeypatch.setattr(products.TopKBuffer, "add", spy_add)
    actual = extract_pairs(
        products.match_tile(make_tile(users, movies), MatchRule(0.0, 5), 20)
    )
    assert actual == expected_top_k_pairs(users @ movies.T, 5)
    assert sum(candidate_counts) < 2 * len(actual)


@pytest.mark.parametrize(
    ("scale", "gap"), [(1e-8, 0), (1.0, 0), (1.0, 1e-8), (1e45, 1e-8), (1e120, 1e-8)]
)
@pytest.mark.parametrize("n_distinct", [4, 1_000])
def test_top_k_is_exact_with_ties_near_ties_and_exclusions(
    monkeypatch, scale, n_distinct, gap
):
    monkeypatch.setattr(products, "SLAB_SCORES", 10_000)
    rng = np.random.default_rng(2)
    users = rng.normal(size=(120, 12)) * scale
    movies = normalize_rows(rng.normal(size=(n_distinct, 12)))[
        rng.integers(0, n_distinct, 4_000)
    ]
    movies *= 1 + gap * rng.permutation(4_000)[:, None] / 1_000
    users[50] = 0
    scores = np.einsum("uf,mf->um", users, movies)
    excluded_pairs = expected_top_k_pairs(scores, 9)[::2]
    scores[tuple(np.transpose(excluded_pairs))] = 0
    actual = extract_pairs(
        products.match_tile(
            make_tile(users, movies, excluded_pairs), MatchRule(0.0, 5), 20
        )
    )
    assert actual == expected_top_k_pairs(scores, 5)


def test_per_block_lists_are_merged_without_explode(spark, monkeypatch):
    monkeypatch.setattr(matching, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(3)
    users, movies = (rng.integers(-2, 3, (n, 5)).astype(float) for n in (900, 180))
    model = factors.FactorModel(
        make_vector_df(spark, "uid", users), make_vector_df(spark, "mid", movies)
    )
    actual_df = factors.user_lists(model, k=7)
    scores = users @ movies.T
    expected = [
        (uid, mid, row[mid], rank)
        for uid, row in enumerate(scores)
        for rank, (_, mid) in enumerate(expected_top_k_pairs(row[None], 7), start=1)
    ]
    assert_same_rows(lists.explode_lists(actual_df), expected)
    assert (
        "posexplode" not in actual_df._jdf.queryExecution().optimizedPlan().toString()
    )


@pytest.mark.parametrize("n_alike", [0, 700])
def test_similarity_search_uses_large_batches_within_match_limit(monkeypatch, n_alike):
    monkeypatch.setattr(products, "MATCHES_IN_MEMORY", 60_000)
    vectors = np.random.default_rng(9).normal(size=(2_000, 20))
    rule = MatchRule(0.6, cosine=True)
    vectors[2_000 - n_alike :] += 3
    vectors[300] = 0
    tile = make_tile(vectors, vectors).drop_columns("floor")
    tile = tile.append_column("floor", pa.array(np.full(len(tile), rule.floor)))

    batches = list(products.match_tile(tile, rule, 2_000))
    unit_vectors = normalize_rows(vectors)
    assert (
        sorted(extract_pairs(batches))
        == np.argwhere(unit_vectors @ unit_vectors.T - np.eye(2_000) > 0.6).tolist()
    )
    assert max(len(batch["recs"].flatten()) for batch in batches) <= 60_000
    assert max(map(len, batches)) > 500
