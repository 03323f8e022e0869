"""Test exact and approximate vector matching against a dense matrix product."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from reelrank.functions import products
from reelrank.functions.arrays import normalize_rows
from reelrank.functions.products import EXCLUDED, ITEM, QUERY, MatchRule
from reelrank.operators import factors, lists, matching
from reelrank.operators.factors import FactorModel
from tests.comparison import assert_same_rows, to_sorted_rows


def make_vector_df(spark, id_col: str, matrix: np.ndarray):
    return spark.createDataFrame(
        pa.table({id_col: np.arange(len(matrix)), "features": list(matrix)})
    )


def scores_by_pair(df) -> dict:
    return {(query_id, mid): score for query_id, mid, score, *_ in to_sorted_rows(df)}


def compute_recall(retrieved: dict, exact: dict, threshold: float = 0.0) -> float:
    return np.mean(
        [pair in retrieved for pair, score in exact.items() if score > threshold]
    )


def make_tile(queries: np.ndarray, items: np.ndarray, excluded_pairs=()) -> pa.Table:
    rows = [
        *((ITEM, i, vector, 0) for i, vector in enumerate(items)),
        *((QUERY, q, vector, 0) for q, vector in enumerate(queries)),
        *((EXCLUDED, q, None, i) for q, i in excluded_pairs),
    ]
    columns = "role", "id", "features", "item_id"
    return pa.Table.from_pylist(
        [dict(zip(columns, row), floor=MatchRule(0.0).floor) for row in rows]
    )


@pytest.fixture
def block_loads(monkeypatch) -> list[list[int]]:
    """Record the query count per 50-item block for each planned multiplication."""
    recorded_loads = []
    original_multiply = matching._multiply

    def spy_multiply(assignments_df, items_df, loads, *args):
        recorded_loads.append(loads)
        assert assignments_df.count() == pytest.approx(sum(loads), rel=0.1)
        return original_multiply(assignments_df, items_df, loads, *args)

    monkeypatch.setattr(matching, "BLOCK_ROWS", 50)
    monkeypatch.setattr(matching, "_multiply", spy_multiply)
    return recorded_loads


@pytest.mark.parametrize("k", [1, 3, 20, None])
@pytest.mark.parametrize("seed", range(8))
def test_match_tile_equals_brute_force_with_ties_and_exclusions(monkeypatch, seed, k):
    monkeypatch.setattr(products, "SLAB_ITEMS", 16)
    monkeypatch.setattr(products, "SLAB_SCORES", 100)
    rng = np.random.default_rng(seed)
    queries = rng.integers(-2, 3, (25, 3)) * 10.0 ** (seed * 2 - 4)
    items = rng.integers(-2, 3, (120, 3)) * rng.choice([1.0, 8.0], (120, 1))
    excluded_pairs = set(map(tuple, rng.integers(0, (30, 130), (400, 2)).tolist()))
    tile = make_tile(queries, items, excluded_pairs)

    expected = {}
    for q, row in enumerate(np.round(queries @ items.T, 9)):
        candidates = [
            i for i in np.flatnonzero(row > 0) if (q, i) not in excluded_pairs
        ]
        expected[q] = [i for _, i in sorted(zip(-row[candidates], candidates))][:k]
    actual = pa.Table.from_batches(
        products.match_tile(tile, MatchRule(0.0, k), len(items))
    ).to_pylist()
    assert {row["id"]: [rec["mid"] for rec in row["recs"]] for row in actual} == {
        q: mids for q, mids in expected.items() if mids
    }


def test_cosine_ignores_magnitude_and_uses_exclusive_threshold(spark):
    vectors = np.array([[1e200, 0], [1e-200, 1e-200], [0, 5], [0, 0], [3, -4]])
    edges_df = lists.explode_lists(
        factors.movie_lists(make_vector_df(spark, "mid", vectors))
    )
    cos_45 = 0.5**0.5
    assert_same_rows(
        edges_df,
        [(0, 1, cos_45, 1), (1, 0, cos_45, 1), (1, 2, cos_45, 2), (2, 1, cos_45, 1)],
    )


def test_user_lists_prune_low_norm_blocks(spark, block_loads):
    rng = np.random.default_rng(3)
    users = rng.normal(size=(200, 4))
    movies = rng.normal(size=(1_000, 4))
    movies *= rng.lognormal(0, 0.6, (1_000, 1))
    scores = users @ movies.T
    top_k = np.argsort(-scores, axis=1)[:, :5].tolist()
    expected = [
        (uid, mid, scores[uid, mid], i + 1)
        for uid, mids in enumerate(top_k)
        for i, mid in enumerate(mids)
    ]

    model = FactorModel(
        make_vector_df(spark, "uid", users), make_vector_df(spark, "mid", movies)
    )
    assert_same_rows(lists.explode_lists(factors.user_lists(model, k=5)), expected)
    assert sum(map(sum, block_loads)) < 0.3 * 200 * 20


def test_symmetric_block_pairs_are_multiplied_once(spark, block_loads):
    unit_vectors = normalize_rows(np.random.default_rng(4).normal(size=(600, 12)))
    cosines = unit_vectors @ unit_vectors.T
    expected = [
        (a, b, cosines[a, b]) for a, b in np.argwhere(cosines > 0.6).tolist() if a != b
    ]
    assert_same_rows(
        lists.explode_lists(
            factors.movie_lists(make_vector_df(spark, "mid", unit_vectors))
        ).drop("rank"),
        expected,
    )
    assert sum(map(sum, block_loads)) < 0.55 * 600 * 12
