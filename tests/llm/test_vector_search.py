"""Tests for MaxScore vector search against brute-force scoring of every pair."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest

from reelrank.llm import queries, vector_search
from reelrank.llm.kernels.max_score import IndexShard, search_shards
from reelrank.llm.queries_sql import NEAREST_EMBEDDINGS_SQL
from tests.comparison import assert_same_rows


def brute_force_top_k(
    query: list[int], vectors: dict[int, list[int]], k: int
) -> list[tuple[int, int]]:
    scores = {
        vec_id: sum(a * b for a, b in zip(query, vector))
        for vec_id, vector in vectors.items()
    }
    return sorted(scores.items(), key=lambda hit: (-hit[1], hit[0]))[:k]


@pytest.mark.parametrize(
    ("low", "high"), [(-1, 2), (-100, 100), (-9, 0), (0, 5), (-(2**29), 2**29)]
)
@pytest.mark.parametrize("n_rows", [3, 400])
def test_shard_search_matches_brute_force_across_ties_signs_and_sizes(
    low, high, n_rows
):
    rng = np.random.default_rng(n_rows)
    ids = rng.permutation(n_rows)
    vectors = rng.integers(low, high, (n_rows, 12))
    shard = IndexShard(ids, vectors)
    vectors_by_id = dict(zip(ids.tolist(), vectors.tolist()))
    for query in [np.zeros(12, np.int64), *vectors[:10], *-vectors[:10]]:
        assert list(zip(*shard.search(query, 5))) == brute_force_top_k(
            query.tolist(), vectors_by_id, 5
        )


@pytest.mark.parametrize(
    ("low", "high"), [(-1, 2), (-9, 0), (-(2**25), 2**25), (-(2**29), 2**29)]
)
def test_threshold_propagation_across_shards_preserves_ties(low, high):
    rng = np.random.default_rng(3)
    ids = rng.permutation(300)
    vectors = rng.integers(low, high, (300, 12))
    split_indices = [2, 3, 100, 200]
    query_vectors = np.vstack([np.zeros(12, np.int64), vectors[:10], -vectors[:10]])
    actual = search_shards(
        map(IndexShard, np.split(ids, split_indices), np.split(vectors, split_indices)),
        query_vectors,
        5,
    )
    vectors_by_id = dict(zip(ids.tolist(), vectors.tolist()))
    assert [list(zip(*hits)) for hits in actual] == [
        brute_force_top_k(query, vectors_by_id, 5) for query in query_vectors.tolist()
    ]


def test_prunes_shard_with_upper_bound_below_threshold():
    vectors = np.random.default_rng(4).integers(-9, 10, (200, 8))
    high_norm_shard = IndexShard(np.arange(200), 100 * vectors)
    low_norm_shard = IndexShard(np.arange(200, 400), vectors)
    search_shards([high_norm_shard, low_norm_shard], vectors[:20], 5)
    assert high_norm_shard.n_read > 0 and low_norm_shard.n_read == 0


def test_non_essential_terms_are_probed_without_full_scan():
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(5_000, 40)) * 200 / np.arange(1, 41)).astype(np.int64)
    shard = IndexShard(np.arange(len(vectors)), vectors)
    for query in vectors[:20]:
        shard.search(query, 5)
    assert shard.n_read < 0.25 * 20 * vectors.size


def test_score_saturates_on_int64_overflow():
    shard = IndexShard(np.arange(2), np.array([[2**62, 1], [1, 1]]))
    assert list(zip(*shard.search(np.array([8, 1]), 2))) == [(0, 2**63 - 1), (1, 9)]


@pytest.mark.parametrize("block_weights", [60, vector_search.BLOCK_WEIGHTS])
def test_handles_edge_case_rows_across_block_sizes(spark, block_weights):
    rng = np.random.default_rng(2)
    valid_vectors = dict(enumerate((rng.integers(-3, 4, (50, 4)) / 256).tolist(), -5))
    valid_vectors |= {50: [], 51: [-0.001], 2**40: [0.5] * 6}
    invalid_rows = [
        (60, None),
        (61, [1.0, None]),
        (62, [math.nan]),
        (63, [1.0, -math.inf]),
        (None, [9.0]),
    ]
    df = spark.createDataFrame(
        [*valid_vectors.items(), (0, valid_vectors[0]), *invalid_rows],
        "vec_id long, v array<double>",
    )
    vectors = df.withColumns(
        {"weights": vector_search.quantize("v"), "id": df.v, "block": df.v}
    )
    actual = vector_search.search(
        vectors.withColumnRenamed("vec_id", "query_id"), vectors, 3, True, block_weights
    )

    weights = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in valid_vectors.items()
    }
    expected = [
        (query_id, rank, *hit)
        for query_id, query in weights.items()
        for rank, hit in enumerate(
            brute_force_top_k(
                query, {i: v for i, v in weights.items() if i != query_id}, 3
            ),
            1,
        )
    ]
    assert_same_rows(actual, expected)


def test_empty_queries_or_vectors_return_no_rows(spark):
    df = spark.createDataFrame(
        [(1, 1, [1])], "query_id long, vec_id long, weights array<long>"
    )
    assert vector_search.search(df, df.limit(0), 5).collect() == []
    assert vector_search.search(df.limit(0), df, 5).collect() == []
    assert_same_rows(vector_search.search(df, df, 5, skip_own=False), [(1, 1, 1, 1)])


def test_nearest_embeddings_query_on_sample_data(spark, sample_dir):
    table = duckdb.read_parquet(f"{sample_dir}/embeddings.parquet")
    expected = table.query("embeddings", NEAREST_EMBEDDINGS_SQL).to_arrow_table()
    actual = queries.nearest_embeddings(spark, sample_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
