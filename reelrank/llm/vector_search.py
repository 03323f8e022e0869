"""Exact top-k search by integer inner product, running MaxScore per shard and merging the results.

Each task searches one query block against the shards of one vector block. A query's pruning
threshold carries over between shards, and the task emits only its top hits for the whole block.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from reelrank.llm.frames import checkpoint_and_clean_shuffles
from reelrank.llm.kernels.max_score import IndexShard, search_shards
from reelrank.operators.ranking import top_k
from reelrank.session import group_by_block, get_parallelism

# Approximate maximum number of weights per block. A task holds one vector block and one query block.
BLOCK_WEIGHTS = 1 << 22

# Number of index shards per block, chosen so that a shard's postings fit in the CPU cache.
SHARDS_PER_BLOCK = 8


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null, NaN or infinite."""
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(scale * x.cast("double"))))


def search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own: bool = True,
    block_weights: int = BLOCK_WEIGHTS,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``(query_id, rank, vec_id, score)``.

    Inputs are ``(query_id, weights)`` and ``(vec_id, weights)`` with integer arrays. Ties are broken
    by ascending ``vec_id``. ``skip_own`` excludes the vector with the same id as the query.

    Rows with a null id, array or weight are dropped. Rows are deduplicated by id, keeping the
    greatest array. Shorter vectors are zero-padded, and scores are clamped to the int64 range.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, n_queries, query_dim = _prepare_vectors(queries, "query_id")
    vectors, n_vectors, vector_dim = _prepare_vectors(vectors, "vec_id")
    dim = max(query_dim, vector_dim, 1)
    n_query_blocks = max(math.ceil(n_queries * dim / block_weights), 1)
    min_vector_blocks = math.ceil(
        get_parallelism(vectors.sparkSession) / n_query_blocks
    )
    n_vector_blocks = max(math.ceil(n_vectors * dim / block_weights), min_vector_blocks)

    def search_block(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        n_shards = math.ceil(len(vector_block) * dim * SHARDS_PER_BLOCK / block_weights)
        bounds = np.unique(np.linspace(0, len(vector_block), n_shards + 1, dtype=int))
        chunks = (vector_block[start:end] for start, end in pairwise(bounds))
        shards = (
            IndexShard(chunk["id"].to_numpy(), _to_padded_matrix(chunk["weights"], dim))
            for chunk in chunks
        )
        top_hits = search_shards(
            shards, _to_padded_matrix(query_block["weights"], dim), k + skip_own
        )
        results = [np.empty((3, 0), np.int64)]
        for query_id, (ids, scores) in zip(query_block["id"].to_numpy(), top_hits):
            hits = np.stack([np.full(len(ids), query_id), ids, scores])
            results.append(hits[:, ids != query_id] if skip_own else hits)
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    n_tiles = n_query_blocks * n_vector_blocks
    query_tiles = group_by_block(
        _assign_tiles(queries, n_query_blocks, n_vector_blocks, n_vector_blocks, 1),
        n_tiles,
    )
    vector_tiles = group_by_block(
        _assign_tiles(vectors, n_vector_blocks, 1, n_query_blocks, n_vector_blocks),
        n_tiles,
    )
    tiles = query_tiles.cogroup(vector_tiles)
    hits = tiles.applyInArrow(search_block, "query_id long, vec_id long, score long")
    ranked = top_k(hits, ["query_id"], k, [desc("score"), "vec_id"])
    return ranked.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(df: DataFrame, id_column: str) -> tuple[DataFrame, int, int]:
    """Return ``(id, weights)`` deduplicated by id, its row count and the maximum array length."""
    df = df.select(
        col(id_column).cast("long").alias("id"), col("weights").cast("array<long>")
    )
    valid_vectors = df.filter(col("id").isNotNull() & forall("weights", isnotnull))
    deduplicated = checkpoint_and_clean_shuffles(
        valid_vectors.groupBy("id").agg(F.max("weights").alias("weights"))
    )
    count, dim = deduplicated.agg(F.count("*"), F.max(size("weights"))).first()
    return deduplicated, count, dim or 0


def _assign_tiles(
    df: DataFrame, n_blocks: int, stride: int, n_other_blocks: int, other_stride: int
) -> DataFrame:
    """Hash rows into ``n_blocks`` blocks and replicate each to one tile per block of the other side."""
    first_tile = pmod(xxhash64("id"), n_blocks).cast("int") * stride
    tiles = sequence(
        first_tile, first_tile + (n_other_blocks - 1) * other_stride, lit(other_stride)
    )
    return df.withColumn("block", explode(tiles))


def _to_padded_matrix(arrays: pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert the arrays to a zero-padded matrix with one row per array."""
    matrix = np.zeros((len(arrays), dim), np.int64)
    matrix[np.arange(dim) < pc.list_value_length(arrays).to_numpy()[:, None]] = (
        pc.list_flatten(arrays)
    )
    return matrix
