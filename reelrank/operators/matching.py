"""Vector similarity search using block matrix multiplication.

Items are partitioned into blocks of bounded size. A *tile* is one block plus a subset of the queries
that probe it, and is multiplied in a single task. Spark shuffles vectors rather than candidate pairs:
only matching pairs become rows. A query probes only the blocks that can affect its result.
"""

from __future__ import annotations

from functools import partial
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from reelrank import schemas
from reelrank.functions.arrays import to_matrix, normalize_rows
from reelrank.functions.products import (
    EXCLUDED,
    ITEM,
    NORM_MARGIN,
    CHUNK_SCHEMA,
    QUERY,
    MatchRule,
    best_entries,
    join_pieces,
    match_tiles,
    pages_to_chunks,
)
from reelrank.functions.scores import TIE_MARGIN, dot, hash_bucket, lookup_literal
from reelrank.operators import lists
from reelrank.operators.joins import attach
from reelrank.operators.ranking import add_global_row_number, top_k
from reelrank.session import MAX_BLOCK_TASKS, run_concurrently, get_parallelism
from reelrank.sources.scratch import materialize

# Each task holds one block in memory (31 MB of 60-factor vectors) and streams its queries.
BLOCK_ROWS = 65_536

# Minimum number of queries that justifies the overhead of a separate task.
MIN_TILE_QUERIES = 256

# Each tile needs a copy of its block. To limit replication, tiles grow in size rather than number
# once each core has TILES_PER_CORE of them, up to MAX_QUERIES_PER_ITEM queries per item.
TILES_PER_CORE = 8
MAX_QUERIES_PER_ITEM = 8

# A task that builds complete lists sorts about this many entries (1 GB), spilling to disk if needed.
ENTRIES_PER_TASK = 2**26

# Shuffle size of one match.
MATCH_BYTES = 24

# Approximate sample size for estimating list length. The estimate affects the plan, never the result.
ESTIMATE_SAMPLE_SIZE = 1_000

LIST_SCHEMA = f"id bigint, first_rank int, recs {schemas.RECS}"


def match_vectors(
    queries: DataFrame,
    items: DataFrame,
    rule: MatchRule,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return each query's top items by dot product as packed lists ``(id, first_rank, recs)``.

    Both inputs have columns ``(id, features)``. The distinct ``(id, item_id)`` pairs in ``excluded``
    are removed before the lists are truncated; each is sent only to the tile that computes its score.

    Blocks are ordered by descending vector norm, and all queries probe the first. A dot product is
    bounded by the product of the norms, so the ``k``-th score in that block can prune later blocks.
    """
    n_queries, n_items = run_concurrently(
        items.sparkSession, queries.count, items.count
    )
    initial_probes = queries.withColumn("block", lit(0))
    if n_items <= BLOCK_ROWS:
        exclusions = None if excluded is None else excluded.withColumn("block", lit(0))
        return _multiply(
            initial_probes,
            items.withColumn("block", lit(0)),
            [n_queries],
            rule,
            exclusions,
        )

    with_norms = items.withColumn("length", sqrt(dot("features", "features")))
    numbered = add_global_row_number(with_norms, [desc("length"), "id"], "row_no")
    blocks = numbered.withColumn("block", floor((col("row_no") - 1) / BLOCK_ROWS))
    item_blocks = blocks.select(col("id").alias("item_id"), "block")
    exclusions = (
        None
        if excluded is None
        else materialize(attach(excluded, item_blocks, "item_id"))
    )

    initial_matches = materialize(
        _multiply(initial_probes, blocks, [n_queries], rule, exclusions)
    )
    probes = _find_remaining_probes(
        queries, lists.explode_lists(initial_matches), blocks, rule
    )
    counts = dict(probes.groupBy("block").count().collect())
    probes_per_block = [
        counts.get(block, 0) for block in range(max(counts, default=0) + 1)
    ]
    matches = initial_matches.union(
        _multiply(probes, blocks, probes_per_block, rule, exclusions)
    )
    if rule.k is None or rule.k * len(probes_per_block) > lists.PAGE_SIZE:
        return _merge_top_k(lists.explode_lists(matches), rule.k)
    # All of a query's lists fit in one page, so merge them without exploding to one row per entry.
    merged = (
        matches.repartition("id")
        .groupBy("id")
        .agg(flatten(collect_list("recs")).alias("recs"))
    )
    return merged.mapInArrow(partial(best_entries, k=rule.k), LIST_SCHEMA)


def self_match_vectors(
    vectors: DataFrame, threshold: float, k: int | None = None
) -> DataFrame:
    """Return packed lists of each vector's neighbors with cosine similarity above the threshold.

    Each pair of distinct blocks is compared once, and its matches are emitted in both directions. If
    shuffling matches would cost more than replicating vectors, each list is built in a single task instead.
    """
    n_vectors = vectors.count()
    n_blocks = max(1, ceil(n_vectors / BLOCK_ROWS))
    blocks = vectors.withColumn("block", hash_bucket(n_blocks, "id"))
    if n_blocks == 1:
        return _multiply(
            blocks, blocks, [n_vectors], MatchRule(threshold, k, cosine=True)
        )

    list_length, vector_bytes = _estimate_match_size(vectors, n_vectors, threshold)
    n_entries = n_vectors * min(list_length, n_blocks * (k or BLOCK_ROWS))
    n_cores = get_parallelism(vectors.sparkSession)
    n_waves = max(1, ceil(n_entries / ENTRIES_PER_TASK / n_cores))
    n_groups = min(
        n_waves * n_cores, ceil(n_vectors / MIN_TILE_QUERIES), MAX_BLOCK_TASKS
    )
    if list_length * MATCH_BYTES > (n_groups + n_blocks) * vector_bytes:
        return _match_by_query_group(
            blocks, n_blocks, n_groups, MatchRule(threshold, k, cosine=True)
        )

    probes = blocks.withColumn("block", explode(sequence("block", lit(n_blocks - 1))))
    probes_per_block = [
        ceil(n_vectors * (block + 1) / n_blocks) for block in range(n_blocks)
    ]
    matches = lists.explode_lists(
        _multiply(probes, blocks, probes_per_block, MatchRule(threshold, cosine=True))
    )
    pairs = array(
        struct("id", "mid"), struct(col("mid").alias("id"), col("id").alias("mid"))
    )
    n_directions = when(
        hash_bucket(n_blocks, "id") == hash_bucket(n_blocks, "mid"), 1
    ).otherwise(2)
    return _merge_top_k(
        matches.select(inline(F.slice(pairs, 1, n_directions)), "score"), k
    )


def _estimate_match_size(
    vectors: DataFrame, n_vectors: int, threshold: float
) -> tuple[float, int]:
    """Return the estimated number of matches per vector and the size of one vector in bytes."""
    sample = vectors.filter(
        hash_bucket(ceil(n_vectors / ESTIMATE_SAMPLE_SIZE), "id") == 0
    )
    features = (
        sample.select("features").limit(2 * ESTIMATE_SAMPLE_SIZE).toArrow()["features"]
    )
    if len(features) < 2:
        return 0.0, 0
    unit_vectors = normalize_rows(to_matrix(features).astype(np.float64))
    cosines = (unit_vectors @ unit_vectors.T)[np.triu_indices(len(unit_vectors), 1)]
    return float(np.mean(cosines > threshold)) * n_vectors, unit_vectors[0].nbytes


def _match_by_query_group(
    blocks: DataFrame, n_blocks: int, n_groups: int, rule: MatchRule
) -> DataFrame:
    """Match each query group against all blocks in a single task to avoid shuffling matches."""
    _validate_rule(rule)

    def assign_tiles(role: int, group: Column, block: Column) -> DataFrame:
        return blocks.select(
            group.alias("group"), block.alias("block"), "id", "features"
        ).select(
            col("group").cast("int"),
            (col("group").cast("bigint") * n_blocks + col("block")).alias("tile"),
            lit(role).alias("role"),
            col("id").cast("bigint"),
            col("features").cast("array<double>"),
            lit(rule.floor).alias("floor"),
            lit(0).cast("bigint").alias("item_id"),
        )

    all_groups, all_blocks = (
        explode(sequence(lit(0), lit(n - 1))) for n in (n_groups, n_blocks)
    )
    items = assign_tiles(ITEM, all_groups, col("block"))
    queries = assign_tiles(QUERY, hash_bucket(n_groups, "id"), all_blocks)
    tiles = _sort_by_tile(items.union(queries).repartitionById(n_groups, "group"))
    page_size = lists.PAGE_SIZE
    chunks = tiles.mapInArrow(
        lambda batches: pages_to_chunks(match_tiles(batches, rule, page_size)),
        CHUNK_SCHEMA,
    )
    merge_chunks = partial(join_pieces, k=rule.k, page_size=page_size)
    return chunks.sortWithinPartitions("id").mapInArrow(merge_chunks, LIST_SCHEMA)


def _find_remaining_probes(
    queries: DataFrame, matches: DataFrame, blocks: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return ``(id, features, floor, block)`` for later blocks that could score above a query's ``floor``."""
    max_norms = lit(
        np.array([norm for _, norm in blocks.groupBy("block").max("length").collect()])
    )
    norm_bound = greatest(sqrt(dot("features", "features")) * NORM_MARGIN, lit(1e-200))
    min_tie_score = col("score") - F.abs("score") * (NORM_MARGIN - 1) - TIE_MARGIN
    cutoffs = matches.filter(col("rank") == lit(rule.k)).select(
        "id", min_tie_score.alias("floor")
    )
    with_cutoffs = queries.join(cutoffs, "id", "left").withColumn(
        "floor", greatest("floor", lit(rule.floor))
    )
    # Bind the minimum norm to a lambda variable so it is evaluated once per query, not once per block.
    n_probes = transform(
        array(col("floor") / norm_bound),
        lambda min_norm: size(F.filter(max_norms, lambda x: x > min_norm)),
    )[0]
    active_queries = materialize(
        with_cutoffs.withColumn("last_block", n_probes - 1).filter(
            col("last_block") > 0
        )
    )
    return active_queries.withColumn("block", explode(sequence(lit(1), "last_block")))


def _multiply(
    visits: DataFrame,
    items: DataFrame,
    loads: list[int],
    rule: MatchRule,
    barred: DataFrame | None = None,
) -> DataFrame:
    """Return a packed list of matches for each probe in ``visits``, excluding the pairs in ``barred``.

    All input DataFrames need a ``block`` column. ``loads`` holds the number of probes per block.
    """
    _validate_rule(rule)
    queries_per_core = ceil(sum(loads) / get_parallelism(items.sparkSession))
    max_queries = min(
        max(BLOCK_ROWS, queries_per_core // TILES_PER_CORE),
        MAX_QUERIES_PER_ITEM * BLOCK_ROWS,
    )
    queries_per_tile = min(max_queries, max(MIN_TILE_QUERIES, queries_per_core))
    tiles_per_block = np.array(
        [ceil(n_probes / queries_per_tile) for n_probes in loads]
    )
    first_tile = lookup_literal(
        np.cumsum(tiles_per_block) - tiles_per_block, col("block")
    )
    n_tiles = lookup_literal(tiles_per_block, col("block"))

    def assign_tiles(df: DataFrame, role: int) -> DataFrame:
        tile_id = first_tile + hash_bucket(n_tiles, "id")
        all_tiles = sequence(first_tile, first_tile + n_tiles - 1)
        # Default to empty arrays: long runs of null arrays are very slow to convert to Arrow.
        defaults = {
            "features": array(),
            "floor": lit(rule.floor),
            "item_id": lit(0).cast("bigint"),
        }
        df = df.withColumns(
            {name: value for name, value in defaults.items() if name not in df.columns}
        )
        assigned = df.filter(n_tiles > 0).withColumn(
            "tile", explode(all_tiles) if role == ITEM else tile_id
        )
        tile = col("tile").cast("int")
        features = col("features").cast("array<double>")
        return assigned.select(
            tile, lit(role).alias("role"), "id", features, "floor", "item_id"
        )

    tile_rows = assign_tiles(items, ITEM).union(assign_tiles(visits, QUERY))
    if barred is not None:
        tile_rows = tile_rows.union(assign_tiles(barred, EXCLUDED))
    tiles = tile_rows.repartitionById(
        min(max(int(tiles_per_block.sum()), 1), MAX_BLOCK_TASKS), "tile"
    )
    multiply = partial(match_tiles, rule=rule, page_size=lists.PAGE_SIZE)
    return _sort_by_tile(tiles).mapInArrow(multiply, LIST_SCHEMA)


def _validate_rule(rule: MatchRule) -> None:
    if rule.k is not None and rule.k < 1:
        raise ValueError("k must be at least 1")


def _sort_by_tile(df: DataFrame) -> DataFrame:
    return df.sortWithinPartitions("tile", col("role") != ITEM, "id", desc("role"))


def _merge_top_k(matches: DataFrame, k: int | None) -> DataFrame:
    return lists.pack(top_k(matches.select("id", "mid", "score"), ["id"], k), "id")
