"""Connected components under a pairwise predicate, without materializing all pairs in a group.

Only connectivity is needed, so a task emits at most one edge per document. A group that is too
large for one tile is split into blocks, and each block is compared with the group's most central
member. Members connected to it are transitively connected and need no further comparison. Only the
unmatched members are then compared with the rest of the group, block by block, so that no edge is
missed. If many are unmatched, the caller may first split the group's members into finer groups.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from reelrank.functions.arrays import find_runs
from reelrank.llm.frames import checkpoint_and_clean_shuffles
from reelrank.llm.kernels.forests import (
    PairPredicate,
    link_within_tiles,
    union_components,
)
from reelrank.operators.graph import connected_components
from reelrank.operators.joins import attach, semi_join
from reelrank.session import repartition_for_fanout

LINKS_PER_TASK = 1_000_000
ROWS_PER_STEP = 4_096

# Builds the pair predicate for the rows of one or more tiles.
Matcher = Callable[[pa.Table], PairPredicate]

# Maps a DataFrame of ``doc_id`` to members of new groups. Every matching pair must share a group.
Regrouper = Callable[[DataFrame], DataFrame]


def find_spanning_edges(
    members: DataFrame, matcher: Matcher, regroup: Regrouper | None = None
) -> DataFrame:
    """Return ``(a, b)`` edges with the same connectivity as all matching pairs within the groups.

    ``members`` has ``group``, ``doc_id``, ``centrality``, ``load`` (the row's fraction of a tile's
    capacity), ``group_load`` (the group's total load) and any columns the matcher reads. ``regroup``
    receives the documents of all groups whose unmatched members exceed one tile.
    """
    members = members.withColumn("block", _hash_block_id("group_load"))
    oversized = members.filter(col("group_load") > 1)
    most_central = max_by(struct(*members.columns), struct("centrality", "doc_id"))
    leaders = (
        oversized.groupBy("group").agg(most_central.alias("leader")).select("leader.*")
    )
    guests = leaders.withColumn("block", _explode_block_ids("group_load"))
    first_pass = checkpoint_and_clean_shuffles(
        _link_tiles(members, guests, ["group", "block"], matcher, across_only=False)
    )

    edges = _drop_self_loops(first_pass)
    unmatched = first_pass.filter("is_loose").select("group", col("a").alias("doc_id"))
    if unmatched.isEmpty():
        return edges

    unmatched = checkpoint_and_clean_shuffles(
        oversized.join(unmatched, ["group", "doc_id"], "left_semi")
    )
    loads = checkpoint_and_clean_shuffles(
        unmatched.groupBy("group").agg(F.sum("load").alias("loose_load"))
    )
    exceeds_tile = col("loose_load") > 1
    if regroup and not loads.filter(exceeds_tile).isEmpty():
        regroup_ids = checkpoint_and_clean_shuffles(
            semi_join(oversized, loads.filter(exceeds_tile), "group")
            .select("doc_id")
            .distinct()
        )
        edges = edges.union(find_spanning_edges(regroup(regroup_ids), matcher))
        loads = loads.filter(~exceeds_tile)
    return edges.union(_link_unmatched_members(oversized, unmatched, loads, matcher))


def components(edges: DataFrame) -> DataFrame:
    """Return ``(doc_id, component_id)`` for each linked document, labeled by the minimum reachable id.

    Each task first contracts a bounded partition of the edges into star graphs. If there are multiple
    partitions, their stars are then merged by distributed contraction.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        endpoints = [np.stack([batch["a"], batch["b"]]) for batch in batches]
        if endpoints:
            ids, (left, right) = np.unique(np.hstack(endpoints), return_inverse=True)
            yield pa.record_batch(
                {"a": ids, "b": ids[union_components(np.arange(len(ids)), left, right)]}
            )

    edges = checkpoint_and_clean_shuffles(edges.distinct())
    n_tasks = max(math.ceil(edges.count() / LINKS_PER_TASK), 1)
    partitioned_edges = edges.repartitionById(n_tasks, F.hash("a"))
    stars = checkpoint_and_clean_shuffles(
        partitioned_edges.mapInArrow(contract_partition, "a long, b long")
    )
    if n_tasks > 1:
        nodes = stars.select(col("a").alias("mid")).distinct()
        stars = checkpoint_and_clean_shuffles(
            connected_components(nodes, stars).select("mid", "island_id")
        )
    return stars.toDF("doc_id", "component_id")


def _link_unmatched_members(
    members: DataFrame, unmatched: DataFrame, loads: DataFrame, matcher: Matcher
) -> DataFrame:
    """Compare the unmatched members of the groups in ``loads`` with every block except their own."""
    hosts = attach(members, loads, "group").withColumn(
        "part", _explode_block_ids("loose_load")
    )
    guests = attach(unmatched, loads, "group").withColumn(
        "part", _hash_block_id("loose_load")
    )
    guests = guests.withColumn("block", _explode_block_ids("group_load"))
    cross_block = guests.filter(col("block") != _hash_block_id("group_load"))
    return _drop_self_loops(
        _link_tiles(
            hosts, cross_block, ["group", "block", "part"], matcher, across_only=True
        )
    )


def _drop_self_loops(found: DataFrame) -> DataFrame:
    return found.filter(col("a") != col("b")).select("a", "b")


def _hash_block_id(load: str) -> Column:
    return pmod(xxhash64("doc_id", lit(load)), ceil(load))


def _explode_block_ids(load: str) -> Column:
    return explode(sequence(lit(0), ceil(load) - 1))


def _link_tiles(
    hosts: DataFrame,
    guests: DataFrame,
    keys: list[str],
    matcher: Matcher,
    across_only: bool,
) -> DataFrame:
    """Return ``(group, a, b, is_loose)`` edges from each row to its component's root within the tile.

    ``is_loose`` flags rows of oversized groups that are not connected to any row from ``guests``.
    Self-loops are emitted only for those rows.
    """

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_tile(batches):
            ids = rows["doc_id"].to_numpy()
            is_guest = rows["is_guest"].to_numpy()
            sides = is_guest if across_only else None
            roots = link_within_tiles(rows["tile"].to_numpy(), matcher(rows), sides)
            is_unmatched = (rows["group_load"].to_numpy() > 1) & ~np.isin(
                roots, roots[is_guest]
            )
            edges = {
                "group": rows["group"].to_numpy(),
                "a": ids,
                "b": ids[roots],
                "is_loose": is_unmatched,
            }
            yield pa.record_batch(edges).filter(is_unmatched | (ids != ids[roots]))

    rows = hosts.withColumn("is_guest", lit(False)).unionByName(
        guests.withColumn("is_guest", lit(True))
    )
    rows = rows.withColumn("tile", xxhash64(*keys)).drop(
        *keys[1:], "load", "centrality"
    )
    tiles = repartition_for_fanout(rows, "tile").sortWithinPartitions("tile", "doc_id")
    return tiles.mapInArrow(
        link_partition, "group long, a long, b long, is_loose boolean"
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch input sorted by tile so that no tile is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_STEP):
            chunk = batch.slice(start, ROWS_PER_STEP)
            rows = pa.Table.from_batches([*pending, chunk])
            last_tile_start = find_runs(rows["tile"].to_numpy())[0][-1]
            pending = rows[last_tile_start:].to_batches()
            if last_tile_start:
                yield rows[:last_tile_start]
    if pending:
        yield pa.Table.from_batches(pending)
