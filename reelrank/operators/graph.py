"""Graph operations on movie similarity lists."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from reelrank.functions.scores import rounded
from reelrank.operators import lists
from reelrank.operators.joins import attach
from reelrank.sources.scratch import materialize


def build_neighbor_edges(neighbors: DataFrame) -> DataFrame:
    """Return one ``(src_mid, mid, score, rank, mutual)`` edge per list entry."""
    edges = lists.explode_lists(neighbors)
    reverse_edges = edges.select("mid", "src_mid", lit(True)).toDF(
        "src_mid", "mid", "mutual"
    )
    return edges.join(reverse_edges, ["src_mid", "mid"], "left").fillna(
        {"mutual": False}
    )


def compare_lists(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return both list lengths, the overlap count and each top movie per ``src_mid`` with entries."""
    null_score = lit(None).cast("double")
    entries = (
        lists.explode_lists(old)
        .select("src_mid", "mid", col("score").alias("old"), null_score.alias("new"))
        .union(lists.explode_lists(new).select("src_mid", "mid", null_score, "score"))
    )
    pairs = entries.groupBy("src_mid", "mid").agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )

    def get_top_movie(score_column: str) -> Column:
        return min_by(
            "mid",
            when(col(score_column).isNotNull(), struct(-rounded(score_column), "mid")),
        )

    return pairs.groupBy("src_mid").agg(
        count("old").alias("n_old"),
        count("new").alias("n_new"),
        count(col("old") + col("new")).alias("n_shared"),
        get_top_movie("old").alias("old_best"),
        get_top_movie("new").alias("new_best"),
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(mid, island_id, island_size)`` for distinct ``mid`` nodes and undirected ``(a, b)`` edges.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). Each iteration points every node
    at its minimum-hash neighbor (or itself), relabels it by following three hops, and drops edges
    within a label. This removes a constant fraction of the nodes, so even a long chain converges in
    few iterations, each cheaper than the last.
    """
    label_maps: list[DataFrame] = []
    edges = materialize(_deduplicate_edges(edges))
    while not edges.isEmpty():
        parents = _find_min_hash_neighbor(edges, seed=len(label_maps))
        label_map = materialize(
            _compose_labels(_compose_labels(parents, parents), parents)
        )
        relabeled = attach(
            attach(edges, label_map.toDF("a", "new_a"), "a"),
            label_map.toDF("b", "new_b"),
            "b",
        )
        edges = materialize(
            _deduplicate_edges(relabeled.select("new_a", "new_b").toDF("a", "b"))
        )
        label_maps.append(label_map)

    # Compose in reverse so that the smaller mappings from later iterations are joined first.
    identity_map = nodes.select("mid", "mid").toDF("node", "name")
    labels = materialize(
        reduce(
            lambda acc, label_map: _compose_labels(label_map, acc),
            [*label_maps[::-1], identity_map],
        )
    )
    components = labels.groupBy("name").agg(
        F.min("node").alias("island_id"), count("*").alias("island_size")
    )
    return attach(labels, components, "name").select(
        col("node").alias("mid"), "island_id", "island_size"
    )


def _compose_labels(labels: DataFrame, next_labels: DataFrame) -> DataFrame:
    """Compose two ``(node, name)`` mappings. Labels with no match in ``next_labels`` are unchanged."""
    joined = attach(labels, next_labels.toDF("name", "next_name"), "name", "left")
    return joined.select("node", coalesce("next_name", "name").alias("name"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _find_min_hash_neighbor(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(node, name)``, mapping each edge endpoint to its minimum-hash neighbor, itself included."""

    def hash_node(node_column: str) -> Column:
        return xxhash64(lit(seed), node_column)

    min_endpoint = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("name")
    )
    return candidates.groupBy("node").agg(
        min_by("name", hash_node("name")).alias("name")
    )
