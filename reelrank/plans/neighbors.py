"""Jobs that analyze and refresh the stored similar-movie lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_append, col, explode

from reelrank.operators import factors, graph
from reelrank.operators.live import LiveSettings, filter_similarity_edges
from reelrank.sources.site import DataDir, Site
from reelrank.sources.store import Store


def neighbor_edges(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Publish the neighbor lists as ranked ``neighbor_edges``, flagging reciprocal edges as ``mutual``."""
    edges = graph.build_neighbor_edges(Site(spark, data_dir).neighbor_lists())
    return Store(spark, out_dir).publish("neighbor_edges", edges)


def neighbor_lists_refresh(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Recompute the neighbor lists from the stored movie factors, and report how each one changes.

    Publishes ``movie_lists`` and the returned ``list_changes``.
    """
    site = Site(spark, data_dir)
    store = Store(spark, out_dir)
    old_lists = site.neighbor_lists()
    movie_factors = site.table("movie_factors")
    new_lists = store.publish("movie_lists", factors.movie_lists(movie_factors))
    movie_ids = (
        movie_factors.select("mid").union(old_lists.select("src_mid")).distinct()
    )
    changes = graph.compare_lists(old_lists, new_lists).withColumnRenamed(
        "src_mid", "mid"
    )
    report = movie_ids.join(changes, "mid", "left").fillna(
        0, ["n_old", "n_new", "n_shared"]
    )
    return store.publish("list_changes", report)


def neighbor_components(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the similarity graph's connected components, which live recommendations never cross."""
    neighbors = Site(spark, data_dir).neighbor_lists()
    vertex_id = explode(array_append("recs.mid", col("src_mid"))).alias("mid")
    edges = (
        filter_similarity_edges(neighbors, LiveSettings())
        .select("mid", "rated_mid")
        .toDF("a", "b")
    )
    return graph.connected_components(neighbors.select(vertex_id).distinct(), edges)
