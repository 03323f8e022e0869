"""The movie catalog, its tags and the details shown with each recommendation.

The document schema requires a movie's tags in a single value. Tags are always deduplicated on
``(mid, tag)`` first, so the rows of a heavily tagged movie are distributed across the cluster and
only its distinct tags are aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    lit,
    sort_array,
    struct,
    substring,
    when,
)

from reelrank.operators import charts, lists
from reelrank.operators.gathering import concat_by_request, concat_in_order
from reelrank.operators.joins import attach, semi_join
from reelrank.operators.ranking import top_k

TAG_SEPARATOR = "|"


def get_latest_movies(parsed_movies: DataFrame) -> DataFrame:
    """Deduplicate parsed movie lines by ``mid``, keeping the highest ``line_id``."""
    return top_k(parsed_movies, ["mid"], 1, [desc("line_id")]).drop("line_id", "rank")


def upsert_movies(movies: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert full movie records by id. ``status`` is ``kept``, ``replaced`` or ``inserted``."""
    unchanged = movies.join(updates, "mid", "left_anti").withColumn(
        "status", lit("kept")
    )
    existing_ids = movies.select("mid", lit("replaced").alias("status"))
    return unchanged.unionByName(
        updates.join(existing_ids, "mid", "left").fillna({"status": "inserted"})
    )


def distinct_tags(tags: DataFrame) -> DataFrame:
    """Return distinct ``(mid, tag)`` pairs. Tags are compared exactly, and empty strings are kept."""
    return tags.filter(col("tag").isNotNull()).select("mid", "tag").distinct()


def tag_lists(tags: DataFrame) -> DataFrame:
    """Return ``(mid, tags)`` with each tagged movie's distinct tags as a sorted array."""
    tag_arrays = distinct_tags(tags).withColumn("tags", array("tag"))
    return concat_in_order(
        tag_arrays, "mid", "tags", order="tag", order_range=substring("tag", 1, 3)
    )


def movies_with_tags(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Build search documents: each movie with its concatenated ``tags`` (null if untagged) and ``n_tags``."""
    tag_columns = {
        "tags": array_join("tags", TAG_SEPARATOR),
        "n_tags": _array_size_or_zero("tags"),
    }
    return movies.join(tag_lists(tags), "mid", "left").withColumns(tag_columns)


def append_document_tags(documents: DataFrame, new_tags: DataFrame) -> DataFrame:
    """Append ``(request_id, mid, tag)`` rows to the documents' ``tags`` in order, keeping duplicates.

    ``n_added`` counts the appended tags.
    """
    added_tags = concat_by_request(
        new_tags.withColumn("added", array("tag")), "mid", "added"
    )
    combined_tags = when(
        col("added").isNotNull(), concat_ws(TAG_SEPARATOR, "tags", "added")
    )
    tag_columns = {
        "tags": coalesce(combined_tags, "tags"),
        "n_added": _array_size_or_zero("added"),
    }
    return (
        documents.join(added_tags, "mid", "left").withColumns(tag_columns).drop("added")
    )


def with_average_score(df: DataFrame, averages: DataFrame) -> DataFrame:
    """Add each movie's ``avg_score``, defaulting to 0 for unrated movies."""
    joined = df.join(averages.select("mid", "avg_score"), "mid", "left")
    return joined.withColumn("avg_score", coalesce("avg_score", lit(0.0)))


def with_details(df: DataFrame, movies: DataFrame, averages: DataFrame) -> DataFrame:
    """Add ``title`` and ``avg_score``. Movies not in the catalog are dropped without renumbering ranks."""
    return attach(
        df, with_average_score(movies.select("mid", "title"), averages), "mid"
    )


def movie_pages(
    movies: DataFrame,
    ratings: DataFrame,
    tags: DataFrame,
    neighbors: DataFrame,
    n_similar: int,
) -> DataFrame:
    """Return each movie with ``avg_score``, ``tags`` and its nearest neighbors, filtered to the catalog."""
    nearest_neighbors = semi_join(
        lists.explode_lists(lists.truncate_lists(neighbors, n_similar)), movies, "mid"
    )
    ranked_mids = sort_array(collect_list(struct("rank", "mid")))["mid"]
    similar_movies = nearest_neighbors.groupBy("src_mid").agg(
        ranked_mids.alias("similar_mids")
    )
    return (
        with_average_score(movies, charts.average_scores(charts.tally(ratings)))
        .join(tag_lists(tags), "mid", "left")
        .join(similar_movies.withColumnRenamed("src_mid", "mid"), "mid", "left")
        .withColumns(
            {name: coalesce(name, array()) for name in ("tags", "similar_mids")}
        )
    )


def _array_size_or_zero(array_column: str) -> Column:
    return coalesce(array_size(array_column), lit(0)).cast("bigint")
