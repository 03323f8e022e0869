"""Jobs that build movie search documents and detail pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank import schemas
from reelrank.operators import catalog
from reelrank.operators.feeds import SHELF_LENGTH
from reelrank.sources.site import DataDir, Site
from reelrank.sources.store import Store


def catalog_with_tags(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Refresh the search ``documents``: every movie with its distinct tags and tag count."""
    site = Site(spark, data_dir)
    documents = catalog.movies_with_tags(site.table("movies"), site.table("movie_tags"))
    return Store(spark, out_dir).publish("documents", documents)


def movie_pages(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    n_similar: int = SHELF_LENGTH,
) -> DataFrame:
    """Precompute each movie's page: catalog fields, average score, tags and similar movies.

    Publishes ``movie_pages`` as JSON Lines and returns the table read back from that output.
    """
    site = Site(spark, data_dir)
    movies, ratings, tags = map(site.table, ("movies", "ratings", "movie_tags"))
    pages = catalog.movie_pages(movies, ratings, tags, site.neighbor_lists(), n_similar)
    return (
        Store(spark, out_dir)
        .table("movie_pages", schemas.MOVIE_PAGES, "json")
        .replace(pages)
    )
