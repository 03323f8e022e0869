"""Jobs that build, update and query the search index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelrank.operators import index, search
from reelrank.operators.feeds import SHELF_LENGTH
from reelrank.operators.index import TAG_FIELD, TERM_KEY, TEXT_FIELDS, SearchIndex
from reelrank.operators.requests import join_profiles
from reelrank.sources.scratch import materialize
from reelrank.sources.site import DataDir, Site
from reelrank.sources.store import Store

INDEX_TABLES = {
    "postings": "term string, field string, mid bigint, tf bigint, dl bigint",
    "term_stats": "term string, field string, df bigint",
    "field_stats": "field string, n_docs bigint, n_tokens bigint, avgdl double",
}


def search_index_build(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Index the titles, synopses, genres, actors, directors and tags of all movies.

    Publishes ``postings``, ``term_stats`` and ``field_stats``, and returns them joined.
    """
    site = Site(spark, data_dir)
    postings = index.build_catalog_postings(
        site.table("movies"), site.table("movie_tags")
    )
    return _publish_index(postings, Store(spark, out_dir)).entries()


def search_index_update(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Incrementally merge ``newtag`` requests into the stored index. The result matches a full rebuild.

    If no index is published, first builds and publishes a tag-only index with the table prefix
    ``tag_``. Returns the tag entries; ``tf_added`` is the term frequency added by the requests.
    """
    site = Site(spark, data_dir)
    movies = site.table("movies")
    store = site.separate_store(out_dir)
    prefix = "" if _load_published_index(site) else "tag_"
    base_index = _load_published_index(site, prefix)
    if base_index is None:
        base_index = _publish_index(
            index.build_tag_postings(site.table("movie_tags"), movies), store, prefix
        )
    tag_requests = join_profiles(site.requests("newtag"), site.table("user_profiles"))
    added_terms = materialize(
        index.count_tag_terms(tag_requests.withColumnRenamed("arg", "tag"), movies)
    )
    merged = index.add_to_index(base_index, added_terms)
    tables = zip(INDEX_TABLES, (merged.postings, merged.terms, merged.fields))
    updated_index = SearchIndex(
        *store.publish_all(**{prefix + name: table for name, table in tables})
    )
    tag_entries = updated_index.entries().filter(col("field") == TAG_FIELD)
    with_tf_added = tag_entries.join(
        added_terms.withColumnRenamed("tf", "tf_added"), [*TERM_KEY, "mid"], "left"
    )
    columns = "term", "mid", "tf", "tf_added", "dl", "df", "n_docs", "avgdl"
    return with_tf_added.fillna({"tf_added": 0}).select(*columns)


def search_movies(
    spark: SparkSession, data_dir: DataDir, n: int = search.SEARCH_RESULTS
) -> DataFrame:
    """Return the top title and synopsis matches for every distinct ``search`` query."""
    site = Site(spark, data_dir)
    return search.search(
        load_index(site, search.SEARCH_FIELDS), _load_search_queries(site, "search"), n
    )


def fuzzy_genre_search(
    spark: SparkSession, data_dir: DataDir, n: int = search.SEARCH_RESULTS
) -> DataFrame:
    """Fuzzy-match every distinct ``genres`` query, with an edit distance of up to 2 for longer words."""
    site = Site(spark, data_dir)
    return search.fuzzy_search(
        load_index(site, ["genres"]), _load_search_queries(site, "genres"), n
    )


def more_like_this(
    spark: SparkSession, data_dir: DataDir, n: int = SHELF_LENGTH
) -> DataFrame:
    """For each movie, find the most similar movies by text, actors, directors and tags."""
    site = Site(spark, data_dir)
    seeds = site.table("movies").select("mid", lit(n).alias("depth"))
    return search.more_like_this(materialize_index_weights(site), seeds, n)


def load_index(site: Site, fields: Sequence[str]) -> SearchIndex:
    """Load the published index for ``fields``, or build one from the catalog if none exists."""
    if published := _load_published_index(site):
        return published.of_fields(fields)
    movies = site.table("movies")
    postings = index.build_text_postings(
        movies, [name for name in fields if name != TAG_FIELD]
    )
    if TAG_FIELD in fields:
        postings = postings.union(
            index.build_tag_postings(site.table("movie_tags"), movies)
        )
    return SearchIndex.over(materialize(postings))


def materialize_index_weights(site: Site) -> DataFrame:
    """Materialize the BM25 weights of all searchable fields."""
    return materialize(load_index(site, [*TEXT_FIELDS, TAG_FIELD]).weights())


def _load_published_index(site: Site, prefix: str = "") -> SearchIndex | None:
    tables = [
        site.published(prefix + name, schema) for name, schema in INDEX_TABLES.items()
    ]
    return None if any(table is None for table in tables) else SearchIndex(*tables)


def _publish_index(postings: DataFrame, store: Store, prefix: str = "") -> SearchIndex:
    search_index = SearchIndex.over(store.publish(f"{prefix}postings", postings))
    stats_tables = {
        f"{prefix}term_stats": search_index.terms,
        f"{prefix}field_stats": search_index.fields,
    }
    return SearchIndex(search_index.postings, *store.publish_all(**stats_tables))


def _load_search_queries(site: Site, endpoint: str) -> DataFrame:
    return site.requests(endpoint).select(col("arg").alias("query_text"))
