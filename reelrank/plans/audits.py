"""Data quality reports for the site's tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from reelrank.operators import audits
from reelrank.sources.site import DataDir, Site


def rating_quality_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count off-scale scores, mixed timestamp units and duplicates in stored and incoming ratings."""
    site = Site(spark, data_dir)
    table_names = ("ratings", "rating_events")
    return _union_tables(
        {name: audits.audit_rating_quality(site.table(name)) for name in table_names}
    )


def dangling_references(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find missing movies and users that are still referenced by ratings, tags or similarity lists.

    Deletes do not cascade, so they leave orphaned rows.
    """
    site = Site(spark, data_dir)
    neighbors = site.table("movie_neighbors").select(explode("recs.mid").alias("mid"))
    references = _union_tables(
        {
            "ratings": audits.extract_id_references(
                site.table("ratings"), "uid", "mid"
            ),
            "movie_tags": audits.extract_id_references(
                site.table("movie_tags"), "uid", "mid"
            ),
            "movie_neighbors": audits.extract_id_references(neighbors, "mid"),
        }
    )
    movie_ids = audits.extract_id_references(site.table("movies"), "mid")
    known_ids = movie_ids.union(
        audits.extract_id_references(site.table("user_profiles"), "uid")
    )
    orphan_ids = audits.find_orphan_ids(references, known_ids)
    return orphan_ids.select(
        "table_name", "id_kind", col("id").alias("missing_id"), "n_refs"
    )


def _union_tables(tables: dict[str, DataFrame]) -> DataFrame:
    labeled = (
        df.select(lit(name).alias("table_name"), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.union, labeled)
