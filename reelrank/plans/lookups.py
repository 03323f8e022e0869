"""Batch jobs that serve the site's lookup requests.

Requests are deduplicated before joining to large tables, so retries do not produce duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import catalog, charts, ratings, users
from reelrank.operators.joins import attach, semi_join
from reelrank.operators.requests import join_profiles
from reelrank.sources.site import DataDir, Site


def movie_details(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the catalog fields and ``avg_score`` of every known movie in an ``info`` request."""
    site = Site(spark, data_dir)
    requested_movies = semi_join(site.table("movies"), site.requests("info"), "mid")
    return catalog.with_average_score(
        requested_movies, charts.average_scores(charts.tally(site.table("ratings")))
    )


def movie_tag_lookup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return every stored tag row of the movies in ``tag`` requests."""
    site = Site(spark, data_dir)
    return semi_join(site.table("movie_tags"), site.requests("tag"), "mid")


def user_tag_lookup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the tags that the user of each ``mytag`` request applied to the requested movie."""
    site = Site(spark, data_dir)
    user_tags = attach(
        site.table("movie_tags"),
        _get_requesting_users(site, "mytag", "mid"),
        ratings.RATING_KEY,
    )
    return user_tags.select("username", "uid", "mid", "tag", "ts")


def user_rated_movies(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the catalog movies rated by the user of each ``myrate`` request, with the latest score."""
    site = Site(spark, data_dir)
    requesting_users = _get_requesting_users(site, "myrate")
    latest_ratings = ratings.get_latest_ratings(
        semi_join(site.table("ratings"), requesting_users, "uid")
    )
    rated_movies = attach(
        attach(latest_ratings, site.table("movies"), "mid"), requesting_users, "uid"
    )
    return rated_movies.select("username", "mid", "title", "score")


def user_rating_stats(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the half-star histogram of the user of each ``stat`` request, even if it is empty."""
    site = Site(spark, data_dir)
    requesting_users = _get_requesting_users(site, "stat")
    user_ratings = semi_join(site.table("ratings"), requesting_users, "uid")
    padded_ratings = user_ratings.unionByName(
        requesting_users.select("uid"), allowMissingColumns=True
    )
    histogram = ratings.compute_histogram(padded_ratings).join(requesting_users, "uid")
    return histogram.select("username", "slot", "stars", "n_ratings")


def find_ratings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Look up the stored rating, if any, for each user-movie pair in the incoming events."""
    site = Site(spark, data_dir)
    return ratings.find_ratings(site.table("ratings"), site.table("rating_events"))


def find_users(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Look up profiles by request username and event user ID, reporting unmatched keys and collisions."""
    site = Site(spark, data_dir)
    profiles = site.table("user_profiles")
    by_username = users.find_users(profiles, site.table("api_requests"), "username")
    return by_username.union(
        users.find_users(profiles, site.table("rating_events"), "uid")
    )


def _get_requesting_users(site: Site, endpoint: str, *extra_columns: str) -> DataFrame:
    requests = site.requests(endpoint).select("username", *extra_columns).distinct()
    return join_profiles(requests, site.table("user_profiles"))
