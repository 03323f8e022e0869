"""Popularity and quality charts.

Ratings are first aggregated into rating stats ``(n_ratings, n_scored, score_sum)``. These are
additive, so hot movies are combined map-side and one scan serves several charts. Streams with
retractions keep counts per score instead, because floating-point sums cannot be reversed exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    contains,
    count,
    desc,
    desc_nulls_last,
    explode,
    lit,
    lower,
    try_divide,
    when,
)

from reelrank.functions.dates import is_epoch_seconds, release_date, yearmonth
from reelrank.functions.scores import finite_or_null, is_finite
from reelrank.operators.joins import attach
from reelrank.operators.ranking import global_top_n, top_k

GENRE_CHART_LENGTH = 10

RATING_STATS_SCHEMA = "n_ratings bigint, n_scored bigint, score_sum double"
RATING_STATS_COLUMNS = ("n_ratings", "n_scored", "score_sum")
SCORE_COUNTS_SCHEMA = "mid bigint, score double, n bigint"

# Relative standard error of the audience estimate.
AUDIENCE_RELATIVE_ERROR = 0.02


def tally(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the rating count and the count and sum of finite scores, grouped by movie and ``keys``."""
    return ratings.groupBy("mid", *keys).agg(
        count("*").alias("n_ratings"),
        count(finite_or_null()).alias("n_scored"),
        coalesce(F.sum(finite_or_null()), lit(0.0)).alias("score_sum"),
    )


def monthly_tally(ratings: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Compute rating stats per movie and ``yearmonth``, which is null for missing or invalid timestamps."""
    return tally(ratings, yearmonth("ts", time_zone).alias("yearmonth"))


def merge_rating_stats(rating_stats: DataFrame) -> DataFrame:
    """Merge partial rating stats into one row per movie."""
    return rating_stats.groupBy("mid").agg(
        *(F.sum(name).alias(name) for name in RATING_STATS_COLUMNS)
    )


def score_counts(ratings: DataFrame, sign: int = 1) -> DataFrame:
    """Return ``(mid, score, n)``, grouping non-finite scores under NaN. Use ``sign=-1`` for retractions."""
    score = coalesce(finite_or_null(), lit(float("nan"))).alias("score")
    return ratings.groupBy("mid", score).agg((sign * count("*")).alias("n"))


def aggregate_score_counts(counts: DataFrame) -> DataFrame:
    """Aggregate the output of ``score_counts`` into per-movie rating stats."""
    return counts.groupBy("mid").agg(
        F.sum("n").alias("n_ratings"),
        F.sum(when(is_finite(), col("n")).otherwise(0)).alias("n_scored"),
        F.sum(when(is_finite(), col("n") * col("score")).otherwise(0.0)).alias(
            "score_sum"
        ),
    )


def rating_counts(rating_stats: DataFrame) -> DataFrame:
    """Select ``(mid, n_ratings)`` from per-movie rating stats."""
    return rating_stats.select("mid", "n_ratings")


def monthly_rating_counts(monthly_stats: DataFrame) -> DataFrame:
    """Select ``(yearmonth, mid, n_ratings)`` from monthly rating stats, excluding null months."""
    dated_stats = monthly_stats.filter(col("yearmonth").isNotNull())
    return dated_stats.select("yearmonth", "mid", "n_ratings")


def mean_score() -> Column:
    """Compute the mean of the finite scores from rating stats, or null if there are none."""
    return try_divide("score_sum", "n_scored")


def average_scores(rating_stats: DataFrame) -> DataFrame:
    """Return ``(mid, avg_score, n_scored)`` for movies with at least one finite score."""
    scored = rating_stats.filter(col("n_scored") > 0)
    return scored.select("mid", mean_score().alias("avg_score"), "n_scored")


def matching_genres(genres: Sequence[str]) -> Column:
    """Filter ``genres`` to case-insensitive substrings of the ``genres`` column (Music matches Musical)."""
    names = lit(list(genres)).cast("array<string>")
    return F.filter(names, lambda name: contains(lower("genres"), lower(name)))


def genre_membership(movies: DataFrame, genres: Sequence[str]) -> DataFrame:
    """Return one ``(genre, mid)`` row for each genre a movie matches."""
    return movies.select(explode(matching_genres(genres)).alias("genre"), "mid")


def genre_charts(
    movies: DataFrame,
    averages: DataFrame,
    genres: Sequence[str],
    k: int = GENRE_CHART_LENGTH,
) -> DataFrame:
    """Return the ``k`` top-rated movies per genre as ``(genre, mid, score, n_ratings, rank)``."""
    scored = genre_membership(movies, genres).join(averages, "mid")
    entries = scored.select(
        "genre",
        "mid",
        col("avg_score").alias("score"),
        col("n_scored").alias("n_ratings"),
    )
    return top_k(entries, ["genre"], k)


def most_rated(counts: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` movies ranked by rating count."""
    return global_top_n(counts, n, [desc("n_ratings"), "mid"])


def hot_movies(monthly_counts: DataFrame, n: int) -> DataFrame:
    """Rank the most-rated movies of the latest month.

    Earlier months fill any remaining top ``n`` slots. Duplicate movies keep only their best rank.
    """
    ranked = global_top_n(
        monthly_counts, n, [desc("yearmonth"), desc("n_ratings"), "mid"]
    )
    return top_k(ranked, ["mid"], 1, ["rank"], rank="appearance").drop("appearance")


def new_movies(movies: DataFrame, n: int, by_text: bool = False) -> DataFrame:
    """Rank the ``n`` latest releases. ``by_text`` sorts by the raw string instead of the parsed date."""
    releases = movies.select("mid", "issue", release_date().alias("released"))
    return global_top_n(
        releases, n, [desc_nulls_last("issue" if by_text else "released"), "mid"]
    )


def genre_audience(
    ratings: DataFrame, movies: DataFrame, genres: Sequence[str]
) -> DataFrame:
    """Compute the exact rating count and approximate distinct user count per genre and month.

    The estimate uses a HyperLogLog++ sketch, so it is unaffected by duplicates or row order.
    """
    dated_ratings = ratings.filter(is_epoch_seconds()).select(
        "uid", "mid", yearmonth().alias("yearmonth")
    )
    return (
        attach(dated_ratings, genre_membership(movies, genres), "mid")
        .groupBy("genre", "yearmonth")
        .agg(
            count("*").alias("n_ratings"),
            approx_count_distinct("uid", AUDIENCE_RELATIVE_ERROR).alias("approx_users"),
        )
    )
