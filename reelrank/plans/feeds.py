"""Batch jobs that build the site's feeds for all requests or precompute them for all users.

Movies no longer in the catalog are dropped last, so ranks can have gaps and lists can be short.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from reelrank.operators import feeds, lists
from reelrank.operators.feeds import SHELF_LENGTH
from reelrank.operators.joins import attach, semi_join
from reelrank.operators.requests import join_profiles
from reelrank.plans.serving import FeedService
from reelrank.session import run_concurrently
from reelrank.sources.scratch import materialize
from reelrank.sources.site import DataDir, Site
from reelrank.sources.store import Store

CHART_LENGTH = 100

# The non-personalized charts, and the full set of home page shelves.
CHARTS = ("hot", "most_rated", "new")
SHELVES = ("guess", "wish", *CHARTS)

_DETAIL_COLUMNS = ("title", "avg_score")


def hot_movies_feed(
    spark: SparkSession, data_dir: DataDir, n: int = CHART_LENGTH
) -> DataFrame:
    """List the most-rated movies of the latest month, filling remaining slots from earlier months."""
    return _build_chart_feed(
        Site(spark, data_dir), "hot", n, "yearmonth", "n_ratings", *_DETAIL_COLUMNS
    )


def most_rated_feed(
    spark: SparkSession, data_dir: DataDir, n: int = CHART_LENGTH
) -> DataFrame:
    """List the movies with the most ratings of all time."""
    return _build_chart_feed(
        Site(spark, data_dir), "most_rated", n, "n_ratings", *_DETAIL_COLUMNS
    )


def new_movies_feed(
    spark: SparkSession, data_dir: DataDir, n: int = CHART_LENGTH
) -> DataFrame:
    """List the latest releases. Movies with an unparseable release date sort last."""
    service = FeedService(Site(spark, data_dir))
    latest = service.with_details_of_few(service.chart("new", n))
    return latest.select("mid", "rank", "title", "issue", "released", "avg_score")


def chart_requests_feed(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the top ``num`` chart entries for every ``hot``, ``most_rated`` and ``new`` request."""
    site = Site(spark, data_dir)
    service = FeedService(site, with_hot_chart=True)
    requests = (
        site.requests(*CHARTS)
        .filter(col("num") > 0)
        .select("request_id", "endpoint", "num")
    )
    limits = dict(requests.groupBy("endpoint").max("num").collect())
    entries = _union_ranked_lists(
        {name: service.chart(name, limits.get(name, 0)) for name in CHARTS}, "endpoint"
    )
    entries = materialize(service.with_details(entries))
    max_ranks = entries.groupBy("endpoint").agg(F.max("rank").alias("length"))
    ranks = sequence(lit(1), least("num", "length").cast("int"))
    requested_ranks = attach(requests, max_ranks, "endpoint").withColumn(
        "rank", explode(ranks)
    )
    return attach(requested_ranks, entries, ["endpoint", "rank"]).select(
        "request_id", "mid", "rank", *_DETAIL_COLUMNS
    )


def similar_movies_feed(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Serve every ``same`` request from the requested movie's similarity list."""
    site = Site(spark, data_dir)
    requests = site.requests("same").select(
        "request_id", col("mid").alias("src_mid"), "num"
    )
    similar_movies = lists.lookup_lists(
        site.neighbor_lists(), requests, "src_mid", col("num")
    )
    return _build_responses(FeedService(site), similar_movies)


def wish_feed(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Serve every ``wish`` request from the factor model, falling back to a preferred genre's chart."""
    service = FeedService(Site(spark, data_dir))
    return _build_responses(
        service,
        service.wish(_load_personalized_requests(service.site, "wish"), "request_id"),
    )


def guess_feed(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Serve every ``guess`` request with a hybrid blend, falling back to a preferred genre's chart.

    The blend combines the neighbors of the user's last rated movie, movies with text similar to it,
    and the user's live recommendations.
    """
    service = FeedService(Site(spark, data_dir))
    return _build_responses(
        service,
        service.guess(_load_personalized_requests(service.site, "guess"), "request_id"),
    )


def hybrid_blend(
    spark: SparkSession, data_dir: DataDir, n: int = SHELF_LENGTH
) -> DataFrame:
    """Blend each rater's similar-movie, genre-profile and live recommendations, labeled by source."""
    site = Site(spark, data_dir)
    service = FeedService(site)
    anchors, content_lists, live_lists = run_concurrently(
        spark,
        lambda: materialize(service.anchors()),
        lambda: service.content_lists(n),
        service.live_lists,
    )
    blended = feeds.blend(
        anchors,
        "uid",
        feeds.BlendSources(site.neighbor_lists(), content_lists, live_lists),
        n,
    )
    return blended.select(
        "uid", "rank", col("src_mid").alias("anchor_mid"), "mid", "source", "score"
    )


def cold_start_recs(spark: SparkSession, data_dir: DataDir, seed: int = 0) -> DataFrame:
    """Build each user's cold-start list from the chart of one of their preferred genres."""
    site = Site(spark, data_dir)
    user_genres = site.table("user_profiles").select(
        "username", feeds.fallback_genre(seed).alias("genre")
    )
    ranked = lists.explode_lists(
        attach(user_genres, FeedService(site).genre_lists(), "genre")
    )
    return ranked.select("username", "mid", "genre", "score", "rank")


def home_page_feeds(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    n: int = SHELF_LENGTH,
) -> DataFrame:
    """Precompute the five shelves of the home page for every user who has made a request.

    Publishes ``home_pages``, one document per user, and returns one row per shelf entry.
    """
    site = Site(spark, data_dir)
    service = FeedService(site, with_hot_chart=True)
    active_users = semi_join(
        site.table("user_profiles"), site.table("api_requests"), "username"
    )
    requests = materialize(
        active_users.select(
            "username",
            "uid",
            feeds.fallback_genre().alias("genre"),
            lit(n).alias("num"),
        )
    )
    personalized = {
        "guess": service.guess(requests, "username"),
        "wish": service.wish(requests, "username"),
    }
    chart_shelves = _build_shelves(
        service, {name: service.chart(name, n) for name in CHARTS}
    )
    charts_subquery = chart_shelves.select(struct(*CHARTS)).scalar()
    pages = requests.join(
        _build_shelves(service, personalized, "username"), "username", "left"
    ).select(
        "username",
        *(coalesce(name, array()).alias(name) for name in personalized),
        *(charts_subquery[name].alias(name) for name in CHARTS),
    )
    published = Store(spark, out_dir).publish("home_pages", pages)
    shelves = published.unpivot("username", list(SHELVES), "shelf", "entries")
    entries = shelves.select("username", "shelf", inline("entries"))
    return entries.select("username", "shelf", "mid", "rank", *_DETAIL_COLUMNS)


def _build_chart_feed(site: Site, name: str, n: int, *columns: str) -> DataFrame:
    service = FeedService(site, with_hot_chart=name == "hot")
    return service.with_details(service.chart(name, n)).select("mid", "rank", *columns)


def _load_personalized_requests(site: Site, endpoint: str) -> DataFrame:
    requests = site.requests(endpoint).filter(col("num") > 0)
    with_profiles = join_profiles(requests, site.table("user_profiles"), "pref_genres")
    return materialize(
        with_profiles.select(
            "request_id", "uid", feeds.fallback_genre().alias("genre"), "num"
        )
    )


def _build_responses(service: FeedService, ranked: DataFrame) -> DataFrame:
    enriched = service.with_details(ranked.withColumnRenamed("score", "rec_score"))
    return enriched.select("request_id", "mid", "rank", "rec_score", *_DETAIL_COLUMNS)


def _build_shelves(
    service: FeedService, ranked_lists: dict[str, DataFrame], *keys: str
) -> DataFrame:
    """Aggregate short ranked lists into one row per key, with a sorted array column for each list."""
    entry = struct("rank", "mid", *_DETAIL_COLUMNS)
    shelf = col("shelf")
    columns = (
        sort_array(collect_list(when(shelf == name, entry))).alias(name)
        for name in ranked_lists
    )
    return (
        service.with_details(_union_ranked_lists(ranked_lists, "shelf", *keys))
        .groupBy(*keys)
        .agg(*columns)
    )


def _union_ranked_lists(
    ranked_lists: dict[str, DataFrame], label_col: str, *keys: str
) -> DataFrame:
    labeled = (
        df.select(*keys, lit(name).alias(label_col), "mid", "rank")
        for name, df in ranked_lists.items()
    )
    return reduce(DataFrame.union, labeled)
