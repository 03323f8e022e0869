"""Recommendation lists and charts used to serve feeds."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from reelrank import schemas
from reelrank.operators import (
    catalog,
    charts,
    content,
    factors,
    feeds,
    lists,
    live,
    search,
)
from reelrank.operators.factors import FactorModel
from reelrank.operators.joins import attach, semi_join, prefilter_by_bitmap
from reelrank.operators.ratings import filter_scored
from reelrank.plans.search import materialize_index_weights
from reelrank.session import run_concurrently
from reelrank.sources.scratch import materialize, materialize_step
from reelrank.sources.site import Site

# Schemas of the published tables used to serve feeds, when available.
SERVED_TABLES = {
    "counts": "mid bigint, n_ratings bigint",
    "monthly_counts": "yearmonth int, mid bigint, n_ratings bigint",
    "averages": "mid bigint, avg_score double, n_scored bigint",
    "genre_lists": schemas.GENRE_LISTS,
    "user_lists": schemas.USER_LISTS,
    "live_lists": schemas.USER_LISTS,
    "content_lists": schemas.MOVIE_LISTS,
}


class UserActivity(NamedTuple):
    """Stored ``(uid, mid, ts)`` ratings and rating events for some or all users."""

    ratings: DataFrame
    events: DataFrame


class FeedService:
    """Serves feed requests from tables published by other jobs.

    Tables not published in the site's folders are computed from the base tables, for the requesting
    users only. All charts share a single scan of the ratings, which is aggregated by month only if
    ``with_hot_chart`` is set.
    """

    def __init__(self, site: Site, with_hot_chart: bool = False):
        self.site = site
        self.with_hot_chart = with_hot_chart

    def averages(self) -> DataFrame:
        return self._published_or(
            "averages", lambda: charts.average_scores(self._totals())
        )

    def chart(self, name: str, n: int) -> DataFrame:
        """Return the top ``n`` entries of the ``hot``, ``most_rated`` or ``new`` chart."""
        if name == "new":
            return charts.new_movies(self.site.table("movies"), n)
        if name == "hot":
            counts = self._published_or(
                "monthly_counts", lambda: charts.monthly_rating_counts(self._tallies)
            )
            return charts.hot_movies(counts, n)
        counts = self._published_or(
            "counts", lambda: charts.rating_counts(self._totals())
        )
        return charts.most_rated(counts, n)

    def genre_lists(self) -> DataFrame:
        def compute() -> DataFrame:
            ranked = charts.genre_charts(
                self.site.table("movies"), self.averages(), self.site.chart_genres()
            )
            # Safe to broadcast: one short list per genre, and the number of genres is capped.
            return broadcast(lists.pack(ranked, "genre"))

        return self._published_or("genre_lists", compute)

    def user_lists(self, users: DataFrame) -> DataFrame:
        def compute() -> DataFrame:
            user_factors = semi_join(self.site.table("user_factors"), users, "uid")
            return factors.user_lists(
                FactorModel(user_factors, self.site.table("movie_factors"))
            )

        return self._published_or(
            "user_lists", lambda: materialize_step(self.site.spark, compute)
        )

    def activity(self, users: DataFrame | None = None) -> UserActivity:
        """Return the activity of all users, or filter it to ``users`` and materialize the result."""
        tables = self.site.table("ratings").drop("score"), self.site.table(
            "rating_events"
        )
        if users is None:
            return UserActivity(*tables)
        filtered = (
            semi_join(prefilter_by_bitmap(df, users, "uid"), users, "uid")
            for df in tables
        )
        return UserActivity(
            *run_concurrently(
                self.site.spark, *(partial(materialize, df) for df in filtered)
            )
        )

    def live_lists(self, activity: UserActivity | None = None) -> DataFrame:
        def compute() -> DataFrame:
            ratings, events = activity or self.activity()
            return materialize(
                live.compute_current_lists(
                    filter_scored(events), ratings, self.site.neighbor_lists()
                )
            )

        return self._published_or("live_lists", compute)

    def content_lists(self, k: int) -> DataFrame:
        def compute() -> DataFrame:
            return content.content_lists(content.tfidf(self.site.table("movies")), k=k)

        return self._published_or("content_lists", compute)

    def anchors(self, activity: UserActivity | None = None) -> DataFrame:
        return feeds.anchor_movies(*(activity or self.activity()))

    def wish(self, requests: DataFrame, key: str) -> DataFrame:
        """Return model recommendations ``(key, mid, score, rank)`` for ``(key, uid, genre, num)`` requests."""
        personalized = lists.lookup_lists(
            self.user_lists(requests), requests, "uid", col("num")
        )
        return feeds.with_cold_start(
            personalized, requests, key, self.genre_lists(), col("num")
        )

    def guess(self, requests: DataFrame, key: str) -> DataFrame:
        """Return blended recommendations ``(key, mid, score, rank)`` for ``(key, uid, genre, num)`` requests."""
        # The charts' rating aggregates are reused later, so materialize them outside the step's scratch scope.
        genre_lists = self.genre_lists()
        return materialize_step(
            self.site.spark, lambda: self._blended(requests, key, genre_lists)
        )

    def with_details(self, df: DataFrame) -> DataFrame:
        return catalog.with_details(df, self.site.table("movies"), self.averages())

    def with_details_of_few(self, df: DataFrame) -> DataFrame:
        """Like ``with_details``, but for small inputs: aggregate ratings only for the movies in ``df``."""
        df = materialize(df)
        ratings = semi_join(self.site.table("ratings"), df, "mid")
        averages = self._published_or(
            "averages", lambda: charts.average_scores(charts.tally(ratings))
        )
        return catalog.with_details(df, self.site.table("movies"), averages)

    def _blended(
        self, requests: DataFrame, key: str, genre_lists: DataFrame
    ) -> DataFrame:
        spark = self.site.spark

        def compute_user_inputs() -> list[DataFrame]:
            activity = self.activity(requests)
            with_anchors = attach(requests, self.anchors(activity), "uid", "left")
            return run_concurrently(
                spark,
                lambda: materialize(with_anchors),
                lambda: self.live_lists(activity),
            )

        (with_anchors, live_lists), weights = run_concurrently(
            spark, compute_user_inputs, lambda: materialize_index_weights(self.site)
        )
        text_lists = materialize(
            search.alike_lists(weights, with_anchors.select("src_mid", "num"))
        )
        sources = feeds.BlendSources(self.site.neighbor_lists(), text_lists, live_lists)
        return feeds.blended_feed(with_anchors, key, sources, genre_lists, col("num"))

    @cached_property
    def _tallies(self) -> DataFrame:
        aggregate = charts.monthly_tally if self.with_hot_chart else charts.tally
        return materialize(aggregate(self.site.table("ratings")))

    def _totals(self) -> DataFrame:
        return (
            charts.merge_rating_stats(self._tallies)
            if self.with_hot_chart
            else self._tallies
        )

    def _published_or(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        published = self.site.published(name, SERVED_TABLES[name])
        return compute() if published is None else published
