"""Streaming updates to movies, profiles, ratings and tags from the site's write requests.

Each request must see the effects of earlier ones, but batches are not processed row by row. Once each
request's caller is resolved, a key's final state depends only on its last delete and later requests.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    when,
)

from reelrank import schemas
from reelrank.functions.scores import finite_or_null
from reelrank.operators import ratings, users
from reelrank.operators.joins import attach, anti_join, semi_join
from reelrank.operators.ratings import RATING_KEY
from reelrank.session import run_concurrently
from reelrank.sources.scratch import materialize
from reelrank.sources.site import DataDir, Site
from reelrank.sources.store import Store
from reelrank.streaming.profiles import build_profile_changelog
from reelrank.streaming.runner import StreamSettings, run_batches, stream_store

TAG_KEY = [*RATING_KEY, "tag"]

# The write endpoints and their required parameters.
REQUIRED_PARAMETERS = {
    "register": ("username",),
    "pref": ("username", "arg"),
    "rate": ("username", "mid", "score"),
    "newtag": ("username", "mid", "arg"),
    "remove_user": ("username",),
    "remove_movie": ("mid",),
    "remove_rating": ("uid", "mid"),
    "remove_tag": ("uid", "mid", "arg"),
}


class SiteTables:
    """The movie, profile, rating and tag tables. A batch becomes visible atomically across all four."""

    def __init__(self, site: Site, store: Store):
        self.store = store
        self.movies = store.keyed_table("catalog", schemas.MOVIES, ["mid"])
        self.profiles = store.keyed_table(
            "user_profiles", schemas.PROFILES, ["username"]
        )
        self.ratings = store.keyed_table("ratings", schemas.RATINGS, RATING_KEY)
        # A surrogate key preserves duplicate tag rows: a generated id for seeded rows, else the request id.
        self.tags = store.keyed_table(
            "tags", f"{schemas.TAGS}, row_id string", [*RATING_KEY, "row_id"]
        )
        self.refused = store.table(
            "refused_calls", f"{schemas.INPUT_TABLES['api_requests']}, reason string"
        )
        row_id = concat(lit("stored "), monotonically_increasing_id())
        run_concurrently(
            store.spark,
            lambda: self.movies.seed(site.table("movies")),
            lambda: self.profiles.seed(site.table("user_profiles")),
            lambda: self.ratings.seed(site.table("ratings")),
            lambda: self.tags.seed(
                site.table("movie_tags").withColumn("row_id", row_id)
            ),
        )
        store.finished_steps.record(0, step=0)

    def apply(self, requests: DataFrame, step: int) -> None:
        """Apply a batch of requests, quarantining invalid ones in ``refused_calls``."""
        profiles = materialize(
            self.profiles.lookup(requests.select("username").dropna(), before=step)
        )
        validated = materialize(
            users.with_caller_uid(requests, profiles).withColumn(
                "reason", _rejection_reason()
            )
        )
        accepted = validated.filter(col("reason").isNull()).withColumn(
            "tag", col("arg")
        )

        def get_requests(*endpoints: str) -> DataFrame:
            return accepted.filter(col("endpoint").isin(*endpoints))

        changes = {
            self.movies: _to_tombstones(
                self.movies.lookup(
                    get_requests("remove_movie").select("mid"), before=step
                )
            ),
            self.profiles: build_profile_changelog(
                profiles, get_requests(*users.PROFILE_ENDPOINTS)
            ),
            self.ratings: self._rating_changes(
                get_requests("rate"), get_requests("remove_rating"), step
            ),
            self.tags: self._tag_changes(
                get_requests("newtag"), get_requests("remove_tag"), step
            ),
        }
        run_concurrently(
            self.store.spark,
            lambda: self.refused.append(validated.dropna(subset="reason"), step),
            *(partial(table.upsert, df, step) for table, df in changes.items()),
        )
        self.store.finished_steps.record(step, step=step)

    def stacked(self) -> DataFrame:
        """Return the union of the four tables, with each row's title, username or tag as ``label``."""
        tables = {
            "movies": self.movies.read().select("mid", col("title").alias("label")),
            "user_profiles": self.profiles.read().withColumnRenamed(
                "username", "label"
            ),
            "ratings": self.ratings.read(),
            "movie_tags": self.tags.read().withColumnRenamed("tag", "label"),
        }
        table_dfs = (
            df.withColumn("table_name", lit(name)) for name, df in tables.items()
        )
        columns = (
            "table_name",
            "uid",
            "mid",
            "label",
            "score",
            "ts",
            "is_first",
            "pref_genres",
        )
        return reduce(_union_by_name, table_dfs).select(*columns)

    def _rating_changes(
        self, upserts: DataFrame, deletes: DataFrame, step: int
    ) -> DataFrame:
        events = _drop_superseded_calls(upserts, deletes, RATING_KEY).withColumnRenamed(
            "request_id", "event_id"
        )
        existing = anti_join(
            self.ratings.lookup(events.select(*RATING_KEY), before=step),
            deletes,
            RATING_KEY,
        )
        deleted_keys = anti_join(
            deletes.select(*RATING_KEY).distinct(), events, RATING_KEY
        )
        return _union_by_name(
            ratings.apply_events(ratings.to_tracked_ratings(existing), events),
            _to_tombstones(deleted_keys),
        )

    def _tag_changes(
        self, inserts: DataFrame, deletes: DataFrame, step: int
    ) -> DataFrame:
        row_id = concat(lit("request "), "request_id").alias("row_id")
        deleted_tags = semi_join(
            self.tags.lookup(deletes.select(*RATING_KEY), before=step), deletes, TAG_KEY
        )
        return _union_by_name(
            _drop_superseded_calls(inserts, deletes, TAG_KEY).select(
                *TAG_KEY, "ts", row_id
            ),
            _to_tombstones(deleted_tags),
        )


def site_changes_stream(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Apply registrations, preferences, ratings, tags and deletes in request order.

    Maintains ``catalog``, ``user_profiles``, ``ratings`` and ``tags``, appends to
    ``refused_calls``, and returns the union of the four tables. Deletes do not cascade.
    """
    site = Site(spark, data_dir)
    store = stream_store(spark, out_dir, "site_changes_stream")
    tables = SiteTables(site, store)
    requests = site.stream("api_requests", settings.files_per_batch).filter(
        col("endpoint").isin(*REQUIRED_PARAMETERS)
    )
    run_batches(requests, tables.apply, "site_tables", store, settings)
    return tables.stacked()


def _rejection_reason() -> Column:
    """Return a request's rejection reason, or null if it is valid. Requires the ``caller`` column."""
    endpoint = col("endpoint")
    user_exists = col("caller").isNotNull()

    def is_required(parameter: str) -> Column:
        return endpoint.isin(
            [
                name
                for name, required in REQUIRED_PARAMETERS.items()
                if parameter in required
            ]
        )

    parameters = ("username", "uid", "mid", "arg")
    return coalesce(
        *(
            when(is_required(name) & col(name).isNull(), f"missing_{name}")
            for name in parameters
        ),
        when(is_required("score") & finite_or_null().isNull(), "bad_score"),
        when((endpoint == "register") & user_exists, "name_taken"),
        when(
            (endpoint != "register") & is_required("username") & ~user_exists,
            "unknown_user",
        ),
    )


def _drop_superseded_calls(
    requests: DataFrame, deletes: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Set ``uid`` to the caller's id and drop requests superseded by a later delete of the same key."""
    latest_deletes = deletes.groupBy(*key_cols).agg(
        F.max("request_id").alias("removed")
    )
    joined = attach(
        requests.withColumn("uid", col("caller")), latest_deletes, key_cols, "left"
    )
    return joined.filter(col("removed").isNull() | (col("request_id") > col("removed")))


def _to_tombstones(df: DataFrame) -> DataFrame:
    return df.withColumn("deleted", lit(True))


def _union_by_name(upper: DataFrame, lower: DataFrame) -> DataFrame:
    return upper.unionByName(lower, allowMissingColumns=True)
