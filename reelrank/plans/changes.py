"""Jobs that apply a batch of the site's write requests.

Each job is idempotent: it publishes complete tables derived only from its input. Rejected
requests are written to a ``refused_*`` table with the rejection reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from reelrank.functions.scores import finite_or_null
from reelrank.operators import catalog, live, ratings, users
from reelrank.operators.joins import anti_join
from reelrank.operators.parsing import format_rating_log_lines
from reelrank.operators.requests import validate_calls, count_matches
from reelrank.session import run_concurrently
from reelrank.sources.scratch import materialize
from reelrank.sources.site import DataDir, Site
from reelrank.sources.store import Store

# Maps each removal endpoint to its (source table, output table, key columns).
REMOVAL_TARGETS = {
    "remove_movie": ("movies", "catalog", ("mid",)),
    "remove_user": ("user_profiles", "user_profiles", ("username",)),
    "remove_rating": ("ratings", "ratings", ("uid", "mid")),
    "remove_tag": ("movie_tags", "tags", ("uid", "mid", "tag")),
}


def rating_intake_job(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Apply ``rate`` requests. Re-rating a movie updates the score but keeps the original timestamp.

    Publishes ``ratings`` with each row's ``status``, every user's ``recent_ratings``, one
    ``rating_log`` line per accepted request for the live job, and ``refused_ratings``.
    """
    site = Site(spark, data_dir)
    store = site.separate_store(out_dir)
    requests = validate_calls(
        site.requests("rate"),
        site.table("user_profiles"),
        missing_movie=col("mid").isNull(),
        bad_score=finite_or_null().isNull(),
    )
    events = materialize(
        requests.good.select(
            col("request_id").alias("event_id"), "uid", "mid", "score", "ts"
        )
    )
    recent = live.build_recent_histories(events, live.LiveSettings().kept_events)
    merged, *_ = run_concurrently(
        spark,
        lambda: store.publish(
            "ratings", ratings.upsert_ratings(site.table("ratings"), events)
        ),
        lambda: store.publish("recent_ratings", recent),
        lambda: store.publish(
            "rating_log", format_rating_log_lines(events.orderBy("event_id")), "text"
        ),
        lambda: store.publish("refused_ratings", requests.bad),
    )
    return merged


def tag_intake_job(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Apply ``newtag`` requests to the tag table and the movie search documents.

    Publishes ``tags``, ``documents`` and ``refused_tags``, and returns ``(mid, tags, n_added)``.
    """
    site = Site(spark, data_dir)
    requests = validate_calls(
        site.requests("newtag"),
        site.table("user_profiles"),
        missing_movie=col("mid").isNull(),
        missing_tag=col("arg").isNull(),
    )
    existing_tags = site.table("movie_tags")
    new_tags = requests.good.withColumnRenamed("arg", "tag")
    base_documents = catalog.movies_with_tags(site.table("movies"), existing_tags).drop(
        "n_tags"
    )
    documents, *_ = site.separate_store(out_dir).publish_all(
        documents=catalog.append_document_tags(base_documents, new_tags),
        tags=existing_tags.union(new_tags.select(*existing_tags.columns)),
        refused_tags=requests.bad,
    )
    return documents.select("mid", "tags", "n_added")


def user_signup_job(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Apply ``register`` requests, accepting the first request for each available username.

    Publishes ``user_profiles``, where ``created`` flags the new profiles, and ``refused_signups``.
    """
    site = Site(spark, data_dir)
    existing = site.table("user_profiles")
    signups = users.register_users(existing, site.requests("register"))
    created = signups.good.drop("request_id").withColumn("created", lit(True))
    profiles = existing.withColumn("created", lit(False)).unionByName(created)
    store = site.separate_store(out_dir)
    return store.publish_all(user_profiles=profiles, refused_signups=signups.bad)[0]


def preference_update_job(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Apply ``pref`` requests: append the selected genres and clear the ``is_first`` flag.

    Publishes ``user_profiles`` and ``refused_preferences``.
    """
    site = Site(spark, data_dir)
    existing = site.table("user_profiles")
    requests = validate_calls(
        site.requests("pref"), existing, missing_genres=col("arg").isNull()
    )
    profiles = users.update_preferences(existing, requests.good)
    store = site.separate_store(out_dir)
    return store.publish_all(user_profiles=profiles, refused_preferences=requests.bad)[
        0
    ]


def apply_removals(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Delete the movies, users, ratings and tags specified by removal requests, without cascading.

    Publishes ``catalog``, ``user_profiles``, ``ratings`` and ``tags``. For each request, returns
    the number of rows matched and the number of rows remaining in its table.
    """
    site = Site(spark, data_dir)
    remaining, match_counts = {}, []
    for endpoint, (source, target, join_keys) in REMOVAL_TARGETS.items():
        table, requests = site.table(source), site.requests(endpoint).withColumnRenamed(
            "arg", "tag"
        )
        remaining[target] = anti_join(table, requests, join_keys)
        match_counts.append(
            count_matches(table, requests, join_keys).select(
                "request_id", "endpoint", "n_matched"
            )
        )
    published = site.separate_store(out_dir).publish_all(**remaining)
    reports = (
        report.withColumn("n_left", table.select(count("*")).scalar())
        for report, table in zip(match_counts, published)
    )
    return reduce(DataFrame.union, reports)


def compact_ratings(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Publish ``ratings`` deduplicated by user and movie, with the latest score and earliest timestamp."""
    compacted = ratings.compact(Site(spark, data_dir).table("ratings"))
    return Store(spark, out_dir).publish("ratings", compacted)


def rating_log_replay(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write the stored ratings as ``rating_log`` text files to seed or backfill the live feed."""
    lines = format_rating_log_lines(Site(spark, data_dir).table("ratings"))
    return Store(spark, out_dir).publish("rating_log", lines, "text")
