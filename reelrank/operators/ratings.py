"""Lookups, compaction, upserts and train/test splits for the ratings table.

A user may have rated a movie several times, and scores may be missing or off the scale. These
issues are never fixed silently; each operator documents which row it uses for a ``(uid, mid)`` pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import DataType

from reelrank import schemas
from reelrank.functions.scores import hash_bucket, is_finite
from reelrank.operators.joins import anti_join, semi_join

RATING_KEY = ["uid", "mid"]
HALF_STAR_SLOTS = 10

# A rating plus metadata on the events applied to it. ``first_event`` is null for pre-existing ratings.
TRACKED_SCHEMA = (
    f"{schemas.RATINGS}, n_events bigint, first_event bigint, last_event bigint"
)


def filter_scored(ratings: DataFrame) -> DataFrame:
    """Return the ratings or events that have a finite score."""
    return ratings.filter(is_finite())


def _latest_rating_expr() -> Column:
    """Build an aggregate that picks the latest rating, breaking ties by highest score. Nulls sort lowest."""
    return F.max(struct("ts", "score"))


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """One ``(uid, mid, score, ts)`` row per pair: its latest."""
    latest = ratings.groupBy(*RATING_KEY).agg(_latest_rating_expr().alias("latest"))
    return latest.select(*RATING_KEY, "latest.score", "latest.ts")


def find_ratings(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Look up the latest ``score`` and ``ts`` for each distinct pair and add a ``found`` flag."""
    pairs = pairs.select(*RATING_KEY).distinct()
    matched = get_latest_ratings(
        ratings.join(pairs, RATING_KEY, "left_semi")
    ).withColumn("found", lit(True))
    results = pairs.join(matched, RATING_KEY, "left").fillna({"found": False})
    return results.select(*RATING_KEY, "found", "score", "ts")


def compact(ratings: DataFrame) -> DataFrame:
    """Deduplicate finite ratings by pair, returning the latest score, earliest timestamp and ``n_rows``."""
    return (
        filter_scored(ratings)
        .groupBy(*RATING_KEY)
        .agg(
            _latest_rating_expr()["score"].alias("score"),
            F.min("ts").alias("ts"),
            count("*").alias("n_rows"),
        )
    )


def to_tracked_ratings(
    ratings: DataFrame, event_id_type: DataType | str = "bigint"
) -> DataFrame:
    """Convert existing ratings to the tracked schema, with no events applied."""
    null_event_id = lit(None).cast(event_id_type)
    return ratings.withColumns(
        {
            "n_events": lit(0).cast("bigint"),
            "first_event": null_event_id,
            "last_event": null_event_id,
        }
    )


def apply_events(affected: DataFrame, events: DataFrame) -> DataFrame:
    """Merge events into the affected tracked ratings, returning one row per pair.

    The last event sets the score. The timestamp is the earliest pre-existing one, or the first
    event's for a new pair. The result does not depend on how events are batched or ordered.
    """
    event_id = col("event_id")
    tracked = events.withColumns(
        {"n_events": lit(1), "first_event": event_id, "last_event": event_id}
    )
    is_existing = col("first_event").isNull()
    has_existing = bool_or(is_existing)
    min_existing_ts = F.min(when(is_existing, col("ts")))
    return (
        affected.unionByName(tracked.select(*affected.columns))
        .groupBy(*RATING_KEY)
        .agg(
            max_by("score", "last_event").alias("score"),
            when(has_existing, min_existing_ts)
            .otherwise(min_by("ts", "first_event"))
            .alias("ts"),
            F.sum("n_events").alias("n_events"),
            when(~has_existing, F.min("first_event")).alias("first_event"),
            F.max("last_event").alias("last_event"),
        )
    )


def upsert_ratings(ratings: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert events into the ratings table. ``status`` is ``kept``, ``updated`` or ``inserted``."""
    events = filter_scored(events)
    unchanged = anti_join(ratings, events, RATING_KEY).withColumn("status", lit("kept"))
    affected = to_tracked_ratings(
        semi_join(ratings, events, RATING_KEY), events.schema["event_id"].dataType
    )
    upserted = apply_events(affected, events)
    status = when(col("first_event").isNull(), "updated").otherwise("inserted")
    return unchanged.unionByName(
        upserted.select(*ratings.columns, status.alias("status"))
    )


def compute_histogram(ratings: DataFrame) -> DataFrame:
    """Count each user's ratings in ten half-star bins, returning ``(uid, slot, stars, n_ratings)``.

    Scores are rounded half up to the nearest bin. Scores outside all bins are not counted.
    """
    score = col("score")
    counts = [
        count_if((score >= slot / 2 - 0.25) & (score < slot / 2 + 0.25))
        for slot in range(1, HALF_STAR_SLOTS + 1)
    ]
    per_user = ratings.groupBy("uid").agg(array(*counts).alias("counts"))
    bins = per_user.select("uid", posexplode("counts").alias("offset", "n_ratings"))
    slot = col("offset") + 1
    return bins.select(
        "uid", slot.alias("slot"), (slot / 2).alias("stars"), "n_ratings"
    )


def split(
    ratings: DataFrame, test_fraction: float = 0.2, seed: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Split the scored ratings into training and test sets.

    Assignment depends only on a seeded hash of ``(uid, mid)``, so it is deterministic across runs
    and partitionings, and duplicate ratings cannot leak from the training set into the test set.
    """
    n_buckets = 2**30
    is_test = hash_bucket(n_buckets, lit(seed), *RATING_KEY) < test_fraction * n_buckets
    scored = filter_scored(ratings)
    return scored.filter(~is_test), scored.filter(is_test)
