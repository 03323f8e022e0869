"""Streaming updates to user profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelrank import schemas
from reelrank.operators import users
from reelrank.sources.scratch import materialize
from reelrank.sources.site import DataDir, Site
from reelrank.streaming.runner import StreamSettings, run_batches, stream_store


def profile_changes_stream(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Apply registrations, preference updates and deletes to ``user_profiles`` in request order."""
    site = Site(spark, data_dir)
    store = stream_store(spark, out_dir, "profile_changes_stream")
    profiles = store.keyed_table("user_profiles", schemas.PROFILES, ["username"])
    profiles.seed(site.table("user_profiles"))

    def process_batch(batch_df: DataFrame, step: int) -> None:
        existing_profiles = materialize(
            profiles.lookup(batch_df.select("username"), before=step)
        )
        profiles.upsert(build_profile_changelog(existing_profiles, batch_df), step)

    is_profile_request = (
        col("endpoint").isin(*users.PROFILE_ENDPOINTS) & col("username").isNotNull()
    )
    requests = site.stream("api_requests", settings.files_per_batch).filter(
        is_profile_request
    )
    profile_requests = requests.select(
        "request_id", "ts", "endpoint", "username", "arg"
    )
    run_batches(profile_requests, process_batch, "user_profiles", store, settings)
    return profiles.read()


def build_profile_changelog(
    existing_profiles: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return one row per username in ``requests``: its resulting profile or a ``deleted`` tombstone."""
    usernames = requests.select("username").distinct()
    changes = usernames.join(
        users.apply_profile_changes(existing_profiles, requests), "username", "left"
    )
    return changes.withColumn("deleted", col("uid").isNull())
