"""Validation of the site's API requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when

from reelrank.operators.joins import attach, semi_join
from reelrank.operators.parsing import ValidationResult


def join_profiles(requests: DataFrame, profiles: DataFrame, *columns: str) -> DataFrame:
    """Return requests from registered users, with the profile's ``uid`` and any additional ``columns``."""
    return attach(
        requests.drop("uid"), profiles.select("username", "uid", *columns), "username"
    )


def validate_calls(
    requests: DataFrame, profiles: DataFrame, **rejection_rules: Column
) -> ValidationResult:
    """Validate that requests come from registered users, taking ``uid`` from the profile.

    Each keyword argument maps an additional rejection reason to the condition that triggers it.
    """
    resolved = attach(
        requests.drop("uid"), profiles.select("username", "uid"), "username", "left"
    )
    reason = when(col("username").isNull(), "missing_username")
    for label, condition in {
        "unknown_user": col("uid").isNull(),
        **rejection_rules,
    }.items():
        reason = reason.when(condition, label)
    rejected = resolved.withColumn("reason", reason).filter(col("reason").isNotNull())
    return ValidationResult(good=resolved.filter(reason.isNull()), bad=rejected)


def count_matches(
    table: DataFrame, requests: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Add ``n_matched`` to each request: the number of table rows that match its join key."""
    counts = (
        semi_join(table, requests, on).groupBy(*on).agg(count("*").alias("n_matched"))
    )
    return attach(requests, counts, on, "left").fillna({"n_matched": 0})
