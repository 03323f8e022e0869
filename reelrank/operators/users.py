"""User profile operators. Profiles are keyed by exact ``username``; IDs are hashes and may collide."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    greatest,
    lit,
    min_by,
    nvl2,
    struct,
    when,
)

from reelrank.functions.text import name_hash, split_on_separators
from reelrank.operators.gathering import concat_by_request, request_range
from reelrank.operators.joins import attach, semi_join
from reelrank.operators.parsing import ValidationResult

PROFILE_COLUMNS = ("username", "uid", "is_first", "ts", "pref_genres")
PROFILE_ENDPOINTS = ("register", "pref", "remove_user")


def find_users(profiles: DataFrame, keys: DataFrame, key_col: str) -> DataFrame:
    """Resolve the distinct ``username`` or ``uid`` values in ``keys`` to profiles.

    ``n_profiles`` is 0 for an unknown key. If several profiles match, the first by username is returned.
    """
    lookup_keys = keys.select(key_col).dropna().distinct()
    matched = (
        semi_join(profiles, lookup_keys, key_col)
        .groupBy(key_col)
        .agg(
            count("*").alias("n_profiles"),
            min_by(struct(*PROFILE_COLUMNS), "username").alias("profile"),
        )
    )
    return (
        lookup_keys.join(matched, key_col, "left")
        .fillna({"n_profiles": 0})
        .select(
            lit(key_col).alias("lookup_by"),
            col(key_col).cast("string").alias("lookup_key"),
            "n_profiles",
            "profile.*",
        )
    )


def register_users(profiles: DataFrame, signups: DataFrame) -> ValidationResult:
    """Return the new profiles, each with its originating ``request_id``, and the rejected sign-ups.

    Only the first request for an available username is accepted.
    """
    first_signups = (
        signups.dropna(subset="username")
        .groupBy("username")
        .agg(
            F.min("request_id").alias("request_id"),
            min_by("ts", "request_id").alias("ts"),
        )
    )
    created = first_signups.join(profiles, "username", "left_anti").withColumns(
        {
            "uid": name_hash("username"),
            "is_first": lit(True),
            "pref_genres": array().cast("array<string>"),
        }
    )
    reason = when(col("username").isNull(), "missing_username").otherwise("name_taken")
    rejected = signups.join(created, "request_id", "left_anti").withColumn(
        "reason", reason
    )
    return ValidationResult(
        good=created.select(*PROFILE_COLUMNS, "request_id"), bad=rejected
    )


def update_preferences(profiles: DataFrame, requests: DataFrame) -> DataFrame:
    """Append the comma-separated genres in each request's ``arg`` and clear the user's ``is_first`` flag."""
    parsed = requests.dropna(subset="arg").withColumn(
        "chosen", split_on_separators("arg", ",")
    )
    new_genres = concat_by_request(parsed, "username", "chosen")
    merged_genres = concat(coalesce("pref_genres", array()), "chosen")
    updated = profiles.join(new_genres, "username", "left").withColumns(
        {
            "is_first": col("is_first") & col("chosen").isNull(),
            "pref_genres": coalesce(merged_genres, "pref_genres"),
        }
    )
    return updated.drop("chosen")


def apply_profile_changes(profiles: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply interleaved sign-ups, preference changes and removals to the profiles.

    Requests do not need to be replayed sequentially. Only those after a username's last removal
    matter, and preference changes apply only if the profile existed at the time.
    """
    endpoint = col("endpoint")
    request_id = col("request_id")
    last_removals = (
        requests.filter(endpoint == "remove_user")
        .groupBy("username")
        .agg(F.max(request_id).alias("since"))
    )
    retained = profiles.join(last_removals, "username", "left_anti")
    signups = _filter_calls_after(
        requests.filter(endpoint == "register"), last_removals
    )
    created = register_users(retained, signups).good
    signup_cutoffs = created.select("username", request_id.alias("since"))
    current = retained.unionByName(created.drop("request_id"))
    return update_preferences(
        current,
        _filter_calls_after(requests.filter(endpoint == "pref"), signup_cutoffs),
    )


def with_caller_uid(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``caller``: the ``uid`` registered to the username just before each request, or null.

    This is derived from the username's most recent prior removal and sign-up. Both are computed per
    request range and carried forward across ranges, so a heavily shared account does not cause skew.
    """

    def last_request_id(endpoint: str) -> Column:
        return F.max(when(col("endpoint") == endpoint, col("request_id")))

    aggregates = {
        "removed": last_request_id("remove_user"),
        "registered": last_request_id("register"),
    }
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    range_window = preceding.partitionBy("username").orderBy("range")
    request_window = preceding.partitionBy("username", "range").orderBy("request_id")

    # Requests with a null username have no history, so spread them by request ID to avoid null-key skew.
    with_ranges = requests.withColumn(
        "range", nvl2("username", request_range(), col("request_id"))
    )
    by_range = with_ranges.dropna(subset="username").groupBy("username", "range")
    summaries = by_range.agg(*(expr.alias(name) for name, expr in aggregates.items()))
    prior_state = summaries.withColumns(
        {name: F.max(name).over(range_window) for name in aggregates}
    )
    latest_ids = {
        name: greatest(name, expr.over(request_window))
        for name, expr in aggregates.items()
    }
    with_state = with_ranges.join(
        prior_state, ["username", "range"], "left"
    ).withColumns(latest_ids)

    removed, registered = map(col, aggregates)
    is_new = coalesce(registered > removed, registered.isNotNull())
    caller = coalesce(
        when(removed.isNull(), col("stored_uid")), when(is_new, name_hash("username"))
    )
    stored_uids = profiles.select("username", col("uid").alias("stored_uid"))
    return attach(with_state, stored_uids, "username", "left").select(
        *requests.columns, caller.alias("caller")
    )


def _filter_calls_after(requests: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Keep requests after their username's ``since`` cutoff, or all of them if it has no cutoff."""
    since = col("since")
    with_cutoffs = attach(requests, cutoffs, "username", "left")
    return with_cutoffs.filter(since.isNull() | (col("request_id") > since)).drop(
        "since"
    )
