"""Test the stream of interleaved write requests against a sequential replay in plain Python."""

from __future__ import annotations

import math
import struct
from collections import defaultdict
from functools import reduce

import pytest
from reelrank.sources.tables import Table
from reelrank.streaming.site_changes import site_changes_stream
from tests.comparison import assert_same_rows, to_sorted_rows, run_sql


def hash_username(username: str) -> int:
    code_units = (
        unit for (unit,) in struct.iter_unpack(">H", username.encode("utf-16-be"))
    )
    return (
        reduce(lambda acc, unit: acc * 31 + unit, code_units, 0) + 2**31
    ) % 2**32 - 2**31


def replay_calls(data_dir: str, n_calls: int | None = None) -> list[tuple]:
    """Apply the first ``n_calls`` API calls (all by default) and return the union of the four tables."""
    movies = dict(to_sorted_rows(run_sql("SELECT mid, title FROM movies", data_dir)))
    ratings = defaultdict(list)
    profiles = {
        username: fields
        for username, *fields in to_sorted_rows(run_sql("FROM user_profiles", data_dir))
    }
    tags = to_sorted_rows(run_sql("FROM movie_tags", data_dir))
    for uid, mid, *rating in to_sorted_rows(run_sql("FROM ratings", data_dir)):
        ratings[uid, mid].append(rating)

    for call in sorted(to_sorted_rows(run_sql("FROM api_requests", data_dir)))[
        :n_calls
    ]:
        _, ts, endpoint, username, uid, mid, _, score, arg = call
        profile = profiles.get(username)
        if endpoint == "register" and username is not None and not profile:
            profiles[username] = [hash_username(username), True, ts, []]
        elif endpoint == "pref" and profile and arg is not None:
            genres = arg.rstrip(",").split(",") if arg.rstrip(",") or not arg else []
            profile[1], profile[3] = False, (profile[3] or []) + genres
        elif (
            endpoint == "rate"
            and profile
            and None not in (mid, score)
            and math.isfinite(score)
        ):
            existing = ratings[profile[0], mid]
            existing[:] = [
                (
                    score,
                    (
                        min((t for _, t in existing if t is not None), default=None)
                        if existing
                        else ts
                    ),
                )
            ]
        elif endpoint == "newtag" and profile and None not in (mid, arg):
            tags.append((profile[0], mid, arg, ts))
        elif endpoint == "remove_tag" and arg is not None:
            tags = [row for row in tags if row[:3] != (uid, mid, arg)]
        elif endpoint == "remove_rating":
            ratings.pop((uid, mid), None)
        elif endpoint == "remove_user":
            profiles.pop(username, None)
        elif endpoint == "remove_movie":
            movies.pop(mid, None)
    return [
        *(
            ("movies", None, mid, title, None, None, None, None)
            for mid, title in movies.items()
        ),
        *(
            ("user_profiles", p[0], None, username, None, p[2], p[1], p[3])
            for username, p in profiles.items()
        ),
        *(
            ("ratings", *pair, None, *row, None, None)
            for pair, rows in ratings.items()
            for row in rows
        ),
        *(
            ("movie_tags", uid, mid, tag, None, ts, None, None)
            for uid, mid, tag, ts in tags
        ),
    ]


def test_stream_matches_sequential_replay_on_sample_data(spark, sample_dir):
    assert_same_rows(site_changes_stream(spark, sample_dir), replay_calls(sample_dir))
