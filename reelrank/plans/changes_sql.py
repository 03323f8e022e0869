"""DuckDB reference queries for the jobs that apply write requests."""

from reelrank.plans.shared_sql import (
    NAME_HASH,
    TAG_LISTS,
    registered_user_calls_sql,
    pieces,
)

MERGED_RATINGS_SQL = f"""
WITH changes AS (
    SELECT uid, mid, last(score ORDER BY request_id) AS score, first(ts ORDER BY request_id) AS ts
    FROM {registered_user_calls_sql("rate")} WHERE mid IS NOT NULL AND isfinite(score) GROUP BY ALL
), held AS (
    SELECT uid, mid, min(ts) AS first_ts, true AS is_held FROM ratings GROUP BY uid, mid
)
SELECT uid, mid, score, if(is_held, first_ts, ts) AS ts,
       if(is_held, 'updated', 'inserted') AS status
FROM changes LEFT JOIN held USING (uid, mid)
UNION ALL
SELECT *, 'kept' FROM ratings ANTI JOIN changes USING (uid, mid)
"""

APPENDED_TAGS_SQL = f"""
WITH added AS (
    SELECT mid, list(arg ORDER BY request_id) AS new_tags
    FROM {registered_user_calls_sql("newtag")} WHERE arg IS NOT NULL GROUP BY mid
)
SELECT mid, list_aggregate(list_concat(tag_list, new_tags), 'string_agg', '|') AS tags,
       coalesce(len(new_tags), 0) AS n_added
FROM movies LEFT JOIN {TAG_LISTS} USING (mid) LEFT JOIN added USING (mid)
"""

PROFILES_AFTER_SIGNUPS_SQL = f"""
SELECT *, false AS created FROM user_profiles
UNION ALL
SELECT username, {NAME_HASH}, true, first_ts, [], true
FROM (
    SELECT username, arg_min(ts, request_id) AS first_ts FROM api_requests
    WHERE endpoint = 'register' AND username IS NOT NULL GROUP BY username
) ANTI JOIN user_profiles USING (username)
"""

PROFILES_AFTER_PREFERENCES_SQL = f"""
WITH chosen AS (
    SELECT username, flatten(list({pieces("arg", ",")} ORDER BY request_id)) AS genres
    FROM api_requests WHERE endpoint = 'pref' AND arg IS NOT NULL GROUP BY username
)
SELECT username, uid, is_first AND genres IS NULL AS is_first, ts,
       if(genres IS NULL, pref_genres, list_concat(pref_genres, genres)) AS pref_genres
FROM user_profiles LEFT JOIN chosen USING (username)
"""


def _removal_report(endpoint: str, table: str, predicate: str) -> str:
    return f"""
    SELECT request_id, endpoint, (SELECT count(*) FROM {table} t WHERE {predicate}) AS n_matched,
           (SELECT count(*) FROM {table} t WHERE NOT EXISTS (
                FROM api_requests r WHERE r.endpoint = '{endpoint}' AND {predicate}
           )) AS n_left
    FROM api_requests r WHERE endpoint = '{endpoint}'
    """


REMOVAL_REPORT_SQL = "UNION ALL".join(
    [
        _removal_report("remove_movie", "movies", "t.mid = r.mid"),
        _removal_report("remove_user", "user_profiles", "t.username = r.username"),
        _removal_report("remove_rating", "ratings", "t.uid = r.uid AND t.mid = r.mid"),
        _removal_report(
            "remove_tag",
            "movie_tags",
            "t.uid = r.uid AND t.mid = r.mid AND tag = r.arg",
        ),
    ]
)

COMPACTED_RATINGS_SQL = """
SELECT uid, mid, first(score ORDER BY ts DESC NULLS LAST, score DESC) AS score,
       min(ts) AS ts, count(*) AS n_rows
FROM ratings WHERE isfinite(score) GROUP BY uid, mid
"""

# DuckDB formats a score without scientific notation only between 0.0001 and 1e15.
RATING_LOG_LINES_SQL = """
SELECT 'MOVIE_RATING_PREFIX:' || concat_ws('|', uid, mid, score, ts) AS log_line
FROM ratings WHERE isfinite(score) AND ts IS NOT NULL
"""
