"""The site's feeds in DuckDB SQL."""

from reelrank.plans.charts_sql import MONTHLY_COUNTS
from reelrank.plans.content_sql import GENRE_COSINES
from reelrank.plans.live_sql import live_lists
from reelrank.plans.scoring_sql import USER_LISTS
from reelrank.plans.search_sql import MORE_LIKE_THIS_MATCHES
from reelrank.plans.shared_sql import (
    RANKING_ORDER,
    MOVIES_WITH_AVERAGE,
    NEIGHBOR_ENTRIES,
    genre_charts_sql,
    registered_user_calls_sql,
    ranked,
)

DETAILS_JOIN = (
    f"JOIN (SELECT mid, title, avg_score FROM {MOVIES_WITH_AVERAGE}) USING (mid)"
)

HOT_CHART = f"""(
    FROM {ranked(MONTHLY_COUNTS, "true", None, "yearmonth DESC, n_ratings DESC, mid")}
    QUALIFY rank = min(rank) OVER (PARTITION BY mid)
)"""

RATING_COUNTS = "(SELECT mid, count(*) AS n_ratings FROM ratings GROUP BY mid)"
MOST_RATED_CHART = ranked(RATING_COUNTS, "true", None, "n_ratings DESC, mid")

RELEASES = """(
    SELECT mid, issue, if(
        regexp_full_match(issue, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') AND year(day) > 0
            AND lower(split_part(issue, ' ', 1)) = lower(monthname(day)),
        day, NULL
    ) AS released
    FROM (SELECT *, try_strptime(issue, '%B %d, %Y')::DATE AS day FROM movies)
)"""
NEW_CHART = ranked(RELEASES, "true", None, "released DESC NULLS LAST, mid")

SHARED_CHARTS = f"""(
    SELECT 'hot' AS shelf, mid, rank FROM {HOT_CHART}
    UNION ALL SELECT 'most_rated', mid, rank FROM {MOST_RATED_CHART}
    UNION ALL SELECT 'new', mid, rank FROM {NEW_CHART}
)"""

ANCHORS = """(
    SELECT uid, first(mid ORDER BY event_id DESC NULLS LAST, ts DESC NULLS LAST, mid) AS src_mid
    FROM (FROM ratings UNION ALL BY NAME FROM rating_events) GROUP BY uid
)"""

COLD_START_LISTS_SQL = f"""
SELECT username, mid, genre, score, rank
FROM (
    SELECT username, nullif(len(pref_genres), 0) AS n,
           string_split(pref_genres[(uid % n + n) % n + 1], ' ')[1] AS genre
    FROM user_profiles
) JOIN {genre_charts_sql()} USING (genre)
"""


def _blended_slots_sql(requests: str, content_scores: str) -> str:
    """Build SQL that ranks blended recommendations for ``(request, uid, num)`` rows."""
    candidates = f"""(
        WITH anchored AS (SELECT request, uid, num, src_mid FROM {requests} JOIN {ANCHORS} USING (uid))
        SELECT anchored.*, mid, 'similar' AS source, score * 0.3 AS score
        FROM anchored JOIN {NEIGHBOR_ENTRIES} USING (src_mid) WHERE rank <= num
        UNION ALL
        SELECT anchored.*, mid, 'content', score * 0.3
        FROM anchored JOIN {ranked(content_scores, "src_mid")} USING (src_mid) WHERE rank <= num
        UNION ALL
        SELECT anchored.*, mid, 'live', score * 0.4
        FROM anchored JOIN {live_lists()} USING (uid) WHERE rank <= num
    )"""
    return ranked(candidates, "request", "num", f"{RANKING_ORDER}, source")


def _with_fallback_sql(requests: str, recommendations: str) -> str:
    return f"""(
        WITH slots AS MATERIALIZED (SELECT request, mid, rank, score FROM {recommendations})
        SELECT request, mid, min(rank) AS rank, arg_min(score, rank) AS rec_score FROM (
            FROM slots
            UNION ALL
            SELECT request, mid, rank, score
            FROM {requests} ANTI JOIN slots USING (request)
            JOIN ({COLD_START_LISTS_SQL}) USING (username) WHERE rank <= num
        ) GROUP BY ALL
    )"""


def _guess_feed_sql(requests: str) -> str:
    return _with_fallback_sql(
        requests, _blended_slots_sql(requests, MORE_LIKE_THIS_MATCHES)
    )


def _wish_feed_sql(requests: str) -> str:
    return _with_fallback_sql(
        requests, f"(FROM {requests} JOIN {USER_LISTS} USING (uid) WHERE rank <= num)"
    )


def _requests_sql(endpoint: str) -> str:
    return f"(SELECT request_id AS request, username, uid, num FROM {registered_user_calls_sql(endpoint)})"


RESPONSE_COLUMNS = "request AS request_id, mid, rank, rec_score, title, avg_score"

ACTIVE_USERS = """(
    SELECT username AS request, username, uid, 6 AS num
    FROM user_profiles SEMI JOIN api_requests USING (username)
)"""

RATERS = f"(SELECT uid AS request, uid, 6 AS num FROM {ANCHORS})"

HOT_MOVIES_SQL = f"""
SELECT mid, rank, yearmonth, n_ratings, title, avg_score
FROM {HOT_CHART} {DETAILS_JOIN} WHERE rank <= 100
"""

MOST_RATED_MOVIES_SQL = f"""
SELECT mid, rank, n_ratings, title, avg_score
FROM {MOST_RATED_CHART} {DETAILS_JOIN} WHERE rank <= 100
"""

NEW_MOVIES_SQL = f"""
SELECT mid, rank, title, issue, released, avg_score
FROM {NEW_CHART} {DETAILS_JOIN} WHERE rank <= 100
"""

CHART_ANSWERS_SQL = f"""
SELECT request_id, mid, rank, title, avg_score
FROM (SELECT request_id, endpoint AS shelf, num FROM api_requests)
JOIN {SHARED_CHARTS} USING (shelf) {DETAILS_JOIN} WHERE rank <= num
"""

SIMILAR_MOVIE_ANSWERS_SQL = f"""
SELECT request_id, mid, rank, score AS rec_score, title, avg_score
FROM (SELECT request_id, mid AS src_mid, num FROM api_requests WHERE endpoint = 'same')
JOIN {NEIGHBOR_ENTRIES} USING (src_mid) {DETAILS_JOIN} WHERE rank <= num
"""

WISH_ANSWERS_SQL = f"SELECT {RESPONSE_COLUMNS} FROM {_wish_feed_sql(_requests_sql('wish'))} {DETAILS_JOIN}"

GUESS_ANSWERS_SQL = f"SELECT {RESPONSE_COLUMNS} FROM {_guess_feed_sql(_requests_sql('guess'))} {DETAILS_JOIN}"

BLENDED_SLOTS_SQL = f"""
SELECT uid, rank, src_mid AS anchor_mid, mid, source, score FROM {_blended_slots_sql(RATERS, GENRE_COSINES)}
"""

HOME_PAGES_SQL = f"""
SELECT username, shelf, mid, rank, title, avg_score FROM (
    SELECT request AS username, 'guess' AS shelf, mid, rank FROM {_guess_feed_sql(ACTIVE_USERS)}
    UNION ALL SELECT request, 'wish', mid, rank FROM {_wish_feed_sql(ACTIVE_USERS)}
    UNION ALL SELECT username, shelf, mid, rank
    FROM {ACTIVE_USERS}, (FROM {SHARED_CHARTS} WHERE rank <= 6)
) {DETAILS_JOIN}
"""
