"""The results of the lookups in DuckDB SQL."""

from reelrank.plans.charts_sql import HALF_STAR_SLOTS, IN_SLOT
from reelrank.plans.shared_sql import MOVIES_WITH_AVERAGE, registered_user_calls_sql

LATEST_RATINGS = """(
    SELECT * FROM ratings QUALIFY row_number() OVER (
        PARTITION BY uid, mid ORDER BY ts DESC NULLS LAST, score DESC NULLS LAST
    ) = 1
)"""

MOVIE_DETAILS_SQL = f"""
SELECT * FROM {MOVIES_WITH_AVERAGE}
WHERE mid IN (SELECT mid FROM api_requests WHERE endpoint = 'info')
"""

MOVIE_TAGS_SQL = """
SELECT * FROM movie_tags WHERE mid IN (SELECT mid FROM api_requests WHERE endpoint = 'tag')
"""

USER_TAGS_SQL = f"""
SELECT username, uid, mid, tag, ts
FROM (SELECT DISTINCT username, uid, mid FROM {registered_user_calls_sql("mytag")})
JOIN movie_tags USING (uid, mid)
"""

USER_RATED_MOVIES_SQL = f"""
SELECT username, mid, title, score
FROM (SELECT DISTINCT username, uid FROM {registered_user_calls_sql("myrate")})
JOIN {LATEST_RATINGS} USING (uid) JOIN movies USING (mid)
"""

USER_RATING_STATS_SQL = f"""
SELECT username, slot, stars, count(*) FILTER ({IN_SLOT}) AS n_ratings
FROM (SELECT DISTINCT username, uid FROM {registered_user_calls_sql("stat")}) LEFT JOIN ratings USING (uid),
     {HALF_STAR_SLOTS}
GROUP BY ALL
"""

FOUND_RATINGS_SQL = f"""
SELECT p.uid, p.mid, r.uid IS NOT NULL AS found, score, ts
FROM (SELECT DISTINCT uid, mid FROM rating_events) p
LEFT JOIN {LATEST_RATINGS} r ON r.uid = p.uid AND r.mid = p.mid
"""

FOUND_USERS_SQL = """
WITH wanted AS (
    SELECT 'username' AS lookup_by, username AS lookup_key
    FROM api_requests WHERE username IS NOT NULL
    UNION SELECT 'uid', uid::VARCHAR FROM rating_events
), keyed AS (
    SELECT 'username' AS lookup_by, username AS lookup_key, * FROM user_profiles
    UNION ALL SELECT 'uid', uid::VARCHAR, * FROM user_profiles
)
SELECT lookup_by, lookup_key, count(uid) OVER (PARTITION BY lookup_by, lookup_key) AS n_profiles,
       username, uid, is_first, ts, pref_genres
FROM wanted LEFT JOIN keyed USING (lookup_by, lookup_key)
QUALIFY row_number() OVER (PARTITION BY lookup_by, lookup_key ORDER BY username) = 1
"""
