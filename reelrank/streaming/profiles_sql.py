"""DuckDB reference SQL for the final profile table, applying each username's requests sequentially."""

from reelrank.plans.shared_sql import NAME_HASH, pieces

CURRENT_PROFILES_SQL = f"""
WITH RECURSIVE calls AS (
    SELECT username, endpoint, {pieces("arg", ",")} AS genres,
           {{uid: {NAME_HASH}, is_first: true, ts: ts, pref_genres: []::VARCHAR[]}} AS newcomer,
           row_number() OVER (PARTITION BY username ORDER BY request_id) AS call_no
    FROM api_requests
    WHERE endpoint IN ('register', 'pref', 'remove_user') AND username IS NOT NULL
), states(username, n_calls, profile) AS (
    SELECT username, 0, if(uid IS NULL, NULL, struct_pack(uid, is_first, ts, pref_genres))
    FROM user_profiles FULL JOIN (SELECT DISTINCT username FROM calls) USING (username)
    UNION ALL
    SELECT username, n_calls + 1, CASE
        WHEN endpoint = 'remove_user' THEN NULL
        WHEN endpoint = 'register' THEN coalesce(profile, newcomer)
        WHEN profile IS NULL OR genres IS NULL THEN profile
        ELSE {{uid: profile.uid, is_first: false, ts: profile.ts,
               pref_genres: list_concat(profile.pref_genres, genres)}}
    END
    FROM states JOIN calls USING (username) WHERE call_no = n_calls + 1
)
SELECT username, profile.*
FROM (FROM states QUALIFY n_calls = max(n_calls) OVER (PARTITION BY username))
WHERE profile IS NOT NULL
"""
