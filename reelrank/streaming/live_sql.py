"""DuckDB reference SQL for the final results of the live recommendation streams."""

from reelrank.plans.live_sql import live_lists
from reelrank.plans.shared_sql import FACTOR_COSINES, SCORED_EVENTS, ranked
from reelrank.streaming.logs_sql import LOGGED_RATINGS_SQL, RATING_MESSAGES_SQL

LOGGED_EVENTS = f"""(
    SELECT log_id AS event_id, uid, mid, score FROM ({LOGGED_RATINGS_SQL}) WHERE isfinite(score)
)"""

NEW_ENTRIES = f"(SELECT src_mid, mid, round(score, 9) AS score FROM {FACTOR_COSINES})"

RECENT_RATINGS_SQL = f"""
SELECT uid, rank AS position, event_id, mid, score, rank <= 20 AS in_use
FROM {ranked(SCORED_EVENTS, "uid", 40, "event_id DESC")}
"""

LIVE_LISTS_SQL = f"SELECT uid, mid, score, rank FROM {live_lists()}"

LIVE_LISTS_FROM_LOG_SQL = (
    f"SELECT uid, mid, score, rank FROM {live_lists(LOGGED_EVENTS)}"
)

LIVE_LISTS_AFTER_SWAP_SQL = f"""
WITH switched AS (
    SELECT uid FROM {SCORED_EVENTS}
    WHERE event_id >= (SELECT min(event_id) FROM {SCORED_EVENTS} WHERE ts >= 1707955200)
), new_entries AS MATERIALIZED {NEW_ENTRIES}
SELECT uid, mid, score, rank, 'old' AS model FROM {live_lists()} ANTI JOIN switched USING (uid)
UNION ALL
SELECT uid, mid, score, rank, 'new'
FROM {live_lists(entries="new_entries")} SEMI JOIN switched USING (uid)
"""

MESSAGE_OUTCOMES_SQL = f"""
WITH events AS (
    SELECT event_id AS log_id, uid, event_id = max(event_id) OVER (PARTITION BY uid) AS is_last
    FROM {LOGGED_EVENTS}
), final_lists AS (
    SELECT uid, list(mid ORDER BY rank) AS mids, arg_min(score, rank) AS best
    FROM ({LIVE_LISTS_FROM_LOG_SQL}) GROUP BY uid
)
SELECT log_id, message, if(uid IS NULL, 'refused', if(is_last, 'current', 'replaced')) AS status, uid,
       if(is_last, coalesce(mids, []), NULL) AS rec_mids, if(is_last, best, NULL) AS best_score
FROM ({RATING_MESSAGES_SQL}) LEFT JOIN events USING (log_id) LEFT JOIN final_lists USING (uid)
"""
