"""Live candidate generation and recommendations in DuckDB SQL."""

from reelrank.plans.shared_sql import NEIGHBOR_ENTRIES, SCORED_EVENTS, ranked


def _candidates(events: str, entries: str, only_last: bool, seen: bool) -> str:
    latest_filter = (
        "QUALIFY event_id = max(event_id) OVER (PARTITION BY uid)" if only_last else ""
    )
    candidates = f"""(
        SELECT t.event_id, t.uid, n.mid, t.mid AS trigger_mid, n.score AS similarity
        FROM (FROM {events} {latest_filter}) t JOIN {entries} n ON n.src_mid = t.mid
        WHERE {seen} = (
            EXISTS (FROM ratings r WHERE r.uid = t.uid AND r.mid = n.mid) OR EXISTS (
                FROM {events} e WHERE e.uid = t.uid AND e.mid = n.mid AND e.event_id <= t.event_id
            )
        )
    )"""
    return ranked(candidates, "event_id", 20, "similarity DESC, mid")


def live_lists(
    events: str = SCORED_EVENTS,
    entries: str = NEIGHBOR_ENTRIES,
    only_last: bool = True,
    seen: bool = False,
) -> str:
    """Build SQL that ranks unseen (or seen) movies for each user's latest event (or every event)."""
    scores = f"""(
        WITH numbered AS MATERIALIZED (
            SELECT *, row_number() OVER (PARTITION BY uid ORDER BY event_id) AS n FROM {events}
        ), windows AS (
            SELECT t.event_id, r.mid AS rated_mid, r.score AS rating
            FROM numbered t JOIN numbered r ON r.uid = t.uid AND r.n BETWEEN t.n - 19 AND t.n
        ), evidence AS (
            SELECT event_id, c.mid, uid, avg(link.score * rating) AS mean,
                   (count(*) FILTER (rating > 3))::INT AS likes,
                   (count(*) FILTER (rating <= 3))::INT AS dislikes
            FROM {_candidates("numbered", entries, only_last, seen)} c
            JOIN windows USING (event_id)
            JOIN {entries} link ON link.src_mid = c.mid AND link.mid = rated_mid
            WHERE link.score > 0.7::DOUBLE GROUP BY ALL
        )
        SELECT event_id, mid, uid,
               mean + log10(greatest(likes, 1)) - log10(greatest(dislikes, 1)) AS score,
               likes, dislikes
        FROM evidence
    )"""
    return ranked(scores, "event_id")


LIVE_CANDIDATES_SQL = f"""
SELECT * EXCLUDE (event_id)
FROM {_candidates(SCORED_EVENTS, NEIGHBOR_ENTRIES, only_last=True, seen=False)}
"""

LIVE_LIST_HISTORY_SQL = f"SELECT * FROM {live_lists(only_last=False)}"

REWATCH_LISTS_SQL = f"SELECT uid, mid, score, rank FROM {live_lists(seen=True)}"
