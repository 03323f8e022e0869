"""DuckDB reference SQL for the final results of the streams that merge ratings."""

from reelrank.plans.shared_sql import SCORED_EVENTS, genre_charts_sql

CURRENT_RATINGS_SQL = f"""
WITH changes AS (
    SELECT uid, mid, last(score ORDER BY event_id) AS score, first(ts ORDER BY event_id) AS ts,
           count(*) AS n_events
    FROM {SCORED_EVENTS} GROUP BY ALL
), held AS (
    SELECT uid, mid, min(ts) AS first_ts, true AS is_held FROM ratings GROUP BY uid, mid
)
SELECT uid, mid, score, if(is_held, first_ts, ts) AS ts, n_events
FROM changes LEFT JOIN held USING (uid, mid)
UNION ALL
SELECT *, 0 FROM ratings ANTI JOIN changes USING (uid, mid)
"""

CURRENT_AVERAGES = f"""(
    SELECT mid, avg(score) AS avg_score, count(*) AS n_scored
    FROM ({CURRENT_RATINGS_SQL}) WHERE isfinite(score) GROUP BY mid
)"""

CURRENT_MOVIE_STATS_SQL = f"""
SELECT mid, count(*) AS n_ratings, avg(score) FILTER (isfinite(score)) AS avg_score
FROM ({CURRENT_RATINGS_SQL}) GROUP BY mid
"""

CURRENT_GENRE_CHARTS_SQL = (
    f"SELECT genre, mid, score, rank FROM {genre_charts_sql(CURRENT_AVERAGES)}"
)
