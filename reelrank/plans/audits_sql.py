"""DuckDB reference queries for the data quality reports."""

from reelrank.plans.shared_sql import NEIGHBOR_ENTRIES, VALID_TS_PREDICATE


def _rating_quality_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows,
           count(*) FILTER (score IS NULL OR NOT isfinite(score)) AS n_no_score,
           count(*) FILTER (
               isfinite(score) AND score NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
           ) AS n_off_scale,
           count(*) FILTER (ts IS NULL) AS n_no_ts,
           count(*) FILTER (NOT {VALID_TS_PREDICATE}) AS n_bad_ts,
           count(*) - count(DISTINCT (uid, mid, score, ts)) AS n_exact_repeats,
           count(*) - count(DISTINCT (uid, mid)) AS n_pair_repeats
    FROM {table}
    """


RATING_QUALITY_SQL = (
    f"{_rating_quality_sql('ratings')} UNION ALL {_rating_quality_sql('rating_events')}"
)

DANGLING_IDS_SQL = f"""
SELECT table_name, id_kind, id AS missing_id, count(*) AS n_refs FROM (
    SELECT 'ratings' AS table_name, 'uid' AS id_kind, uid AS id FROM ratings
    UNION ALL SELECT 'ratings', 'mid', mid FROM ratings
    UNION ALL SELECT 'movie_tags', 'uid', uid FROM movie_tags
    UNION ALL SELECT 'movie_tags', 'mid', mid FROM movie_tags
    UNION ALL SELECT 'movie_neighbors', 'mid', mid FROM {NEIGHBOR_ENTRIES}
)
WHERE if(id_kind = 'uid',
         id NOT IN (SELECT uid FROM user_profiles), id NOT IN (SELECT mid FROM movies))
GROUP BY ALL
"""
