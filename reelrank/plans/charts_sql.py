"""DuckDB reference queries for the statistics jobs."""

from reelrank.plans.shared_sql import (
    AVERAGES,
    VALID_TS_PREDICATE,
    YEARMONTH,
    genre_charts_sql,
)

MONTHLY_COUNTS = f"""(
    SELECT {YEARMONTH} AS yearmonth, mid, count(*) AS n_ratings
    FROM ratings WHERE {VALID_TS_PREDICATE} GROUP BY ALL
)"""

HALF_STAR_SLOTS = "(SELECT range::INT AS slot, range / 2 AS stars FROM range(1, 11))"
IN_SLOT = "score * 2 >= slot - 0.5 AND score * 2 < slot + 0.5"

STACKED_CHARTS_SQL = f"""
SELECT 'count' AS chart, 'all' AS bucket, mid, count(*)::DOUBLE AS value, NULL::INT AS rank
FROM ratings GROUP BY mid
UNION ALL SELECT 'monthly', yearmonth::VARCHAR, mid, n_ratings, NULL FROM {MONTHLY_COUNTS}
UNION ALL SELECT 'average', 'all', mid, avg_score, NULL FROM {AVERAGES}
UNION ALL SELECT 'genre_top', genre, mid, score, rank FROM {genre_charts_sql()}
"""

GENRE_TOP_MOVIES_SQL = f"SELECT * FROM {genre_charts_sql()}"

RATING_HISTOGRAM_SQL = f"""
SELECT uid, slot, stars, count(*) FILTER ({IN_SLOT}) AS n_ratings
FROM ratings, {HALF_STAR_SLOTS} GROUP BY ALL
"""
