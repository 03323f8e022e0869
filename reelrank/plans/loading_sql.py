"""The results of the loading jobs in DuckDB SQL."""

from reelrank.plans.shared_sql import MOVIE_TEXT_COLUMNS, parse_lines_sql


def _parse_file_sql(file_kind: str, separator: str, fields: str) -> str:
    lines = f"(SELECT * FROM import_lines WHERE file_kind = '{file_kind}')"
    return parse_lines_sql(lines, "raw_line", separator, fields)


MOVIE_LINES = _parse_file_sql("movies", "^", f"mid, {MOVIE_TEXT_COLUMNS}")
RATING_LINES = _parse_file_sql("ratings", ",", "uid, mid, score, ts")
TAG_LINES = _parse_file_sql("tags", ",", "uid, mid, tag, ts")

DELIVERED_MOVIES = f"""(
    SELECT mid, {MOVIE_TEXT_COLUMNS} FROM {MOVIE_LINES} WHERE reason IS NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY mid)
)"""

REJECTED_LINES_SQL = f"""
SELECT line_id, file_kind, raw_line, reason FROM (
    FROM {MOVIE_LINES} UNION ALL BY NAME FROM {RATING_LINES} UNION ALL BY NAME FROM {TAG_LINES}
    UNION ALL BY NAME
    SELECT *, 'unknown_file' AS reason FROM import_lines
    WHERE file_kind NOT IN ('movies', 'ratings', 'tags')
) WHERE reason IS NOT NULL
"""

MERGED_CATALOG_SQL = f"""
WITH delivered AS {DELIVERED_MOVIES}
SELECT *, if(mid IN (SELECT mid FROM movies), 'replaced', 'inserted') AS status FROM delivered
UNION ALL
SELECT *, 'kept' FROM movies ANTI JOIN delivered USING (mid)
"""

MERGED_DELIVERY_SQL = f"""
WITH changes AS (
    SELECT uid, mid, last(score ORDER BY line_id) AS score, first(ts ORDER BY line_id) AS ts
    FROM {RATING_LINES} WHERE reason IS NULL AND isfinite(score) GROUP BY ALL
), held AS (
    SELECT uid, mid, min(ts) AS first_ts, true AS is_held FROM ratings GROUP BY uid, mid
), rated AS (
    SELECT mid, count(*) AS n_ratings, avg(score) FILTER (isfinite(score)) AS avg_score, max(ts) AS last_ts
    FROM (
        FROM ratings ANTI JOIN changes USING (uid, mid)
        UNION ALL
        SELECT uid, mid, score, if(is_held, first_ts, ts) FROM changes LEFT JOIN held USING (uid, mid)
    ) GROUP BY mid
), tagged AS (
    SELECT mid, string_agg(DISTINCT tag, '|' ORDER BY tag) AS joined, count(*) AS n_tag_rows
    FROM (SELECT mid, tag FROM movie_tags UNION ALL SELECT mid, tag FROM {TAG_LINES} WHERE reason IS NULL)
    GROUP BY mid
)
SELECT mid, coalesce(c.status, 'unlisted') AS status, title, if(c.status IS NULL, NULL, joined) AS tags,
       coalesce(n_tag_rows, 0) AS n_tag_rows, coalesce(n_ratings, 0) AS n_ratings, avg_score, last_ts
FROM ({MERGED_CATALOG_SQL}) c FULL JOIN tagged USING (mid) FULL JOIN rated USING (mid)
"""
