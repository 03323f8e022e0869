"""DuckDB reference queries for the content jobs."""

from reelrank.plans.shared_sql import pieces, ranked

GENRE_TERMS = pieces("lower(coalesce(genres, ''))", r"[| \t\n\x0B\f\r]")

GENRE_TFIDF_SQL = f"""
SELECT mid, term, tf, count(*) OVER (PARTITION BY term) AS df,
       tf * ln(((SELECT count(*) FROM movies) + 1) / (df + 1)) AS weight
FROM (
    SELECT mid, term, count(*) AS tf
    FROM (SELECT mid, unnest({GENRE_TERMS}) AS term FROM movies) GROUP BY ALL
)
"""

GENRE_COSINES = f"""(
    WITH units AS (
        SELECT mid, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY mid)) AS share
        FROM ({GENRE_TFIDF_SQL}) WHERE weight > 0
    )
    SELECT a.mid AS src_mid, b.mid, sum(a.share * b.share) AS score
    FROM units a JOIN units b USING (term) WHERE a.mid <> b.mid
    GROUP BY ALL HAVING round(score, 9) > 0.6
)"""

SIMILAR_GENRES_SQL = f"SELECT * FROM {ranked(GENRE_COSINES, 'src_mid')}"

NEAREST_GENRES_SQL = f"SELECT * FROM {ranked(GENRE_COSINES, 'src_mid', 20)}"
