"""The results of the jobs on similar-movie lists, in DuckDB SQL."""

from reelrank.plans.shared_sql import RANKING_ORDER, FACTOR_COSINES, NEIGHBOR_ENTRIES

NEIGHBOR_EDGES_SQL = f"""
WITH edges AS {NEIGHBOR_ENTRIES}
SELECT *, EXISTS (FROM edges back WHERE back.src_mid = e.mid AND back.mid = e.src_mid) AS mutual
FROM edges e
"""

LIST_CHANGES_SQL = f"""
WITH stored AS (
    SELECT src_mid, list(mid ORDER BY {RANKING_ORDER}) AS old_mids FROM {NEIGHBOR_ENTRIES} GROUP BY 1
), fresh AS (
    SELECT src_mid, list(mid ORDER BY {RANKING_ORDER}) AS new_mids FROM {FACTOR_COSINES} GROUP BY 1
)
SELECT src_mid AS mid, coalesce(len(old_mids), 0) AS n_old, coalesce(len(new_mids), 0) AS n_new,
       coalesce(len(list_intersect(old_mids, new_mids)), 0) AS n_shared,
       old_mids[1] AS old_best, new_mids[1] AS new_best
FROM (SELECT mid AS src_mid FROM movie_neighbors UNION SELECT mid FROM movie_factors)
LEFT JOIN stored USING (src_mid) LEFT JOIN fresh USING (src_mid)
"""

ISLANDS_SQL = f"""
WITH RECURSIVE entries AS {NEIGHBOR_ENTRIES}, links AS (
    SELECT src_mid AS a, mid AS b FROM entries WHERE score > 0.7::DOUBLE
    UNION SELECT mid, src_mid FROM entries WHERE score > 0.7::DOUBLE
), reached(mid, origin) AS (
    SELECT mid, mid FROM (SELECT mid FROM movie_neighbors UNION SELECT mid FROM entries)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = mid WHERE origin < b
)
SELECT mid, min(origin) AS island_id, count(*) OVER (PARTITION BY min(origin)) AS island_size
FROM reached GROUP BY mid
"""
