"""DuckDB reference queries for the catalog jobs."""

from reelrank.plans.shared_sql import MOVIES_WITH_AVERAGE, NEIGHBOR_ENTRIES, TAG_LISTS

CATALOG_WITH_TAGS_SQL = f"""
SELECT movies.*, list_aggregate(tag_list, 'string_agg', '|') AS tags,
       coalesce(len(tag_list), 0) AS n_tags
FROM movies LEFT JOIN {TAG_LISTS} USING (mid)
"""

MOVIE_PAGES_SQL = f"""
WITH nearest AS (
    SELECT src_mid, list(mid ORDER BY rank) AS mids
    FROM {NEIGHBOR_ENTRIES} SEMI JOIN movies USING (mid) WHERE rank <= 6 GROUP BY src_mid
)
SELECT m.*, coalesce(tag_list, []) AS tags, coalesce(mids, []) AS similar_mids
FROM {MOVIES_WITH_AVERAGE} m
LEFT JOIN {TAG_LISTS} USING (mid) LEFT JOIN nearest ON src_mid = m.mid
"""
