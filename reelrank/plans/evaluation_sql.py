"""The model evaluation reports in DuckDB SQL."""

from reelrank.plans.scoring_sql import USER_LISTS
from reelrank.plans.shared_sql import (
    AVERAGES,
    FACTOR_PRODUCTS,
    NEIGHBOR_ENTRIES,
    SCORED_EVENTS,
    ranked,
)

PREDICTION_ERRORS_SQL = f"""
WITH guesses AS (
    SELECT score, list_dot_product(u.features, m.features) AS product, avg_score,
           (SELECT avg(score) FROM ratings WHERE isfinite(score)) AS overall
    FROM {SCORED_EVENTS}
    JOIN user_factors u USING (uid) JOIN movie_factors m USING (mid) JOIN {AVERAGES} USING (mid)
)
SELECT predictor, count(score) AS n_scored,
       (SELECT count(*) FROM {SCORED_EVENTS}) - count(score) AS n_skipped,
       sqrt(avg((score - CASE predictor WHEN 'factors' THEN product
                                        WHEN 'movie_mean' THEN avg_score
                                        ELSE overall END) ** 2)) AS rmse
FROM (VALUES ('factors'), ('movie_mean'), ('global_mean')) p(predictor) LEFT JOIN guesses ON true
GROUP BY predictor
"""

HIT_RATES_SQL = f"""
WITH targets AS (
    SELECT DISTINCT uid, mid FROM {SCORED_EVENTS}
    SEMI JOIN user_factors USING (uid) ANTI JOIN ratings USING (uid, mid) WHERE score > 3
), unseen AS (
    FROM (
        SELECT 'factors' AS recommender, * FROM {FACTOR_PRODUCTS} SEMI JOIN targets USING (uid)
        UNION ALL
        SELECT 'most_rated', uid, mid, n
        FROM (SELECT DISTINCT uid FROM targets), (SELECT mid, count(*) AS n FROM ratings GROUP BY 1)
    ) ANTI JOIN ratings USING (uid, mid)
), recommenders AS (
    SELECT unnest(['factors', 'most_rated']) AS recommender
), per_user AS (
    SELECT recommender, uid, count(*) AS wanted, count(rank) AS hits
    FROM (FROM recommenders, targets)
    LEFT JOIN {ranked("unseen", "recommender, uid", 20)} USING (recommender, uid, mid)
    GROUP BY ALL
)
SELECT recommender, count(uid) AS n_users, coalesce(sum(hits), 0)::BIGINT AS n_hits,
       avg(hits / 20) AS mean_precision, avg(hits / wanted) AS mean_recall,
       avg((hits > 0)::INT) AS hit_rate
FROM recommenders LEFT JOIN per_user USING (recommender) GROUP BY recommender
"""

CATALOG_EXPOSURE_SQL = f"""
WITH personal AS {USER_LISTS}, nearest AS (FROM {NEIGHBOR_ENTRIES} WHERE rank <= 6)
SELECT *, n_user_lists + n_similar_lists = 0 AS never_shown FROM (
    SELECT mid,
           (SELECT count(*) FROM ratings WHERE mid = m.mid) AS n_ratings,
           (SELECT count(*) FROM personal WHERE mid = m.mid) AS n_user_lists,
           (SELECT count(*) FROM nearest WHERE mid = m.mid) AS n_similar_lists
    FROM movies m
)
"""
