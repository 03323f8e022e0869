"""The results of exact scoring with a stored model, in DuckDB SQL."""

from reelrank.plans.shared_sql import FACTOR_COSINES, FACTOR_PRODUCTS, ranked

USER_LISTS = ranked(FACTOR_PRODUCTS, "uid", 20)

UNSEEN_PRODUCTS = f"""(
    FROM {FACTOR_PRODUCTS}
    ANTI JOIN ratings USING (uid, mid) ANTI JOIN rating_events USING (uid, mid)
)"""

PREDICTED_RATINGS_SQL = """
SELECT uid, mid, list_dot_product(u.features, m.features) AS predicted
FROM (SELECT DISTINCT uid, mid FROM rating_events)
JOIN user_factors u USING (uid) JOIN movie_factors m USING (mid)
"""

BEST_PREDICTIONS_SQL = f"SELECT * FROM {USER_LISTS}"

BEST_UNSEEN_PREDICTIONS_SQL = f"SELECT * FROM {ranked(UNSEEN_PRODUCTS, 'uid', 20)}"

SIMILAR_VECTORS_SQL = f"SELECT * FROM {ranked(FACTOR_COSINES, 'src_mid')}"
