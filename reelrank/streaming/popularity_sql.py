"""DuckDB reference SQL for the final monthly charts."""

from reelrank.plans.shared_sql import VALID_TS_PREDICATE, YEARMONTH, ranked

MONTHLY_EVENT_COUNTS = f"""(
    SELECT {YEARMONTH} AS yearmonth, mid, count(*) AS n_ratings
    FROM rating_events WHERE {VALID_TS_PREDICATE} GROUP BY ALL
)"""

MONTHLY_CHARTS_SQL = f"""
SELECT * FROM {ranked(MONTHLY_EVENT_COUNTS, "yearmonth", 100, "n_ratings DESC, mid")}
"""
