"""DuckDB reference SQL for the final results of the log streams."""

from reelrank.plans.shared_sql import parse_lines_sql, trim_sql

RATING_MESSAGES_SQL = f"""
SELECT log_id, {trim_sql("string_split(raw_line, 'MOVIE_RATING_PREFIX:')[2]")} AS message
FROM server_log WHERE contains(raw_line, 'MOVIE_RATING_PREFIX:')
"""

PARSED_MESSAGES = parse_lines_sql(
    f"({RATING_MESSAGES_SQL})", "message", "|", "uid, mid, score, ts"
)

LOGGED_RATINGS_SQL = (
    f"SELECT log_id, uid, mid, score, ts FROM {PARSED_MESSAGES} WHERE reason IS NULL"
)
