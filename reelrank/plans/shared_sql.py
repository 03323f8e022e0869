"""Subqueries and expressions shared by the DuckDB queries."""

MOVIE_TEXT_COLUMNS = (
    "title, descri, timelong, issue, shoot, lang, genres, actors, directors"
)

RANKING_ORDER = "round(score, 9) DESC, mid"

VALID_TS_PREDICATE = "ts BETWEEN 0 AND 2147483647"
YEARMONTH = "CAST(strftime(make_timestamp(ts * 1000000), '%Y%m') AS INTEGER)"

SCORED_EVENTS = "(SELECT * FROM rating_events WHERE isfinite(score))"

AVERAGES = """(
    SELECT mid, avg(score) AS avg_score, count(*) AS n_scored
    FROM ratings WHERE isfinite(score) GROUP BY mid
)"""

MOVIES_WITH_AVERAGE = f"""(
    SELECT movies.*, coalesce(avg_score, 0) AS avg_score
    FROM movies LEFT JOIN {AVERAGES} USING (mid)
)"""

NEIGHBOR_ENTRIES = """(
    SELECT src_mid, entry.mid AS mid, entry.score AS score,
           row_number() OVER (PARTITION BY src_mid ORDER BY entry.score DESC, entry.mid)::INT AS rank
    FROM (SELECT mid AS src_mid, unnest(recs) AS entry FROM movie_neighbors)
)"""

FACTOR_PRODUCTS = """(
    SELECT * FROM (
        SELECT uid, mid, list_dot_product(u.features, m.features) AS score
        FROM user_factors u, movie_factors m
    ) WHERE round(score, 9) > 0
)"""

FACTOR_COSINES = """(
    WITH sized AS (SELECT *, sqrt(list_dot_product(features, features)) AS norm FROM movie_factors)
    SELECT * FROM (
        SELECT a.mid AS src_mid, b.mid,
               list_dot_product(a.features, b.features) / (a.norm * b.norm) AS score
        FROM sized a, sized b WHERE a.mid <> b.mid AND a.norm > 0 AND b.norm > 0
    ) WHERE round(score, 9) > 0.6
)"""

TAG_LISTS = """(
    SELECT mid, list(DISTINCT tag ORDER BY tag) AS tag_list
    FROM movie_tags WHERE tag IS NOT NULL GROUP BY mid
)"""


def ranked(
    subquery: str,
    partition_keys: str,
    limit: int | str | None = None,
    order_by: str = RANKING_ORDER,
) -> str:
    """Build SQL that adds a per-key ``rank`` to a subquery, optionally keeping the top ``limit`` rows per key."""
    qualify_clause = "" if limit is None else f"QUALIFY rank <= {limit}"
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY {partition_keys} ORDER BY {order_by})::INT AS rank
        FROM {subquery} {qualify_clause}
    )"""


def genre_charts_sql(averages: str = AVERAGES) -> str:
    """Build SQL that selects the top ten movies by average score for each chart genre."""
    genre_movies = f"""(
        SELECT genre, mid, avg_score AS score, n_scored AS n_ratings
        FROM movies JOIN {averages} USING (mid)
        JOIN chart_genres ON contains(lower(genres), lower(genre))
    )"""
    return ranked(genre_movies, "genre", 10)


def trim_sql(expr: str) -> str:
    """Build SQL that trims leading and trailing spaces and control characters."""
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def pieces(expr: str, separator: str) -> str:
    """Build SQL that splits a string on a regex character class and drops trailing empty strings."""
    trimmed = f"regexp_replace({expr}, '{separator}+$', '')"
    return f"""CASE WHEN {expr} = '' THEN [''] WHEN {trimmed} = '' THEN []
                    ELSE regexp_split_to_array({trimmed}, '{separator}') END"""


def parse_lines_sql(subquery: str, column: str, separator: str, fields: str) -> str:
    """Build SQL that parses a delimited column into typed fields, with a ``reason`` for invalid rows."""
    field_names = fields.split(", ")
    numeric_fields = {"score": ("DOUBLE", r"[+-]?[0-9]+(\.[0-9]+)?")}
    numeric_fields |= dict.fromkeys(["uid", "mid", "ts"], ("BIGINT", "[+-]?[0-9]+"))
    select_exprs = []
    for position, name in enumerate(field_names, start=1):
        expr = trim_sql(f"parts[{position}]")
        if name in numeric_fields:
            sql_type, pattern = numeric_fields[name]
            expr = f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS {sql_type}), NULL)"
        select_exprs.append(f"{expr} AS {name}")
    bad_integer = " OR ".join(
        f"{name} IS NULL" for name in ("uid", "mid", "ts") if name in field_names
    )
    return f"""(
        SELECT *, CASE WHEN len(parts) < {len(field_names)} THEN 'too_few_fields'
                       WHEN {bad_integer} THEN 'bad_integer'
                       WHEN {"score IS NULL" if "score" in field_names else "false"} THEN 'bad_score'
                  END AS reason
        FROM (
            SELECT *, {", ".join(select_exprs)}
            FROM (SELECT *, string_split({column}, '{separator}') AS parts FROM {subquery})
        )
    )"""


def registered_user_calls_sql(endpoint: str) -> str:
    """Build SQL that selects registered users' requests to an endpoint, taking ``uid`` from their profile."""
    return f"""(
        SELECT r.* EXCLUDE (uid), p.uid, p.pref_genres
        FROM api_requests r JOIN user_profiles p USING (username) WHERE endpoint = '{endpoint}'
    )"""


NAME_HASH = """(list_reduce(
    flatten([
        if(point < 65536, [point], [55296 + (point - 65536) // 1024, 56320 + point % 1024])
        FOR point IN [unicode(letter)::BIGINT FOR letter IN regexp_extract_all(username, '(?s).')]
    ]),
    lambda total, unit: (total * 31 + unit) % 4294967296,
    0::BIGINT
) + 2147483648) % 4294967296 - 2147483648"""
