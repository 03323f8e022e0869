"""Explicit schemas for the site's tables. No job infers a schema from data."""

MOVIE_TEXT_COLUMNS = (
    "title",
    "descri",
    "timelong",
    "issue",
    "shoot",
    "lang",
    "genres",
    "actors",
    "directors",
)

RECS = "array<struct<mid: bigint, score: double>>"

MOVIES = "mid bigint, " + ", ".join(f"{name} string" for name in MOVIE_TEXT_COLUMNS)
RATINGS = "uid bigint, mid bigint, score double, ts bigint"
TAGS = "uid bigint, mid bigint, tag string, ts bigint"
MESSAGES = "log_id bigint, message string"
REJECTED_MESSAGES = f"{MESSAGES}, reason string"
PROFILES = "username string, uid bigint, is_first boolean, ts bigint, pref_genres array<string>"
MOVIE_LISTS = f"src_mid bigint, first_rank int, recs {RECS}"
USER_LISTS = f"uid bigint, first_rank int, recs {RECS}"
GENRE_LISTS = f"genre string, first_rank int, recs {RECS}"
MOVIE_PAGES = (
    f"{MOVIES}, avg_score double, tags array<string>, similar_mids array<bigint>"
)

INPUT_TABLES = {
    "movies": MOVIES,
    "ratings": RATINGS,
    "movie_tags": TAGS,
    "user_profiles": PROFILES,
    "rating_events": f"event_id bigint, {RATINGS}",
    "api_requests": (
        "request_id bigint, ts bigint, endpoint string, username string, "
        "uid bigint, mid bigint, num bigint, score double, arg string"
    ),
    "import_lines": "line_id bigint, file_kind string, raw_line string",
    "server_log": "log_id bigint, raw_line string",
    "movie_neighbors": f"mid bigint, recs {RECS}",
    "movie_factors": "mid bigint, features array<double>",
    "user_factors": "uid bigint, features array<double>",
    "chart_genres": "genre string",
}
