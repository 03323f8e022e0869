"""The search index and the search results in DuckDB SQL."""

from reelrank.plans.shared_sql import registered_user_calls_sql, ranked


def _words(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}]+')"


def _index_sql(documents: str) -> str:
    """Build SQL for an inverted index over ``(field, mid, text, is_added)`` rows."""
    return f"""(
        WITH postings AS (
            SELECT field, term, mid, count(*) AS tf, count(*) FILTER (is_added) AS tf_added
            FROM (SELECT *, unnest({_words("text")}) AS term FROM {documents})
            SEMI JOIN movies USING (mid) GROUP BY ALL
        ), fields AS (
            SELECT field, count(DISTINCT mid) AS n_docs, sum(tf) / n_docs AS avgdl
            FROM postings GROUP BY field
        )
        SELECT field, term, mid, tf, tf_added,
               (sum(tf) OVER (PARTITION BY field, mid))::BIGINT AS dl,
               count(*) OVER (PARTITION BY field, term) AS df, n_docs, avgdl
        FROM postings JOIN fields USING (field)
    )"""


def _single_byte_encode_sql(text: str) -> str:
    """Build SQL that encodes each character as one byte, since DuckDB's edit distance counts bytes.

    Each character maps to its position in the sorted distinct characters of ``word``, or 127 if absent.
    """
    chars = f"regexp_extract_all({text}, '(?s).')"
    alphabet = "list_sort(list_distinct(regexp_extract_all(word, '(?s).')))"
    char_code = f"coalesce(list_position({alphabet}, letter), 127)"
    return f"array_to_string([chr({char_code}) FOR letter IN {chars}], '')"


STORED_TAGS = "SELECT DISTINCT 'tags' AS field, mid, tag AS text, false AS is_added FROM movie_tags"

CATALOG_INDEX = _index_sql(f"""(
    {STORED_TAGS} UNION ALL
    SELECT field, mid, text, false
    FROM movies UNPIVOT (text FOR field IN (title, descri, genres, actors, directors))
)""")

UPDATED_TAG_INDEX = _index_sql(
    f"({STORED_TAGS} UNION ALL SELECT 'tags', mid, arg, true FROM {registered_user_calls_sql('newtag')})"
)

WEIGHTS = f"""(
    SELECT *, ln(1 + (n_docs - df + 0.5::DOUBLE) / (df + 0.5::DOUBLE)) AS idf,
           idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS weight
    FROM {CATALOG_INDEX}
)"""

TEXT_MATCHES = f"""(
    SELECT query_text, mid, max(field_score) AS score FROM (
        SELECT query_text, mid, field, sum(weight) AS field_score
        FROM (
            SELECT DISTINCT arg AS query_text, unnest({_words("arg")}) AS term
            FROM api_requests WHERE endpoint = 'search'
        ) JOIN {WEIGHTS} USING (term)
        WHERE field IN ('title', 'descri') GROUP BY ALL
    ) GROUP BY ALL
)"""

GENRE_MATCHES = f"""(
    SELECT query_text, mid, max((1 - edits / length(word)) * weight) AS score FROM (
        SELECT *, levenshtein({_single_byte_encode_sql("word")}, {_single_byte_encode_sql("term")}) AS edits
        FROM (
            SELECT DISTINCT arg AS query_text, lower(arg) AS word
            FROM api_requests WHERE endpoint = 'genres' AND arg <> ''
        ), (SELECT DISTINCT unnest({_words("genres")}) AS term FROM movies)
    ) JOIN {WEIGHTS} USING (term)
    WHERE field = 'genres'
      AND edits <= CASE WHEN length(word) <= 2 THEN 0 WHEN length(word) <= 5 THEN 1 ELSE 2 END
    GROUP BY ALL
)"""

MORE_LIKE_THIS_MATCHES = f"""(
    WITH weights AS MATERIALIZED {WEIGHTS}, telling AS (
        SELECT mid AS src_mid, field, term FROM weights WHERE df > 1
        QUALIFY row_number() OVER (PARTITION BY mid ORDER BY tf * idf DESC, field, term) <= 25
    )
    SELECT src_mid, mid, sum(weight) AS score
    FROM telling JOIN weights USING (field, term) WHERE mid <> src_mid GROUP BY ALL
)"""

CATALOG_INDEX_SQL = f"SELECT * EXCLUDE (tf_added) FROM {CATALOG_INDEX}"

UPDATED_TAG_INDEX_SQL = f"SELECT * EXCLUDE (field) FROM {UPDATED_TAG_INDEX}"

TEXT_SEARCH_SQL = f"SELECT * FROM {ranked(TEXT_MATCHES, 'query_text', 100)}"

FUZZY_GENRE_SEARCH_SQL = f"SELECT * FROM {ranked(GENRE_MATCHES, 'query_text', 100)}"

MORE_LIKE_THIS_SQL = f"SELECT * FROM {ranked(MORE_LIKE_THIS_MATCHES, 'src_mid', 6)}"
