"""A three-table inverted index of the catalog, with BM25 weighting.

The weighting follows Robertson and Zaragoza (2009). Each field is indexed and weighted independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, lit, log, size

from reelrank.functions.text import words
from reelrank.operators.catalog import distinct_tags
from reelrank.operators.joins import attach, anti_join, semi_join
from reelrank.session import repartition_for_fanout

TEXT_FIELDS = ("title", "descri", "genres", "actors", "directors")
TAG_FIELD = "tags"

# Composite key of a term. The higher-cardinality column comes first to speed up sorts.
TERM_KEY = ["term", "field"]

# Term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75

# Kept small because each task counts its tokens in memory, at many times their stored size.
TEXT_BYTES_PER_TASK = 2 * 2**20


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index of ``(field, term, mid, tf, dl)`` postings, with term frequency and field length.

    ``terms`` is ``(field, term, df)``, and ``fields`` is ``(field, n_docs, n_tokens, avgdl)``.
    """

    postings: DataFrame
    terms: DataFrame
    fields: DataFrame

    @classmethod
    def over(cls, postings: DataFrame) -> SearchIndex:
        """Build an index from postings. Materialize them first, as they are read three times."""
        terms = postings.groupBy(*TERM_KEY).agg(count("*").alias("df"))
        lengths = postings.select("field", "mid", "dl").distinct()
        return cls(
            postings, terms, _sum_field_stats(lengths.select("field", lit(1), "dl"))
        )

    def of_fields(self, fields: Sequence[str]) -> SearchIndex:
        """Filter the index to the given fields."""
        field_filter = col("field").isin(*fields)
        return SearchIndex(
            *(
                table.filter(field_filter)
                for table in (self.postings, self.terms, self.fields)
            )
        )

    def restricted_to(self, terms: DataFrame) -> SearchIndex:
        """Filter the index to the given terms, which must include their ``df`` column."""
        term_stats = terms.select(*TERM_KEY, "df").distinct()
        return SearchIndex(
            join_terms(self.postings, term_stats, "left_semi"), term_stats, self.fields
        )

    def entries(self) -> DataFrame:
        """Join each posting to its term and field statistics."""
        # Safe to broadcast: there is one row per indexed field, regardless of catalog size.
        joined = join_terms(self.postings, self.terms, "left").join(
            broadcast(self.fields), "field"
        )
        return joined.select(
            "field", "term", "mid", "tf", "dl", "df", "n_docs", "avgdl"
        )

    def weights(self) -> DataFrame:
        """Return ``(field, term, mid, tf, df, idf, weight)`` with the BM25 weight of each posting."""
        tf, df = col("tf"), col("df")
        idf = log(1 + (col("n_docs") - df + 0.5) / (df + 0.5))
        saturation = BM25_K1 * (1 - BM25_B + BM25_B * col("dl") / col("avgdl"))
        weight = idf * (BM25_K1 + 1) * tf / (tf + saturation)
        return self.entries().select(
            *TERM_KEY, "mid", tf, df, idf.alias("idf"), weight.alias("weight")
        )


def join_terms(rows: DataFrame, terms: DataFrame, how: str = "inner") -> DataFrame:
    """Shuffle hash join to distinct terms, with ``terms`` as the build side and ``rows`` streamed."""
    return attach(rows, terms.hint("shuffle_hash"), TERM_KEY, how)


def build_text_postings(
    movies: DataFrame, fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Build postings for the given text columns of the catalog."""
    texts = movies.unpivot("mid", list(fields), "field", "text")
    # Repartition by movie before tokenizing to avoid a more expensive shuffle of the tokens.
    by_movie = repartition_for_fanout(texts, "mid", task_bytes=TEXT_BYTES_PER_TASK)
    tokens = by_movie.select("field", "mid", words("text").alias("words"))
    exploded = tokens.withColumn("dl", size("words").cast("bigint")).select(
        "field", explode("words").alias("term"), "mid", "dl"
    )
    term_counts = exploded.groupBy(*TERM_KEY, "mid", "dl").agg(count("*").alias("tf"))
    return term_counts.select(*TERM_KEY, "mid", "tf", "dl")


def count_tag_terms(tags: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``(field, term, mid, tf)`` counts from the ``(mid, tag)`` rows of known movies.

    Tags are tokenized individually, so a heavily tagged movie never produces one large string.
    """
    tokens = tags.select(
        lit(TAG_FIELD).alias("field"), explode(words("tag")).alias("term"), "mid"
    )
    term_counts = tokens.groupBy(*TERM_KEY, "mid").agg(count("*").alias("tf"))
    return semi_join(term_counts, movies, "mid")


def build_tag_postings(tags: DataFrame, movies: DataFrame) -> DataFrame:
    """Build postings for each movie's distinct tags."""
    return _with_field_lengths(count_tag_terms(distinct_tags(tags), movies))


def build_catalog_postings(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Build postings for all searchable fields."""
    return build_text_postings(movies).union(build_tag_postings(tags, movies))


def add_to_index(index: SearchIndex, added_counts: DataFrame) -> SearchIndex:
    """Return the index with additional ``(field, term, mid, tf)`` counts merged in.

    Only the postings of changed movies are re-aggregated, and statistics are updated incrementally.
    """
    doc_key = ["field", "mid"]
    changed_docs = added_counts.groupBy(*doc_key).agg(F.sum("tf").alias("n_tokens"))
    old_counts = semi_join(index.postings, changed_docs, doc_key).select(
        *TERM_KEY, "mid", "tf"
    )
    merged_counts = (
        old_counts.unionByName(added_counts)
        .groupBy(*TERM_KEY, "mid")
        .agg(F.sum("tf").alias("tf"))
    )
    unchanged_postings = anti_join(index.postings, changed_docs, doc_key)

    new_postings = added_counts.join(
        old_counts, [*TERM_KEY, "mid"], "left_anti"
    ).select(*TERM_KEY, lit(1))
    new_docs = anti_join(changed_docs, old_counts, doc_key).select(
        "field", lit(1), lit(0)
    )
    new_tokens = changed_docs.select("field", lit(0), "n_tokens")
    old_totals = index.fields.select("field", "n_docs", "n_tokens")
    return SearchIndex(
        postings=_with_field_lengths(merged_counts).unionByName(unchanged_postings),
        terms=index.terms.union(new_postings)
        .groupBy(*TERM_KEY)
        .agg(F.sum("df").alias("df")),
        fields=_sum_field_stats(old_totals.union(new_docs).union(new_tokens)),
    )


def _with_field_lengths(counts: DataFrame) -> DataFrame:
    lengths = counts.groupBy("field", "mid").agg(F.sum("tf").alias("dl"))
    return attach(counts, lengths, ["field", "mid"]).select(
        *TERM_KEY, "mid", "tf", "dl"
    )


def _sum_field_stats(partial_counts: DataFrame) -> DataFrame:
    """Sum positional ``(field, n_docs, n_tokens)`` rows by field and compute ``avgdl``."""
    totals = (
        partial_counts.toDF("field", "n_docs", "n_tokens")
        .groupBy("field")
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
    )
    return totals.withColumn("avgdl", col("n_tokens") / col("n_docs"))
