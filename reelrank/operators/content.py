"""Content-based movie similarity from TF-IDF genre vectors.

Many movies have identical genre vectors, so similarity is computed between distinct vectors
(*profiles*). The resulting lists are joined back to each profile's movies as the last step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    log,
    lower,
    size,
    sort_array,
    struct,
    to_json,
    unwrap_udt,
)

from reelrank.functions.scores import hash_bucket, rounded
from reelrank.functions.text import split_on_separators
from reelrank.operators import lists
from reelrank.operators.factors import SIMILARITY_THRESHOLD
from reelrank.operators.joins import attach
from reelrank.operators.ranking import top_k
from reelrank.operators.sparse import SparseVectors
from reelrank.session import repartition_for_fanout
from reelrank.sources.scratch import materialize

# Split on the pipe delimiter and ASCII whitespace, so "Science Fiction" is two terms.
TERM_SEPARATORS = "| \t\n\x0b\f\r"

N_HASH_BUCKETS = 50
NEIGHBOR_LIST_LENGTH = 20

# Target number of movies per slice when splitting a large profile.
SLICE_MOVIES = 128

# Bytes of profile pairs per task, small enough to sort the exploded movie rows in memory.
PAIR_BYTES_PER_TASK = 4 * 2**20

# Top-k search tries these cosine thresholds first, since they leave few pairs to score.
SEARCH_THRESHOLDS = (0.95, 0.8, 0.7)


def genre_terms() -> Column:
    """Tokenize ``genres`` into lowercase terms. Missing genres yield a single empty term."""
    return split_on_separators(lower(coalesce("genres", lit(""))), TERM_SEPARATORS)


def term_frequencies(movies: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """Return ``(mid, term, tf)``. If ``n_buckets`` is set, ``term`` is the hash bucket index."""
    terms = movies.select("mid", genre_terms().alias("terms"))
    if n_buckets is None:
        exploded = terms.select("mid", explode("terms").alias("term"))
        return exploded.groupBy("mid", "term").agg(count("*").alias("tf"))
    hashed = HashingTF(
        numFeatures=n_buckets, inputCol="terms", outputCol="counts"
    ).transform(terms)
    sparse = hashed.select("mid", unwrap_udt("counts").alias("counts"))
    buckets = sparse.select(
        "mid", inline(arrays_zip("counts.indices", "counts.values"))
    )
    return buckets.toDF("mid", "term", "tf").withColumn("tf", col("tf").cast("bigint"))


def tfidf(movies: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """Return ``(mid, term, tf, df, weight)``, where the weight is ``tf * ln((N + 1) / (df + 1))``."""
    frequencies = term_frequencies(movies, n_buckets)
    n_movies = movies.select(count("*")).scalar()
    doc_frequencies = frequencies.groupBy("term").agg(count("*").alias("df"))
    term_stats = doc_frequencies.withColumn(
        "idf", log((n_movies + 1) / (col("df") + 1))
    )
    weight = (col("tf") * col("idf")).alias("weight")
    return attach(frequencies, term_stats, "term").select(
        "mid", "term", "tf", "df", weight
    )


def content_lists(
    weights: DataFrame, threshold: float = SIMILARITY_THRESHOLD, k: int | None = None
) -> DataFrame:
    """Build packed lists by ``src_mid`` of other movies with cosine similarity above ``threshold``.

    Without ``k``, the output is quadratic in the catalog size. With ``k``, only the ``k + 1`` lowest
    ids of each profile are candidates, and a profile's search stops once it has enough neighbors.
    """
    if k is not None and not 1 <= k < lists.PAGE_SIZE:
        raise ValueError(f"k must be between 1 and {lists.PAGE_SIZE - 1}")
    k_with_self = None if k is None else k + 1
    members = materialize(_build_profiles(weights))
    profiles = members.filter(col("mid") == col("profile"))
    vectors = SparseVectors(
        profiles.select(col("profile").alias("id"), inline("vector"))
    )
    if k is None:
        candidates = _expand_to_members(
            materialize(vectors.similar_pairs(threshold)), "other_id", members, "id"
        )
    else:
        candidates = _find_neighbor_candidates(vectors, members, threshold, k_with_self)
    profile_lists = lists.pack(
        top_k(candidates.drop("other_id"), ["id"], k_with_self), "id"
    )
    neighbors = _drop_self_matches(
        _expand_to_members(profile_lists, "id", members).withColumnRenamed(
            "mid", "src_mid"
        )
    )
    return neighbors if k is None else lists.truncate_lists(neighbors, k)


def _find_neighbor_candidates(
    vectors: SparseVectors, members: DataFrame, threshold: float, n: int
) -> DataFrame:
    """Return ``(id, other_id, score, mid)`` rows that include each profile's ``n`` nearest movies.

    The threshold is lowered iteratively, and a profile's search stops once it has ``n`` matches.
    Denser catalogs stop earlier.
    """
    eligible = top_k(members.select("profile", "mid"), ["profile"], n, ["mid"])
    eligible = materialize(eligible.select(col("profile").alias("other_id"), "mid"))
    pending_ids = eligible.select(col("other_id").alias("id")).distinct()
    results = []
    for cutoff in (cutoff for cutoff in SEARCH_THRESHOLDS if cutoff > threshold):
        matches = attach(vectors.similar_to(pending_ids, cutoff), eligible, "other_id")
        matches = materialize(top_k(matches, ["id"], n))
        completed_ids = matches.filter(col("rank") == n).select("id")
        results.append(matches.drop("rank").join(completed_ids, "id", "left_semi"))
        pending_ids = pending_ids.join(completed_ids, "id", "left_anti")
    remaining_matches = attach(
        vectors.similar_to(pending_ids, threshold), eligible, "other_id"
    )
    return reduce(DataFrame.unionByName, results, remaining_matches)


def _build_profiles(weights: DataFrame) -> DataFrame:
    """Return ``(mid, vector, profile, n_slices)``. A profile's id is its lowest movie id."""
    entry = struct("df", "term", "weight")
    vectors = (
        weights.filter(col("weight") > 0)
        .groupBy("mid")
        .agg(sort_array(collect_list(entry)).alias("vector"))
    )
    keyed = vectors.withColumn("key", to_json("vector"))
    n_slices = ceil(count("*") / SLICE_MOVIES).alias("n_slices")
    return attach(
        keyed, keyed.groupBy("key").agg(F.min("mid").alias("profile"), n_slices), "key"
    ).drop("key")


def _expand_to_members(
    df: DataFrame, profile_column: str, members: DataFrame, *partition_keys: str
) -> DataFrame:
    """Repeat each row for every movie of the profile in ``profile_column``, adding its ``mid``.

    AQE cannot anticipate this fan-out, so large profiles are split into slices and repartitioned
    before the explode. Slices are distributed evenly, or by ``partition_keys`` (the downstream
    grouping keys) to avoid shuffling the exploded rows.
    """
    slices = members.select(
        col("profile").alias(profile_column),
        hash_bucket(col("n_slices"), "mid").alias("slice"),
        "mid",
    )
    groups = slices.groupBy(profile_column, "slice").agg(
        collect_list("mid").alias("mids")
    )
    repartitioned = repartition_for_fanout(
        attach(df, groups, profile_column),
        *partition_keys,
        task_bytes=PAIR_BYTES_PER_TASK,
    )
    return repartitioned.select(*df.columns, explode("mids").alias("mid"))


def _drop_self_matches(neighbors: DataFrame) -> DataFrame:
    """Remove each movie from its own list and decrement ``first_rank`` on subsequent pages."""
    src_mid = col("src_mid")
    first_rec = col("recs")[0]
    is_after_self = (rounded(first_rec["score"]) < 1) | (first_rec["mid"] > src_mid)
    needs_rank_shift = (col("first_rank") > 1) & is_after_self
    has_others = (size("recs") > 1) | (first_rec["mid"] != src_mid)
    return neighbors.filter(has_others).select(
        src_mid,
        (col("first_rank") - needs_rank_shift.cast("int")).alias("first_rank"),
        F.filter("recs", lambda rec: rec["mid"] != src_mid).alias("recs"),
    )
