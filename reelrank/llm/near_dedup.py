"""Near-duplicate detection with MinHash LSH, odd sketches and exact Jaccard verification.

1. Compute band keys and an odd sketch for each text, and deduplicate identical shingle sets.
2. Treat the remaining documents that share a band as candidates. Compare their sketches, and group
   those that could be similar into candidate clusters.
3. Shuffle only the texts in those clusters, once each, to verify their edges on the full shingle sets.

Boilerplate fills a few buckets with otherwise unrelated documents, and a shared template creates a
cluster of documents just under the threshold. To avoid all-pairs comparison in both cases, the
documents are regrouped by their rarest shingles, which loses no edges.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    equal_null,
    explode,
    floor,
    inline,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from reelrank.functions.arrays import from_bytes, to_bytes, to_list_array
from reelrank.llm import linking
from reelrank.llm.frames import (
    annotate,
    checkpoint_and_clean_shuffles,
    text_or_empty,
    deduplicate_documents,
)
from reelrank.llm.kernels import sketches
from reelrank.llm.kernels.forests import PairPredicate
from reelrank.operators.joins import attach

SHINGLE_SIZE = 5
MIN_JACCARD_PERCENT = 75

# Size limits for one tile of pairwise comparisons.
SKETCHES_PER_TILE = 2_048
TEXTS_PER_TILE = 512
SHINGLES_PER_TILE = 1_000_000

# Up to this many texts may share a rare shingle by chance, so such groups are not merged into clusters.
COLLISION_GROUP_SIZE = 16

SIGNATURE_SCHEMA = "n_shingles long, set_hash long, bands array<long>, sketch binary"


def find_near_duplicates(
    docs: DataFrame,
    min_percent: int = MIN_JACCARD_PERCENT,
    shingle_words: int = SHINGLE_SIZE,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every row.

    Words are split on ASCII whitespace, with A to Z lowercased. Two documents match if their shingle
    sets have a Jaccard similarity of at least ``min_percent``; a text with too few words is one
    shingle. ``component_id`` is the smallest id in the connected component, and that document is kept.

    A text that is null or has no words matches nothing. The same applies to a row with a null id, which
    is kept with a null component. Rows with the same id count as one document and are all returned.
    """
    if not 0 < min_percent <= 100 or shingle_words < 1:
        raise ValueError(
            "min_percent must be from 1 to 100, and a shingle needs a word"
        )
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    signature_fn = partial(_compute_signatures, min_percent, shingle_words)
    signatures = checkpoint_and_clean_shuffles(
        annotate(texts, signature_fn, SIGNATURE_SCHEMA).drop("text")
    )
    eligible = signatures.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    eligible = deduplicate_documents(eligible, "set_hash")

    duplicates = checkpoint_and_clean_shuffles(_find_duplicate_sets(eligible))
    deduplicated = eligible.join(duplicates, ["doc_id", "set_hash"], "left_anti")
    candidates = _candidates(
        deduplicated, deduplicated.select("doc_id", explode("bands").alias("group"))
    )
    texts = deduplicate_documents(texts.filter(col("doc_id").isNotNull()), "text")
    clusters = linking.components(
        _find_candidate_edges(texts, candidates, min_percent, shingle_words)
    )
    verified_edges = _find_verified_edges(
        texts, candidates.join(clusters, "doc_id"), min_percent, shingle_words
    )
    components = linking.components(
        verified_edges.union(duplicates.select("doc_id", "original"))
    )

    labelled = signatures.select("doc_id", "n_shingles").join(
        components, "doc_id", "left"
    )
    labelled = labelled.withColumn("component_id", coalesce("component_id", "doc_id"))
    return labelled.withColumn("kept", equal_null("doc_id", "component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    min_percent: int = MIN_JACCARD_PERCENT,
    shingle_words: int = SHINGLE_SIZE,
) -> DataFrame:
    """Return the input rows that ``find_near_duplicates`` keeps, deduplicated by id and text."""
    duplicate_ids = checkpoint_and_clean_shuffles(
        find_near_duplicates(docs, min_percent, shingle_words)
        .filter(~col("kept"))
        .select("doc_id")
    )
    deduplicated = deduplicate_documents(docs, "text")
    return deduplicated.join(
        duplicate_ids, deduplicated["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _compute_signatures(min_percent: int, shingle_words: int, texts: pa.Array) -> dict:
    shingle_sets = sketches.shingle_sets(texts, shingle_words)
    min_hashes = sketches.min_hashes(shingle_sets)
    bands = sketches.band_keys(min_hashes, sketches.band_width(min_percent / 100))
    return {
        "n_shingles": np.fromiter(map(len, shingle_sets), np.int64),
        "set_hash": np.fromiter(
            map(xxhash.xxh3_64_intdigest, shingle_sets), np.uint64
        ).view(np.int64),
        "bands": to_list_array(bands.ravel(), np.full(len(bands), bands.shape[1])),
        "sketch": to_bytes(sketches.odd_sketches(min_hashes)),
    }


def _find_duplicate_sets(signatures: DataFrame) -> DataFrame:
    """Return ``(doc_id, set_hash, original)`` for documents whose shingle set also occurs under a smaller id."""
    # Add a band to the key, because a 64-bit hash alone could collide in a very large corpus.
    set_hashes = signatures.select("doc_id", "set_hash", col("bands")[0].alias("band"))
    join_keys = ["set_hash", "band"]
    id_ranges = set_hashes.groupBy(*join_keys).agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    )
    duplicates = attach(
        set_hashes, id_ranges.filter(col("original") < col("last")), join_keys
    )
    return duplicates.filter(col("original") < col("doc_id")).select(
        "doc_id", "set_hash", "original"
    )


def _candidates(signatures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return documents that share a group in ``entries``, with ``buckets (group, size)`` and ``centrality``.

    ``centrality`` is the sum of the bucket sizes, since a document in many large buckets resembles many others.
    """
    doc_buckets = (
        _drop_singleton_groups(entries)
        .groupBy("doc_id")
        .agg(
            collect_set(struct("group", "size")).alias("buckets"),
            F.sum("size").alias("centrality"),
        )
    )
    return checkpoint_and_clean_shuffles(
        signatures.select("doc_id", "n_shingles", "sketch").join(doc_buckets, "doc_id")
    )


def _drop_singleton_groups(entries: DataFrame) -> DataFrame:
    """Keep entries whose ``group`` has more than one row, and add the group's ``size``."""
    group_sizes = (
        entries.groupBy("group").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    return attach(entries, group_sizes, "group")


def _find_candidate_edges(
    texts: DataFrame, candidates: DataFrame, min_percent: int, shingle_words: int
) -> DataFrame:
    def build_members(bucketed: DataFrame) -> DataFrame:
        entries = bucketed.select("doc_id", "sketch", "centrality", inline("buckets"))
        load_columns = {
            "load": lit(1 / SKETCHES_PER_TILE),
            "group_load": col("size") / SKETCHES_PER_TILE,
        }
        return entries.withColumns(load_columns).drop("size")

    def regroup(doc_ids: DataFrame) -> DataFrame:
        entries = _prefix_filter_shingles(
            texts.join(doc_ids, "doc_id", "left_semi"), min_percent, shingle_words
        )
        return build_members(_candidates(candidates, entries))

    return linking.find_spanning_edges(
        build_members(candidates), partial(_make_sketch_predicate, min_percent), regroup
    )


def _prefix_filter_shingles(
    texts: DataFrame, min_percent: int, shingle_words: int
) -> DataFrame:
    """Return ``(doc_id, group)`` for each shingle that could be the rarest one shared with a matching text.

    This is prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008). Two texts share at most
    their rarest shared shingle and the more frequent ones. That bounds the size of any match found
    through a shingle, so the shingle is pruned if no text containing it is small enough.
    """

    def compute_shingles(batch: pa.Array) -> dict:
        shingle_sets = sketches.shingle_sets(batch, shingle_words)
        sizes = np.fromiter(map(len, shingle_sets), np.int64)
        return {
            "n_shingles": sizes,
            "shingles": to_list_array(
                np.concatenate(shingle_sets).view(np.int64), sizes
            ),
        }

    hashed = texts.withColumn("text_hash", xxhash64("text"))
    shingled = checkpoint_and_clean_shuffles(
        annotate(
            hashed, compute_shingles, "n_shingles long, shingles array<long>"
        ).drop("text")
    )
    keys = ["doc_id", "text_hash", "n_shingles"]
    set_size = col("n_shingles")
    shared_shingles = _drop_singleton_groups(
        shingled.select(*keys, explode("shingles").alias("group"))
    )
    by_frequency_desc = sort_array(collect_list(struct("size", "group")), asc=False)
    ordered = shared_shingles.groupBy(*keys).agg(by_frequency_desc.alias("own"))
    ranked = ordered.select(
        "doc_id", set_size, posexplode("own.group").alias("n_commoner", "group")
    )

    max_overlap = col("n_commoner").cast("long") + 1
    max_match_size = (
        floor(100 * max_overlap / min_percent) + max_overlap - set_size
    ).alias("max_partner")
    prefixes = ranked.filter(100 * max_overlap >= min_percent * set_size)
    prefixes = checkpoint_and_clean_shuffles(
        prefixes.select("doc_id", "group", set_size, max_match_size)
    )
    size_bounds = prefixes.groupBy("group").agg(
        F.min(set_size).alias("smallest"), F.max("max_partner").alias("largest")
    )
    can_match = (col("smallest") <= col("max_partner")) & (set_size <= col("largest"))
    return checkpoint_and_clean_shuffles(
        attach(prefixes, size_bounds, "group")
        .filter(can_match)
        .select("doc_id", "group")
    )


def _merge_groups(entries: DataFrame) -> DataFrame:
    """Merge groups into fewer ``(doc_id, group)`` entries, keeping documents that shared a group together.

    Small groups are merged if they have identical members, and larger ones if they overlap.
    """
    digest = xxhash64(F.sum(xxhash64("doc_id").cast("decimal(20, 0)"))).alias("digest")
    group_stats = entries.groupBy("group").agg(
        count("*").alias("size"), F.min("doc_id").alias("first"), digest
    )
    with_stats = checkpoint_and_clean_shuffles(
        attach(entries, group_stats.filter(col("size") > 1), "group")
    )
    is_small = col("size") <= COLLISION_GROUP_SIZE
    small_groups = (
        with_stats.filter(is_small)
        .select("doc_id", col("digest").alias("group"))
        .distinct()
    )
    clusters = linking.components(
        with_stats.filter(~is_small).select("doc_id", "first").toDF("a", "b")
    )
    return checkpoint_and_clean_shuffles(small_groups.union(clusters))


def _find_verified_edges(
    texts: DataFrame, candidates: DataFrame, min_percent: int, shingle_words: int
) -> DataFrame:
    def build_members(grouped: DataFrame) -> DataFrame:
        # Loads are multiples of a power of two, so that their floating-point sums do not depend on row order.
        slots = ceil(
            least(col("n_shingles") / SHINGLES_PER_TILE, lit(0.25)) * TEXTS_PER_TILE
        )
        load = (slots / TEXTS_PER_TILE).alias("load")
        with_load = grouped.select("doc_id", "sketch", "centrality", "group", load)
        group_loads = with_load.groupBy("group").agg(F.sum("load").alias("group_load"))
        return checkpoint_and_clean_shuffles(
            texts.join(attach(with_load, group_loads, "group"), "doc_id")
        )

    def regroup(doc_ids: DataFrame) -> DataFrame:
        entries = _prefix_filter_shingles(
            texts.join(doc_ids, "doc_id", "left_semi"), min_percent, shingle_words
        )
        return build_members(candidates.join(_merge_groups(entries), "doc_id"))

    cluster_members = build_members(
        candidates.withColumnRenamed("component_id", "group")
    )
    return linking.find_spanning_edges(
        cluster_members,
        partial(_make_jaccard_predicate, min_percent, shingle_words),
        regroup,
    )


def _make_sketch_predicate(min_percent: int, rows: pa.Table) -> PairPredicate:
    bitmaps = from_bytes(rows["sketch"], np.uint64)
    lower_bound = sketches.similarity_lower_bound(min_percent / 100)
    return (
        lambda left, right: sketches.estimated_similarity(bitmaps[left], bitmaps[right])
        >= lower_bound
    )


def _make_jaccard_predicate(
    min_percent: int, shingle_words: int, rows: pa.Table
) -> PairPredicate:
    is_candidate = _make_sketch_predicate(min_percent, rows)
    shingle_sets = sketches.shingle_sets(rows["text"].combine_chunks(), shingle_words)
    sizes = np.fromiter(map(len, shingle_sets), np.int64)
    n_shared = sketches.shared_counts(shingle_sets)

    def meets_threshold(
        overlap: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= min_percent * (sizes[left] + sizes[right] - overlap)

    def is_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        max_overlap = np.minimum(n_shared[left], n_shared[right])
        matches = is_candidate(left, right) & meets_threshold(max_overlap, left, right)
        left, right = left[matches], right[matches]
        overlaps = (
            len(np.intersect1d(shingle_sets[a], shingle_sets[b], assume_unique=True))
            for a, b in zip(left, right)
        )
        matches[matches] = meets_threshold(np.fromiter(overlaps, np.int64), left, right)
        return matches

    return is_match
