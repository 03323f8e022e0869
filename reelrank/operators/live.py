"""Real-time recommendations that re-rank the neighbors of a movie a user has just rated.

A *trigger* is a rating event together with the user's recent history as of that event:
``(event_id, uid, src_mid, recent)``. The streaming job scores each user's latest trigger and the
backfill scores all triggers, using the same operators. Events are ordered by ``event_id``, never by time.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    inline_outer,
    lit,
    log10,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from reelrank import schemas
from reelrank.functions.evidence import RANKED_SCHEMA, rank_block
from reelrank.operators import lists
from reelrank.operators.joins import attach, anti_join, semi_join
from reelrank.operators.ranking import add_global_row_number, top_k
from reelrank.operators.ratings import RATING_KEY
from reelrank.session import run_concurrently, repartition_for_fanout
from reelrank.sources.scratch import materialize

EVENT_FIELDS = ("event_id", "mid", "score")
HISTORY_SCHEMA = (
    "uid bigint, recent array<struct<event_id: bigint, mid: bigint, score: double>>"
)

# Sentinel event id that marks stored ratings as seen before any event.
MIN_EVENT_ID = -(2**63)

# Events per backfill chunk. Bounds the window partition size, however many events a user has.
STRETCH_EVENTS = 1_000

# Similarity lists up to this length are shuffled as one array instead of as individual rows.
SHORT_LIST = 256

# Triggers per scoring block. Inputs that fit in one block use a row-level join instead.
BLOCK_TRIGGERS = 2_048


@dataclass(frozen=True)
class LiveSettings:
    """Configuration for real-time scoring."""

    kept_events: int = 40
    used_events: int = 20
    n_candidates: int = 20
    min_similarity: float = 0.7
    like_above: float = 3.0
    # Recommend movies the user has already rated instead of unseen ones.
    rewatch: bool = False


def build_recent_histories(events: DataFrame, max_events: int) -> DataFrame:
    """Return ``(uid, recent)`` with each user's latest ``max_events`` events, newest first."""
    latest_events = top_k(
        events.select("uid", *EVENT_FIELDS), ["uid"], max_events, [desc("event_id")]
    )
    recent = sort_array(collect_list(struct(*EVENT_FIELDS)), asc=False)
    return latest_events.groupBy("uid").agg(recent.alias("recent"))


def extend_histories(
    histories: DataFrame, events: DataFrame, max_events: int
) -> DataFrame:
    """Merge new events into the histories, keeping the latest ``max_events`` per user."""
    existing_events = histories.select("uid", inline("recent"))
    return build_recent_histories(
        existing_events.unionByName(events.select("uid", *EVENT_FIELDS)), max_events
    )


def get_latest_triggers(histories: DataFrame, settings: LiveSettings) -> DataFrame:
    """Return a trigger for each user's latest event."""
    latest_event = col("recent")[0]
    return histories.select(
        latest_event["event_id"].alias("event_id"),
        "uid",
        latest_event["mid"].alias("src_mid"),
        F.slice("recent", 1, settings.used_events).alias("recent"),
    )


def build_all_triggers(events: DataFrame, settings: LiveSettings) -> DataFrame:
    """Build a trigger for every event.

    Partitioning the window by user alone would send a hot key, such as a shared account, to one task.
    Instead, events are numbered and split into chunks, each overlapping the end of the previous one.
    """
    overlap = settings.used_events - 1
    chunk_size = max(STRETCH_EVENTS, settings.used_events)
    numbered = add_global_row_number(
        events.select("uid", *EVENT_FIELDS), ["uid", "event_id"], "row_no"
    )
    primary_chunk, last_chunk = (
        floor((col("row_no") + offset) / chunk_size) for offset in (0, overlap)
    )
    replicated = numbered.withColumn(
        "stretch", explode(sequence(primary_chunk, last_chunk))
    )
    window = (
        Window.partitionBy("stretch", "uid").orderBy("row_no").rowsBetween(-overlap, 0)
    )
    triggers = replicated.withColumn(
        "recent", collect_list(struct("mid", "score")).over(window)
    )
    return triggers.filter(col("stretch") == primary_chunk).select(
        "event_id", "uid", col("mid").alias("src_mid"), "recent"
    )


def get_seen_movies(ratings: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``(uid, mid, since)`` for users with events, where ``since`` is the first-seen event id."""
    user_ratings = semi_join(ratings, events, "uid")
    interactions = events.select(*RATING_KEY, "event_id").union(
        user_ratings.select(*RATING_KEY, lit(MIN_EVENT_ID))
    )
    return interactions.groupBy(*RATING_KEY).agg(F.min("event_id").alias("since"))


def generate_candidates(
    triggers: DataFrame, neighbors: DataFrame, seen: DataFrame, settings: LiveSettings
) -> DataFrame:
    """Return each trigger's nearest unseen neighbors as ``(event_id, uid, src_mid, mid, score, rank)``.

    For a user with ``s`` seen movies, all candidates are within the first ``n_candidates + s`` list
    entries, so lists are truncated before the explode. ``seen`` may contain duplicate pairs.
    """
    requests = triggers.select("event_id", "uid", "src_mid")
    if settings.rewatch:
        neighbor_lists = attach(requests, neighbors, "src_mid")
    else:
        depths = seen.groupBy("uid").agg(
            (count("since") + settings.n_candidates).alias("depth")
        )
        neighbor_lists = lists.truncate_lists(
            attach(attach(requests, depths, "uid"), neighbors, "src_mid"), col("depth")
        )
    entries = lists.explode_lists(
        repartition_for_fanout(neighbor_lists, "event_id")
    ).join(seen, RATING_KEY, "left")
    was_seen = coalesce(col("since") <= col("event_id"), lit(False))
    candidates = entries.filter(was_seen == settings.rewatch).select(
        *requests.columns, "mid", "score"
    )
    candidates = candidates.distinct() if settings.rewatch else candidates
    return top_k(
        repartition_for_fanout(candidates, "event_id"),
        ["event_id"],
        settings.n_candidates,
        [desc("score"), "mid"],
    )


def filter_similarity_edges(neighbors: DataFrame, settings: LiveSettings) -> DataFrame:
    """Return ``(mid, rated_mid, similarity)`` edges for list entries above ``min_similarity``."""
    edges = lists.explode_lists(neighbors).filter(
        col("score") > settings.min_similarity
    )
    return edges.select("src_mid", "mid", "score").toDF(
        "mid", "rated_mid", "similarity"
    )


def filter_similarity_lists(neighbors: DataFrame, settings: LiveSettings) -> DataFrame:
    """Return ``(mid, recs)`` for each list page, keeping only entries above ``min_similarity``."""
    filtered_recs = F.filter(
        "recs",
        lambda rec: (rec["score"] > settings.min_similarity) & rec["mid"].isNotNull(),
    )
    return neighbors.select(col("src_mid").alias("mid"), filtered_recs.alias("recs"))


def score_candidates(
    candidates: DataFrame,
    triggers: DataFrame,
    similarities: DataFrame,
    settings: LiveSettings,
) -> DataFrame:
    """Return ``(event_id, uid, mid, score, likes, dislikes, rank)`` for candidates with evidence.

    Evidence consists of the recent events whose movie is in the candidate's similarity list. The
    score is the mean of similarity times rating, plus the log of the like count, minus the log of
    the dislike count. ``similarities`` is the output of ``filter_similarity_lists``.

    Each trigger has hundreds of candidate-event pairs, so the pairs are generated within tasks.
    Triggers for similar movies share most candidates and tend to have the same MinHash. Sorting by
    it groups them into blocks that receive each candidate's similarity list only once. Where a list
    is too large to replicate, the pairs are exploded into rows and scored with a join instead.
    """
    if triggers.select("event_id").limit(BLOCK_TRIGGERS + 1).count() <= BLOCK_TRIGGERS:
        candidate_rows = candidates.select("event_id", "mid").join(triggers, "event_id")
        return _score_rows(candidate_rows, similarities, settings)

    candidate_lists = candidates.groupBy("event_id").agg(
        collect_list("mid").alias("candidates")
    )
    recent = arrays_zip("recent.mid", "recent.score").cast(schemas.RECS)
    requests = triggers.join(candidate_lists, "event_id").select(
        *(col(name).cast("bigint") for name in ("event_id", "uid")),
        "src_mid",
        "candidates",
        F.filter(recent, lambda event: event["mid"].isNotNull()).alias("recent"),
        array_min(transform("candidates", lambda mid: F.hash(mid))).alias("min_hash"),
    )
    numbered = add_global_row_number(
        requests, ["min_hash", "src_mid", "event_id"], "row_no"
    ).drop("min_hash")
    long_list_mids = materialize(
        similarities.filter(size("recs") > SHORT_LIST).select("mid")
    )
    if long_list_mids.isEmpty():
        return _score_blocks(numbered, similarities, settings)

    candidate_mid = explode("candidates").alias("mid")
    fallback_keys = materialize(
        semi_join(
            numbered.select("src_mid", candidate_mid).distinct(), long_list_mids, "mid"
        )
    )
    block_scores = _score_blocks(
        anti_join(numbered, fallback_keys, "src_mid"),
        similarities.filter(size("recs") <= SHORT_LIST),
        settings,
    )
    candidate_rows = repartition_for_fanout(
        semi_join(numbered, fallback_keys, "src_mid"), "event_id"
    ).select("*", candidate_mid)
    return block_scores.union(_score_rows(candidate_rows, similarities, settings))


def _score_blocks(
    numbered_triggers: DataFrame, similarities: DataFrame, settings: LiveSettings
) -> DataFrame:
    blocks = numbered_triggers.withColumn(
        "block", floor(col("row_no") / BLOCK_TRIGGERS)
    )
    block_candidates = blocks.select(
        col("block").alias("target"), explode("candidates").alias("mid")
    ).distinct()
    like_threshold = settings.like_above

    def rank(block: pa.Table, block_similarities: pa.Table) -> pa.Table:
        return rank_block(block, block_similarities, like_threshold)

    similarities_by_block = attach(block_candidates, similarities, "mid").groupBy(
        "target"
    )
    cogrouped = (
        blocks.drop("src_mid", "row_no").groupBy("block").cogroup(similarities_by_block)
    )
    return cogrouped.applyInArrow(rank, RANKED_SCHEMA)


def _score_rows(
    candidates: DataFrame, similarities: DataFrame, settings: LiveSettings
) -> DataFrame:
    """Score ``(event_id, uid, mid, recent)`` rows by joining to the exploded similarity lists."""
    pairs = candidates.select(
        "event_id", "uid", "mid", explode("recent").alias("rated")
    ).select(
        "event_id", "uid", "mid", col("rated.mid").alias("rated_mid"), "rated.score"
    )
    similarities = similarities.select(
        "mid", inline_outer("recs").alias("rated_mid", "similarity")
    )
    is_like = col("score") > settings.like_above
    evidence = (
        attach(pairs, similarities, ["mid", "rated_mid"])
        .groupBy("event_id", "uid", "mid")
        .agg(
            avg(col("similarity") * col("score")).alias("score"),
            count_if(is_like).cast("int").alias("likes"),
            count_if(~is_like).cast("int").alias("dislikes"),
        )
    )
    boost, penalty = (log10(greatest(name, lit(1))) for name in ("likes", "dislikes"))
    return top_k(
        evidence.withColumn("score", col("score") + boost - penalty), ["event_id"], None
    )


def recommend(
    triggers: DataFrame, neighbors: DataFrame, seen: DataFrame, settings: LiveSettings
) -> DataFrame:
    """Generate and score candidates for each trigger."""
    candidates = generate_candidates(triggers, neighbors, seen, settings)
    return score_candidates(
        candidates, triggers, filter_similarity_lists(neighbors, settings), settings
    )


def pack_user_lists(triggers: DataFrame, ranked: DataFrame) -> DataFrame:
    """Build packed lists by ``uid``, one for each user's trigger, including empty lists."""
    packed = triggers.select("event_id", "uid").join(
        lists.pack(ranked, "event_id"), "event_id", "left"
    )
    return packed.select(
        "uid", lit(1).alias("first_rank"), coalesce("recs", array()).alias("recs")
    )


def compute_current_lists(
    events: DataFrame,
    ratings: DataFrame,
    neighbors: DataFrame,
    settings: LiveSettings = LiveSettings(),
) -> DataFrame:
    """Compute in one batch the packed lists that the streaming job would hold after the scored events.

    Triggers and seen movies are materialized to avoid reshuffling the events or ratings on each use.
    """
    triggers, seen = run_concurrently(
        events.sparkSession,
        lambda: materialize(
            get_latest_triggers(
                build_recent_histories(events, settings.used_events), settings
            )
        ),
        lambda: materialize(get_seen_movies(ratings, events)),
    )
    return pack_user_lists(triggers, recommend(triggers, neighbors, seen, settings))
