"""Operations on ranked lists in the packed storage format ``(key, first_rank, recs)``.

``recs`` holds ``(mid, score)`` entries in rank order, and ``first_rank`` is the rank of its first
entry. A list of up to ``PAGE_SIZE`` entries is a single row with ``first_rank`` 1. Longer lists are
paginated across rows, so an unbounded list never has to fit into a single array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    greatest,
    least,
    lit,
    negative,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
)

from reelrank import schemas
from reelrank.operators.joins import attach

PAGE_SIZE = 8_192


def pack(ranked: DataFrame, key: str) -> DataFrame:
    """Aggregate ``(key, mid, score, rank)`` rows into packed lists."""
    first_rank = col("rank") - (col("rank") - 1) % PAGE_SIZE
    pages = ranked.groupBy(key, first_rank.alias("first_rank")).agg(
        sort_array(collect_list(struct("rank", "mid", "score"))).alias("entries")
    )
    recs = arrays_zip("entries.mid", "entries.score").cast(schemas.RECS)
    return pages.select(key, "first_rank", recs.alias("recs"))


def explode_lists(lists: DataFrame) -> DataFrame:
    """Explode packed lists into rows: all other columns, then ``mid``, ``score`` and ``rank``."""
    other_columns = [
        name for name in lists.columns if name not in ("first_rank", "recs")
    ]
    # A non-outer explode makes Spark add an empty-array filter, which evaluates each array twice.
    entries = lists.select(
        *other_columns, "first_rank", posexplode_outer("recs").alias("offset", "entry")
    )
    entries = entries.filter(col("offset").isNotNull())
    rank = col("first_rank") + col("offset")
    return entries.select(
        *other_columns, "entry.mid", "entry.score", rank.alias("rank")
    )


def sort_neighbors(neighbors: DataFrame) -> DataFrame:
    """Sort unordered ``(mid, recs)`` similarity lists by descending score, then by ``mid``."""
    by_score_then_mid = sort_array(
        arrays_zip(transform("recs.score", negative), "recs")
    )
    return neighbors.select("mid", lit(1), by_score_then_mid["recs"]).toDF(
        "src_mid", "first_rank", "recs"
    )


def truncate_lists(lists: DataFrame, length: Column | int) -> DataFrame:
    """Keep the first ``length`` entries of each list."""
    page_offset = col("first_rank") - 1
    slice_length = least(
        greatest(lit(length), page_offset) - page_offset, size("recs")
    ).cast("int")
    pages = lists.filter(col("first_rank") <= length)
    return pages.withColumn("recs", F.slice("recs", 1, slice_length))


def lookup_lists(
    lists: DataFrame, requests: DataFrame, key: str, length: Column | int
) -> DataFrame:
    """Join each request to its list on ``key`` and return the top ``length`` entries as ranked rows.

    Lists are truncated before the explode and need no window function, so hot keys add no cost per
    request. Requests with no matching list produce no rows.
    """
    if isinstance(length, int):
        return explode_lists(attach(requests, truncate_lists(lists, length), key))
    return explode_lists(truncate_lists(attach(requests, lists, key), length))
