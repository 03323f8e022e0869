"""Data quality checks that report issues without modifying the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from reelrank.functions.dates import is_epoch_seconds
from reelrank.functions.scores import finite_or_null
from reelrank.operators.ratings import HALF_STAR_SLOTS, RATING_KEY
from reelrank.session import repartition_for_fanout

# Grouping keys are nearly unique, so the aggregation needs many times the stored size in memory.
RATING_BYTES_PER_TASK = 2 * 2**20


def audit_rating_quality(ratings: DataFrame) -> DataFrame:
    """Return one row counting missing or off-scale scores, missing or invalid timestamps, and duplicates."""
    valid_scores = [slot / 2 for slot in range(1, HALF_STAR_SLOTS + 1)]
    conditions = {
        "n_rows": lit(True),
        "n_no_score": finite_or_null().isNull(),
        "n_off_scale": ~finite_or_null().isin(valid_scores),
        "n_no_ts": col("ts").isNull(),
        "n_bad_ts": ~is_epoch_seconds(),
    }
    partitioned = repartition_for_fanout(
        ratings.select(*RATING_KEY, "score", "ts"),
        *RATING_KEY,
        task_bytes=RATING_BYTES_PER_TASK,
    )
    row_counts = partitioned.groupBy(*RATING_KEY, "score", "ts").agg(
        count("*").alias("copies")
    )
    pair_counts = row_counts.groupBy(*RATING_KEY).agg(
        *(
            F.sum(when(condition, col("copies"))).alias(name)
            for name, condition in conditions.items()
        ),
        F.sum(col("copies") - 1).alias("n_exact_repeats"),
    )
    return pair_counts.agg(
        *(
            _sum_or_zero(col(name)).alias(name)
            for name in [*conditions, "n_exact_repeats"]
        ),
        _sum_or_zero(col("n_rows") - 1).alias("n_pair_repeats"),
    )


def _sum_or_zero(counts: Column) -> Column:
    return coalesce(F.sum(counts), lit(0))


def extract_id_references(df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the given id columns into ``(id_kind, id)`` rows."""
    return df.unpivot([], list(id_columns), "id_kind", "id")


def find_orphan_ids(references: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Return the distinct references missing from ``known_ids``, with their count as ``n_refs``.

    Aggregates before the join so that a hot id is reduced to a single row.
    """
    reference_counts = references.groupBy(*references.columns).agg(
        count("*").alias("n_refs")
    )
    return reference_counts.join(known_ids, ["id_kind", "id"], "left_anti")
