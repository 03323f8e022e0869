"""Tests for the shuffle volume and disk usage of personalized feeds."""

from __future__ import annotations

import time
from pathlib import Path

from pyspark.sql.functions import col, floor

from reelrank.operators import joins
from reelrank.sources.scratch import scratch_scope


def test_bitmap_prefilter_keeps_all_matches_with_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 64)
    df = spark.range(-10_000, 10_000).select(floor(col("id") / 2).alias("uid"))
    ids = range(-5_000, 5_000, 50)
    keys_df = spark.createDataFrame([(uid,) for uid in [*ids, 0, None]], "uid int")
    filtered_ids = [
        row.uid for row in joins.prefilter_by_bitmap(df, keys_df, "uid").collect()
    ]
    assert sorted(uid for uid in filtered_ids if uid in ids) == sorted([*ids, *ids])
    assert len(filtered_ids) < 2_000
