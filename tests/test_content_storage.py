"""Tests for the storage footprint of uncapped content-based recommendation lists."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    lit,
    sequence,
    size,
    struct,
    xxhash64,
)

from reelrank.operators import content, lists
from reelrank.sources.store import Store


def test_duplicate_lists_compress_on_disk(spark, out_dir):
    entry = struct(xxhash64("id").alias("mid"), lit(0.7).alias("score"))
    page_df = spark.range(lists.PAGE_SIZE).agg(collect_list(entry).alias("recs"))
    src_mids = explode(sequence(lit(1), lit(100))).alias("src_mid")
    stored_df = Store(spark, out_dir).publish(
        "content_lists", page_df.select(src_mids, "recs")
    )
    assert stored_df.select(F.sum(size("recs"))).first()[0] == 100 * lists.PAGE_SIZE
    assert (
        sum(file.stat().st_size for file in Path(out_dir).rglob("*.parquet"))
        < 10 * 8 * lists.PAGE_SIZE
    )


def test_similar_movies_are_ranked_without_shuffle_after_explode(spark, monkeypatch):
    plans, original_pack = [], lists.pack

    def spy_pack(ranked_df, key):
        plans.append(ranked_df._jdf.queryExecution().executedPlan().toString())
        return original_pack(ranked_df, key)

    monkeypatch.setattr(lists, "pack", spy_pack)
    movies_df = spark.createDataFrame(
        enumerate(["a|b", "a|b", "c"]), "mid bigint, genres string"
    )
    content.content_lists(content.tfidf(movies_df))
    assert plans[0].index("Generate explode") < plans[0].index("Exchange")
