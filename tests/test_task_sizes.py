"""Tests that stages buffering rows in memory scale task count, rather than task size, with their input."""

from __future__ import annotations

import re

from pyspark.sql.functions import col, lit, md5, xxhash64

from reelrank.operators import audits, index


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_partition_counts(df) -> list[int]:
    return [
        int(count)
        for count in re.findall(r"hashpartitioning\(.*, (\d+)\)", get_physical_plan(df))
    ]


def test_audit_shuffles_once_and_scales_partitions_with_input_size(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(audits, "RATING_BYTES_PER_TASK", 4_000)
    id_hash = xxhash64("id")
    ratings_df = spark.range(20_000).select("id", id_hash, lit(1.0), id_hash)
    ratings_df.toDF("uid", "mid", "score", "ts").write.save(out_dir)
    (num_partitions,) = get_shuffle_partition_counts(
        audits.audit_rating_quality(spark.read.load(out_dir))
    )
    assert num_partitions > 80


def test_postings_use_small_partitions_and_join_terms_without_sorting(
    spark, out_dir, monkeypatch, session_settings
):
    monkeypatch.setattr(index, "TEXT_BYTES_PER_TASK", 4_000)
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    movies_df = spark.range(10_000).select("id", md5(col("id").cast("string")))
    movies_df.toDF("mid", "title").write.save(out_dir)
    postings_df = index.build_text_postings(spark.read.load(out_dir), ["title"])
    (num_partitions,) = get_shuffle_partition_counts(postings_df)
    assert num_partitions > 60
    assert "Sort" not in get_physical_plan(
        index.SearchIndex.over(postings_df).entries()
    )
