"""Tests for source mixing: sample count distribution, source proportions and row order."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, repeat, when

from reelrank.llm import mixing, queries
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


@pytest.fixture(scope="module")
def docs(spark):
    """Return a corpus with a large source of short texts, a small source of long texts and a null source."""
    source = when(col("id") % 10 < 7, "web").when(col("id") % 10 == 7, "books")
    text = repeat(lit("é"), when(source == "books", 30).otherwise(10))
    return spark.range(20_000).select(
        col("id").alias("doc_id"), text.alias("text"), source.alias("source")
    )


@pytest.mark.parametrize("rate", [0.01, 1.0, 7.5, 900.0])
def test_counts_follow_poisson_distribution(spark, rate):
    n_samples = 1_500 if rate > 100 else 20_000
    counts = (
        spark.range(n_samples)
        .select(mixing.poisson(lit(rate), col("id")))
        .toArrow()[0]
        .to_numpy()
    )
    pmf = [
        math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        for k in range(counts.max() + 1)
    ]
    ks_statistic = np.abs(np.cumsum(np.bincount(counts) / n_samples - pmf)).max()
    assert ks_statistic < 1.63 / math.sqrt(n_samples)


def test_source_proportions_match_weights(docs):
    rates = mixing.compute_sampling_rates(
        docs, {"books": 3, None: 1, "absent": 5}, epochs=2
    )
    assert_same_rows(
        rates, [("web", 280_000, 0.0), ("books", 120_000, 6.0), (None, 80_000, 3.0)]
    )
    sizes = (
        mixing.resample_sources(docs, rates)
        .groupBy("source")
        .agg(F.sum(octet_length("text")))
    )
    assert dict(sizes.collect()) == pytest.approx(
        {"books": 720_000, None: 240_000}, rel=0.03
    )


def test_temperature_flattens_source_distribution(docs):
    target_bytes = {
        row.source: row.n_bytes * row.rate
        for row in mixing.compute_sampling_rates(docs, temperature=2).collect()
    }
    assert target_bytes["web"] / target_bytes["books"] == pytest.approx(
        math.sqrt(280 / 120)
    )
    assert sum(target_bytes.values()) == pytest.approx(480_000)


def test_row_order_is_shuffled_and_depends_only_on_seed(docs, monkeypatch):
    def collect_sample(df, seed: int = 0) -> list[tuple]:
        return list(
            zip(
                *mixing.resample_sources(df, rates, seed)
                .select("doc_id", "copy")
                .toArrow()
                .to_pydict()
                .values()
            )
        )

    rates = mixing.compute_sampling_rates(docs)
    baseline = collect_sample(docs)
    monkeypatch.setattr(mixing, "PARTITION_BYTES", 21_000)
    assert (
        baseline == collect_sample(docs.repartition(3)) != collect_sample(docs, seed=1)
    )
    ids = np.array(baseline)[:, 0]
    assert (
        abs(np.corrcoef(ids, np.arange(len(ids)))[0, 1]) < 0.03
        and (ids[1:] == ids[:-1]).sum() < 10
    )
    assert set(baseline) == {
        (doc_id, copy)
        for doc_id, count in Counter(ids).items()
        for copy in range(count)
    }


def test_upsamples_single_document_to_one_third_of_output(docs):
    docs = docs.withColumn("source", when(col("doc_id") == 0, "rare"))
    mixed = mixing.resample_sources(
        docs, mixing.compute_sampling_rates(docs, {"rare": 1, None: 2})
    )
    copies = mixed.filter("doc_id = 0").toArrow()["copy"].to_pylist()
    assert len(set(copies)) == len(copies) == pytest.approx(8_000, rel=0.04)


def test_preserves_columns_for_edge_case_rows(spark):
    rows = make_edge_case_rows(
        [generate_text(20, seed=1), generate_text(20_000, seed=2)]
    )
    docs = documents(
        spark, rows, ["source", "rate", "seed", "doc", "origin", "copy", "n_bytes"]
    )
    mixed = mixing.resample_sources(
        docs, mixing.compute_sampling_rates(docs, epochs=20), annotated=False
    )
    assert mixed.columns == docs.columns
    assert_same_rows(mixed.distinct(), docs.distinct())


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_text_returns_no_rows(spark, rows):
    docs = documents(spark, rows, ["source"])
    assert (
        mixing.resample_sources(docs, mixing.compute_sampling_rates(docs)).collect()
        == []
    )


def test_rejects_negative_weights(docs):
    with pytest.raises(ValueError, match="not negative"):
        mixing.compute_sampling_rates(docs, {"web": -1})


def test_query_plan_has_no_python_udfs_and_one_shuffle(spark, sample_dir):
    mixed = queries.mixed_sources(spark, sample_dir)
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert (
        "Python" not in plan and "Arrow" not in plan and plan.count(" Exchange ") == 1
    )
    assert mixed.count() == pytest.approx(
        queries.read_table(spark, sample_dir, "documents").count(), rel=0.15
    )
