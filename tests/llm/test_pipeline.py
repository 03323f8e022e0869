"""End-to-end tests that each corpus pipeline stage is applied to the previous stage's output."""

from __future__ import annotations

from pyspark.sql.functions import col, length, when

import corpus_pipeline
from reelrank.sources.scratch import materialize
from tests.comparison import assert_same_rows, to_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.llm.test_packing import assert_tightly_packed, expected_pieces
from tests.llm.test_quality import junk


def write_corpus(spark, rows: list[tuple], data_dir) -> str:
    docs = documents(
        spark, rows, ["kept", "copy", "removed", "length", "dotted.name"]
    ).withColumns(
        {
            "source": when(col("doc_id") % 8 > 0, "web"),
            "n_chars": length("text").cast("long"),
        }
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


def test_stage_outputs_and_end_to_end_run(spark, tmp_path):
    passage = generate_text(60, seed=0)
    clean = {i: generate_text(100 + 9 * i, seed=i + 1) for i in range(80)}
    clean |= {i: f"{clean[i]}\n{passage}" for i in (10, 11, 12)}
    duplicates = [
        (100, clean[1]),
        (101, replace_random_words(clean[50], 3, seed=1)),
        (2, clean[2]),
    ]
    low_quality = [
        *enumerate(map(junk, range(9)), 200),
        *enumerate(EDGE_CASE_TEXTS, 300),
    ]
    data_dir = write_corpus(
        spark, [*clean.items(), *duplicates, *low_quality], tmp_path
    )

    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    raw, filtered, deduplicated, stripped, mixed, packed = stage_dfs
    assert all(df.dtypes == raw.dtypes for df in stage_dfs[:-1])
    assert_same_rows(filtered.select("doc_id", "text"), [*clean.items(), *duplicates])
    assert_same_rows(deduplicated.select("doc_id", "text"), clean.items())

    texts = dict(to_sorted_rows(stripped.select("doc_id", "text")))
    assert [i for i in clean if texts[i] != clean[i]] == [11, 12]
    assert passage[:50] not in texts[11] + texts[12]
    assert stripped.filter(col("n_chars") != length("text")).isEmpty()

    sampled = to_sorted_rows(mixed.select("doc_id", "text"))
    assert (
        set(sampled) < set(texts.items())
        and sum(doc_id % 8 == 0 for doc_id, _ in sampled) > len(sampled) / 6
    )
    assert_same_rows(
        packed.select("doc_id", "piece", "start", "length", "ids"),
        expected_pieces(sampled, 2048),
    )
    assert_tightly_packed(packed, 2048)
    assert_same_rows(corpus_pipeline.run(spark, data_dir), packed)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, [], tmp_path)).collect() == []
