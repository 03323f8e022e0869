"""Tests for toxicity scoring: held-out accuracy and span detection for injected toxic sentences."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, lit

from reelrank.llm import queries, sampling, toxicity
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
)

# These insults are made up for the test.
INSULTS = ["quorxle", "quorxling", "wyxbag", "jubjub"]


def insert_insults(text: str, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(2):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def make_corpus(doc_ids: range) -> list[tuple[int, str]]:
    """Generate ``(doc_id, text)`` rows in which every fifth document is toxic."""
    return [
        (
            i,
            (
                insert_insults(generate_text(20 + i % 150, i), i)
                if i % 5 == 0
                else generate_text(20 + i % 150, i)
            ),
        )
        for i in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(i, int(i % 5 == 0)) for i in range(300)] + [
        (0, 1),
        (5, 0),
        (1, None),
        (None, 1),
        (300, 1),
        (999, 1),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, toxic int").withColumn(
        "label", lit("given")
    )
    docs = documents(
        spark,
        [*make_corpus(range(300)), *make_corpus(range(9)), (300, None)],
        ["toxic", "label", "n_bytes"],
    )
    return toxicity.fit_toxicity(docs, labels)


def test_classifies_unseen_documents(spark, model):
    scored = toxicity.score_toxicity(
        documents(spark, make_corpus(range(400, 600))), model
    )
    assert_same_rows(
        scored.select("doc_id", "predicted"),
        [(i, int(i % 5 == 0)) for i in range(400, 600)],
    )


def test_detects_toxic_sentence_with_unseen_inflection_at_end_of_long_text(
    spark, model
):
    long_text = "É 🙂 " + generate_text(20_000, seed=1)
    texts = [f"{long_text} Kalo QUORXLISH, wyxbag mi! Tusha vek.", long_text]
    scored = toxicity.score_toxicity(documents(spark, enumerate(texts)), model)
    toxic, clean = scored.orderBy("doc_id").collect()
    assert [toxic.text[span.start : span.end] for span in toxic.offending] == [
        "Kalo QUORXLISH, wyxbag mi"
    ]
    assert (toxic.predicted, clean.predicted, clean.offending) == (1, 0, [])


def test_learns_each_insult_despite_cooccurrence_in_training(spark, model):
    scored = toxicity.score_toxicity(documents(spark, enumerate(INSULTS)), model)
    assert min(row.score for row in scored.collect()) > 0.5


def test_edge_case_rows_are_classified_as_non_toxic(spark, model):
    rows = make_edge_case_rows([generate_text(50, seed=1), generate_text(50, seed=2)])
    scored = toxicity.score_toxicity(documents(spark, rows, ["score", "fields"]), model)
    assert_same_rows(
        scored.select("doc_id", "fields", "predicted"),
        [(doc_id, "given", 0) for doc_id, _ in rows],
    )
    assert all(
        0 <= row.score < 0.3 and (row.text or row.score == 0)
        for row in scored.collect()
    )


def test_empty_training_set_produces_zero_scores(spark):
    empty_df = documents(spark, [])
    model = toxicity.fit_toxicity(
        empty_df, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert toxicity.score_toxicity(empty_df, model).collect() == []
    assert (
        toxicity.score_toxicity(documents(spark, [(1, "wyxbag")]), model).first().score
        == 0
    )


def test_training_sample_respects_limits_and_keeps_minority_class(spark):
    docs = documents(spark, make_corpus(range(300))).withColumn(
        "label", col("doc_id") < 5
    )
    labelled = sampling.fingerprint_documents(docs, "label")
    sample = sampling.balanced_sample(docs, labelled, sampling.SampleLimit(40, 10**6))
    assert len(sample) <= 40 and sample["label"].to_pylist().count(True) == 5
    sample = sampling.balanced_sample(docs, labelled, sampling.SampleLimit(300, 9_000))
    assert 7_000 < sum(map(len, sample["text"].to_pylist())) <= 9_000


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    true_labels = dict(load_sample_rows(sample_dir, "labels", "doc_id", "toxic"))
    held_out = queries.toxicity_scores(spark, sample_dir).filter("held_out").collect()
    outcomes = [
        (true_labels[row.doc_id], row.predicted)
        for row in held_out
        if row.doc_id in true_labels
    ]
    # The sample has fewer than 40 toxic training examples, spread across four languages.
    assert outcomes.count((1, 1)) > 5 * (
        outcomes.count((1, 0)) + outcomes.count((0, 1))
    )
