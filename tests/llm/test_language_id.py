"""Tests for language identification: held-out accuracy, rejection and edge cases."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from reelrank.llm import language_id, queries
from reelrank.llm.kernels import centroids
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
)

# Synthetic languages. "bb" is written in two scripts.
LANGUAGE_SYLLABLES = [
    ("aa", SYLLABLES),
    ("bb", "ou ai que tion elle eux ment ier on ré".split()),
    ("bb", "ов ни ка ст ра по ли те ен до".split()),
    ("cc", "sch ung keit ver ein ach tz ü ber pf".split()),
]


def make_corpus(seeds: range, n_words: int) -> list[tuple[int, str, str]]:
    return [
        (
            i,
            generate_text(n_words, i, LANGUAGE_SYLLABLES[i % 4][1]),
            LANGUAGE_SYLLABLES[i % 4][0],
        )
        for i in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (1, None, "xx"),
        (2, "123", "yy"),
        (3, generate_text(50, seed=1), None),
    ]
    train_df = spark.createDataFrame(
        [*make_corpus(range(80), 120), *invalid_rows],
        "doc_id long, text string, lang string",
    )
    return language_id.fit_language_classifier(
        train_df.withColumn("label", lit("given"))
    )


def test_ngram_counts_match_python_reference_at_any_batch_position():
    text = "Abc, abd  ab 7 É"
    words = [f" {word} " for word in re.findall(r"[^\W\d]+", text.lower())]
    expected = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del expected[" "]
    vectors = centroids.count_ngrams(pa.array([text, None, "?", "xyz", text]))
    first, last = vectors.take([0]), vectors.take([4])
    assert sorted(first.values) == sorted(expected.values())
    assert (first.features == last.features).all() and (
        first.values == last.values
    ).all()


@pytest.mark.parametrize("n_words", [8, 3_000])
def test_classifies_unseen_texts_of_any_length_and_script(spark, model, n_words):
    rows = make_corpus(range(100, 140), n_words)
    predictions = language_id.identify_language(documents(spark, rows), model)
    assert_same_rows(
        predictions.select("doc_id", "language"),
        [(doc_id, lang) for doc_id, _, lang in rows],
    )
    assert (
        set(model.languages) == {"aa", "bb", "cc"}
        and list(model.languages).count("bb") > 1
    )


def test_rejects_unknown_languages_but_reports_nearest_language(spark, model):
    texts = [
        generate_text(200, 1, "γα λο πε ρι στ ων".split()),
        generate_text(200, 1, "xw yj qy wy jx hy cy".split()),
    ]
    for row in language_id.identify_language(
        documents(spark, enumerate(texts)), model
    ).collect():
        assert (row.rejected, row.language) == (
            True,
            "und",
        ) and row.nearest_language in model.languages


def test_handles_edge_case_rows(spark, model):
    rows = make_edge_case_rows([generate_text(60, seed=1), "́ ½ _"])
    predictions = language_id.identify_language(
        documents(spark, rows, ["score", "language"]), model
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.nearest_language != "und"
        ) == has_letter and 0 <= row.score <= has_letter


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = documents(spark, [], ["lang"])
    model = language_id.fit_language_classifier(empty_df)
    assert language_id.identify_language(empty_df, model).collect() == []
    predictions = language_id.identify_language(documents(spark, [(1, "kalo")]), model)
    assert_same_rows(predictions, [(1, "kalo", "und", 0.0, True, "und")])


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = dict(load_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    held_out = (
        queries.document_languages(spark, sample_dir).filter("held_out").collect()
    )
    correct = [
        row
        for row in held_out
        if row.lang_pred == labels[row.doc_id] and not row.rejected
    ]
    assert len(correct) > 0.98 * len(held_out)
