"""Tests for quality filtering: signal counts, rule accuracy estimation and keep/drop decisions."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import quality, queries
from reelrank.llm.kernels import signals
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
)


def plain_counts(text: str | None) -> tuple[int, ...]:
    """Compute reference values of ``signals.COUNT_COLUMNS`` for one text in pure Python."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(signals.SPACES)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(
            {
                i + j
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for j in range(3)
            }
        ),
        sum(map(str.isalpha, text)),
        sum(char.isalpha() and char.isupper() for char in text),
        text.count("!"),
        sum(any(map(str.isalpha, word)) for word in words),
        max(Counter(words).values(), default=0),
        len(lines),
        sum(
            bool(re.search(signals.SENTENCE_END, line.rstrip(signals.SPACES)))
            for line in lines
        ),
    )


def junk(seed: int) -> str:
    """Generate low-quality text using one of three corruptions, selected by the seed."""
    words = generate_text(120, seed).split()
    return [" | ".join(words), "### ".join(words), "!! ".join(words).upper()][seed % 3]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from([*'aB \n\r\v#!."é\xa0。»🙂', "a b ", "a\n"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_signal_counts_match_python_reference(texts):
    counts = signals.count_signals(pa.array(texts))
    assert list(zip(*(counts[name] for name in signals.COUNT_COLUMNS))) == list(
        map(plain_counts, texts)
    )


def test_em_recovers_rule_accuracies_without_labels():
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.99, 0.95, 0.9, 0.7, 0.97])
    accuracy_on_bad = np.array([0.6, 0.9, 0.8, 0.5, 0.4])
    is_good = rng.random((60_000, 1)) < 0.7
    is_correct = rng.random((60_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, quality.GOOD, quality.BAD) * (
        rng.random((60_000, 5)) < 0.8
    )
    model = quality.expectation_maximization(
        quality.RULES[:5], *np.unique(votes, axis=0, return_counts=True)
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)


@pytest.mark.parametrize("n_junk", [0, 3, 150])
def test_rejects_low_quality_text_but_tolerates_single_bad_vote(spark, n_junk):
    clean = [generate_text(60 + seed, seed) for seed in range(100)]
    unpunctuated = [generate_text(90, seed).replace(".", "") for seed in range(10)]
    texts = [*clean, *unpunctuated, *map(junk, range(n_junk))]
    scored = (
        quality.score_quality(
            quality.add_quality_signals(documents(spark, enumerate(texts)))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in scored] == [True] * 110 + [False] * n_junk
    assert scored[100].votes.count(quality.BAD) == 1 and all(
        row.quality < 0.5 for row in scored[110:]
    )


def test_signals_and_filter_handle_edge_case_rows(spark):
    rows = make_edge_case_rows(
        [
            generate_text(50, seed=1),
            generate_text(49, seed=2),
            generate_text(100_000, seed=3),
            "ka lo mi. " * 30,
        ]
    )
    docs = documents(spark, rows, ["fields", "text_hash", "kept", "n_words"])
    signals_df = quality.add_quality_signals(docs).select(
        "doc_id", *signals.COUNT_COLUMNS
    )
    assert_same_rows(
        signals_df, [(doc_id, *plain_counts(text)) for doc_id, text in rows]
    )
    expected = [
        row
        for row in rows
        if row[1] in (rows[0][1], rows[2][1], generate_text(70, seed=-1))
    ]
    assert_same_rows(
        quality.filter_by_quality(docs), [(*row, *["given"] * 4) for row in expected]
    )


def test_empty_input_returns_no_rows(spark):
    assert quality.filter_by_quality(documents(spark, [])).collect() == []


def test_quality_verdicts_query_on_sample_data(spark, sample_dir):
    results = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    for doc_id, text in load_sample_rows(sample_dir, "documents", "doc_id", "text"):
        counts = plain_counts(text)[:5]
        assert results[doc_id][1:7] == (
            *counts,
            counts[0] < 50 or 100 * counts[4] > 50 * counts[0],
        )
    labels = load_sample_rows(sample_dir, "labels", "doc_id", "quality")
    is_correct = [
        results[doc_id].kept == (label and not results[doc_id].base_failed)
        for doc_id, label in labels
    ]
    assert np.mean(is_correct) > 0.99
