"""Tests for suffix sorting against Python's sort, and substring deduplication against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from reelrank.llm import queries, substring_dedup
from reelrank.llm.kernels import fragments, suffix_array
from reelrank.llm.substring_dedup import ShardingConfig
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
)


def brute_force_substring_dedup(rows: list[tuple], window: int = 50) -> list[tuple]:
    """Return ``(doc_id, removed spans, kept bytes)`` for each row by checking every byte window."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_window = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(data) - window + 1):
            min_doc_id_by_window.setdefault(data[start : start + window], doc_id)
    results = []
    for doc_id, data in encoded_docs:
        mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (
                doc_id is not None
                and min_doc_id_by_window[data[start : start + window]] < doc_id
            ):
                mask[start : start + window] = b"x" * window
        kept_bytes = b"".join(
            data[slice(*run.span())] for run in re.finditer(b"[^x]+", mask)
        )
        results.append(
            (doc_id, [run.span() for run in re.finditer(b"x+", mask)], kept_bytes)
        )
    return results


def collect_removals(df) -> list[tuple]:
    return [
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in df.collect()
    ]


def test_difference_cover_generates_all_residues():
    differences = (
        np.subtract.outer(suffix_array.COVER, suffix_array.COVER) % suffix_array.PERIOD
    )
    assert set(differences.ravel()) == set(range(suffix_array.PERIOD))


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.tuples(st.text("ab\0ÿ", max_size=40), st.integers(1, 9)), max_size=5),
    st.integers(1, 3),
)
@example([("aÿ", 3), ("ÿ" * 40, 9)], 1)
def test_concatenated_buckets_match_suffix_array(repeats, step):
    data = "".join(substring * count for substring, count in repeats).encode("latin-1")
    starts = np.arange(0, len(data), step)
    buckets = suffix_array.SuffixSorter(
        np.frombuffer(data, np.uint8), bucket_suffixes=16
    ).buckets(starts)
    expected = sorted(starts, key=lambda start: [*data[start:], 256])
    assert [start for bucket in buckets for start in starts[bucket]] == expected


def test_matches_fifty_byte_windows_against_original_input(spark):
    passage = generate_text(40, seed=1)[:120]
    rows = [
        (1, passage[:50]),
        (2, f"<{passage[:49]}>"),
        (3, f"({passage[:80]})"),
        (4, f"[{passage[30:80]}]"),
        (5, f"{passage[70:]} {passage[70:]}"),
    ]
    actual = {
        doc_id: spans
        for doc_id, spans, _ in collect_removals(
            substring_dedup.remove_duplicate_spans(documents(spark, rows))
        )
    }
    assert actual == {1: [], 2: [], 3: [(1, 51)], 4: [(1, 51)], 5: []}


@pytest.mark.parametrize(
    ("window", "layout"),
    [
        (50, ShardingConfig()),
        (50, ShardingConfig(3_000, 3)),
        (11, ShardingConfig(9_000, 1)),
    ],
)
def test_handles_edge_case_rows_across_sharding_configs(
    spark, monkeypatch, window, layout
):
    monkeypatch.setattr(fragments, "CUT_BYTES", 5_000)
    monkeypatch.setattr(fragments, "SORT_BYTES", 20_000)
    monkeypatch.setattr(substring_dedup, "OVERFULL", 1)
    long_text = generate_text(12_000, seed=2)
    footer = generate_text(30, seed=3)
    texts = [
        long_text,
        replace_random_words(long_text, 90, seed=4),
        "ab" * 4_000,
        "ba" * 70,
        "a" * 60,
        "\0" * 55,
    ]
    rows = make_edge_case_rows(
        [*texts, *(f"{generate_text(12, seed)} {footer} {seed}" for seed in range(150))]
    )
    docs = documents(
        spark, rows, clashing=["found", "found_id", "checksum", "spans", "removed"]
    )
    result = substring_dedup.remove_duplicate_spans(docs, window, layout)
    assert result.columns == [*docs.columns, "kept_bytes"]
    assert_same_rows(
        collect_removals(result), brute_force_substring_dedup(rows, window)
    )


def test_phrase_in_every_document_does_not_cause_key_skew(spark):
    rng = random.Random(5)
    texts = [
        f"{rng.randbytes(20).hex()} all rights are reserved by us {i:040x}"
        for i in range(1_500)
    ]
    docs = documents(spark, enumerate(texts)).withColumn("checksum", lit(0))

    def max_fragments_per_key(hot_keys: np.ndarray) -> int:
        batch = pa.concat_batches(docs.toArrow().to_batches())
        shuffle_keys = (
            keys[~fragments.duplicate_mask(fragment_batch)]
            for fragment_batch, keys in fragments.split_into_fragments(
                batch, 50, hot_keys
            )
        )
        return max(Counter(key for keys in shuffle_keys for key in keys).values())

    assert max_fragments_per_key(np.empty(0, np.int64)) > 500
    assert (
        max_fragments_per_key(
            substring_dedup._broadcast_hot_keys(docs, 50, shard_bytes=5_000).value
        )
        < 50
    )


def test_heavily_repeated_word_is_sorted_once(monkeypatch):
    sizes = []
    original_sorter = fragments.SuffixSorter
    monkeypatch.setattr(
        fragments,
        "SuffixSorter",
        lambda text: sizes.append(len(text)) or original_sorter(text),
    )
    texts = ["spam " * 11, "spam " * 400_000, "spam " * 300_000]
    batch = pa.record_batch({"doc_id": [1, 2, 3], "checksum": [0] * 3, "text": texts})
    all_fragments = fragments.join(
        [
            fragment_batch
            for fragment_batch, _ in fragments.split_into_fragments(
                batch, 50, np.empty(0, np.int64)
            )
        ]
    )
    removed = np.zeros((4, len(texts[1])), bool)
    for span in pa.Table.from_batches(
        fragments.find_duplicate_spans(all_fragments, 50)
    ).to_pylist():
        removed[span["doc_id"], span["start"] : span["end"]] = True
    assert (
        removed.sum(axis=1).tolist() == [0, 0, *map(len, texts[1:])]
        and sum(sizes) < 1_000
    )


def test_heavily_duplicated_row_is_searched_once(spark, monkeypatch):
    row_counts = []
    original_repeated_spans = substring_dedup._repeated_spans

    def repeated_spans_spy(texts, *args):
        row_counts.append(texts.count())
        return original_repeated_spans(texts, *args)

    monkeypatch.setattr(substring_dedup, "_repeated_spans", repeated_spans_spy)
    passage = generate_text(20, seed=6)
    rows = [(1, passage), *[(2, f"new {passage} end")] * 300]
    assert_same_rows(
        collect_removals(
            substring_dedup.remove_duplicate_spans(documents(spark, rows))
        ),
        brute_force_substring_dedup(rows),
    )
    assert row_counts == [2]


def test_deduplication_preserves_valid_utf8_and_columns(spark):
    passage = generate_text(20, seed=6)
    docs = documents(
        spark,
        [(1, f"{passage}é"), (2, f"new {passage}è end"), (3, None)],
        ["doc", "removed"],
    )
    expected = [(1, f"{passage}é"), (2, "new  end"), (3, None)]
    assert_same_rows(
        substring_dedup.deduplicate_substrings(docs),
        [(*row, "given", "given") for row in expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert substring_dedup.remove_duplicate_spans(documents(spark, [])).collect() == []


def test_repeated_passages_query_on_sample_data(spark, sample_dir):
    expected = []
    for doc_id, spans, kept_bytes in brute_force_substring_dedup(
        load_sample_rows(sample_dir, "documents", "doc_id", "text")
    ):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                n_removed + len(kept_bytes),
                n_removed,
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)
