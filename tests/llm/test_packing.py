"""Tests for sequence packing: subset sum against brute force, and a lossless token round trip."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from reelrank.llm import packing, queries
from reelrank.llm.kernels import bin_slack
from reelrank.llm.queries import PACKING_TOKENIZER
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
)
from tests.llm.test_token_counts import library


def expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    chunks = []
    for doc_id, text in rows:
        token_ids = np.array([*library(PACKING_TOKENIZER)(text or ""), 0], "<u4")
        for index, chunk in enumerate(
            np.split(token_ids, range(capacity, len(token_ids), capacity))
        ):
            chunks.append(
                (doc_id, index, index * capacity, len(chunk), chunk.tobytes())
            )
    return chunks


def assert_tightly_packed(packed, capacity: int) -> None:
    """Assert that sequences are contiguous from offset 0 and that the sequence count is near optimal."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        packed.select("sequence_id", "offset", "length").collect()
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    assert (
        len(sequence_lengths)
        <= math.ceil(1.005 * sum(sequence_lengths.values()) / capacity) + 1
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 3), max_size=5),
    st.integers(0, 60),
)
def test_subset_sum_matches_brute_force(histogram, capacity):
    selected = bin_slack.solve_subset_sum(sorted(histogram), histogram, capacity)
    candidates = product(
        *(range(0, length * count + 1, length) for length, count in histogram.items())
    )
    assert selected <= Counter(histogram)
    assert sum(selected.elements()) == max(
        total for total in map(sum, candidates) if total <= capacity
    )


def test_packs_tighter_than_best_fit_decreasing():
    assert list(bin_slack.generate_packing_patterns({4: 2, 3: 4}, capacity=10)) == [
        (Counter({4: 1, 3: 2}), 2)
    ]


def test_billions_of_chunks_need_few_patterns():
    histogram = {length: 10**10 // (length + 7) for length in range(1, 257)}
    plan = list(bin_slack.generate_packing_patterns(histogram, 256))
    packed_counts = Counter()
    for pattern, repeats in plan:
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == histogram and len(plan) < 2_000
    assert sum(repeats for _, repeats in plan) * 256 < 1.001 * sum(
        map(math.prod, histogram.items())
    )


def test_edge_case_rows_round_trip_through_packing(spark):
    boundary_texts = ["a " * 63, "a " * 64, "a " * 127]
    rows = make_edge_case_rows(
        [
            *(generate_text(3 + seed % 40, seed) for seed in range(150)),
            generate_text(9_000, seed=0),
            *boundary_texts,
        ]
    )
    chunks = packing.tokenize_and_chunk(
        documents(spark, rows, ["length", "ids"]), PACKING_TOKENIZER, capacity=64
    )
    packed = packing.pack(
        chunks.withColumns({"row": lit("given"), "offset": lit("given")}), capacity=64
    )
    expected = expected_pieces(rows, 64)
    assert_same_rows(
        packed.drop("sequence_id", "offset"), [(*chunk, "given") for chunk in expected]
    )
    assert_tightly_packed(packed, 64)

    unpacked = [
        (doc_id, token_ids.tobytes())
        for row in packing.build_sequences(packed).collect()
        for doc_id, token_ids in zip(
            row.doc_ids, np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths))
        )
    ]
    assert_same_rows(unpacked, [(chunk[0], chunk[-1]) for chunk in expected])


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="length from 1 to 8"):
        packing.pack(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long"),
            capacity=8,
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        packing.pack(
            packing.tokenize_and_chunk(documents(spark, []), PACKING_TOKENIZER)
        ).collect()
        == []
    )


def test_packed_pieces_query_on_sample_data(spark, sample_dir):
    packed = queries.packed_pieces(spark, sample_dir)
    expected = expected_pieces(
        load_sample_rows(sample_dir, "documents", "doc_id", "text"), 2048
    )
    assert_same_rows(
        packed.drop("sequence_id", "offset"),
        [(*metadata, zlib.crc32(token_bytes)) for *metadata, token_bytes in expected],
    )
    assert_tightly_packed(packed, 2048)
