"""Tests for deserializing vectors from Arrow binary columns."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from reelrank.functions.arrays import from_bytes, to_bytes


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
def test_vectors_are_deserialized_with_at_most_one_copy(kind):
    matrix = np.random.default_rng(0).normal(size=(5_000, 60))
    column = to_bytes(matrix).cast(kind)
    chunks = pa.chunked_array([column[10:700], column[:0], column[700:4_990]])
    tracemalloc.start()
    actual = from_bytes(chunks, np.float64)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    np.testing.assert_array_equal(actual, matrix[10:4_990])
    assert peak_bytes < 1.1 * matrix.nbytes
    assert np.shares_memory(from_bytes(column[3:9], np.float64), matrix)
