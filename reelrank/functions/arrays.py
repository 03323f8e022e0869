"""Conversions between Arrow columns and NumPy arrays, and small array helpers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_bytes(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as one binary value."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * (
        matrix.shape[1] * matrix.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(matrix))]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def from_bytes(rows: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize a non-empty ``to_bytes`` column into a matrix. Zero-copy for a single chunk."""
    chunks = rows.chunks if isinstance(rows, pa.ChunkedArray) else [rows]
    parts = []
    for chunk in filter(len, chunks):
        _, offsets, data = chunk.buffers()
        offset_type = np.int64 if pa.types.is_large_binary(chunk.type) else np.int32
        bounds = np.frombuffer(offsets, offset_type, chunk.offset + len(chunk) + 1)
        parts.append(np.frombuffer(data[bounds[chunk.offset] : bounds[-1]], dtype))
    return (parts[0] if len(parts) == 1 else np.concatenate(parts)).reshape(
        len(rows), -1
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, avoiding overflow and underflow. All-zero rows are unchanged."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def lookup_indices(
    ids: np.ndarray, target_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each target id in the distinct ``ids``, and a mask of those found."""
    order = np.argsort(ids)
    positions = order[np.minimum(np.searchsorted(ids[order], target_ids), len(ids) - 1)]
    return positions, ids[positions] == target_ids


def find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_start = np.ones(len(sorted_values), dtype=bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(sorted_values))


def positions_in_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its run of equal values."""
    return np.arange(len(sorted_values)) - np.repeat(*find_runs(sorted_values))
