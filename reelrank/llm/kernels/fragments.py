"""Split texts into fragments so that identical windows are partitioned to the same shard.

A window's key is its minimizer: the smallest hash of its fixed-length substrings. Identical windows
have the same key, and adjacent windows usually do too, so a run of windows is shuffled as one
fragment instead of one copy per window.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from reelrank.functions.arrays import find_runs
from reelrank.llm.kernels.suffix_array import SuffixSorter, sliding_uint64_view
from reelrank.llm.kernels.texts import (
    lengths_to_offsets,
    flatten_bytes,
    find_marked_runs,
    concat_ranges,
    to_binary_array,
)

# A fragment's source location. The checksum distinguishes different texts that share an id.
LOCATION_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("checksum", "<i4"),
        ("start", "<i4"),
        ("size", "<i4"),
        ("key", "<u4"),
    ]
)

KEY_LEVELS = 3
CUT_BYTES = 2 << 20
SORT_BYTES = 1 << 19
_HASH_BYTES = 1 << 15
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Fragments(NamedTuple):
    """A batch of fragments, stored as ``LOCATION_DTYPE`` records and their concatenated bytes."""

    places: np.ndarray
    data: np.ndarray

    def texts(self) -> pa.Array:
        return to_binary_array(self.data, lengths_to_offsets(self.places["size"]))

    def take(self, rows: np.ndarray) -> Fragments:
        return Fragments(
            self.places.take(rows), flatten_bytes(self.texts().take(rows))[0]
        )


def join(batches: Sequence[Fragments]) -> Fragments:
    """Concatenate batches of fragments."""
    return Fragments(*map(np.concatenate, zip(*batches)))


def split_into_fragments(
    docs: pa.RecordBatch,
    window: int,
    hot_keys: np.ndarray,
    pass_index: int = 0,
    n_passes: int = 1,
) -> Iterator[tuple[Fragments, np.ndarray]]:
    """Yield batches of fragments and their keys for one pass. Each window belongs to exactly one pass."""
    data, offsets = flatten_bytes(docs["text"])
    start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    for chunk_start in range(0, len(data) - window + 1, CUT_BYTES):
        chunk = data[chunk_start : chunk_start + CUT_BYTES + window - 1]
        keys = _window_keys(chunk, window, hot_keys)
        boundaries = np.concatenate([offsets, start_limits]) - chunk_start
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        is_boundary[boundaries[(boundaries >= 0) & (boundaries < len(keys))]] = True
        starts, counts = _split_long_runs(np.flatnonzero(is_boundary), window)
        rows = np.searchsorted(offsets, starts + chunk_start, "right") - 1
        selected = np.flatnonzero(
            (starts + chunk_start < start_limits[rows])
            & (keys[starts] % n_passes == pass_index)
        )
        starts = starts[selected]
        sizes = counts[selected] + window - 1
        rows = rows[selected]

        locations = np.empty(len(starts), LOCATION_DTYPE)
        locations["doc_id"] = np.asarray(docs["doc_id"])[rows]
        locations["checksum"] = np.asarray(docs["checksum"])[rows]
        locations["start"], locations["size"] = (
            starts + chunk_start - offsets[rows],
            sizes,
        )
        locations["key"] = keys[starts] >> 24
        padded = sliding_window_view(np.pad(chunk, (0, window)), 2 * window)[starts]
        yield Fragments(
            locations, padded[np.tri(2 * window, k=-1, dtype=bool)[sizes]]
        ), keys[starts]


def duplicate_mask(fragments: Fragments) -> np.ndarray:
    """Flag fragments that duplicate one from a document with a smaller id. They are redundant in a shard."""
    doc_ids = fragments.places["doc_id"]
    return _min_per_group(fragments.texts(), doc_ids) < doc_ids


def full_fragment_spans(places: np.ndarray) -> pa.RecordBatch:
    """Return ``(doc_id, checksum, start, end)`` spans that cover each fragment in full."""
    return _build_span_batch(places, 0, places["size"])


def find_duplicate_spans(fragments: Fragments, window: int) -> Iterator[pa.RecordBatch]:
    """Yield ``(doc_id, checksum, start, end)`` for runs of windows that also occur under a smaller id.

    Keys found in only one document are skipped, as they need no sorting. The rest are partitioned
    so that the input of each suffix array fits in the CPU cache.
    """
    keys = pa.array(fragments.places["key"])
    doc_ids = fragments.places["doc_id"]
    min_doc_ids = _min_per_group(keys, doc_ids)
    max_doc_ids = ~_min_per_group(keys, ~doc_ids)
    candidates = np.flatnonzero(min_doc_ids != max_doc_ids)
    partition_ids = np.asarray(keys)[candidates] % (
        fragments.places["size"][candidates].sum() // SORT_BYTES + 1
    )
    for partition_id in np.unique(partition_ids):
        partition = fragments.take(candidates[partition_ids == partition_id])
        if len(partition.data) > 2 * SORT_BYTES:
            yield from _scan_distinct_fragments(partition, window)
        else:
            rows, starts, ends = _scan_suffix_array(partition, window)
            yield _build_span_batch(partition.places[rows], starts, ends)


def serialize_fragments(fragments: Fragments, shards: np.ndarray) -> pa.RecordBatch:
    """Serialize to one compressed ``(shard, places, data)`` row per shard. Input must be sorted by shard."""
    compress = zstandard.ZstdCompressor(level=1).compress
    shard_starts, _ = find_runs(shards)
    shard_offsets = np.append(shard_starts, len(shards))

    def compress_slices(buffer: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.array(
            [compress(buffer[start:end]) for start, end in pairwise(offsets.tolist())],
            pa.binary(),
        )

    locations = compress_slices(
        fragments.places.view(np.uint8), shard_offsets * LOCATION_DTYPE.itemsize
    )
    data = compress_slices(
        fragments.data, lengths_to_offsets(fragments.places["size"])[shard_offsets]
    )
    return pa.record_batch(
        {"shard": shards[shard_starts], "places": locations, "data": data}
    )


def deserialize_fragments(batch: pa.RecordBatch) -> Fragments:
    """Deserialize the rows produced by ``serialize_fragments``."""
    decompress = zstandard.ZstdDecompressor().decompress
    locations, data = (
        b"".join(map(decompress, batch[name].to_pylist()))
        for name in ("places", "data")
    )
    return Fragments(
        np.frombuffer(locations, LOCATION_DTYPE), np.frombuffer(data, np.uint8)
    )


def _scan_distinct_fragments(
    fragments: Fragments, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans for a partition skewed by identical fragments, e.g. from one repeated word."""
    is_duplicate = duplicate_mask(fragments)
    yield full_fragment_spans(fragments.places[is_duplicate])
    # Any remaining identical fragments share a document id, so they have the same spans.
    remaining = fragments.take(np.flatnonzero(~is_duplicate))
    group_ids = np.asarray(remaining.texts().dictionary_encode().indices)
    rows, starts, ends = _scan_suffix_array(
        remaining.take(np.unique(group_ids, return_index=True)[1]), window
    )
    lows = np.searchsorted(rows, group_ids)
    highs = np.searchsorted(rows, group_ids, "right")
    span_indices = concat_ranges(lows, highs - lows)
    yield _build_span_batch(
        np.repeat(remaining.places, highs - lows),
        starts[span_indices],
        ends[span_indices],
    )


def _scan_suffix_array(
    fragments: Fragments, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fragment index and fragment-relative byte range of each run of duplicate windows.

    Identical windows are adjacent in the suffix array. In each such group, all windows except those
    with the smallest document id are marked as duplicates.
    """
    locations = fragments.places
    window_counts = locations["size"] - window + 1
    starts = concat_ranges(lengths_to_offsets(locations["size"])[:-1], window_counts)
    doc_ids = np.repeat(locations["doc_id"], window_counts)

    sorter = SuffixSorter(fragments.data)
    is_duplicate = np.zeros(len(starts), bool)
    for bucket in sorter.buckets(starts):
        suffixes = starts[bucket]
        bucket_doc_ids = doc_ids[bucket]
        is_group_start = np.append(
            True, ~sorter.agree(suffixes[:-1], suffixes[1:], window)
        )
        min_doc_ids = np.minimum.reduceat(
            bucket_doc_ids, np.flatnonzero(is_group_start)
        )
        is_duplicate[
            bucket[min_doc_ids[np.cumsum(is_group_start) - 1] < bucket_doc_ids]
        ] = True

    offsets = lengths_to_offsets(window_counts)
    run_starts, run_ends = find_marked_runs(is_duplicate, offsets)
    rows = np.searchsorted(offsets, run_starts, "right") - 1
    return rows, run_starts - offsets[rows], run_ends - offsets[rows] + window - 1


def _window_keys(data: np.ndarray, window: int, hot_keys: np.ndarray) -> np.ndarray:
    """Compute the partition key of every window.

    To reduce skew, keys in the sorted ``hot_keys`` array are replaced by the minimizer of longer
    substrings. The last level hashes the whole window, so only identical windows share a key.
    """
    min_length, *fallback_lengths = (
        max(8, window * level // KEY_LEVELS) for level in range(1, KEY_LEVELS + 1)
    )
    keys = _minimizers(data, window, min_length)
    for length in fallback_lengths if len(hot_keys) else ():
        run_starts, run_lengths = find_runs(keys)
        is_hot = (
            hot_keys.take(np.searchsorted(hot_keys, keys[run_starts]), mode="clip")
            == keys[run_starts]
        )
        if is_hot.any():
            np.copyto(
                keys,
                _minimizers(data, window, length),
                where=np.repeat(is_hot, run_lengths),
            )
    return keys


def _minimizers(data: np.ndarray, window: int, length: int) -> np.ndarray:
    """Compute the minimum hash of each window's ``length``-byte substrings, in cache-sized chunks."""
    keys = np.empty(len(data) - window + 1, np.int64)
    for chunk_start in range(0, len(keys), _HASH_BYTES):
        blocks = sliding_uint64_view(
            data[chunk_start : chunk_start + _HASH_BYTES + window - 1]
        ).copy()
        hashes = np.zeros(len(blocks) + 8 - length, np.uint64)
        for offset in (*range(0, length - 8, 8), length - 8):
            hashes += blocks[offset : offset + len(hashes)]
            hashes *= _MULTIPLIER
            hashes ^= hashes >> 32
        min_hashes, width = hashes.view(np.int64), 1
        while step := min(width, window - length + 1 - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        keys[chunk_start : chunk_start + len(min_hashes)] = min_hashes
    return keys


def _split_long_runs(
    boundaries: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the runs between boundaries, splitting any over ``max_length``."""
    n_splits = -(-np.diff(boundaries) // max_length)
    starts = np.repeat(boundaries[:-1], n_splits) + max_length * concat_ranges(
        0, n_splits
    )
    return starts, np.diff(starts, append=boundaries[-1])


def _min_per_group(values: pa.Array, numbers: np.ndarray) -> np.ndarray:
    """Group rows by ``values`` and return, for each row, the minimum of ``numbers`` in its group."""
    encoded = values.dictionary_encode()
    group_ids = np.asarray(encoded.indices, np.intp)
    group_mins = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(group_mins, group_ids, np.ascontiguousarray(numbers))
    return group_mins[group_ids]


def _build_span_batch(
    places: np.ndarray, starts: np.ndarray | int, ends: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": places["doc_id"],
            "checksum": places["checksum"],
            "start": (places["start"] + starts).astype(np.int32),
            "end": (places["start"] + ends).astype(np.int32),
        }
    )
