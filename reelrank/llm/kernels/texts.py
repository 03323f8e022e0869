"""Convert Arrow text columns to flat arrays of bytes, code points and words. Nulls are treated as empty."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Keep batches small: intermediate arrays are tens of times larger than the input text.
BATCH_BYTES = 1 << 19


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Text ``i`` has the words ``ids[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive slice lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the slice that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_marked_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of the runs of True in ``mask``, splitting runs at ``offsets``."""
    before = np.append(False, mask)
    after = np.append(mask, False)
    is_boundary = before != after
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary & after), np.flatnonzero(is_boundary & before)


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.chunk(0) if texts.num_chunks == 1 else texts.combine_chunks()
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the slices of a flat array as an Arrow binary array without copying the data."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def batch_by_bytes(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` of at most ``max_bytes`` each. A larger text gets its own batch."""
    offsets = lengths_to_offsets(np.asarray(pc.binary_length(texts).fill_null(0)))
    start = 0
    while start < len(texts):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: pa.Array) -> Words:
    """Split on ASCII whitespace and dictionary-encode the words."""
    data, offsets = flatten_bytes(texts)
    in_word = ~is_space(data)
    starts, ends = find_marked_runs(in_word, offsets)
    words = to_binary_array(
        data[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return Words(
        words.dictionary,
        np.asarray(words.indices, np.int64),
        np.searchsorted(starts, offsets),
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and per-text offsets, with a newline appended to each text."""
    decoded = [
        (raw or b"").decode(errors="replace") + "\n"
        for raw in texts.cast("large_binary").to_pylist()
    ]
    codes = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
    return codes, lengths_to_offsets(np.fromiter(map(len, decoded), np.int64))


def map_characters(
    codes: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map code points through a lookup table built by calling ``func`` once per distinct character."""
    codes = codes.astype(np.intp)
    is_present = np.bincount(codes) > 0
    lookup = np.zeros(len(is_present), dtype)
    lookup[is_present] = [func(chr(code)) for code in np.flatnonzero(is_present)]
    return lookup[codes]
