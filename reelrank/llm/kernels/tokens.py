"""Batch encoding of texts with a pretrained tokenizer.

A safe boundary is a position where a text can be split without changing its tokenization. Splitting
there gives batches of roughly equal byte size regardless of text length. It also produces short,
mostly repeated segments, which are cached so that each distinct segment is encoded only once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from reelrank.llm.kernels.texts import (
    lengths_to_offsets,
    batch_by_bytes,
    flatten_bytes,
    is_space,
    to_binary_array,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

BATCH_BYTES = 4 << 20
# Tokenizer output takes on the order of a hundred bytes per token, so limit the input size per call.
CALL_BYTES = 1 << 15
MAX_REMEMBERED_BYTES = 48 << 20

# Tokenizer pipeline steps that never depend on context across a safe boundary.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_SPACE_MARK = "\u2581"
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = (
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    },
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)


class Encoder:
    """Encodes texts without special tokens, truncation or padding.

    ``definition`` is the content of a ``tokenizers`` JSON file or of a SentencePiece model. Texts are
    split only if tokens are known not to cross word boundaries; otherwise they are encoded whole.
    """

    def __init__(self, definition: bytes, batch_bytes: int = BATCH_BYTES):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if definition.lstrip(b" \t").startswith(b"{"):
            self._library = tokenizers.Tokenizer.from_buffer(definition)
            self._library.no_truncation()
            self._library.no_padding()
            self.can_cut = _splits_into_words(json.loads(definition))
        else:
            self._library = sentencepiece.SentencePieceProcessor(model_proto=definition)
            self.can_cut = _merges_within_words(self._library)
        self._batch_bytes = batch_bytes
        self._segments = self._segment_ids = pa.array([], pa.large_binary())

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text without materializing the full sequence of token ids."""
        counts = np.zeros(len(texts), np.int64)
        for _, _, batch_counts in self._batches(texts):
            counts += batch_counts
        return counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each."""
        ids = [np.empty(0, TOKEN_ID_DTYPE)]
        counts = np.zeros(len(texts), np.int64)
        for lookup, indices, batch_counts in self._batches(texts):
            ids.append(flatten_bytes(lookup.take(indices))[0].view(TOKEN_ID_DTYPE))
            counts += batch_counts
        return np.concatenate(ids), counts

    def _batches(
        self, texts: pa.Array
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield each batch's lookup table of encoded segments, indices into it, and token counts per text."""
        data, offsets = flatten_bytes(texts)
        at_spaces_only = self.can_cut and not isinstance(
            self._library, tokenizers.Tokenizer
        )
        if at_spaces_only:
            # SentencePiece prepends a space to each text. Insert it explicitly so every segment starts with one.
            nonempty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][nonempty], ord(" "))
            offsets = offsets + lengths_to_offsets(nonempty)
        consumed = 0
        for start in range(0, len(data) + 1, self._batch_bytes):
            is_split = np.zeros(min(self._batch_bytes, len(data) + 1 - start), bool)
            if self.can_cut:
                chunk = data[start : start + len(is_split)]
                is_safe = safe_boundaries(chunk)
                is_split[: len(is_safe)] = (
                    is_safe & (chunk == ord(" ")) if at_spaces_only else is_safe
                )
            is_split[
                offsets[(offsets >= start) & (offsets < start + len(is_split))] - start
            ] = True
            splits = np.append(consumed, np.flatnonzero(is_split) + start)
            consumed = splits[-1]
            lookup, indices = self._look_up(to_binary_array(data, splits))
            token_offsets = lengths_to_offsets(
                np.asarray(pc.binary_length(lookup))[indices] // TOKEN_ID_DTYPE.itemsize
            )
            yield lookup, indices, np.diff(
                token_offsets[np.searchsorted(splits, np.minimum(offsets, consumed))]
            )

    def _look_up(self, segments: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Encode uncached segments, then return the extended lookup table and each segment's index in it."""
        n_cached = len(self._segments)
        dict_array = pa.concat_arrays([self._segments, segments]).dictionary_encode()
        uncached = dict_array.dictionary[n_cached:]
        encoded = (
            self._call_library(uncached[batch_slice])
            for batch_slice in batch_by_bytes(uncached, CALL_BYTES)
        )
        lookup = pa.concat_arrays([self._segment_ids, *encoded])
        # Frequent segments tend to be seen first, so evict the newer half when the cache is full.
        is_full = dict_array.dictionary.nbytes + lookup.nbytes > MAX_REMEMBERED_BYTES
        n_retained = n_cached // 2 if is_full else len(lookup)
        self._segments, self._segment_ids = (
            dict_array.dictionary[:n_retained],
            lookup[:n_retained],
        )
        return lookup, np.asarray(dict_array.indices[n_cached:], np.intp)

    def _call_library(self, segments: pa.Array) -> pa.Array:
        """Tokenize each segment and pack its token ids into one binary value."""
        texts = [
            segment.decode(errors="replace")
            for segment in segments.to_numpy(zero_copy_only=False)
        ]
        if isinstance(self._library, tokenizers.Tokenizer):
            ids = [
                encoding.ids
                for encoding in self._library.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
        elif self.can_cut:
            # SentencePiece restores the leading space unless the rest of the segment is empty.
            encoded = self._library.encode([text[1:] for text in texts], num_threads=1)
            space_ids = [self._library.piece_to_id(_SPACE_MARK)]
            ids = [
                space_ids if text == " " else token_ids
                for text, token_ids in zip(texts, encoded)
            ]
        else:
            ids = self._library.encode(texts, num_threads=1)
        lengths = np.fromiter(map(len, ids), np.int64)
        return to_binary_array(
            np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE),
            lengths_to_offsets(lengths),
        )


def safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which a text can be safely split.

    These are ASCII whitespace after a visible character, and a comma or period after an ASCII
    letter. Neither pre-tokenizer pattern matches across such a pair.
    """
    current = data[3:]
    prev1 = data[2:-1]
    prev2 = data[1:-2]
    prev3 = data[:-3]
    # In UTF-8, all non-ASCII whitespace starts with C2 or is a three-byte sequence starting with E1 to E3.
    maybe_after_space = (
        (prev1 <= 0x20) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    after_letter = ((prev1 | 0x20) >= ord("a")) & ((prev1 | 0x20) <= ord("z"))
    is_safe = np.zeros(len(data), bool)
    is_safe[3:] = (is_space(current) & ~maybe_after_space) | (
        ((current == ord(",")) | (current == ord("."))) & after_letter
    )
    return is_safe


def _merges_within_words(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Return whether normalization only marks spaces, merges are rank-based, and no piece spans words."""
    ids = list(range(model.vocab_size()))
    pieces = model.id_to_piece(ids)
    probe = f"  {''.join(map(chr, [*range(1, 0xD800), *range(0xE000, 0xFFFE)]))}  "
    return (
        _SPACE_MARK in pieces
        and not any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces)
        and all(score.is_integer() for score in model.get_score(ids))
        and model.normalize(probe) == f" {probe}".replace(" ", _SPACE_MARK)
    )


def _splits_into_words(definition: dict) -> bool:
    def get_steps(stage_key: str, sequence_key: str) -> list[dict]:
        step = definition.get(stage_key)
        return step.get(sequence_key, [step]) if step else []

    def is_split_safe(token: dict) -> bool:
        has_boundary = any(
            character.isspace() or character in ",." for character in token["content"]
        )
        return not (
            has_boundary or token["lstrip"] or token["rstrip"] or token["single_word"]
        )

    first, *rest = get_steps("pre_tokenizer", "pretokenizers") or [None]
    return (
        first in _WORD_SPLITTERS
        and all(step["type"] == "ByteLevel" for step in rest)
        and all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and all(map(is_split_safe, definition.get("added_tokens", [])))
    )
