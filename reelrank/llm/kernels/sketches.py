"""Word shingling, MinHash signatures and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch flips one bit per MinHash value. Values shared by two documents cancel in the XOR of
their sketches, so its population count estimates how many differ. Fewer differences cause fewer
collisions, so the estimate is most accurate for highly similar documents.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelrank.functions.arrays import find_runs
from reelrank.llm.kernels.texts import (
    lengths_to_offsets,
    batch_by_bytes,
    concat_ranges,
    split_words,
)

N_PERMUTATIONS = 240
SKETCH_BITS = 1024

# The LSH false negative rate for a pair at the threshold, and the margin of the sketch filter in
# standard deviations. More similar pairs, and pairs with a common neighbor, are missed far less often.
MISS_PROBABILITY = 1e-5
MARGIN = 5

_FACTORS = (
    np.random.default_rng(0).integers(2**32, size=N_PERMUTATIONS, dtype=np.uint32) | 1
)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of ``shingle_size`` words.

    ASCII letters are lowercased. A shorter text has one shingle, and a text with no words has none.
    """
    sets = []
    for batch_slice in batch_by_bytes(texts):
        words = split_words(pc.ascii_lower(texts[batch_slice]))
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
        # Zero-pad short texts to the length of one shingle.
        n_words = np.diff(words.bounds)
        offsets = lengths_to_offsets(
            np.where(n_words > 0, np.maximum(n_words, shingle_size), shingle_size - 1)
        )
        padded = np.zeros(offsets[-1] + shingle_size, np.uint64)
        padded[concat_ranges(offsets[:-1], n_words)] = word_hashes[words.ids]
        shingles = np.zeros(offsets[-1], np.uint64)
        for shift in range(shingle_size):
            shingles = _mix_bits(shingles + padded[shift : shift + len(shingles)])
        for start, end in pairwise(offsets.tolist()):
            doc_shingles = np.sort(shingles[start : end - shingle_size + 1])
            sets.append(doc_shingles[find_runs(doc_shingles)[0]])
    return sets


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Count each set's shingles that occur in another set, an upper bound on its intersection sizes."""
    all_shingles = np.concatenate(sets)
    all_shingles.sort()
    # After sorting, a shared shingle's first occurrence is immediately followed by a duplicate.
    successors = all_shingles[1:]
    first_indices = (np.searchsorted(all_shingles, shingles) for shingles in sets)
    valid_indices = (idx[idx < len(successors)] for idx in first_indices)
    return np.fromiter(
        (
            np.count_nonzero(successors[idx] == all_shingles[idx])
            for idx in valid_indices
        ),
        np.int64,
    )


def min_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute one MinHash signature row per set, using a fixed family of permutations."""
    padded_sets = [
        shingles if len(shingles) else np.zeros(1, np.uint64) for shingles in sets
    ]
    shingles = np.concatenate(padded_sets).astype(np.uint32) | 1
    starts = lengths_to_offsets(np.fromiter(map(len, padded_sets), np.int64))[:-1]
    return np.stack(
        [np.minimum.reduceat(shingles * factor, starts) for factor in _FACTORS], axis=1
    )


def band_width(threshold: float) -> int:
    """Return the largest LSH band width that meets ``MISS_PROBABILITY`` at the threshold, or 1 if none does."""
    miss_rates = {
        width: (1 - threshold**width) ** (N_PERMUTATIONS // width)
        for width in range(1, N_PERMUTATIONS + 1)
    }
    return max(
        (
            width
            for width, miss_rate in miss_rates.items()
            if miss_rate <= MISS_PROBABILITY
        ),
        default=1,
    )


def band_keys(signatures: np.ndarray, width: int) -> np.ndarray:
    """Hash each band of ``width`` MinHash values to an LSH bucket key."""
    n_bands = N_PERMUTATIONS // width
    return (
        _hash_with_index(signatures)[:, : n_bands * width]
        .reshape(-1, n_bands, width)
        .sum(axis=2)
        .view(np.int64)
    )


def odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Build one row of 64-bit words per signature, each bit holding the parity of the values hashed to it."""
    bit_indices = (_hash_with_index(signatures) % SKETCH_BITS).astype(np.intp)
    parities = np.zeros((len(signatures), SKETCH_BITS), bool)
    for column in bit_indices.T:
        parities[np.arange(len(signatures)), column] ^= True
    return np.packbits(parities, axis=1).view(np.uint64)


def estimated_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate the Jaccard similarity of pairs of sets from their odd sketches."""
    odd_fraction = np.bitwise_count(left ^ right).sum(axis=-1) / SKETCH_BITS
    return np.maximum(
        1
        + SKETCH_BITS
        / (4 * N_PERMUTATIONS)
        * np.log(np.maximum(1 - 2 * odd_fraction, 1e-9)),
        0,
    )


def similarity_lower_bound(threshold: float) -> float:
    """Return the estimated similarity below which a pair is almost certainly under the threshold."""
    minhash_variance = threshold * (1 - threshold) / N_PERMUTATIONS
    load_factor = 8 * N_PERMUTATIONS * (1 - threshold) / SKETCH_BITS
    sketch_variance = (
        SKETCH_BITS
        * (math.expm1(load_factor) - load_factor)
        / (4 * N_PERMUTATIONS) ** 2
    )
    return threshold - MARGIN * math.sqrt(minhash_variance + sketch_variance)


def _hash_with_index(signatures: np.ndarray) -> np.ndarray:
    """Hash each MinHash value together with its permutation index."""
    return _mix_bits(
        _mix_bits(signatures + (np.arange(N_PERMUTATIONS, dtype=np.uint64) << 32))
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _MULTIPLIER
    return values ^ (values >> 32)
