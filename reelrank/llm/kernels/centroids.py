"""Nearest-centroid classification of hashed TF-IDF vectors of character n-grams."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelrank.functions.arrays import find_runs, normalize_rows
from reelrank.llm.kernels.texts import (
    lengths_to_offsets,
    batch_by_bytes,
    code_points,
    map_characters,
    parent_indices,
    concat_ranges,
)

MAX_ORDER = 3
FEATURE_BITS = 16
N_FEATURES = 1 << FEATURE_BITS
KMEANS_ITERATIONS = 6

# A language's rejection threshold is this quantile of its training scores, scaled by this factor.
REJECTION_QUANTILE = 0.05
REJECTION_FACTOR = 0.6

_MULTIPLIER = np.uint32(0x9E3779B1)
# The text index and the feature index are packed into one 32-bit key.
_MAX_TEXTS = 1 << (32 - FEATURE_BITS)
_GAP, _MARK = 1, 1 << 21


class SparseVectors(NamedTuple):
    """Sparse vectors in CSR format. Row ``i`` holds the entries from ``bounds[i]`` to ``bounds[i + 1]``."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.bounds) - 1)
        nonempty_rows = np.flatnonzero(np.diff(self.bounds))
        sums[nonempty_rows] = np.add.reduceat(values, self.bounds[nonempty_rows])
        return sums

    def weighted(self, idf: np.ndarray) -> SparseVectors:
        """Return unit TF-IDF vectors. Raw counts let the main language outweigh a foreign passage."""
        values = self.values * idf[self.features]
        norms = np.sqrt(self.row_sums(values**2)).astype(np.float32)
        return self._replace(values=values / np.repeat(norms, np.diff(self.bounds)))

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return cosine similarities, with one row per centroid and one column per vector."""
        return np.array(
            [
                self.row_sums(centroid[self.features] * self.values)
                for centroid in centroids
            ]
        )

    def take(self, rows: np.ndarray) -> SparseVectors:
        sizes = np.diff(self.bounds)[rows]
        indices = concat_ranges(self.bounds[rows], sizes)
        return SparseVectors(
            lengths_to_offsets(sizes), self.features[indices], self.values[indices]
        )


class CentroidModel(NamedTuple):
    """Unit-norm centroids, each with a language label and a rejection threshold (``floors``)."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    floors: np.ndarray
    # Per-centroid upper bounds on cosine similarity for vectors with 1, 2, 4, 8, ... nonzero entries.
    ceilings: np.ndarray

    def nearest(
        self, vectors: SparseVectors
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid, cosine similarity and length-normalized score.

        Short texts have few n-grams, so their similarity is low even to their own language. The score
        divides it by the upper bound for that many n-grams, making it comparable across text lengths.
        """
        cosines = vectors.cosines(self.centroids)
        best = cosines.argmax(axis=0)
        log2_nnz = np.log2(np.maximum(np.diff(vectors.bounds), 1))
        upper_bounds = np.array(
            [np.interp(log2_nnz, np.arange(len(row)), row) for row in self.ceilings]
        )
        best_cosines = cosines.max(axis=0).clip(0, 1)
        return (
            best,
            best_cosines,
            best_cosines / upper_bounds[best, np.arange(len(best))],
        )


def count_ngrams(texts: pa.Array) -> SparseVectors:
    """Count lowercased character n-grams, including word separators. Texts without letters get empty rows."""
    chunks = (
        texts[start : start + _MAX_TEXTS] for start in range(0, len(texts), _MAX_TEXTS)
    )
    batches = [batch for chunk in chunks for batch in _count_ngram_batches(chunk)]
    sizes, features, counts = map(np.concatenate, zip(*batches))
    return SparseVectors(lengths_to_offsets(sizes), features, counts)


def fit(
    counts: SparseVectors, labels: np.ndarray, idf: np.ndarray, k_per_language: int
) -> CentroidModel:
    """Cluster each language's vectors and compute its rejection threshold. Vectors must be non-empty."""
    vectors = counts.weighted(idf)
    languages = np.unique(labels)
    by_language = (vectors.take(np.flatnonzero(labels == lang)) for lang in languages)
    clusters = [
        _spherical_k_means(lang_vectors, k_per_language) for lang_vectors in by_language
    ]
    centroids = np.concatenate(clusters)
    sizes = [len(cluster) for cluster in clusters]
    squares_desc = -np.sort(-(centroids**2), axis=1)
    upper_bounds = np.sqrt(
        np.cumsum(squares_desc, axis=1)[:, 2 ** np.arange(FEATURE_BITS + 1) - 1]
    )
    model = CentroidModel(
        idf,
        centroids,
        np.repeat(languages, sizes),
        np.zeros(len(centroids)),
        upper_bounds,
    )
    scores = model.nearest(vectors)[2]
    thresholds = [
        REJECTION_FACTOR * np.quantile(scores[labels == lang], REJECTION_QUANTILE)
        for lang in languages
    ]
    return model._replace(floors=np.repeat(thresholds, sizes))


def _spherical_k_means(vectors: SparseVectors, k: int) -> np.ndarray:
    """Return up to ``k`` unit-norm centroids, initialized by grouping vectors by their number of nonzeros."""
    sizes = np.diff(vectors.bounds)
    rows = parent_indices(vectors.bounds)
    assignments = np.argsort(np.argsort(sizes, kind="stable")) * k // len(sizes)
    for _ in range(KMEANS_ITERATIONS):
        sums = np.bincount(
            assignments[rows] * N_FEATURES + vectors.features,
            vectors.values,
            k * N_FEATURES,
        )
        centroids = normalize_rows(
            sums.reshape(k, N_FEATURES)[np.unique(assignments)]
        ).astype(np.float32)
        assignments = vectors.cosines(centroids).argmax(axis=0)
    return centroids


def _count_ngram_batches(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the number of nonzeros per text, the feature indices and their counts for each batch."""
    for batch in batch_by_bytes(texts):
        codepoints, offsets = code_points(texts[batch])
        symbols = map_characters(codepoints, _encode_character, np.uint32)
        has_letter = np.logical_or.reduceat(
            (symbols > _GAP) & (symbols < _MARK), offsets[:-1]
        )
        in_word = (symbols != _GAP) & np.repeat(has_letter, np.diff(offsets))
        # Every text ends with a separator, which also serves as the next text's leading separator.
        positions = np.flatnonzero(in_word | np.roll(in_word, 1))
        symbols = np.append(np.uint32(_GAP), symbols[positions])
        row_bits = (
            parent_indices(np.searchsorted(positions, offsets)).astype(np.uint32)
            << FEATURE_BITS
        )

        keys = []
        hashes = np.zeros(len(row_bits), np.uint32)
        is_valid = np.ones(len(row_bits), bool)
        for lag in range(MAX_ORDER):
            lagged = np.roll(symbols, lag)[1:]
            hashes = ((hashes ^ (hashes >> 15)) + lagged) * _MULTIPLIER
            keys.append(
                (row_bits | hashes >> (32 - FEATURE_BITS))[
                    is_valid if lag else lagged != _GAP
                ]
            )
            if lag:
                is_valid &= lagged != _GAP
        keys = np.sort(np.concatenate(keys))
        run_starts, counts = find_runs(keys)
        keys = keys[run_starts].astype(np.intp)
        sizes = np.bincount(keys >> FEATURE_BITS, minlength=len(has_letter))
        yield sizes, keys & (N_FEATURES - 1), counts.astype(np.float32)


def _encode_character(character: str) -> int:
    if character.isalpha():
        return ord(character.lower()[0])
    return _MARK + ord(character) if unicodedata.category(character)[0] == "M" else _GAP
