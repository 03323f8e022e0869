"""Multiple-instance learning with a noisy-or (Maron and Lozano-Pérez, 1998).

A sentence is toxic with probability ``sigmoid(bias + weights of its features)``, and a document is
toxic if any of its sentences is. Only documents are labeled; the gradient attributes each label
to the sentences that best explain it. Weights are non-negative, so clean text cannot cancel out
toxic content.
"""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.functions.arrays import find_runs
from reelrank.llm.kernels.texts import (
    lengths_to_offsets,
    batch_by_bytes,
    code_points,
    map_characters,
    find_marked_runs,
    concat_ranges,
)

# Prefixes of these lengths are features alongside the full word, to generalize to unseen inflections.
STEM_LENGTHS = (4, 5, 7)

# A feature must occur in at least this many toxic documents, with at least this lift over clean ones.
MIN_DOCUMENTS = 2
MIN_LIFT = 4.0

TRAINING_STEPS = 300
LEARNING_RATE = 0.1
L2_PENALTY = 0.03
INITIAL_WEIGHT = 2.0
INITIAL_BIAS = -7.0
MIN_WEIGHT = 0.05

# Each step drops this fraction of the sentences in toxic documents. Otherwise a few toxic terms would
# explain all labels, and terms that only co-occur with them would get no weight. The leak is a baseline
# hazard that accounts for the dropped sentences.
DROPOUT = 0.5
LEAK = 0.05

# Sentences below this hazard count as background. Their combined hazard is capped at the leak, so
# clean text is not classified as toxic just because it is long.
BACKGROUND_HAZARD = 0.02

# _STOPS end a sentence only before whitespace; _HARD_STOPS always end one.
_STOPS, _HARD_STOPS = ".!?…", "\n。！？"
_OTHER, _SPACE, _STOP, _HARD_STOP = range(4)
_MULTIPLIERS = np.random.default_rng(0).integers(2**64, size=256, dtype=np.uint64)


class Sentences(NamedTuple):
    """Each sentence's text index and character span, and each word's sentence index and feature hashes."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    of_word: np.ndarray
    features: np.ndarray

    def hits(self, lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and lexicon index of every occurrence of a lexicon feature."""
        feature_ids = np.asarray(
            pc.index_in(self.features.ravel(), pa.array(lexicon)).fill_null(-1)
        )
        matches = np.flatnonzero(feature_ids >= 0)
        return self.of_word[matches // self.features.shape[1]], feature_ids[
            matches
        ].astype(np.intp)


class NoisyOrModel(NamedTuple):
    """A lexicon of feature hashes, with their weights and a bias term."""

    lexicon: np.ndarray
    weights: np.ndarray
    bias: float

    def hazards(self, sentences: Sentences) -> np.ndarray:
        """Return ``-log(1 - probability)`` for each sentence. Hazards are additive under a noisy-or."""
        rows, feature_ids = sentences.hits(self.lexicon)
        return np.logaddexp(
            0,
            self.bias
            + np.bincount(rows, self.weights[feature_ids], len(sentences.texts)),
        )


def combine_hazards(
    hazards: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return the probability that each text contains at least one toxic sentence."""
    is_background = hazards < BACKGROUND_HAZARD
    background = np.bincount(text_indices, hazards * is_background, n_texts)
    foreground = np.bincount(text_indices, hazards * ~is_background, n_texts)
    return 1 - np.exp(-foreground - LEAK * background / (LEAK + background))


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences and hash each word's features.

    Words are lowercased runs of letters and digits. A sentence spans from its first word to its last.
    """
    codepoints, offsets = code_points(texts)
    symbols = map_characters(codepoints, _encode_character, np.uint32)
    in_word = symbols > _HARD_STOP
    starts, ends = find_marked_runs(in_word, offsets)
    lengths = ends - starts

    sums = np.zeros(lengths.sum() + 1, np.uint64)
    np.cumsum(
        _MULTIPLIERS[concat_ranges(0, lengths) & 255] * symbols[in_word], out=sums[1:]
    )
    word_offsets = lengths_to_offsets(lengths)[:-1]
    stems = [
        sums[word_offsets + np.minimum(lengths, n)] - sums[word_offsets] + np.uint64(n)
        for n in STEM_LENGTHS
    ]
    features = np.stack(
        [sums[word_offsets + lengths] - sums[word_offsets], *stems], axis=1
    )

    is_sentence_end = (symbols == _HARD_STOP) | (
        (symbols == _STOP) & (np.roll(symbols, -1) == _SPACE)
    )
    first_words, n_words = find_runs(
        np.searchsorted(np.flatnonzero(is_sentence_end), starts)
    )
    rows = np.searchsorted(offsets, starts[first_words], "right") - 1
    spans = (
        starts[first_words] - offsets[rows],
        ends[first_words + n_words - 1] - offsets[rows],
    )
    return Sentences(rows, *spans, np.repeat(np.arange(len(rows)), n_words), features)


def fit(
    texts: pa.Array, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> NoisyOrModel:
    """Maximize the weighted, L2-regularized log-likelihood of the document labels using projected Adam."""
    if not is_toxic.any():
        return NoisyOrModel(np.empty(0, np.uint64), np.empty(0), -np.inf)
    lexicon, evidence = _candidate_features(texts, is_toxic)
    doc_indices, rows, feature_ids = _find_feature_occurrences(texts, lexicon)
    # Sentences with no lexicon feature all have the same probability, so only their count is needed.
    matched_sentences, rows = np.unique(rows, return_inverse=True)
    n_unmatched = np.bincount(
        np.delete(doc_indices, matched_sentences), minlength=len(texts)
    )
    doc_indices = doc_indices[matched_sentences]
    # Penalize features with weak evidence more, to suppress words that co-occur with toxic terms by chance.
    support = evidence / evidence.max(initial=0)
    rng = np.random.default_rng(0)

    def compute_gradient(weights: np.ndarray, bias: float) -> np.ndarray:
        keep_mask = ~is_toxic[doc_indices] | (rng.random(len(doc_indices)) >= DROPOUT)
        hazards = keep_mask * np.logaddexp(
            0, bias + np.bincount(rows, weights[feature_ids], len(doc_indices))
        )
        base_hazard = np.logaddexp(0, bias)
        doc_hazards = np.minimum(
            np.bincount(doc_indices, hazards, len(texts))
            + n_unmatched * base_hazard
            + LEAK,
            50,
        )
        grad_hazards = sample_weights * np.where(
            is_toxic, -1 / np.expm1(doc_hazards), 1
        )
        grad_logits = grad_hazards[doc_indices] * -np.expm1(-hazards)
        grad_weights = (
            np.bincount(feature_ids, grad_logits[rows], len(lexicon))
            + L2_PENALTY * weights / support
        )
        return np.append(
            grad_weights,
            grad_logits.sum() + grad_hazards @ n_unmatched * -np.expm1(-base_hazard),
        )

    params = np.append(INITIAL_WEIGHT * support, INITIAL_BIAS)
    moment1, moment2, avg_params = np.zeros((3, len(params)))
    for step in range(1, TRAINING_STEPS + 1):
        grad = compute_gradient(params[:-1], params[-1])
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        params -= (
            LEARNING_RATE
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        params[:-1] = np.maximum(params[:-1], 0)
        # Dropout makes the updates noisy, so the model uses a moving average of the parameters.
        avg_params += (params - avg_params) / min(step, TRAINING_STEPS / 6)
    is_selected = avg_params[:-1] > MIN_WEIGHT
    return NoisyOrModel(
        lexicon[is_selected], avg_params[:-1][is_selected], float(avg_params[-1])
    )


def _candidate_features(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that are much more frequent in toxic documents, with their evidence scores."""
    features_by_label: tuple[list, list] = [], []
    for batch in batch_by_bytes(texts):
        sentences = split_sentences(texts[batch])
        offsets = np.searchsorted(
            sentences.texts[sentences.of_word], np.arange(1, batch.stop - batch.start)
        )
        for label, features in zip(
            is_toxic[batch].tolist(), np.split(sentences.features, offsets)
        ):
            features = np.sort(features, axis=None)
            features_by_label[label].append(features[find_runs(features)[0]])
    in_clean, in_toxic = (
        np.concatenate([np.empty(0, np.uint64), *arrays])
        for arrays in features_by_label
    )
    del features_by_label
    in_clean.sort()
    features, n_toxic = np.unique(in_toxic, return_counts=True)
    n_clean = np.searchsorted(in_clean, features, "right") - np.searchsorted(
        in_clean, features
    )
    lift = n_toxic / is_toxic.sum() / ((n_clean + 0.5) / ((~is_toxic).sum() + 1))
    is_selected = (n_toxic >= MIN_DOCUMENTS) & (lift >= MIN_LIFT)
    return features[is_selected], (np.sqrt(n_toxic) * np.log(lift))[is_selected]


def _find_feature_occurrences(
    texts: pa.Array, lexicon: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each sentence's document index, and each lexicon match's sentence index and lexicon index."""
    results, n_sentences = [], 0
    for batch in batch_by_bytes(texts):
        sentences = split_sentences(texts[batch])
        rows, feature_ids = sentences.hits(lexicon)
        results.append((sentences.texts + batch.start, rows + n_sentences, feature_ids))
        n_sentences += len(sentences.texts)
    return tuple(map(np.concatenate, zip(*results)))


def _encode_character(character: str) -> int:
    if unicodedata.category(character)[0] in "LMN":
        return ord(character.lower()[0])
    if character in _HARD_STOPS:
        return _HARD_STOP
    return _STOP if character in _STOPS else _SPACE if character.isspace() else _OTHER
