"""Document- and sentence-level toxicity scoring, trained on document labels only."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelrank.functions.arrays import to_list_array
from reelrank.llm.frames import annotate
from reelrank.llm.kernels import noisy_or
from reelrank.llm.sampling import SampleLimit, balanced_sample, fingerprint_documents

TRAINING_LIMIT = SampleLimit(documents=8_000, text_bytes=24 << 20)
THRESHOLD = 0.3
SCORE_SCHEMA = "score double, predicted int, offending array<struct<start: long, end: long, score: double>>"


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_limit: SampleLimit = TRAINING_LIMIT
) -> noisy_or.NoisyOrModel:
    """Fit a noisy-OR model on the ``docs`` labeled 0 or 1 in ``labels (doc_id, toxic)``.

    Trains on a class-balanced sample capped at ``sample_limit`` and reweighted to the true class
    proportions. Null labels and ids are ignored, duplicate texts count once, and an id with both
    labels is treated as toxic. Without any toxic examples, the model scores everything 0.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("label")
    )
    sample = balanced_sample(
        docs,
        fingerprint_documents(docs, "doc_id").join(doc_labels, "doc_id"),
        sample_limit,
    )
    is_toxic = np.array(sample["label"].to_pylist(), bool)
    sample_weights = sample["class_size"].to_numpy() / np.where(
        is_toxic, is_toxic.sum(), (~is_toxic).sum()
    )
    sample_weights *= len(sample) / max(sample_weights.sum(), 1)
    return noisy_or.fit(sample["text"].combine_chunks(), is_toxic, sample_weights)


def score_toxicity(
    docs: DataFrame, model: noisy_or.NoisyOrModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace ``score``, ``predicted`` and ``offending``, using only each document's full text.

    ``score`` is the probability that at least one sentence is toxic, and ``predicted`` is 1 when
    ``score >= threshold``. ``offending`` holds the zero-based character spans of sentences that
    individually meet the threshold. All rows are preserved, and null text or text with no words scores 0.
    """

    def score_batch(texts: pa.Array) -> dict:
        sentences = noisy_or.split_sentences(texts)
        hazards = model.hazards(sentences)
        scores = noisy_or.combine_hazards(hazards, sentences.texts, len(texts))
        sentence_scores = 1 - np.exp(-hazards)
        toxic_indices = np.flatnonzero(sentence_scores >= threshold)
        fields = [
            sentences.starts[toxic_indices],
            sentences.ends[toxic_indices],
            sentence_scores[toxic_indices],
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "score"])
        offending = to_list_array(
            spans, np.bincount(sentences.texts[toxic_indices], minlength=len(texts))
        )
        return {
            "score": scores,
            "predicted": (scores >= threshold).astype(np.int32),
            "offending": offending,
        }

    return annotate(docs, score_batch, SCORE_SCHEMA)
