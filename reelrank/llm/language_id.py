"""Nearest-centroid language identification with multiple TF-IDF centroids per language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelrank.llm.frames import annotate, repartition_if_small, text_or_empty
from reelrank.llm.kernels import centroids
from reelrank.llm.kernels.texts import batch_by_bytes
from reelrank.llm.sampling import SampleLimit, balanced_sample, fingerprint_documents

UNDETERMINED = "und"
TRAINING_LIMIT = SampleLimit(documents=4_000, text_bytes=16 << 20)
CENTROIDS_PER_LANGUAGE = 3
PREDICTION_SCHEMA = (
    "nearest_language string, score double, rejected boolean, language string"
)


def fit_language_classifier(
    examples: DataFrame,
    limit: SampleLimit = TRAINING_LIMIT,
    centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
) -> centroids.CentroidModel | None:
    """Fit a classifier on ``(text, lang)`` rows, or return None if no labeled text contains a letter.

    Document frequencies are computed over all examples. The centroids (256 KB each) are clustered
    from a sample of distinct texts, capped by ``limit`` and balanced across languages.
    """
    examples = examples.select(
        text_or_empty().alias("text"), col("lang").cast("string").alias("label")
    )
    examples = examples.filter(col("label").isNotNull() & col("text").rlike(r"\p{L}"))
    sample = balanced_sample(examples, fingerprint_documents(examples, "label"), limit)
    if not len(sample):
        return None
    ngram_counts = centroids.count_ngrams(sample["text"].combine_chunks())
    return centroids.fit(
        ngram_counts,
        sample["label"].to_numpy(),
        _compute_idf(examples),
        centroids_per_language,
    )


def identify_language(
    docs: DataFrame, model: centroids.CentroidModel | None
) -> DataFrame:
    """Add or replace four prediction columns, computed solely from each document's full text.

    ``nearest_language`` is the nearest centroid's language, with ties broken alphabetically, and
    ``score`` is the cosine similarity. ``rejected`` flags low-confidence predictions, such as for a
    language not seen in training. ``language`` is ``und`` if rejected and ``nearest_language`` otherwise.
    No rows are dropped. If the text is null or has no letters, or ``model`` is None, both language
    columns are ``und`` and the score is 0.
    """

    def predict(texts: pa.Array) -> dict:
        nearest = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rejected = np.ones(len(texts), bool)
        if model is not None:
            vectors = centroids.count_ngrams(texts).weighted(model.idf)
            nearest_indices, scores, confidence = model.nearest(vectors)
            nearest = np.where(
                np.diff(vectors.bounds) > 0, model.languages[nearest_indices], nearest
            )
            rejected = confidence < model.floors[nearest_indices]
        language = np.where(rejected, UNDETERMINED, nearest)
        return {
            "nearest_language": nearest,
            "score": scores,
            "rejected": rejected,
            "language": language,
        }

    return annotate(docs, predict, PREDICTION_SCHEMA)


def _compute_idf(examples: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of every feature. An extra trailing counter holds the document count."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(centroids.N_FEATURES + 1, np.int64)
        for batch in batches:
            totals[-1] += len(batch)
            for batch_slice in batch_by_bytes(batch["text"]):
                features = centroids.count_ngrams(batch["text"][batch_slice]).features
                totals += np.bincount(features, minlength=len(totals))
        yield pa.record_batch(
            {"feature": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    partial_counts = repartition_if_small(examples.select("text")).mapInArrow(
        count_doc_frequencies, "feature long, n long"
    )
    doc_frequencies = (
        partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    )
    totals = np.bincount(
        doc_frequencies["feature"], doc_frequencies["n"], centroids.N_FEATURES + 1
    )
    return (1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))).astype(np.float32)
