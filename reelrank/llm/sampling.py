"""Size-limited sampling of training examples for the classifiers."""

from __future__ import annotations

from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, octet_length, pmod, xxhash64

from reelrank.llm.frames import checkpoint_and_clean_shuffles, text_or_empty
from reelrank.operators.joins import attach


class SampleLimit(NamedTuple):
    """The maximum number of documents and text bytes used to fit a classifier."""

    documents: int
    text_bytes: int


def fingerprint_documents(docs: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns plus ``text_hash`` and ``n_bytes``, to avoid shuffling the full text."""
    text = text_or_empty()
    return docs.select(
        *columns, xxhash64(text).alias("text_hash"), octet_length(text).alias("n_bytes")
    )


def balanced_sample(
    docs: DataFrame, labelled: DataFrame, limit: SampleLimit
) -> pa.Table:
    """Return a roughly class-balanced sample of distinct, untruncated texts as ``(label, class_size, text)``.

    ``labelled`` is the output of ``fingerprint_documents`` for ``docs``, with a ``label`` column.
    ``class_size`` counts the label's distinct texts before sampling. Sampling is based on the text hash,
    so it is deterministic. Texts larger than a quarter of the byte limit are excluded.
    """
    eligible = labelled.filter(
        col("label").isNotNull() & (col("n_bytes") <= limit.text_bytes // 4)
    )
    examples = checkpoint_and_clean_shuffles(
        eligible.select("label", "text_hash", "n_bytes").distinct()
    )
    class_sizes = examples.groupBy("label").agg(count("*").alias("class_size"))
    # Estimate each example's rank within its class from its hash, to avoid a per-class sort.
    estimated_rank = pmod("text_hash", 2**52) / 2**52 * col("class_size")
    candidates = attach(examples, class_sizes, "label").filter(
        estimated_rank <= limit.documents
    )
    top_ranked = (
        candidates.orderBy(estimated_rank, "text_hash", "label")
        .limit(limit.documents)
        .toArrow()
    )
    selected = top_ranked[
        : sum(
            total <= limit.text_bytes
            for total in accumulate(top_ranked["n_bytes"].to_pylist())
        )
    ]

    selected_hashes = docs.sparkSession.createDataFrame(selected.select(["text_hash"]))
    texts = docs.select(
        xxhash64(text_or_empty()).alias("text_hash"), text_or_empty().alias("text")
    )
    selected_texts = (
        texts.join(broadcast(selected_hashes), "text_hash", "left_semi")
        .dropDuplicates(["text_hash"])
        .toArrow()
    )
    sample = selected.join(selected_texts, "text_hash").sort_by(
        [("text_hash", "ascending"), ("label", "ascending")]
    )
    return sample.select(["label", "class_size", "text"])
