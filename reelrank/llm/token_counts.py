"""Per-document token counts using a pretrained tokenizer."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, octet_length

from reelrank.llm.frames import repartition_if_small, text_or_empty
from reelrank.llm.kernels.tokens import Encoder


class BroadcastTokenizer:
    """A tokenizer file that is read once and broadcast. Its size scales with the vocabulary.

    ``tokenizer_file`` is a ``tokenizers`` JSON file or a SentencePiece model. Relative paths are
    resolved against ``TOKENIZER_DIR`` if set, otherwise against the working directory.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str | os.PathLike):
        definition = Path(
            os.environ.get("TOKENIZER_DIR", ""), tokenizer_file
        ).read_bytes()
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encoder(self) -> Encoder:
        """Return this worker's encoder, cached in its copy of the broadcast for reuse across tasks."""
        worker_cache = self._shared.value
        if "encoder" not in worker_cache:
            worker_cache["encoder"] = Encoder(worker_cache["definition"])
        return worker_cache["encoder"]


def count_tokens(docs: DataFrame, tokenizer_file: str | os.PathLike) -> DataFrame:
    """Add or replace the ``n_bytes`` (UTF-8) and ``n_tokens`` columns.

    Counts match the tokenizer library's output for the full text, without BOS/EOS tokens,
    truncation or padding. Texts are encoded in batches of equal byte size, and long texts are split
    at boundaries that preserve tokenization. Only the counts are returned to Spark, and counting
    requires no shuffle.

    All rows are preserved, and null text is treated as empty.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_file)

    @arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return pa.array(tokenizer.encoder().count(texts))

    size_columns = {
        "n_bytes": octet_length(text_or_empty()).cast("long"),
        "n_tokens": count_tokens_udf(text_or_empty()),
    }
    return repartition_if_small(docs).withColumns(size_columns)
