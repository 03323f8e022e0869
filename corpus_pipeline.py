"""Five-stage pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage is a function of ``(spark, docs, sf_dir)`` that consumes the full output of the previous
stage. All stages but the last preserve the input columns, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from reelrank.llm import mixing, near_dedup, packing, quality, substring_dedup
from reelrank.llm.frames import checkpoint_and_clean_shuffles
from reelrank.llm.queries import PACKING_TOKENIZER, read_table
from reelrank.session import build_session
from reelrank.sources.scratch import discard_scratch, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster and deduplicate identical rows."""
    return near_dedup.drop_near_duplicates(docs)


def strip_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document and recompute ``n_chars``. No rows are dropped."""
    stripped_df = substring_dedup.deduplicate_substrings(docs)
    if "n_chars" not in docs.columns:
        return stripped_df
    return stripped_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    Upsampled copies of a document share its ``doc_id``.
    """
    return mixing.resample_sources(
        docs, mixing.compute_sampling_rates(docs), annotated=False
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, with its token ``ids`` and position in a sequence."""
    chunks_df = packing.pack(packing.tokenize_and_chunk(docs, PACKING_TOKENIZER))
    checksum = crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", strip_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each output to Parquet for the next stage.

    A stage's scratch tables are deleted once the next stage has written its output.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for name, stage in STAGES:
        with scratch_scope(spark, name) as scratch:
            docs = checkpoint_and_clean_shuffles(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.discard()
        previous_scratch = scratch
    return docs


def main() -> None:
    """Write the training sequences of a corpus to a new folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("out", help="folder for the sequences; it must not exist yet")
    args = parser.parse_args()
    spark = build_session()
    try:
        packing.build_sequences(run(spark, args.data)).write.parquet(args.out)
    finally:
        discard_scratch(spark)


if __name__ == "__main__":
    main()
