"""Reports that run each operator over a full table with production settings.

Each report takes ``(spark, data_dir)``, where ``data_dir`` contains ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, lit, octet_length, sha2, size

from reelrank.llm import (
    language_id,
    mixing,
    near_dedup,
    packing,
    quality,
    substring_dedup,
    token_counts,
    toxicity,
    vector_search,
    warc,
)
from reelrank.sources.scratch import create_scratch_folder

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 512
QUERY_STRIDE = 50
N_NEIGHBORS = 5
ARCHIVE_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate bytes and spans removed from each document, with a hash of the remaining text."""
    deduplicated = substring_dedup.remove_duplicate_spans(_read_texts(spark, data_dir))
    n_removed = aggregate(
        "removed", lit(0), lambda total, span: total + span["end"] - span["start"]
    )
    return deduplicated.select(
        "doc_id",
        (n_removed + octet_length("kept_bytes")).cast("long").alias("n_bytes"),
        n_removed.cast("long").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors by inner product for every fiftieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", vector_search.quantize("embedding").alias("weights")
    )
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return vector_search.search(queries, vectors, N_NEIGHBORS)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document chunk's training sequence and offset, with a checksum of its token ids."""
    chunks = packing.tokenize_and_chunk(_read_texts(spark, data_dir), PACKING_TOKENIZER)
    return packing.pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    with_counts = token_counts.count_tokens(
        _read_texts(spark, data_dir), COUNTING_TOKENIZER
    )
    return with_counts.drop("text").withColumn(
        "over_limit", col("n_tokens") > TOKEN_LIMIT
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and offending sentences, holding out a quarter of the labels."""
    docs = _read_texts(spark, data_dir)
    held_out = _assign_fold(4) == 2
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "offending"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-confidence results, holding out a fifth of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    model = language_id.fit_language_classifier(docs.filter(~held_out))
    predictions = language_id.identify_language(docs.select("doc_id", "text"), model)
    language = col("nearest_language").alias("lang_pred")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), language, "score", "rejected"
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.resample_sources(docs, mixing.compute_sampling_rates(docs))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives, then read them back and return the payload index."""
    files = warc.write_archives(
        read_table(spark, data_dir, "pages"),
        create_scratch_folder(spark, "archives").path,
    )
    return warc.build_payload_index(warc.read_archives(files, ARCHIVE_SPLIT_BYTES))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, and whether it is kept as the representative."""
    return near_dedup.find_near_duplicates(_read_texts(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic quality signals, filter decision and probability of being good."""
    scored = quality.score_quality(
        quality.add_quality_signals(_read_texts(spark, data_dir)).drop("text")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "quality")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _assign_fold(n_folds: int) -> Column:
    """Assign each row a zero-based fold from the CRC32 of its id."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
