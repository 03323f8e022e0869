"""Bin packing of tokenized documents into training sequences, splitting only those that are too long.

Chunks of equal length are interchangeable, so the packing is planned on the histogram of lengths,
which has at most ``capacity`` rows for any corpus. Each chunk then gets a global row number that
maps to a slot in the plan. Any chunk can be assigned to any bin, regardless of partitioning.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reelrank.llm.frames import (
    repartition_if_small,
    checkpoint_and_clean_shuffles,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from reelrank.llm.kernels import bin_slack
from reelrank.llm.kernels.texts import (
    lengths_to_offsets,
    batch_by_bytes,
    parent_indices,
    concat_ranges,
    to_binary_array,
)
from reelrank.llm.kernels.tokens import BATCH_BYTES
from reelrank.llm.token_counts import BroadcastTokenizer
from reelrank.operators.ranking import add_global_row_number

SEQUENCE_LENGTH = 2048
CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split the result into chunks of at most ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``, with ``ids`` as little-endian 32-bit integers. A null or
    empty text yields one EOS-only chunk. Every row is chunked, including duplicates and rows with a null id.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_file)

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, n_tokens = tokenizer.encoder().encode(batch["text"])
        token_ids = np.insert(token_ids, np.cumsum(n_tokens), eos_id)
        n_chunks = n_tokens // capacity + 1
        row_indices = parent_indices(lengths_to_offsets(n_chunks))
        chunk_indices = concat_ranges(0, n_chunks)
        lengths = np.minimum(
            n_tokens[row_indices] + 1 - chunk_indices * capacity, capacity
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * capacity,
                "length": lengths,
                "ids": to_binary_array(token_ids, lengths_to_offsets(lengths)).cast(
                    pa.binary()
                ),
            }
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in batch_by_bytes(batch["text"], BATCH_BYTES - 1):
                yield chunk_batch(batch[batch_slice])

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    return repartition_if_small(texts).mapInArrow(encode_batches, CHUNK_SCHEMA)


def pack(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Bin-pack chunks into sequences, adding or replacing ``sequence_id`` and ``offset``.

    ``chunks`` requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Sequences are
    numbered from 0 and filled contiguously from offset 0. Chunks of equal length are assigned by a
    hash of their ids, and duplicates of a chunk go to different sequences where the plan allows it.
    """
    row_id_col = unique_column_name(chunks, "row")
    chunks = checkpoint_and_clean_shuffles(
        chunks.withColumn(row_id_col, monotonically_increasing_id())
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )
    first_slots, first_sequences, n_bins, first_offsets, slot_lengths = _plan_slot_runs(
        histogram, capacity
    )

    @arrow_udf("sequence_id long, offset long")
    def locate_slots(slots: pa.Array) -> pa.Array:
        run = np.searchsorted(first_slots, slots, "right") - 1
        slot_in_bin, bin_index = np.divmod(
            np.asarray(slots) - first_slots[run], n_bins[run]
        )
        fields = [
            first_sequences[run] + bin_index,
            first_offsets[run] + slot_in_bin * slot_lengths[run],
        ]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    sort_keys = chunks.select(
        "length", xxhash64("doc_id", "piece").alias("lot"), row_id_col
    )
    assignments = with_struct_fields(
        add_global_row_number(sort_keys, sort_keys.columns, "number"),
        locate_slots(col("number") - 1),
    )
    unassigned = chunks.drop("sequence_id", "offset")
    return unassigned.join(
        assignments.select(row_id_col, "sequence_id", "offset"), row_id_col
    ).drop(row_id_col)


def build_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one ``(sequence_id, ids, doc_ids, lengths)`` row per sequence."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate(
                "pieces.ids", lit(b""), lambda acc, token_ids: concat(acc, token_ids)
            ).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _plan_slot_runs(
    histogram: Mapping[int, int], capacity: int
) -> tuple[np.ndarray, ...]:
    """Return the planned slots sorted by length, as one run per chunk length in each packing pattern."""
    runs, sequence_id = [], 0
    for pattern, n_bins in bin_slack.generate_packing_patterns(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            runs.append((length, sequence_id, n_bins, offset, count))
            offset += length * count
        sequence_id += n_bins
    lengths, first_sequences, n_bins, offsets, counts = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    return (
        lengths_to_offsets(n_bins * counts),
        first_sequences,
        n_bins,
        offsets,
        lengths,
    )
