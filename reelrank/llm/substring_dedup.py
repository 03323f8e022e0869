"""Cross-document substring deduplication using suffix arrays.

The suffix array of a corpus does not fit on one machine, so texts are split into overlapping
fragments and shuffled into fixed-size shards such that identical windows land in the same shard
(``kernels.fragments``). Within a shard, suffixes are sorted one bucket at a time using a difference
cover (``kernels.suffix_array``). Hashes are only used for partitioning; matches are byte-exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    lit,
    nvl,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from reelrank.functions.arrays import find_runs
from reelrank.llm.frames import (
    repartition_if_small,
    checkpoint_and_clean_shuffles,
    unique_column_name,
    text_or_empty,
    deduplicate_documents,
)
from reelrank.llm.kernels import fragments
from reelrank.session import MAX_BLOCK_TASKS, get_parallelism

WINDOW_BYTES = 50
SPAN_SCHEMA = "doc_id long, checksum int, start int, end int"

# A key is hot if it has one fragment per this many shard bytes, which fills a fifth of the shard.
BYTES_PER_HOT_FRAGMENT = 100
# Hot keys are estimated from a sample large enough to contain each about this many times. They are
# only used to mitigate shard skew and do not affect the result.
HOT_KEY_SAMPLE_COUNT = 50
MAX_HOT_KEYS = 1_000_000
# Overlapping fragments take less than 4x the size of their text, so this factor indicates duplicates.
OVERFULL = 6
PAYLOADS_PER_BATCH = 64


class ShardingConfig(NamedTuple):
    """Sharding settings. They do not affect the result.

    Each task processes the windows of ``shard_bytes`` of text and needs about 15x that in memory.
    Shards are shuffled in ``n_waves`` sequential waves, with only one wave on disk at a time.
    """

    shard_bytes: int = 8 << 20
    n_waves: int = 2


def remove_duplicate_spans(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    layout: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Remove all bytes covered by a ``window``-byte substring that also occurs in a smaller ``doc_id``.

    Adds or replaces ``removed`` (sorted, maximal ``(start, end)`` byte ranges) and ``kept_bytes``
    (the remaining UTF-8 bytes). Windows never cross document boundaries and are matched against
    the original input. Duplicates within a single document are retained.

    All rows are preserved, and null text is treated as empty. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching.
    """
    return _with_removed_spans(docs, window, layout).withColumn(
        "kept_bytes", _remaining_bytes(whole_characters=False)
    )


def deduplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    layout: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Deduplicate ``text`` as in ``remove_duplicate_spans``, preserving all rows and columns.

    Partially removed characters are dropped so the text remains valid UTF-8. Null text stays null.
    """
    wrapped = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("doc")
    )
    text = when(
        col("text").isNotNull(), _remaining_bytes(whole_characters=True).cast("string")
    )
    deduplicated = _with_removed_spans(wrapped, window, layout).withColumn("text", text)
    return deduplicated.select(
        col("doc").withField("text", col("text")).alias("doc")
    ).select("doc.*")


def _with_removed_spans(
    docs: DataFrame, window: int, layout: ShardingConfig
) -> DataFrame:
    if window < 8:
        raise ValueError("the window must be at least 8 bytes long")
    doc_id = col("doc_id").cast("long")
    checksum = F.hash(text_or_empty())
    texts = docs.select(
        doc_id.alias("doc_id"),
        checksum.alias("checksum"),
        text_or_empty().alias("text"),
    )
    spans = _repeated_spans(
        deduplicate_documents(texts.filter(doc_id.isNotNull()), "text"), window, layout
    )
    sorted_spans = sort_array(collect_list(struct("start", "end")))
    # A document's spans come from all shards, so map-side aggregation would not help.
    spans_by_doc = (
        spans.repartition("doc_id", "checksum")
        .groupBy("doc_id", "checksum")
        .agg(sorted_spans.alias("spans"))
    )

    spans_column = unique_column_name(docs, "found")
    join_keys = [
        unique_column_name(docs, "found_id"),
        unique_column_name(docs, "found_checksum"),
    ]
    # Checkpoint before the join so that Spark can split a skewed or null id across tasks.
    merged = checkpoint_and_clean_shuffles(
        spans_by_doc.select("doc_id", "checksum", _merge_spans(col("spans"))).toDF(
            *join_keys, spans_column
        )
    )
    joined = docs.join(
        merged, (doc_id == col(join_keys[0])) & (checksum == col(join_keys[1])), "left"
    )
    return joined.withColumn("removed", coalesce(spans_column, array())).drop(
        *join_keys, spans_column
    )


def _repeated_spans(texts: DataFrame, window: int, layout: ShardingConfig) -> DataFrame:
    """Return ``(doc_id, checksum, start, end)`` for runs of duplicate windows. Spans may overlap."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = max(
        math.ceil(total_bytes / layout.shard_bytes / layout.n_waves),
        get_parallelism(texts.sparkSession),
    )
    hot_keys = _broadcast_hot_keys(texts, window, layout.shard_bytes)

    def partition_batches(
        wave: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fragment_batch, keys in fragments.split_into_fragments(
                batch, window, hot_keys.value, wave, layout.n_waves
            ):
                yield _partition_fragments(
                    fragment_batch, keys // layout.n_waves, n_shards
                )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_batches in groupby(_deserialize_batches(batches), itemgetter(0)):
            yield from _search_shard(
                map(itemgetter(1), shard_batches), window, OVERFULL * layout.shard_bytes
            )

    def find_wave_spans(wave: int) -> DataFrame:
        payloads = repartition_if_small(texts).mapInArrow(
            partial(partition_batches, wave), "shard int, places binary, data binary"
        )
        shards = payloads.repartitionById(min(n_shards, MAX_BLOCK_TASKS), "shard")
        return checkpoint_and_clean_shuffles(
            shards.sortWithinPartitions("shard").mapInArrow(
                search_partition, SPAN_SCHEMA
            )
        )

    return reduce(DataFrame.union, map(find_wave_spans, range(layout.n_waves)))


def _partition_fragments(
    fragment_batch: fragments.Fragments, keys: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Partition fragments into shard payloads by key, sending each only for its first document.

    A common passage therefore reaches its shard once per batch. Later duplicates go through the
    same shuffle as locations without bytes, partitioned by document under negative shard ids.
    """
    is_duplicate = fragments.duplicate_mask(fragment_batch)
    shards = np.where(
        is_duplicate, ~(fragment_batch.places["doc_id"] % n_shards), keys % n_shards
    ).astype(np.int32)
    order = np.argsort(shards, kind="stable")
    duplicate_indices, original_indices = np.split(order, [is_duplicate.sum()])
    locations_only = fragments.Fragments(
        fragment_batch.places.take(duplicate_indices), fragment_batch.data[:0]
    )
    return pa.concat_batches(
        [
            fragments.serialize_fragments(locations_only, shards[duplicate_indices]),
            fragments.serialize_fragments(
                fragment_batch.take(original_indices), shards[original_indices]
            ),
        ]
    )


def _deserialize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, fragments.Fragments]]:
    """Yield ``(shard, fragments)``, deserializing up to ``PAYLOADS_PER_BATCH`` payloads at a time."""
    for batch in batches:
        shards = np.asarray(batch["shard"])
        for run_start, run_length in zip(*find_runs(shards)):
            payloads = batch.slice(run_start, run_length)
            for start in range(0, run_length, PAYLOADS_PER_BATCH):
                yield shards[run_start], fragments.deserialize_fragments(
                    payloads.slice(start, PAYLOADS_PER_BATCH)
                )


def _search_shard(
    fragment_batches: Iterator[fragments.Fragments], window: int, max_buffer_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's duplicate spans, deduplicating the buffer when it exceeds ``max_buffer_bytes``."""
    buffer, buffer_bytes = [], 0
    for fragment_batch in fragment_batches:
        if not len(fragment_batch.data):
            yield fragments.full_fragment_spans(fragment_batch.places)
            continue
        buffer.append(fragment_batch)
        buffer_bytes += len(fragment_batch.data)
        if buffer_bytes > max_buffer_bytes:
            fragment_batch = fragments.join(buffer)
            is_duplicate = fragments.duplicate_mask(fragment_batch)
            yield fragments.full_fragment_spans(fragment_batch.places[is_duplicate])
            buffer = [fragment_batch.take(np.flatnonzero(~is_duplicate))]
            buffer_bytes = len(buffer[0].data)
            max_buffer_bytes = max(max_buffer_bytes, 2 * buffer_bytes)
    if buffer:
        yield from fragments.find_duplicate_spans(fragments.join(buffer), window)


def _broadcast_hot_keys(texts: DataFrame, window: int, shard_bytes: int) -> Broadcast:
    """Broadcast the sorted keys that would overload their shards, up to ``MAX_HOT_KEYS`` per level."""
    sc = texts.sparkSession.sparkContext
    sample_fraction = min(
        1.0, HOT_KEY_SAMPLE_COUNT * BYTES_PER_HOT_FRAGMENT / shard_bytes
    )
    sample = texts.filter(pmod(xxhash64("doc_id"), 2**30) < sample_fraction * 2**30)
    hot_keys = sc.broadcast(np.empty(0, np.int64))
    for _ in range(fragments.KEY_LEVELS - 1):
        frequent_keys = _collect_frequent_keys(sample, window, hot_keys)
        if not len(frequent_keys):
            break
        hot_keys = sc.broadcast(np.union1d(hot_keys.value, frequent_keys))
    return hot_keys


def _collect_frequent_keys(
    texts: DataFrame, window: int, hot_keys: Broadcast
) -> np.ndarray:
    def extract_fragment_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fragment_batch, keys in fragments.split_into_fragments(
                batch, window, hot_keys.value
            ):
                unique_indices = np.unique(
                    fragment_batch.texts().dictionary_encode().indices,
                    return_index=True,
                )[1]
                yield pa.record_batch({"key": keys[unique_indices]})

    counts = texts.mapInArrow(extract_fragment_keys, "key long").groupBy("key").count()
    frequent_keys = counts.filter(col("count") >= HOT_KEY_SAMPLE_COUNT).orderBy(
        desc("count"), "key"
    )
    return frequent_keys.limit(MAX_HOT_KEYS).toArrow()["key"].to_numpy()


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Runs of windows sorted by start are also sorted by end."""
    starts = F.filter(
        spans, lambda span, i: (i == 0) | (get(spans, i - 1)["end"] < span["start"])
    )
    ends = F.filter(
        spans, lambda span, i: nvl(span["end"] < get(spans, i + 1)["start"], lit(True))
    )
    return zip_with(
        starts, ends, lambda first, last: first.withField("end", last["end"])
    )


def _remaining_bytes(whole_characters: bool) -> Column:
    """Return the bytes of ``text`` outside the ``removed`` spans."""

    def remove_spans(text: bytes, starts: list[int], ends: list[int]) -> bytes:
        segments = (
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        )
        if whole_characters and starts:
            segments = (
                segment.decode(errors="ignore").encode() for segment in segments
            )
        return b"".join(segments)

    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = zip(texts, starts.to_pylist(), ends.to_pylist())
        return pa.array(
            [remove_spans(text.as_py(), *spans) for text, *spans in rows], pa.binary()
        )

    return remove_spans_udf(
        text_or_empty().cast("binary"), "removed.start", "removed.end"
    )
