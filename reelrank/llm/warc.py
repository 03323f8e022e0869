"""WARC I/O: a writer that deduplicates payloads and a splittable reader.

Tasks access files through ``pyarrow.fs``, so directories can be on any shared file system it
supports, such as a mount, HDFS or an object store.
"""

from __future__ import annotations

import io
import math
import re
import uuid
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    sha2,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.llm.frames import repartition_if_small, checkpoint_and_clean_shuffles
from reelrank.llm.kernels import warc_records
from reelrank.llm.kernels.texts import batch_by_bytes
from reelrank.operators.joins import attach
from reelrank.session import MAX_BLOCK_TASKS, get_parallelism
from reelrank.sources.files import Location

SPLIT_BYTES = 32 << 20
BUFFER_BYTES = 1 << 20
OUTPUT_BATCH_BYTES = 8 << 20
GZIP_LEVEL = 3
DAMAGED = "damaged"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"

RECORD_SCHEMA = """
    path string, offset long, length long, record_type string, record_id string, refers_to string,
    page_id long, url string, date string, payload_digest string, digest_ok boolean,
    http_head string, payload binary
"""


def write_archives(
    pages: DataFrame, output_dir: str, min_revisit_bytes: int = 0
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row, and return ``(path, length)`` of the new files.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id``
    is written as a response, and the rest as revisits that reference it and omit the payload. Null
    html is treated as empty. Rows with a null id are written as responses, and duplicate rows
    produce duplicate records. A null URL omits the ``WARC-Target-URI`` header.

    Files are written to a temporary path and renamed on completion, and a retried task overwrites
    its own file. Files from earlier runs are left untouched.
    """
    output_uri = Location(pages.sparkSession, output_dir).uri()
    run_id = uuid.uuid4()
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        filename = f"{run_id.hex}-{TaskContext.get().partitionId():05d}.warc.gz"
        filesystem, directory = _file_system(output_uri)
        filesystem.create_dir(directory)
        temp_path = f"{directory}/.{uuid.uuid4().hex}.open"
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=BUFFER_BYTES
        ) as out:
            for batch in chain([first_batch], batches):
                for batch_slice in batch_by_bytes(batch["payload"]):
                    out.write(
                        b"".join(
                            _encode_page_record(page, run_id, date)
                            for page in batch[batch_slice].to_pylist()
                        )
                    )
            length = out.tell()
        filesystem.move(temp_path, f"{directory}/{filename}")
        yield pa.record_batch(
            {"path": [f"{output_uri}/{filename}"], "length": [length]}
        )

    return checkpoint_and_clean_shuffles(
        _with_originals(pages, min_revisit_bytes).mapInArrow(
            write_partition, "path string, length long"
        )
    )


def list_archives(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """List ``(path, length)`` of the ``.warc.gz`` files in directories or globs without reading them."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(paths)
    )
    return files.select("path", "length")


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the ``(path, length)`` files in byte-range splits, with one ``RECORD_SCHEMA`` row per record.

    No index is needed. A task scans its split for the gzip magic bytes, accepts a candidate that
    decompresses to a WARC record, and fully reads every record that starts within the split.

    ``payload`` is the record block as stored, without its HTTP headers. ``digest_ok`` validates it
    against the declared SHA-1, and is null for revisits and records that declare none. A corrupt
    byte range produces one row of type ``damaged``, and reading resumes after it.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            for record in _read_split(
                split["path"], split["length"], split["low"], split_bytes
            ):
                rows.append(_record_to_row(split["path"], record))
                batch_bytes += len(record.block) + 1024
                if batch_bytes >= OUTPUT_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = files.select("path", "length").where(
        col("path").isNotNull() & (col("length") > 0)
    )
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    n_tasks = min(
        max(math.ceil(total_bytes / SPLIT_BYTES), get_parallelism(files.sparkSession)),
        MAX_BLOCK_TASKS,
    )
    split_offsets = sequence(lit(0), col("length") - 1, lit(split_bytes))
    return (
        files.withColumn("low", explode(split_offsets))
        .repartition(n_tasks)
        .mapInArrow(read_partition, schema)
    )


def build_payload_index(records: DataFrame) -> DataFrame:
    """Index responses and revisits as ``(page_id, payload_bytes, payload_digest, record_type, refers_to)``.

    A revisit inherits the size, digest and page id (as ``refers_to``) of the response it references.
    These are null if the response is missing. The digest is also null if it fails validation.
    """
    digest = when(col("digest_ok"), col("payload_digest")).alias("payload_digest")
    payload_bytes = octet_length("payload").cast("long").alias("payload_bytes")
    index = checkpoint_and_clean_shuffles(
        records.select(
            "page_id", payload_bytes, digest, "record_type", "refers_to", "record_id"
        )
    )
    responses = index.where(col("record_type") == "response").drop("refers_to")
    revisits = index.where(col("record_type") == "revisit")
    targets = responses.drop("record_type").withColumnRenamed("page_id", "refers_to")
    references = revisits.select(
        "page_id", "record_type", col("refers_to").alias("record_id")
    )
    resolved = attach(
        references, targets.dropDuplicates(["record_id"]), "record_id", "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop("record_id")


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add the ``original`` page id to duplicate pages, detected by digest without shuffling payloads."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    pages = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload.alias("payload")
    )
    pages = pages.toDF("page_id", "url", "payload")
    # Use SHA-256 because SHA-1 is vulnerable to collision attacks.
    digest = unhex(sha2("payload", 256)).alias("digest")
    digests = checkpoint_and_clean_shuffles(
        pages.where(octet_length("payload") >= min_bytes).select("page_id", digest)
    )
    originals = digests.groupBy("digest").agg(F.min("page_id").alias("original"))
    duplicates = (
        attach(digests, originals, "digest")
        .where(col("original") < col("page_id"))
        .distinct()
    )
    return (
        repartition_if_small(pages)
        .select("*", digest)
        .join(checkpoint_and_clean_shuffles(duplicates), ["page_id", "digest"], "left")
    )


def _encode_page_record(page: dict, run_id: uuid.UUID, date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(run_id, str(page_id) + page['digest'].hex()).urn}>"

    payload = page["payload"]
    is_revisit = page["original"] is not None
    http_header = HTTP_HEADER_TEMPLATE.format(len(payload))
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{warc_records.base32_sha1(payload)}",
        "WARC-Profile": warc_records.REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(page["original"]) if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return warc_records.encode(
        fields, http_header.encode() + (b"" if is_revisit else payload), GZIP_LEVEL
    )


def _read_split(
    path: str, file_size: int, offset: int, split_bytes: int
) -> Iterator[warc_records.Record]:
    filesystem, fs_path = _file_system(path)
    with io.BufferedReader(filesystem.open_input_file(fs_path), BUFFER_BYTES) as file:
        yield from warc_records.Archive(file, file_size).records(
            offset, min(offset + split_bytes, file_size)
        )


def _record_to_row(path: str, record: warc_records.Record) -> dict:
    get_field = record.fields.get
    http_header, payload = record.http_head_and_payload()
    algorithm, _, digest = get_field("warc-payload-digest", "").partition(":")
    can_verify = algorithm.lower() == "sha1" and get_field("warc-type") != "revisit"
    return {
        "path": path,
        "offset": record.start,
        "length": record.end - record.start,
        "record_type": get_field("warc-type", DAMAGED),
        "record_id": get_field("warc-record-id"),
        "refers_to": get_field("warc-refers-to"),
        "page_id": warc_records.as_long(get_field("page-id", "")),
        "url": get_field("warc-target-uri"),
        "date": get_field("warc-date"),
        "payload_digest": digest or None,
        "digest_ok": (
            digest.upper() == warc_records.base32_sha1(payload) if can_verify else None
        ),
        "http_head": None if http_header is None else http_header.decode("latin-1"),
        "payload": payload,
    }


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified, unescaped Hadoop path to a file system and a path within it."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe="/:@"))
