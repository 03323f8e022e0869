"""Tests for WARC round trips, arbitrary file splits, nested archives and corrupt records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
import tracemalloc

import pytest
from pyspark.sql.functions import col, lit, when

from reelrank.llm import queries, warc
from reelrank.llm.kernels import warc_records
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, load_sample_rows


def expected_index(pages: list[tuple], min_bytes: int = 0) -> list[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, html in pages]
    first_ids = {
        data: page_id
        for page_id, data in sorted(
            (p for p in payloads if p[0] is not None), reverse=True
        )
    }
    rows = []
    for page_id, data in payloads:
        is_duplicate = (
            page_id is not None and len(data) >= min_bytes and first_ids[data] < page_id
        )
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        rows.append(
            (
                page_id,
                len(data),
                digest,
                *(("revisit", first_ids[data]) if is_duplicate else ("response", None)),
            )
        )
    return rows


def encode_warc_record(record_id: object, block: bytes, level: int = 6) -> bytes:
    return warc_records.encode(
        {"WARC-Type": "resource", "WARC-Record-ID": record_id}, block, level
    )


def read_record_ids(data: bytes, split_bytes: int) -> list[str | None]:
    archive = warc_records.Archive(io.BytesIO(data), len(data))
    splits = (
        archive.records(start, min(start + split_bytes, len(data)))
        for start in range(0, len(data), split_bytes)
    )
    return [
        record.fields.get("warc-record-id") for records in splits for record in records
    ]


@pytest.mark.parametrize("split_bytes", [1, 2, 61, 1_000, 10**6])
def test_splits_read_each_record_once_despite_embedded_gzip_magic(split_bytes):
    # Level 0 stores these false record boundaries verbatim: gzip magic, a non-WARC member and a nested archive.
    payloads = [
        warc_records.GZIP_MAGIC * 9,
        gzip.compress(b"no record"),
        encode_warc_record("inner", b"x") * 3,
        b"",
    ]
    data = b"".join(
        encode_warc_record(i, payload, level=0) for i, payload in enumerate(payloads)
    )
    assert read_record_ids(data, split_bytes) == ["0", "1", "2", "3"]


@pytest.mark.parametrize("split_bytes", [9_000, 70_000])
def test_ignores_nested_archive_spanning_stored_blocks(split_bytes):
    rng = random.Random(1)
    nested = b"".join(
        encode_warc_record("inner", rng.randbytes(4_000)) for _ in range(50)
    )
    data = (
        encode_warc_record(0, b"")
        + encode_warc_record(1, nested, level=0)
        + encode_warc_record(2, b"")
    )
    assert read_record_ids(data, split_bytes) == ["0", "1", "2"]


@pytest.mark.parametrize("split_bytes", [700, 20_000, 10**6])
def test_corrupt_records_are_reported_once_without_losing_valid_records(split_bytes):
    rng = random.Random(2)
    members = [encode_warc_record(i, rng.randbytes(3_000)) for i in range(70)]
    # Corrupt two members: insert a byte into one in the middle and truncate the last.
    members[30], members[-1] = (
        members[30][:900] + b"?" + members[30][900:],
        members[-1][:-9],
    )
    expected = [None if i in (30, 69) else str(i) for i in range(70)]
    assert read_record_ids(b"".join(members), split_bytes) == expected


@pytest.mark.parametrize(
    "length", ["2", "-1", "9" * 5_000], ids=["short", "negative", "endless"]
)
def test_invalid_content_length_is_flagged_without_full_decompression(length):
    # Synthetic decompression bomb: a small member that would expand to 64 MB.
    header = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: 1\r\nContent-Length: {length}\r\n\r\n"
    data = (
        encode_warc_record(0, b"")
        + gzip.compress(header.encode() + bytes(64 << 20))
        + encode_warc_record(2, b"")
    )
    tracemalloc.start()
    record_ids, (_, peak_bytes) = (
        read_record_ids(data, len(data)),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    assert record_ids == ["0", None, "2"] and peak_bytes < 20 << 20


def test_as_long_parses_only_64_bit_integers():
    texts = ["007", str(-(2**63)), str(2**63), "", "1.5", "٣"]
    assert list(map(warc_records.as_long, texts)) == [
        7,
        -(2**63),
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_edge_case_pages_round_trip(spark, tmp_path, min_bytes):
    # The pages and URLs are synthetic.
    texts = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        generate_text(40_000, seed=1),
        "x",
        *["<p>copy</p>"] * 20,
    ]
    pages = [
        *enumerate(texts, -3),
        (0, "x"),
        (20, "<p>copy</p>"),
        (20, "other"),
        (None, "x"),
    ]
    url = when(col("page_id") % 2 == 0, lit("http://example.com/é\r\nWARC-Type: x"))
    pages_df = spark.createDataFrame(pages, "page_id long, html string")
    pages_df = pages_df.withColumns(
        {"url": url, "payload": lit(1), "digest": lit(1), "original": lit(1)}
    )
    archive_dir = tmp_path / "50% of the crawl"
    files_df = warc.write_archives(pages_df, str(archive_dir), min_bytes)

    records_df = warc.read_archives(
        warc.list_archives(spark, str(archive_dir)), split_bytes=500
    )
    assert_same_rows(records_df.drop("path"), warc.read_archives(files_df).drop("path"))
    index = expected_index(pages, min_bytes)
    assert_same_rows(warc.build_payload_index(records_df), index)
    expected_payloads = [
        (i, b"" if row[3] == "revisit" else (html or "").encode())
        for (i, html), row in zip(pages, index)
    ]
    assert_same_rows(records_df.select("page_id", "payload"), expected_payloads)
    assert_same_rows(
        records_df.select("url").distinct(),
        [(None,), ("http://example.com/é%0D%0AWARC-Type: x",)],
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.iterdir()
    )
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: ") == len(pages)


def test_flags_digest_mismatch_and_corruption_in_external_archive(spark, tmp_path):
    # Synthetic record with an incorrect digest, followed by invalid trailing bytes.
    header = "WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID:\r\n <id>\r\nWARC-Payload-Digest: sha1:AAAA"
    record = gzip.compress(f"{header}\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n".encode())
    (tmp_path / "foreign.warc.gz").write_bytes(record + b"rubbish")
    records_df = warc.read_archives(warc.list_archives(spark, str(tmp_path)))
    expected = [
        (0, "response", "<id>", False, b"hi"),
        (len(record), "damaged", None, None, b""),
    ]
    assert_same_rows(
        records_df.select("offset", "record_type", "record_id", "digest_ok", "payload"),
        expected,
    )


def test_empty_input_returns_no_rows(spark, out_dir):
    files_df = warc.write_archives(
        spark.createDataFrame([], "page_id long, url string, html string"), out_dir
    )
    assert warc.build_payload_index(warc.read_archives(files_df)).collect() == []


def test_archived_pages_on_sample_data(spark, sample_dir):
    pages = load_sample_rows(sample_dir, "pages", "page_id", "html")
    assert_same_rows(queries.archived_pages(spark, sample_dir), expected_index(pages))
