"""Tests for WARC round trips and capture assembly from handwritten records. All pages and records are synthetic."""

from __future__ import annotations

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from marketlake.llm.captures import (
    write_pages_to_warc,
    assemble_captures,
    get_metadata_value,
)
from marketlake.llm.corpus import TABLE_SCHEMAS, read_corpus
from marketlake.llm.warc import read_records
from tests.compare import collect_sorted_rows
from tests.llm.texts import make_df

FETCHED_AT = "2024-03-01T12:00:00Z"


def record(
    record_type: str, record_id: str, block: bytes, *extra_headers: str
) -> bytes:
    content_type = (
        "application/warc-fields"
        if record_type in ("metadata", "warcinfo")
        else "application/http"
    )
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        f"Content-Type: {content_type}",
        *extra_headers,
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


def read_test_captures(spark, warc_dir):
    captures = assemble_captures(read_records(spark, str(warc_dir)))
    id_columns = {
        "page_id": get_metadata_value("metadata", "page-id"),
        "of": get_metadata_value("original.metadata", "page-id"),
    }
    return captures.withColumns(
        {name: value.cast("bigint") for name, value in id_columns.items()}
    )


def test_sample_pages_round_trip(spark, sample, tmp_path):
    pages = read_corpus(spark, sample, "pages")
    write_pages_to_warc(pages.repartition(3), str(tmp_path / "a [crawl]"), FETCHED_AT)
    captures = read_test_captures(spark, tmp_path / "a [crawl]")
    assert collect_sorted_rows(
        captures, "page_id", "target_uri", "string(payload)"
    ) == collect_sorted_rows(pages)
    assert set(
        collect_sorted_rows(captures, "status", "size(requests)", "string(date)")
    ) == {(200, 1, "2024-03-01 12:00:00")}
    with pytest.raises(FileExistsError):
        write_pages_to_warc(pages, str(tmp_path / "a [crawl]"), FETCHED_AT)


def test_duplicate_payloads_of_at_least_100_bytes_become_revisits(spark, tmp_path):
    warc_like_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    large_payload = "é" * 3_000_000
    payloads = [
        "é" * 50,
        "é" * 50,
        "é" * 50,
        "x" * 99,
        "x" * 99,
        None,
        "",
        warc_like_payload,
        large_payload,
        large_payload,
    ]
    rows = [
        (i, None if i % 2 else f"http://a.example/{i} b\r\nWARC-Type: forged", html)
        for i, html in enumerate(payloads)
    ]
    rows += [rows[0], rows[1], (None, "http://a.example", payloads[0])]
    pages = make_df(spark, TABLE_SCHEMAS["pages"], rows).withColumns(
        {"digest": F.lit(1), "original": F.lit(2)}
    )
    write_pages_to_warc(pages, str(tmp_path), FETCHED_AT)
    original_ids = {1: 0, 2: 0, 9: 8, None: 0}
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        record_type = "revisit" if page_id in original_ids else "response"
        expected.append(
            (
                page_id,
                record_type,
                original_ids.get(page_id),
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                True,
                1,
            )
        )
    columns = (
        "page_id",
        "record_type",
        "of",
        "payload_bytes",
        "payload_digest",
        "payload_digest = sha2(payload, 256)",
    )
    actual = collect_sorted_rows(
        read_test_captures(spark, tmp_path), *columns, "size(requests)"
    )
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert set(
        collect_sorted_rows(
            read_records(spark, str(tmp_path)).where("record_type = 'revisit'"),
            "payload_bytes",
        )
    ) == {(0,)}


def test_resolves_record_links_in_both_directions_and_across_files(spark, tmp_path):
    http_ok = b"HTTP/1.1 200 OK\r\n\r\n"
    responses = [
        record("warcinfo", "info", b"software: test"),
        record("response", "a", http_ok + b"first"),
        record(
            "response",
            "b",
            b"HTTP/1.0 404 Gone\n\nsecond",
            "WARC-Concurrent-To: <b-request>",
            "WARC-Concurrent-To: <b-note>",
        ),
        record("response", "c", http_ok + b"alone"),
        record("revisit", "d", http_ok, "WARC-Refers-To: <lost>"),
    ]
    other_records = [
        record(
            "request",
            "a-request",
            b"GET /a HTTP/1.1\r\n\r\n",
            "WARC-Concurrent-To:",
            " <a>",
        ),
        record(
            "metadata",
            "a-note",
            b"via: /\r\nhops: 2\r\n",
            "WARC-Concurrent-To: <a-request>",
        ),
        record(
            "request",
            "b-request",
            b"POST /b HTTP/1.1\r\n\r\nq=1",
            "WARC-Concurrent-To: <b>",
        ),
        record("metadata", "b-note", b"hops: 1\r\n"),
        record(
            "request",
            "unanswered",
            b"GET /e HTTP/1.1\r\n\r\n",
            "WARC-Concurrent-To: <e>",
        ),
    ]
    (tmp_path / "responses.warc").write_bytes(b"".join(responses))
    (tmp_path / "others.warc.gz").write_bytes(
        b"".join(map(gzip.compress, other_records))
    )
    captures = sorted(assemble_captures(read_records(spark, str(tmp_path))).collect())
    actual = [
        (
            row.status,
            row.payload,
            [request.http_head for request in row.requests],
            dict(row.metadata),
        )
        for row in captures
    ]
    assert actual == [
        (200, b"first", ["GET /a HTTP/1.1"], {"hops": "2", "via": "/"}),
        (404, b"second", ["POST /b HTTP/1.1"], {"hops": "1"}),
        (200, b"alone", [], {}),
        (200, None, [], {}),
    ]


def test_corrupt_file_yields_valid_records_and_an_error(spark, tmp_path):
    # These files are intentionally corrupt.
    valid_record = record(
        "response", "a", b"HTTP/1.1 200 OK\r\n\r\n" + bytes(range(256))
    )
    (tmp_path / "cut.warc").write_bytes(valid_record + valid_record[:-50])
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:-50]
    )
    (tmp_path / "junk.warc").write_bytes(valid_record + b"junk")
    file_stats = (
        read_records(spark, str(tmp_path))
        .groupBy("file")
        .agg(F.sum("payload_bytes"), F.count("error"))
    )
    assert [row[1:] for row in file_stats.collect()] == [(256, 1)] * 3


def test_empty_input_yields_no_captures(spark, tmp_path):
    write_pages_to_warc(
        make_df(spark, TABLE_SCHEMAS["pages"], []), str(tmp_path / "new"), FETCHED_AT
    )
    assert read_test_captures(spark, tmp_path / "new").count() == 0
