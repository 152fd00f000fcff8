"""Read and write WARC files (ISO 28500) as DataFrames of records. Tasks stream each file one record at a time."""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.folders import Folder, glob_escape
from marketlake.sources.landing import LandingFolder, resolve_file_system

# Maps column names to the WARC header fields they are read from.
WARC_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
RECORD_SCHEMA = (
    ", ".join(f"{name} string" for name in WARC_HEADER_FIELDS)
    + ", concurrent_to array<string>, http_head string, payload binary, payload_bytes bigint, payload_digest string"
    + ", file string, error string"
)

_BATCH_BYTES, _LONGEST_LINE = 2**22, 2**20
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")


def build_warc_record(fields: dict[str, Column], block: Column) -> Column:
    """Serialize a WARC record to bytes. Null fields are omitted, and field values must not contain line breaks."""
    fields = fields | {"Content-Length": F.octet_length(block).cast("string")}
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit("\r\n"))
    return F.concat(header.cast("binary"), block.cast("binary"), F.lit(b"\r\n\r\n"))


def write_records(df: DataFrame, folder: str, level: int = 3) -> None:
    """Write each row's ``records`` (an array of :func:`build_warc_record` values) contiguously to a new ``folder``.

    Each partition becomes one file with one gzip member per record. A file gets its final name only once complete,
    and that name depends only on the partition id, so a retried task overwrites its own output.
    """
    target = Folder(df.sparkSession, folder)
    if target.glob("*.warc.gz"):
        raise FileExistsError(f"{folder} already holds archives")
    landing_folder = LandingFolder(df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for record in batch["records"].flatten().to_pylist()
        )
        if (first := next(records, None)) is not None:
            name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
            landing_folder.put(
                name,
                (
                    gzip.compress(record, level, mtime=0)
                    for record in chain([first], records)
                ),
            )
            yield pa.record_batch({"file": [name]})

    df.select("records").mapInArrow(write_partition, "file string").write.format(
        "noop"
    ).mode("append").save()
    target.touch("_SUCCESS")


def read_records(spark: SparkSession, folder: str, content: bool = True) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under ``folder`` into a DataFrame with the ``RECORD_SCHEMA`` columns.

    HTTP messages are split into ``http_head`` and ``payload``; the payload is not decoded. Its length and SHA-256 are
    computed rather than copied from the headers. If ``content`` is false, response and resource records keep those two
    values but omit the payload. A corrupt file yields the records before the corruption, then a row with an ``error``.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    read_partition = partial(
        _read_files, content=content, schema=to_arrow_schema(schema)
    )
    records = (
        reader.load(glob_escape(folder))
        .select("path")
        .mapInArrow(read_partition, schema)
    )
    return records.withColumn("date", F.try_to_timestamp("date"))


def _read_files(
    batches: Iterator[pa.RecordBatch], content: bool, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for uri in (path for batch in batches for path in batch["path"].to_pylist()):
        for record in _read_file(uri):
            if not content and record.get("record_type") in ("response", "resource"):
                record["payload"] = None
            rows.append(record | {"file": uri})
            n_bytes += 1024 + len(record.get("payload") or b"")
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _read_file(uri: str) -> Iterator[dict]:
    fs, path = resolve_file_system(uri)
    with io.BufferedReader(fs.open_input_stream(path, compression=None), 2**20) as raw:
        stream = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw
        try:
            while line := stream.readline(_LONGEST_LINE):
                if line.startswith(b"WARC/"):
                    yield _read_record(stream)
                elif line.strip():
                    raise ValueError("no record starts where one should")
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield {"error": str(error)}


def _read_record(stream: BinaryIO) -> dict:
    fields: list[list[str]] = []
    while (
        line := stream.readline(_LONGEST_LINE).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t" and fields:
            fields[-1][1] = f"{fields[-1][1]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields.append([name.lower(), value.strip()])
    headers = dict(fields)
    record = {
        column: headers.get(name.lower()) for column, name in WARC_HEADER_FIELDS.items()
    }
    payload = _read_block(stream, headers.get("content-length", ""))
    if (record["content_type"] or "").lower().startswith("application/http"):
        head, *body = _BLANK_LINE_PATTERN.split(payload, maxsplit=1)
        record["http_head"], payload = head.decode("latin-1"), b"".join(body)
    return record | {
        "concurrent_to": [
            value for name, value in fields if name == "warc-concurrent-to"
        ],
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha256(payload).hexdigest(),
    }


def _read_block(stream: BinaryIO, content_length: str) -> bytes:
    """Read a content block in chunks, so that an incorrect Content-Length cannot trigger a huge allocation."""
    if not content_length.isdecimal():
        raise ValueError("a record has no length")
    chunks, remaining = [], int(content_length)
    while remaining:
        chunks.append(stream.read(min(remaining, _BATCH_BYTES)))
        if not chunks[-1]:
            raise EOFError("the file ends inside a record")
        remaining -= len(chunks[-1])
    return b"".join(chunks)
