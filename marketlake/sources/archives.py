"""Land, validate and parse trade archives: one gzip CSV file per market, symbol and day."""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterator
from contextlib import suppress
from typing import BinaryIO
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.domain import MARKETS
from marketlake.folders import glob_escape, read_matching
from marketlake.functions.numbers import INTEGER_PATTERN, NUMBER_PATTERN, is_full_match
from marketlake.functions.times import parse_trade_date, parse_trade_time
from marketlake.operators.lookup import LookupTable
from marketlake.schemas import TRADE_FIELDS
from marketlake.session import spread, get_task_slots
from marketlake.sources.landing import LandingFolder, resolve_file_system, for_each_file

# One row per archive download attempt. n_bytes, sha256 and ends_in_cr describe the decompressed content.
ATTEMPT_SCHEMA = (
    "asset_type string, symbol string, date date, archive_id bigint, http_status int, "
    "landed boolean, n_bytes bigint, sha256 string, ends_in_cr boolean"
)
LINE_SCHEMA = "asset_type string, archive_id bigint, seq bigint, line string"

_CHUNK_LINES = 10_000
_CHUNK_BYTES = 2**16
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_FILE_SUFFIX_PATTERN = r"_?([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv\.gz\z"
_FIELD_PATTERNS = {
    "bigint": INTEGER_PATTERN,
    "double": NUMBER_PATTERN,
    "string": "[^,]++",
}


def is_delivered() -> Column:
    """Return a condition that is true if a recorded response has HTTP status 200 and a body."""
    return F.expr("http_status <=> 200 AND body IS NOT NULL")


def with_symbol_day(archives: DataFrame) -> DataFrame:
    """Add ``symbol`` and ``date`` parsed from ``file_name``; both are null if it is not a valid archive name."""
    file_date = F.regexp_extract("file_name", _FILE_SUFFIX_PATTERN, 1).try_cast("date")
    symbol = F.regexp_replace("file_name", _FILE_SUFFIX_PATTERN, "")
    return archives.withColumns(
        {"symbol": F.when(file_date.isNotNull(), symbol), "date": file_date}
    )


def validate_gzip_stream(source: BinaryIO, metadata: dict) -> Iterator[bytes]:
    """Yield a gzip file's bytes unchanged, then add its decompressed size, digest and trailing-CR flag to ``metadata``.

    Raises ``EOFError`` or ``zlib.error`` if the file is truncated or is not valid gzip.
    """
    digest = hashlib.sha256()
    n_bytes = 0
    last_byte = b""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    while chunk := source.read(_CHUNK_BYTES):
        yield chunk
        while chunk:
            decompressor = (
                zlib.decompressobj(_GZIP_WBITS) if decompressor.eof else decompressor
            )
            decompressed = decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            digest.update(decompressed)
            n_bytes = n_bytes + len(decompressed)
            last_byte = decompressed[-1:] or last_byte
    if not decompressor.eof:
        raise EOFError("the archive is cut")
    metadata.update(
        landed=True,
        n_bytes=n_bytes,
        sha256=digest.hexdigest(),
        ends_in_cr=last_byte == b"\r",
    )


def read_gzip_metadata(source: BinaryIO) -> dict:
    """Return the :func:`validate_gzip_stream` metadata of an existing file. ``landed`` is false if it is corrupt."""
    metadata = {"landed": False}
    with source, suppress(EOFError, zlib.error):
        for _ in validate_gzip_stream(source, metadata):
            pass
    return metadata


def land_bodies(responses: DataFrame, folder: str, file_name: Column) -> DataFrame:
    """Write each delivered ``body`` to the gzip file ``file_name`` under ``folder``; return one attempt per response."""
    landing = LandingFolder(responses.sparkSession, folder)

    def write_archive(response: dict) -> Iterator[dict]:
        if response["landed"]:
            landing.put(
                response["name"],
                [gzip.compress(response["content"], compresslevel=1, mtime=0)],
            )
        yield response

    content = F.when(is_delivered(), F.col("body").cast("binary"))
    attempts = spread(responses, "archive_id").select(
        "asset_type",
        "symbol",
        "date",
        "archive_id",
        "http_status",
        is_delivered().alias("landed"),
        F.octet_length(content).alias("n_bytes"),
        F.sha2(content, 256).alias("sha256"),
        F.endswith(content, F.lit(b"\r")).alias("ends_in_cr"),
        content.alias("content"),
        file_name.alias("name"),
    )
    return for_each_file(attempts, write_archive, ATTEMPT_SCHEMA)


def attempt_path() -> Column:
    """Return an attempt's relative landing path. Unlike a symbol, ``archive_id`` is unique and safe as a file name."""
    return F.expr(
        "concat('asset_type=', asset_type, '/date=', date, '/', archive_id, '.csv.gz')"
    )


def read_landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files at :func:`attempt_path` as numbered lines, without loading any whole file into memory."""
    reader = spark.read.format("text").options(lineSep="\n", basePath=folder)
    text_df = read_matching(
        spark, reader, folder, "*/*", "value string, asset_type string, date date"
    )
    return with_line_numbers(
        text_df.withColumn(
            "archive_id", F.expr("bigint(substring_index(_metadata.file_name, '.', 1))")
        )
    )


def read_mirror_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of archives that arrive at ``<folder>/<market>/<any folder>/<file name>``.

    A file must only get its final name once fully written. Spark skips names that start with a dot or underscore.
    """
    return spark.readStream.text(
        f"{glob_escape(folder)}/*/*", lineSep="\n", pathGlobFilter="*.csv.gz"
    ).selectExpr(
        "split_part(_metadata.file_path, '/', -3) AS asset_type",
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "xxhash64(_metadata.file_path) AS archive_id",
        "_metadata.file_path",
        "value",
    )


def get_mirror_attempts(batch_df: DataFrame) -> DataFrame:
    """Return one attempt row per file in a micro-batch from :func:`read_mirror_stream`."""

    def inspect_file(file: dict) -> Iterator[dict]:
        filesystem, path = resolve_file_system(unquote(file["file_path"]))
        yield file | {"http_status": 200} | read_gzip_metadata(
            filesystem.open_input_file(path)
        )

    files = (
        batch_df.drop("value")
        .distinct()
        .repartition(get_task_slots(batch_df.sparkSession), "archive_id")
    )
    return for_each_file(files, inspect_file, f"{ATTEMPT_SCHEMA}, file_name string")


def with_line_numbers(text_df: DataFrame) -> DataFrame:
    """Number the lines of a gzip text scan and strip trailing CRs. Spark never splits gzip files, so order is preserved.

    ``seq`` increases within each file from an arbitrary offset, so materialize the result before reusing it.
    """
    line_expr = (
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"
    )
    return text_df.selectExpr(
        "asset_type", "archive_id", "monotonically_increasing_id() AS seq", line_expr
    )


def restore_trailing_cr(lines: DataFrame, attempts: DataFrame) -> DataFrame:
    """Restore the CR that :func:`with_line_numbers` stripped from a file's last line, and revalidate that line.

    A CR with no following LF is data rather than a line ending. ``lines`` must already be materialized.
    """
    affected_lines = lines.join(attempts.where("ends_in_cr"), "archive_id", "left_semi")
    last_lines = LookupTable(
        affected_lines.groupBy("archive_id").agg(
            F.max("seq").alias("seq"), F.lit("\r").alias("ending")
        )
    )
    return (
        lines.join(last_lines.side, ["archive_id", "seq"], "left")
        .withColumn("line", F.concat_ws("", "line", "ending"))
        .withColumn(
            "reason",
            F.when(F.isnull("ending"), F.col("reason")).otherwise(line_reject_reason()),
        )
        .drop("ending")
    )


def explode_body_lines(archives: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode the bodies of delivered archives into one row per line, with a 1-based ``seq``.

    Lines are repartitioned in chunks so that a large archive is processed by multiple tasks.
    """
    slice_expr = f"piece -> slice(lines, piece * {_CHUNK_LINES} + 1, {_CHUNK_LINES})"
    chunks_expr = f"transform(sequence(0, int((size(lines) - 1) div {_CHUNK_LINES})), {slice_expr})"
    archive_cols = ["asset_type", "archive_id", *extra_cols]
    return (
        archives.where(is_delivered() & F.col("asset_type").isin(*MARKETS))
        .selectExpr(*archive_cols, r"split(replace(body, '\r\n', '\n'), '\n') AS lines")
        .selectExpr(*archive_cols, f"posexplode({chunks_expr}) AS (piece, lines)")
        .repartition("archive_id", "piece")
        .selectExpr(*archive_cols, "piece", "posexplode(lines) AS (place, line)")
        .selectExpr(
            *archive_cols, f"piece * {_CHUNK_LINES}L + place + 1 AS seq", "line"
        )
    )


def line_reject_reason() -> Column:
    """Return why ``line`` violates its market's schema: field_count or not_a_number. Null for valid or empty lines.

    Spark's CSV reader is too lenient for this: it pads short lines, trims whitespace and parses "NaN" as a number.
    """
    line = F.col("line")
    reject_reason = F.when(line == "", F.lit(None).cast("string"))
    for market, fields in TRADE_FIELDS.items():
        dtypes = list(fields.values())
        is_valid = is_full_match(
            line, ",".join(f"(?:{_FIELD_PATTERNS[dtype]})?+" for dtype in dtypes)
        )
        for index in (
            index for index, dtype in enumerate(dtypes, 1) if dtype == "bigint"
        ):
            field_expr = f"split_part(line, ',', {index})"
            is_valid &= F.expr(
                f"try_cast({field_expr} AS bigint) IS NOT NULL OR {field_expr} = ''"
            )
        market_reason = F.expr(
            f"if(size(split(line, ',')) = {len(dtypes)}, 'not_a_number', 'field_count')"
        )
        reject_reason = reject_reason.when(
            F.col("asset_type") == market, F.when(~is_valid, market_reason)
        )
    return reject_reason


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add ``reason`` from :func:`line_reject_reason`, and ``day``, the trade date parsed from each line's timestamp."""
    trade_date = F.lit(None).cast("date")
    for market, fields in TRADE_FIELDS.items():
        raw_ts = F.substring_index(
            F.substring_index("line", ",", list(fields).index("timestamp") + 1), ",", -1
        )
        trade_date = F.when(
            F.col("asset_type") == market,
            parse_trade_date(market, raw_ts.try_cast("double")),
        ).otherwise(trade_date)
    return lines.withColumns({"reason": line_reject_reason(), "day": trade_date})


def summarize_archive_validation(lines: DataFrame) -> DataFrame:
    """Aggregate :func:`validate_lines` output per archive: header position, date range, ``n_rows``, ``n_malformed``."""

    def count_after_header(condition: str) -> Column:
        return F.expr(f"count_if({condition}) - cast(min_by({condition}, seq) AS int)")

    return lines.groupBy("archive_id").agg(
        F.min("seq").alias("header_seq"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        count_after_header("line <> ''").alias("n_rows"),
        count_after_header("reason IS NOT NULL").alias("n_malformed"),
    )


def find_malformed_lines(archives: DataFrame) -> DataFrame:
    """Return the non-header lines of recorded archives that have a :func:`line_reject_reason`."""
    return (
        explode_body_lines(archives, "file_name")
        .select(
            "archive_id",
            F.col("seq").alias("line_no"),
            "file_name",
            line_reject_reason().alias("reason"),
            "line",
        )
        .where("line_no > 1 AND reason IS NOT NULL")
    )


def parse_trade_lines(lines: DataFrame, market: str) -> DataFrame:
    """Parse a market's well-formed lines into trades, keeping the source file's ``file_symbol`` and ``date``."""
    field_exprs = (
        f"cast(nullif(get(fields, {index}), '') AS {dtype}) AS {name}"
        for index, (name, dtype) in enumerate(TRADE_FIELDS[market].items())
    )
    return (
        lines.where(F.col("asset_type") == market)
        .where("line <> ''")
        .selectExpr("symbol AS file_symbol", "date", "split(line, ',') AS fields")
        .selectExpr("file_symbol", "date", *field_exprs)
        .withColumn("event_time", parse_trade_time(market))
        .withColumn(
            "symbol",
            F.col("symbol" if "symbol" in TRADE_FIELDS[market] else "file_symbol"),
        )
    )
