"""Write web pages as WARC transactions, and assemble WARC records into one nested row per capture."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.domain import to_utc
from marketlake.llm.warc import build_warc_record, write_records
from marketlake.operators.lookup import LookupTable
from marketlake.session import stage

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_IS_CAPTURE = "record_type IN ('response', 'revisit', 'resource')"
_IS_COMPANION = "record_type IN ('request', 'metadata')"


def write_pages_to_warc(
    pages_df: DataFrame,
    output_dir: str,
    fetched_at: datetime | str,
    min_revisit_bytes: int = 100,
) -> None:
    """Write each row ``(page_id, url, html)`` as a request, a response, and a metadata record with its ``page-id``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the copy with the smallest ``page_id`` is stored, and
    the others become revisit records that refer to it. Duplicates are found by shuffling digests, not payloads.

    A null ``html`` becomes an empty payload, a null ``url`` becomes ``about:blank``, and a null id sorts last and is
    omitted from the metadata. Duplicate rows produce duplicate records. Other columns are ignored.
    """
    pages_df = pages_df.select(
        "page_id",
        _escape_url_whitespace("url").alias("uri"),
        F.coalesce("html", F.lit("")).alias("payload"),
    )
    pages_df = pages_df.withColumn("digest", F.sha2("payload", 256))
    sort_key = F.struct(
        F.isnull("page_id"),
        "page_id",
        "uri",
        _make_record_id("capture").alias("record_id"),
    )
    by_digest = pages_df.where(F.octet_length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = LookupTable(
        by_digest.agg(F.min(sort_key).alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    duplicate_of = F.when(
        F.col("original.record_id") != _make_record_id("capture"), F.col("original")
    )
    flagged_df = pages_df.join(originals.side, "digest", "left").withColumn(
        "original", duplicate_of
    )
    write_records(
        flagged_df.select(
            _build_transaction_records(to_utc(fetched_at)).alias("records")
        ),
        output_dir,
    )


def _escape_url_whitespace(url_col: str) -> Column:
    """Percent-encode whitespace in the URL that would terminate a header field or request line."""
    uri = F.coalesce(F.nullif(url_col, F.lit("")), F.lit("about:blank"))
    for char in " \t\r\n":
        uri = F.replace(uri, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return uri


def _make_record_id(record_role: str) -> Column:
    """Build a deterministic name-based UUID, so that a retried task writes the ids other files already refer to."""
    name_hash = F.md5(
        F.concat_ws(
            " ", F.lit(record_role), F.col("page_id").cast("string"), "uri", "digest"
        )
    )
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_transaction_records(fetched_at: datetime) -> Column:
    def build_record(
        record_type: Column,
        record_role: str,
        content_type: str,
        block: Column,
        extra_headers: dict[str, Column],
    ) -> Column:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _make_record_id(record_role),
            "WARC-Date": F.lit(f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}"),
            "WARC-Target-URI": F.col("uri"),
            "Content-Type": F.lit(content_type),
        }
        return build_warc_record(headers | extra_headers, block)

    host, path = (
        F.regexp_extract("uri", "^(?:[^/]*//([^/?#]*))?/?([^#]*)", group)
        for group in (1, 2)
    )
    request_block = F.concat(
        F.lit("GET /"), path, F.lit(" HTTP/1.1\r\nHost: "), host, F.lit("\r\n\r\n")
    )
    response_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    is_revisit = F.isnotnull("original")
    body = F.when(is_revisit, "").otherwise(F.col("payload"))
    response_block = F.concat(
        F.lit(response_prefix),
        F.octet_length("payload").cast("string"),
        F.lit("\r\n\r\n"),
        body,
    )
    payload_headers = {
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
    }
    metadata_block = F.coalesce(
        F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit("\r\n")),
        F.lit(""),
    )
    concurrent_headers = {"WARC-Concurrent-To": _make_record_id("capture")}
    capture_type = F.when(is_revisit, "revisit").otherwise("response")
    return F.array(
        build_record(
            F.lit("request"),
            "request",
            "application/http; msgtype=request",
            request_block,
            concurrent_headers,
        ),
        build_record(
            capture_type,
            "capture",
            "application/http; msgtype=response",
            response_block,
            payload_headers,
        ),
        build_record(
            F.lit("metadata"),
            "metadata",
            "application/warc-fields",
            metadata_block,
            concurrent_headers,
        ),
    )


def assemble_captures(records_df: DataFrame) -> DataFrame:
    """Return one row per response, resource or revisit record, with nested ``requests`` and ``metadata``.

    Two records are linked if either references the other in ``WARC-Concurrent-To``, even across files. A metadata
    record may also reference the request. ``metadata`` lists the distinct ``name: value`` lines of the linked metadata
    records. A revisit takes its payload, length and digest from the record it refers to, whose id, URI and metadata
    are returned in ``original``.

    A capture without companion (request or metadata) records has empty arrays, and a revisit whose original is missing
    has a null payload, length and digest. Duplicate captures produce duplicate rows, while companions are deduplicated.
    Orphaned companions and other record types are dropped.
    """
    records_df = stage(records_df)
    captures_df = records_df.where(_IS_CAPTURE).join(
        stage(_collect_companion_records(records_df)), "record_id", "left"
    )
    captures_df = captures_df.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("requests", "metadata")}
    )

    payload_cols = ("payload", "payload_bytes", "payload_digest")
    revisits_df = captures_df.where("record_type = 'revisit'")
    non_revisits_df = captures_df.where("record_type <> 'revisit'")
    referenced_ids_df = (
        records_df.where("record_type = 'revisit'")
        .selectExpr("refers_to AS record_id")
        .distinct()
    )
    original_struct = F.struct(
        F.struct("record_id", "target_uri", "metadata").alias("original"), *payload_cols
    )
    referenced_df = non_revisits_df.join(
        LookupTable(referenced_ids_df).side, "record_id", "left_semi"
    ).withColumn("refers_to", F.col("record_id"))
    originals = LookupTable(
        referenced_df.groupBy("refers_to")
        .agg(F.min(original_struct).alias("found"))
        .select("refers_to", "found.*")
    )
    resolved_df = revisits_df.drop(*payload_cols).join(
        originals.side, "refers_to", "left"
    )
    return non_revisits_df.unionByName(resolved_df, allowMissingColumns=True).select(
        "record_id",
        "record_type",
        "target_uri",
        "date",
        F.regexp_extract("http_head", r"^HTTP/\S+ (\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        "http_head",
        *payload_cols,
        "requests",
        "metadata",
        "original",
        "file",
    )


def get_metadata_value(metadata_col: str, name: str) -> Column:
    """Return the first value of the field ``name`` in an assembled metadata column, or null if it is absent."""
    return F.get(
        F.filter(metadata_col, lambda field: F.lower(field["name"]) == name.lower()), 0
    )["value"]


def _collect_companion_records(records_df: DataFrame) -> DataFrame:
    """Aggregate requests and metadata by capture ``record_id``. Only the ids of captures take part in the joins."""
    references_df = records_df.select(
        "record_id", "record_type", F.explode("concurrent_to").alias("other")
    ).distinct()
    links_df = references_df.where(_IS_CAPTURE).selectExpr(
        "record_id AS capture", "other AS companion"
    )
    links_df = links_df.union(
        references_df.where(_IS_COMPANION).select("other", "record_id")
    )
    metadata_links_df = references_df.where("record_type = 'metadata'").selectExpr(
        "other AS companion", "record_id"
    )
    links_df = links_df.union(
        links_df.join(metadata_links_df, "companion").select("capture", "record_id")
    )

    block = F.make_valid_utf8(F.col("payload").cast("string"))
    lines = F.regexp_extract_all(block, F.lit(r"(?md)^[^\s:]+:[^\r\n]*"), 0)
    fields = F.transform(
        lines,
        lambda line: F.struct(
            _extract_field_part(line, 1).alias("name"),
            _extract_field_part(line, 2).alias("value"),
        ),
    )
    companions_df = records_df.where(_IS_COMPANION).select(
        F.col("record_id").alias("companion"),
        F.expr(
            "if(record_type = 'request', struct(date, record_id, http_head, payload), NULL) AS request"
        ),
        F.when(F.col("record_type") == "metadata", fields).alias("fields"),
    )
    by_capture = links_df.join(companions_df, "companion").groupBy(
        F.col("capture").alias("record_id")
    )
    return by_capture.agg(
        F.sort_array(F.array_distinct(F.collect_set("request"))).alias("requests"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("fields")))).alias(
            "metadata"
        ),
    )


def _extract_field_part(line: Column, group: int) -> Column:
    return F.regexp_extract(line, r"(?s)([^:]+):\s*(.*)", group)
