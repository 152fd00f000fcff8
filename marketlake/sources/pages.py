"""Parse and validate bar pages, the JSON responses to kline requests.

A *fetch* is the set of pages that share a symbol, frequency, month and ``as_of`` time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numbers import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    is_full_match,
    parse_integer,
)
from marketlake.functions.text import parse_json
from marketlake.functions.times import month_bounds_ms
from marketlake.operators.chunks import preceding_frame
from marketlake.schemas import FETCH_KEY, MEASURE_COLUMNS, PAGE_KEY
from marketlake.session import spread

_RECORD_PATTERN = " ".join([INTEGER_PATTERN] + [NUMBER_PATTERN] * len(MEASURE_COLUMNS))

# Pack the page number and position into a single bigint so that min_by can use a hash aggregate.
_ARRIVAL_ORDER_SQL = "shiftleft(cast(page_no AS bigint), 32) + pos"


def _payload_records() -> Column:
    """Parse a payload's records as string arrays, or null if it has no list. Non-array records become null."""

    def parse_list(element_type: str) -> Column:
        return parse_json(
            "payload", f"struct<result struct<list array<{element_type}>>>"
        )["result"]["list"]

    per_record_fallback = F.transform(
        parse_list("string"), lambda record: F.from_json(record, "array<string>")
    )
    return F.coalesce(parse_list("array<string>"), per_record_fallback)


def _is_well_formed(record: Column) -> Column:
    is_numeric = is_full_match(F.array_join(record, " ", "null"), _RECORD_PATTERN)
    has_valid_start = F.get(record, 0).try_cast("bigint").isNotNull()
    return has_valid_start & (F.size(record) == 1 + len(MEASURE_COLUMNS)) & is_numeric


def _is_in_month() -> Column:
    month_start, month_end = month_bounds_ms("period_start")
    return (F.col("start_ms") >= month_start) & (F.col("start_ms") < month_end)


def _parse_records(pages: DataFrame) -> DataFrame:
    """Return one row per record, with null values if malformed. A page with no records gets a row with null ``pos``."""
    record = F.col("record")
    measure_exprs = (
        f"double(record[{index}]) AS {name}"
        for index, name in enumerate(MEASURE_COLUMNS, 1)
    )
    return (
        pages.select(*PAGE_KEY, _payload_records().alias("records"))
        .withColumn("has_list", F.isnotnull("records"))
        .selectExpr(*PAGE_KEY, "has_list", "posexplode_outer(records) AS (pos, record)")
        .withColumn("record", F.when(_is_well_formed(record), record))
        .selectExpr(
            *PAGE_KEY,
            "has_list",
            "pos",
            "bigint(record[0]) AS start_ms",
            *measure_exprs,
        )
    )


def parse_fetches(pages: DataFrame) -> DataFrame:
    """Return each fetch's bars within its month, deduplicated by start time, keeping the first record received.

    Out-of-range records, malformed records and empty pages collapse into one row per fetch with a null
    ``timestamp``. That row is ``flawed`` if a page has no list or a record is not exactly seven numbers.
    """
    return (
        _parse_records(spread(pages, *PAGE_KEY))
        .groupBy(
            *FETCH_KEY,
            F.when(_is_in_month(), F.timestamp_millis("start_ms")).alias("timestamp"),
        )
        .agg(
            *(
                F.expr(f"min_by({name}, {_ARRIVAL_ORDER_SQL}) AS {name}")
                for name in MEASURE_COLUMNS
            ),
            F.expr(
                "bool_or(NOT has_list OR (pos IS NOT NULL AND start_ms IS NULL)) AS flawed"
            ),
        )
    )


def validate_fetches(parsed_df: DataFrame) -> DataFrame:
    """Aggregate :func:`parse_fetches` output to one row per fetch, with a validity flag (``sound``) and bar count."""
    return parsed_df.groupBy(*FETCH_KEY).agg(
        (~F.bool_or("flawed")).alias("sound"), F.count("timestamp").alias("n_rows")
    )


def classify_records(pages: DataFrame) -> DataFrame:
    """Parse every record and set its status in ``fate``: malformed, out_of_range, duplicate or kept."""
    records = _parse_records(pages.distinct()).where("pos IS NOT NULL").drop("has_list")
    is_duplicate = (
        F.row_number().over(
            Window.partitionBy("start_ms", *FETCH_KEY).orderBy("page_no", "pos")
        )
        > 1
    )
    status = F.when(F.isnull("start_ms"), "malformed").when(
        ~_is_in_month(), "out_of_range"
    )
    return records.withColumn(
        "fate", status.when(is_duplicate, "duplicate").otherwise("kept")
    )


def compute_page_progress(pages: DataFrame) -> DataFrame:
    """Reconstruct each fetch's pagination state: the cursor, new bar count and stop reason for every page."""
    start_times = F.transform(
        _payload_records(), lambda record: parse_integer(F.get(record, 0))
    )
    page_starts = (
        spread(pages, *PAGE_KEY)
        .select(*PAGE_KEY, start_times.alias("starts"))
        .distinct()
    )
    new_bar_counts = (
        page_starts.select(*PAGE_KEY, F.explode_outer("starts").alias("start_ms"))
        .where(_is_in_month())
        .groupBy(*FETCH_KEY, "start_ms")
        .agg(F.min("page_no").alias("page_no"))
        .groupBy(*PAGE_KEY)
        .agg(F.count("*").alias("n_new"))
    )
    month_start, month_end = month_bounds_ms("period_start")
    next_cursor = F.try_add(F.array_max("starts"), F.lit(1))
    carried_cursor = F.last("next_cursor", True).over(
        preceding_frame(Window.partitionBy(*FETCH_KEY).orderBy("page_no"))
    )
    stop_reason = (
        F.when(F.isnull("n_records"), "no_list")
        .when(F.col("n_records") == 0, "empty")
        .when(F.col("n_new") == 0, "no_new")
        .when(F.col("next_cursor") <= F.col("cursor_ms"), "behind")
        .when(F.col("next_cursor") >= month_end, "month_end")
    )
    return (
        page_starts.select(
            *PAGE_KEY,
            F.expr("bigint(array_size(starts)) AS n_records"),
            next_cursor.alias("next_cursor"),
        )
        .join(new_bar_counts, PAGE_KEY, "left")
        .fillna({"n_new": 0})
        .withColumn("cursor_ms", F.coalesce(carried_cursor, month_start))
        .select(
            *PAGE_KEY,
            "cursor_ms",
            "n_records",
            "n_new",
            "next_cursor",
            stop_reason.alias("stop_reason"),
        )
    )
