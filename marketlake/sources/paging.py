"""Cursor-based pagination over a month of bars.

Each request depends on the previous response, so a symbol-month is fetched sequentially in one task
and Spark parallelizes across symbol-months. A month of minute bars takes 45 pages.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.domain import PAGE_SIZE
from marketlake.operators.lookup import LookupTable
from marketlake.schemas import (
    FETCH_KEY,
    KLINE_PAGES,
    KLINE_UNIT_KEY,
    MEASURE_COLUMNS,
    SERIES_KEY,
)
from marketlake.sources.landing import for_each_file

PAGED_SCHEMA = f"{KLINE_PAGES}, cursor_ms bigint, n_records bigint, n_new bigint, stop_reason string"

# Takes a bar manifest row and a cursor in epoch milliseconds; returns the response body, or None on failure.
PageRequest = Callable[[dict, int], str | None]


def fetch_pages(manifest: DataFrame, request_page: PageRequest) -> DataFrame:
    """Request pages for each bar manifest row until its month is complete; return one row per request."""
    return for_each_file(
        manifest,
        lambda unit: _paginate_unit(unit, request_page),
        PAGED_SCHEMA,
        batch_rows=64,
    )


def _starts(payload: str | None) -> list[int] | None:
    try:
        return [int(record[0]) for record in json.loads(payload)["result"]["list"]]
    except (TypeError, ValueError, LookupError):
        return None


def _paginate_unit(unit: dict, request_page: PageRequest) -> Iterator[dict]:
    month_range = range(unit["start_ms"], unit["end_ms"])
    cursor, seen_starts = month_range.start, set()
    for page_no in count():
        payload = request_page(unit, cursor)
        starts = _starts(payload)
        new_starts = [
            start
            for start in starts or ()
            if start in month_range and start not in seen_starts
        ]
        next_cursor = max(starts) + 1 if starts else cursor
        stop_conditions = {
            "no_list": starts is None,
            "empty": not starts,
            "no_new": not new_starts,
            "behind": next_cursor <= cursor,
            "month_end": next_cursor >= month_range.stop,
        }
        stop_reason = next(
            (reason for reason, is_met in stop_conditions.items() if is_met), None
        )
        yield {name: unit[name] for name in FETCH_KEY} | {
            "page_no": page_no,
            "payload": payload,
            "cursor_ms": cursor,
            "n_records": None if starts is None else len(starts),
            "n_new": len(new_starts),
            "stop_reason": stop_reason,
        }
        if stop_reason:
            return
        seen_starts.update(new_starts)
        cursor = next_cursor


def paginate_stored_bars(klines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Simulate the exchange's pagination over a stored bar table, to backfill one lake from another.

    Each symbol-month is joined to all the bars its requests can return: its own plus one page past the month's end.
    """
    manifest_lookup = LookupTable(manifest)
    bars = klines.withColumn("period_start", F.trunc("timestamp", "month"))
    measure_exprs = (
        f"coalesce('\"' || {name} || '\"', 'null')" for name in MEASURE_COLUMNS
    )
    record_expr = f"""concat_ws(',', '"' || unix_millis(timestamp) || '"', {", ".join(measure_exprs)})"""
    bars_by_unit = (
        bars.unionByName(_first_page_after_month(bars, manifest_lookup.rows))
        .join(manifest_lookup.side, KLINE_UNIT_KEY, "left_semi")
        .groupBy(*KLINE_UNIT_KEY)
        .agg(
            F.expr(
                f"sort_array(collect_list((unix_millis(timestamp) AS start, {record_expr} AS record))) AS bars"
            )
        )
        .selectExpr(*KLINE_UNIT_KEY, "bars.start AS starts", "bars.record AS records")
    )
    return fetch_pages(
        bars_by_unit.join(manifest_lookup.rows, KLINE_UNIT_KEY, "right"),
        _build_page_payload,
    )


def _first_page_after_month(bars: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the first page of bars after each requested month, keyed by that month. The page may span many months."""
    bar_keys = bars.select(*KLINE_UNIT_KEY, F.lit(1).alias("n"))
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("period_start")
    month_offsets = LookupTable(
        bar_keys.unionByName(manifest.select(*KLINE_UNIT_KEY, F.lit(0).alias("n")))
        .groupBy(*KLINE_UNIT_KEY)
        .agg(F.sum("n").alias("n_bars"), F.expr("min(n) = 0 AS wanted"))
        .withColumn("beyond", F.sum("n_bars").over(series_window))
    )
    first_page_bars = (
        bars.withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy(*KLINE_UNIT_KEY).orderBy("timestamp")
            ),
        )
        .where(F.col("place") <= PAGE_SIZE)
        .join(month_offsets.side, KLINE_UNIT_KEY)
        .selectExpr(
            *SERIES_KEY,
            "timestamp",
            *MEASURE_COLUMNS,
            "beyond - n_bars + place - 1 AS position",
        )
        .withColumn("block", F.expr(f"position div {PAGE_SIZE}"))
    )
    blocks_expr = (
        f"explode(array(beyond div {PAGE_SIZE}, beyond div {PAGE_SIZE} + 1)) AS block"
    )
    return (
        first_page_bars.join(
            month_offsets.rows.where("wanted").selectExpr(
                *KLINE_UNIT_KEY, "beyond", blocks_expr
            ),
            [*SERIES_KEY, "block"],
        )
        .where(f"position >= beyond AND position < beyond + {PAGE_SIZE}")
        .select(bars.columns)
    )


def _build_page_payload(unit: dict, cursor_ms: int) -> str:
    offset = bisect_left(unit["starts"] or [], cursor_ms)
    newest_first = reversed((unit["records"] or [])[offset : offset + PAGE_SIZE])
    return (
        '{"result":{"list":['
        + ",".join(f"[{record}]" for record in newest_first)
        + "]}}"
    )
