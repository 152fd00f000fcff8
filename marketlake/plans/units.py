"""Split time windows into work units and build the request manifests that fetch them."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.domain import PAGE_SIZE, TimeLike, to_utc
from marketlake.functions.symbols import category
from marketlake.functions.text import frequency_code
from marketlake.functions.times import month_bounds_ms, format_month
from marketlake.operators.ranges import count_daily_overlaps
from marketlake.schemas import INSTRUMENT_KEY, KLINE_UNIT_KEY


def clip_to_window(listings: DataFrame, start: Column, end: Column) -> DataFrame:
    """Add each listing's intersection with the closed interval ``[start, end]``; drop listings with no overlap."""
    bounds = {
        "window_start": F.greatest("start_date", start),
        "window_end": F.least("end_date", end),
    }
    return listings.withColumns(bounds).where("window_start <= window_end")


def explode_periods(windows: DataFrame) -> DataFrame:
    """Explode each window into one row per work unit, identified by ``period_start``.

    Trades use whole days and bars whole months, even if the window covers only part of one. A funding
    export has no date range, so it is a single unit with a null period.
    """
    periods_sql = """
        CASE data_type
            WHEN 'trades' THEN sequence(date(window_start), date(window_end))
            WHEN 'klines' THEN sequence(trunc(window_start, 'MM'), trunc(window_end, 'MM'), INTERVAL 1 MONTH)
            ELSE array(NULL)
        END
    """
    return windows.withColumn("period_start", F.explode(F.expr(periods_sql)))


def get_requested_days(windows: DataFrame) -> DataFrame:
    """Return the distinct symbol-days covered by trade requests, with the request count for each."""
    return count_daily_overlaps(
        windows.where("data_type = 'trades'"),
        INSTRUMENT_KEY,
        "window_start",
        "window_end",
        "n_requests",
    )


def get_requested_months(windows: DataFrame) -> DataFrame:
    """Return the distinct symbol-months covered by kline requests, per frequency."""
    return (
        explode_periods(windows.where("data_type = 'klines'"))
        .select(KLINE_UNIT_KEY)
        .distinct()
    )


def explode_listed_days(
    catalog: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return one row per instrument and ``date`` from ``first_day`` to ``last_day`` that overlaps its listing."""
    windows = clip_to_window(
        catalog,
        F.lit(to_utc(first_day)),
        F.lit(to_utc(datetime.combine(last_day, time.max))),
    )
    return windows.selectExpr(
        *catalog.columns,
        "explode(sequence(date(window_start), date(window_end))) AS date",
    )


def archive_file_name(symbol: Column) -> Column:
    """Return the exchange's trade archive file name for ``symbol`` and the row's ``date``."""
    return F.concat(
        symbol, F.expr("concat(if(asset_type = 'spot', '_', ''), date, '.csv.gz')")
    )


def build_archive_manifest(symbol_days: DataFrame, base_url: str) -> DataFrame:
    """Add each symbol-day's archive ``file_name`` and its ``url`` under ``base_url``."""
    market_path = F.expr("if(asset_type = 'spot', 'spot', 'trading')")
    url = F.concat_ws(
        "/", F.lit(base_url.rstrip("/")), market_path, "symbol", "file_name"
    )
    return symbol_days.withColumn(
        "file_name", archive_file_name(F.col("symbol"))
    ).withColumn("url", url)


def build_page_manifest(symbol_months: DataFrame, as_of: TimeLike) -> DataFrame:
    """Add each symbol-month's time bounds, whether it has ended by ``as_of``, and its first request's ``params``."""
    start_ms, end_ms = month_bounds_ms("period_start")
    as_of_ts = F.lit(to_utc(as_of))
    params = F.expr(
        "concat_ws('&', 'category=' || category, 'symbol=' || symbol, 'interval=' || freq_code, "
        f"'start=' || start_ms, 'limit={PAGE_SIZE}')"
    )
    manifest_columns = {
        "as_of": as_of_ts,
        "month": format_month("period_start"),
        "start_ms": start_ms,
        "end_ms": end_ms,
        "finished": end_ms <= F.unix_millis(as_of_ts),
        "category": category(F.col("asset_type"), F.col("symbol")),
        "freq_code": frequency_code(F.col("freq")),
    }
    return symbol_months.withColumns(manifest_columns).withColumn("params", params)
