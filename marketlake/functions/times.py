"""Column expressions for parsing payload timestamps and bucketing them in UTC."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.domain import DAY, FREQUENCIES, to_utc
from marketlake.functions.numbers import is_full_match

MICROS_PER_SECOND = 1_000_000

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"\d{2}:\d{2}:\d{2}(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"

# A trade time outside the years 2000 to 2099 is a zero or a value in the wrong unit.
_MIN_TRADE_EPOCH_S = int(datetime(2000, 1, 1, tzinfo=UTC).timestamp())
_MAX_TRADE_EPOCH_S = int(datetime(2100, 1, 1, tzinfo=UTC).timestamp())

_SPREADSHEET_EPOCH = int(datetime(1899, 12, 30, tzinfo=UTC).timestamp())
_VALID_EPOCH_RANGE_S = (
    datetime(1, 1, 1, tzinfo=UTC).timestamp(),
    datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC).timestamp(),
)

# 1970-01-05, a Monday, aligns weekly buckets. Every shorter width divides a day, so the same origin works for all.
_BUCKET_ORIGIN_MICROS = 4 * DAY * MICROS_PER_SECOND


def parse_time(text: Column) -> Column:
    """Parse an ISO date or datetime to a timestamp, or null if invalid. Values without an offset are treated as UTC."""
    local_time = F.regexp_extract(
        text, f"{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN})?", 0
    ).try_cast("timestamp")
    offset_text = F.regexp_substr(text, F.lit(rf"{_UTC_OFFSET_PATTERN}\z"))
    utc_offset = F.coalesce(offset_text, F.lit("00:00")).try_cast(
        "interval hour to minute"
    )
    return F.when(
        is_full_match(
            text, f"{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}(?:Z|{_UTC_OFFSET_PATTERN})?)?"
        ),
        local_time - utc_offset,
    )


def parse_listing_time(text: Column) -> Column:
    """Parse a catalog UTC timestamp, truncated to whole seconds, or return null if invalid."""
    return F.when(
        is_full_match(text, f"{_DATE_PATTERN}T{_TIME_PATTERN}Z?"),
        F.substring(text, 1, 19).try_cast("timestamp"),
    )


def parse_raw_trade_time(market: str) -> Column:
    """Convert a trade's raw ``timestamp`` (epoch milliseconds for spot, seconds for contracts) to a timestamp."""
    scale = 1e3 if market == "spot" else 1e6
    return F.expr(f"timestamp_micros(floor(timestamp * {scale}D + 0.5D))")


def parse_trade_time(market: str) -> Column:
    """Return :func:`parse_raw_trade_time`, or null if it is outside the valid range."""
    return F.when(has_trade_time(market), parse_raw_trade_time(market))


def parse_trade_date(market: str, timestamp: Column) -> Column:
    """Return the date of :func:`parse_trade_time` for an arbitrary raw timestamp expression."""
    days = F.floor(
        F.floor(timestamp * (1e3 if market == "spot" else 1e6) + 0.5)
        / (DAY * MICROS_PER_SECOND)
    )
    in_range = days.between(_MIN_TRADE_EPOCH_S // DAY, _MAX_TRADE_EPOCH_S // DAY - 1)
    return F.when(in_range, F.date_from_unix_date(days.try_cast("int")))


def has_trade_time(
    market: str, first_day: date | None = None, last_day: date | None = None
) -> Column:
    """Check that :func:`parse_trade_time` is non-null and in the date range, using the raw column for predicate pushdown."""
    bounds = (
        max(_MIN_TRADE_EPOCH_S, int(to_utc(first_day or date.min).timestamp())),
        min(_MAX_TRADE_EPOCH_S, int(to_utc(last_day or date.max).timestamp()) + DAY),
    )
    lower, upper = (
        epoch_s * 1000 if market == "spot" else f"{epoch_s - 0.5 / MICROS_PER_SECOND}D"
        for epoch_s in bounds
    )
    return F.expr(f"timestamp >= {lower} AND timestamp < {upper}")


def spreadsheet_time(days: Column) -> Column:
    """Convert a spreadsheet serial date to a timestamp rounded to the second, or null outside the years 1 to 9999."""
    seconds = F.round(days * DAY) + _SPREADSHEET_EPOCH
    return F.when(
        seconds.between(*_VALID_EPOCH_RANGE_S),
        F.timestamp_seconds(seconds.try_cast("bigint")),
    )


def to_epoch_millis(day: Column) -> Column:
    """Convert a date to epoch milliseconds at midnight UTC."""
    return F.unix_date(day).cast("bigint") * (DAY * 1000)


def month_bounds_ms(day: str) -> tuple[Column, Column]:
    """Return the start of the month containing ``day`` and the start of the next month, in epoch milliseconds."""
    month_start = F.trunc(day, "month")
    return to_epoch_millis(month_start), to_epoch_millis(F.add_months(month_start, 1))


def format_month(timestamp: str) -> Column:
    """Format a timestamp column as YYYY-MM."""
    return F.date_format(timestamp, "yyyy-MM")


def floor_time(timestamp: Column | str, seconds: Column | int) -> Column:
    """Floor ``timestamp`` to the start of its fixed-width bucket, using only integer arithmetic."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros
        - F.pmod(micros - _BUCKET_ORIGIN_MICROS, F.lit(seconds * MICROS_PER_SECOND))
    )


def _get_bar_width(freq: Column) -> Column:
    widths = {
        label: spec.seconds for label, spec in FREQUENCIES.items() if spec.seconds
    }
    width_map = F.expr(
        "map({})".format(
            ", ".join(f"'{label}', {width}L" for label, width in widths.items())
        )
    )
    return F.try_element_at(width_map, freq)


def bar_start(timestamp: Column | str, freq: Column) -> Column:
    """Return the start of the bar containing ``timestamp``, or null for an unknown frequency."""
    return F.when(freq == "1M", F.date_trunc("month", timestamp)).otherwise(
        floor_time(timestamp, _get_bar_width(freq))
    )


def bars_between(start: Column, end: Column, freq: Column) -> Column:
    """Return the number of bar intervals between two bar start times."""
    fixed_width_count = (F.unix_seconds(end) - F.unix_seconds(start)) / _get_bar_width(
        freq
    )
    return (
        F.when(freq == "1M", F.months_between(end, start))
        .otherwise(fixed_width_count)
        .cast("bigint")
    )


def add_bars(start: Column, count: Column, freq: Column) -> Column:
    """Return the start time of the bar ``count`` bars after ``start``."""
    fixed_width_start = F.timestamp_seconds(
        F.unix_seconds(start) + count * _get_bar_width(freq)
    )
    return F.when(freq == "1M", F.timestamp_add("MONTH", count, start)).otherwise(
        fixed_width_start
    )
