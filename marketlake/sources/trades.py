"""Normalize spot and contract trades, whose files use different column names and units, to a common schema."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.domain import DAY
from marketlake.functions.numbers import is_finite, is_finite_positive
from marketlake.functions.times import has_trade_time, parse_raw_trade_time
from marketlake.schemas import SIZE_COLUMN

USDT_ONLY = "symbol LIKE '%USDT'"


def taker_side() -> Column:
    """Normalize the raw ``side`` to buy or sell, ignoring ASCII case. Any other value becomes null."""
    when_clauses = (
        f"WHEN side IN {_case_variants(side)} THEN '{side}'" for side in ("buy", "sell")
    )
    return F.expr(f"CASE {' '.join(when_clauses)} END")


def _case_variants(word: str) -> tuple[str, ...]:
    """Return every case variant of ``word``. An IN lookup on these few values is much faster than case conversion."""
    return tuple(map("".join, product(*zip(word, word.upper()))))


def has_symbol_and_time(market: str) -> Column:
    """Check whether a raw trade has a symbol and a valid timestamp."""
    return F.isnotnull("symbol") & has_trade_time(market)


def is_usable(market: str) -> Column:
    """Check whether a raw trade has a symbol, a valid timestamp, and a finite, positive price and size."""
    return has_symbol_and_time(market) & is_finite_positive(
        "price", SIZE_COLUMN[market]
    )


def timed_trades(raw_df: DataFrame, market: str, *kept: Column | str) -> DataFrame:
    """Normalize the trades that have a symbol and a valid timestamp, even if other fields are invalid.

    Contract trades have a ``trdmatchid`` and spot trades an ``id``. These remain separate columns because one sorts
    as a string and the other as a number. ``kept`` lists extra columns to pass through from the raw rows.
    """
    if market == "spot":
        market_columns = [
            F.expr("string(NULL) AS trdmatchid"),
            "id",
            F.expr("price * volume AS turnover"),
        ]
    else:
        turnover = F.when(is_finite("foreignnotional"), F.col("foreignnotional"))
        market_columns = [
            "trdmatchid",
            F.expr("bigint(NULL) AS id"),
            turnover.alias("turnover"),
        ]
    event_time = parse_raw_trade_time(market)
    return raw_df.where(has_symbol_and_time(market)).select(
        F.lit(market).alias("asset_type"),
        "symbol",
        event_time.alias("event_time"),
        F.date_from_unix_date((F.unix_seconds(event_time) / DAY).cast("int")).alias(
            "date"
        ),
        taker_side().alias("side"),
        "price",
        F.col(SIZE_COLUMN[market]).alias("size"),
        *market_columns,
        *kept,
    )


def usable_trades(raw_df: DataFrame, market: str, *kept: Column | str) -> DataFrame:
    """Return the :func:`timed_trades` that have a finite, positive price and size. Duplicates are not removed."""
    return timed_trades(
        raw_df.where(is_finite_positive("price", SIZE_COLUMN[market])), market, *kept
    )
