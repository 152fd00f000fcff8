"""Column expressions that derive instrument attributes from symbols."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.domain import QUOTES
from marketlake.functions.numbers import is_full_match

# Symbol suffixes of perpetual contracts. PERP marks those quoted in USDC.
_PERPETUAL_SUFFIXES = ("USDT", "USD", "PERP")

_DATED_FUTURE_PATTERN = "[^-]+-[0-9]{2}[A-Z]{3}[0-9]{2}"


def _extract_suffix(symbol: Column, suffixes: tuple[str, ...]) -> Column:
    return F.regexp_substr(symbol, F.lit(rf"(?:{'|'.join(suffixes)})\z"))


def parse_currencies(symbol: Column, instrument_type: Column) -> dict[str, Column]:
    """Parse the ``base`` and ``quote`` currencies from a symbol. Each is null where it can't be determined."""
    suffix = F.when(
        instrument_type == "spot", _extract_suffix(symbol, QUOTES["spot"])
    ).when(instrument_type == "perpetual", _extract_suffix(symbol, _PERPETUAL_SUFFIXES))
    return {
        "base": F.left(symbol, F.length(symbol) - F.length(suffix)),
        "quote": F.when(instrument_type == "future", "FUTURE")
        .when(suffix == "PERP", "USDC")
        .otherwise(suffix),
    }


def category(market: Column, symbol: Column) -> Column:
    """Return the API product category used to request an instrument's klines, or null if it has none."""
    return (
        F.when(market == "spot", "spot")
        .when(symbol.rlike(r"(?:USDT|USDC|PERP)\z"), "linear")
        .when(symbol.endswith("USD"), "inverse")
    )


def is_quote_allowed(market: Column, quote: Column) -> Column:
    """Return true where ``quote`` is a supported filter for the market's catalog."""
    return F.when(market == "spot", quote.isin(*QUOTES["spot"])).when(
        market == "contract", quote.isin(*QUOTES["contract"])
    )


def expiry_date(symbol: Column) -> Column:
    """Parse the expiry date from a dated future's symbol, such as BTC-29MAR24. Return null for other symbols."""
    expiry_ts = F.try_to_timestamp(F.substring_index(symbol, "-", -1), F.lit("ddMMMyy"))
    return F.when(is_full_match(symbol, _DATED_FUTURE_PATTERN), F.to_date(expiry_ts))
