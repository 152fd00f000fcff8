"""Detect price outliers: trades priced above twice or below half of their symbol-day's median."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from marketlake.operators.chunks import compute_exact_medians
from marketlake.operators.lookup import LookupTable
from marketlake.schemas import SYMBOL_DAY_KEY

_IS_OUTLIER = "price > 2 * median_price OR price < median_price / 2"


def _with_median(trades: DataFrame, weight: Column | int) -> DataFrame:
    """Add each symbol-day's ``median_price``.

    Uses the lower median so that the value is an actual traded price, even on a day with only two trades.
    """
    medians = compute_exact_medians(trades, SYMBOL_DAY_KEY, "price", weight)
    return trades.join(
        LookupTable(
            medians.selectExpr(*SYMBOL_DAY_KEY, "lower_median AS median_price")
        ).side,
        SYMBOL_DAY_KEY,
    )


def find_price_outliers(trades: DataFrame) -> DataFrame:
    """Return the price outliers among usable trades, each with its symbol-day's ``median_price``."""
    return _with_median(trades, 1).where(_IS_OUTLIER)


def remove_outliers(trades: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Filter price outliers out of usable trades. ``weight`` is the number of trades that each row represents."""
    return (
        _with_median(trades, weight).where(f"NOT ({_IS_OUTLIER})").drop("median_price")
    )
