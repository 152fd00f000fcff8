"""Deduplicate stored funding rates, where overlapping exports can repeat or revise a settlement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IS_SETTLEMENT = "symbol IS NOT NULL AND timestamp IS NOT NULL"


def current_rates(funding_rates: DataFrame) -> DataFrame:
    """Return the most recently exported rate for each symbol and settlement time, breaking ties by highest rate."""
    return (
        funding_rates.where(IS_SETTLEMENT)
        .groupBy("symbol", "timestamp")
        .agg(F.max(F.struct("as_of", "fundingrate")).alias("winner"))
        .select("symbol", "timestamp", "winner.*")
    )
