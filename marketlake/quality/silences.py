"""Detect market-wide trading pauses, caused by exchange outages or by gaps common to all of a market's archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.times import floor_time


def find_trading_pauses(trades: DataFrame, min_s: int) -> DataFrame:
    """Return pauses of at least ``min_s`` seconds between a market's consecutive trades, across all symbols.

    Such a pause cannot fit inside a ``min_s``-second bucket, so trades are pre-aggregated to one row per bucket
    before the shuffle. Intraday pauses are found between buckets, and those spanning midnight between daily aggregates.
    """
    if min_s < 1:
        raise ValueError("a silence lasts a second or more")
    span_aggs = F.min("first").alias("first"), F.max("last").alias("last")
    trade_times = trades.selectExpr(
        "asset_type", "date", "event_time AS first", "event_time AS last"
    )
    bucket_spans = trade_times.groupBy(
        "asset_type", "date", floor_time("first", min_s).alias("slice")
    ).agg(*span_aggs)
    daily_spans = bucket_spans.groupBy("asset_type", "date").agg(*span_aggs)
    pauses = _gaps_between_spans(bucket_spans, "asset_type", "date").union(
        _gaps_between_spans(daily_spans, "asset_type")
    )
    duration_s = (F.unix_micros("silent_until") - F.unix_micros("silent_from")) / 1e6
    return pauses.withColumn("seconds", duration_s).where(F.col("seconds") >= min_s)


def _gaps_between_spans(spans: DataFrame, *keys: str) -> DataFrame:
    previous_end = F.lag("last").over(Window.partitionBy(*keys).orderBy("first"))
    return spans.select(
        "asset_type",
        previous_end.alias("silent_from"),
        F.col("first").alias("silent_until"),
    )
