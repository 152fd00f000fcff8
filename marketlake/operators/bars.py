"""OHLCV bars as partial aggregates that can be merged in any order.

A *partial bar* aggregates a subset of one bar's trades. It keeps its first and last trade with their sort keys, so
partial bars from finer intervals, other batches or late archives merge into exactly the bar of all their trades.
Spark uses a sort-based aggregation for this, which is fastest with the highest-cardinality grouping key first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TRADE_ORDER_TYPE = (
    "struct<event_time timestamp, trdmatchid string, id bigint, price double>"
)
PARTIAL_BAR_SCHEMA = (
    f"first_trade {_TRADE_ORDER_TYPE}, last_trade {_TRADE_ORDER_TYPE}, open double, high double, low double, "
    "close double, volume double, turnover double, n_trades bigint"
)


def build_partial_bars(trades: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate valid trades into one partial bar per group. Trades are ordered by time, then id, then price."""
    sort_key = F.struct("event_time", "trdmatchid", "id", "price")
    return trades.groupBy(*keys).agg(
        *_ends(F.min(sort_key), F.max(sort_key)),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum("size").alias("volume"),
        F.sum("turnover").alias("turnover"),
        F.count("*").alias("n_trades"),
    )


def merge_partial_bars(
    partial_bars: DataFrame, *keys: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Merge partial bars by ``keys``. ``extra_aggs`` maps output column names to additional aggregates."""
    return partial_bars.groupBy(*keys).agg(
        *_ends(F.min("first_trade"), F.max("last_trade")),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        *(F.sum(name).alias(name) for name in ("volume", "turnover", "n_trades")),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def _ends(first: Column, last: Column) -> list[Column]:
    columns = {
        "first_trade": first,
        "last_trade": last,
        "open": first["price"],
        "close": last["price"],
    }
    return [column.alias(name) for name, column in columns.items()]


def bar_aggregates() -> list[Column]:
    """Return the aggregates that roll up the bars of one series into a single bar."""
    return [
        F.min_by("open", "timestamp").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "timestamp").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("turnover").alias("turnover"),
    ]
