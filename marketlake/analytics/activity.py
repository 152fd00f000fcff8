"""Trading activity metrics: volume, turnover and order flow. All functions expect valid trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.domain import HOUR
from marketlake.functions.numbers import sum_where
from marketlake.functions.times import floor_time, format_month
from marketlake.operators.chunks import (
    compute_exact_medians,
    cumulative_frame,
    with_rank,
)
from marketlake.operators.instants import compute_daily_twap
from marketlake.operators.lookup import LookupTable
from marketlake.quality.outliers import remove_outliers
from marketlake.schemas import INSTRUMENT_KEY, SYMBOL_DAY_KEY
from marketlake.session import materialize, stage


def compute_daily_summary(trades: DataFrame) -> DataFrame:
    """Compute trade count, volume, VWAP, TWAP and exact median trade size per symbol and day.

    When several trades share a timestamp, the TWAP carries the highest price forward.
    """
    per_timestamp = trades.groupBy(*INSTRUMENT_KEY, "event_time").agg(
        F.max("price").alias("price"),
        F.count("*").alias("n_trades"),
        F.sum("size").alias("volume"),
        F.expr("sum(price * size) AS value"),
    )
    return (
        compute_daily_twap(
            per_timestamp, INSTRUMENT_KEY, "price", sums=["n_trades", "volume", "value"]
        )
        .join(compute_exact_medians(trades, SYMBOL_DAY_KEY, "size"), SYMBOL_DAY_KEY)
        .selectExpr(
            *SYMBOL_DAY_KEY,
            "n_trades",
            "volume",
            "value / volume AS vwap",
            "twap",
            "lower_median / 2 + upper_median / 2 AS median_size",
        )
    )


def compute_order_flow(trades: DataFrame) -> DataFrame:
    """Compute taker buy and sell volume per symbol and hour. Running totals use hourly aggregates, not raw trades."""
    sides = {"buy_volume": "buy", "sell_volume": "sell", "unknown_volume": None}
    volumes = (
        sum_where(F.col("side").eqNullSafe(side), F.col("size")).alias(name)
        for name, side in sides.items()
    )
    cumulative_window = cumulative_frame(
        Window.partitionBy(*INSTRUMENT_KEY).orderBy("hour")
    )
    return (
        trades.groupBy(*INSTRUMENT_KEY, floor_time("event_time", HOUR).alias("hour"))
        .agg(*volumes)
        .withColumns(
            {
                "buy_share": F.expr("try_divide(buy_volume, buy_volume + sell_volume)"),
                "total_buy": F.sum("buy_volume").over(cumulative_window),
                "total_sell": F.sum("sell_volume").over(cumulative_window),
            }
        )
    )


def compute_turnover_by_currency(trades: DataFrame, catalog: DataFrame) -> DataFrame:
    """Roll up turnover by market and quote (``level`` 1), base (2) and month (3), never across quote currencies.

    Inverse contracts are already sized in their quote currency. Both size and notional value are pre-aggregated
    per symbol and month, so the catalog is joined to a small aggregate instead of the raw trades.
    """
    monthly = trades.groupBy(
        *INSTRUMENT_KEY, F.trunc("date", "month").alias("month")
    ).agg(
        F.count("*").alias("n_trades"),
        F.sum("size").alias("size"),
        F.expr("sum(price * size) AS value"),
    )
    rollup_cols = ["asset_type", "quote", "base", "month"]
    return (
        monthly.join(
            catalog.where("base IS NOT NULL AND quote IS NOT NULL"), INSTRUMENT_KEY
        )
        .withColumn("month", format_month("month"))
        .groupingSets([rollup_cols[:2], rollup_cols[:3], rollup_cols], *rollup_cols)
        .agg(
            F.count_distinct("symbol").alias("n_symbols"),
            F.sum("n_trades").alias("n_trades"),
            F.expr("sum(if(category = 'inverse', size, value)) AS turnover"),
        )
        .selectExpr("1 + int(base IS NOT NULL) + int(month IS NOT NULL) AS level", "*")
        .fillna({"base": "ALL", "month": "ALL"})
    )


def rank_symbols_by_daily_turnover(trades: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` symbols by turnover per market and day, with their share and previous day's rank."""
    day_key = ["asset_type", "date"]
    turnover = materialize(
        trades.groupBy(*SYMBOL_DAY_KEY).agg(F.expr("sum(price * size) AS turnover"))
    )
    ranked = with_rank(turnover, day_key, "turnover", "symbol")
    return (
        ranked.where(F.col("rank") <= top_n)
        .join(
            ranked.selectExpr(
                *INSTRUMENT_KEY, "date + 1 AS date", "rank AS previous_rank"
            ),
            SYMBOL_DAY_KEY,
            "left",
        )
        .join(turnover.groupBy(*day_key).agg(F.sum("turnover").alias("total")), day_key)
        .selectExpr(
            *day_key,
            "rank",
            "symbol",
            "turnover",
            "try_divide(turnover, total) AS share",
            "previous_rank",
        )
    )


def get_largest_trades(trades: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` trades by size per symbol and day. Spark applies the rank limit before the shuffle."""
    window = Window.partitionBy(*SYMBOL_DAY_KEY).orderBy(
        F.desc("size"), "event_time", "trdmatchid", "id", "price"
    )
    return (
        trades.withColumn("rank", F.row_number().over(window))
        .where(F.col("rank") <= top_n)
        .join(
            trades.groupBy(*SYMBOL_DAY_KEY).agg(F.sum("size").alias("volume")),
            SYMBOL_DAY_KEY,
        )
        .withColumn("volume_share", F.expr("size / volume"))
    )


def merge_fills(trades: DataFrame) -> DataFrame:
    """Aggregate fills into one row per taker order, identified by symbol, timestamp and non-null side."""
    return (
        trades.where("side IS NOT NULL")
        .groupBy(*INSTRUMENT_KEY, "event_time", "side")
        .agg(
            F.count("*").alias("n_fills"),
            F.count_distinct("price").alias("n_levels"),
            F.sum("size").alias("size"),
            F.expr("sum(price * size) / sum(size) AS vwap"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
        )
    )


def compute_volume_profile(trades: DataFrame, n_bins: int) -> DataFrame:
    """Bucket each symbol-day's volume into ``n_bins`` equal-width price bins, excluding price outliers.

    Trades are scanned once and aggregated by price level; medians, ranges and bins are derived from that aggregate.
    """
    per_price = trades.groupBy(*SYMBOL_DAY_KEY, "price").agg(
        F.count("*").alias("n_trades"), F.sum("size").alias("volume")
    )
    levels = remove_outliers(stage(per_price), F.col("n_trades"))
    ranges = LookupTable(
        levels.groupBy(*SYMBOL_DAY_KEY).agg(
            F.min("price").alias("low"), F.max("price").alias("high")
        )
    )
    bin_expr = f"if(high = low, 0, int(least(floor((price - low) / (high - low) * {n_bins:d}), {n_bins - 1})))"
    return (
        levels.join(ranges.side, SYMBOL_DAY_KEY)
        .withColumn("bin", F.expr(bin_expr))
        .groupBy(
            *SYMBOL_DAY_KEY,
            "bin",
            F.expr(f"low + bin * (high - low) / {n_bins} AS bin_low"),
        )
        .agg(F.sum("n_trades").alias("n_trades"), F.sum("volume").alias("volume"))
        .withColumn(
            "share",
            F.col("volume") / F.sum("volume").over(Window.partitionBy(*SYMBOL_DAY_KEY)),
        )
    )
