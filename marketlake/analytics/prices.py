"""Tick-level price analytics over valid trades. Timestamp ties are broken by taking the highest price."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.domain import HOUR
from marketlake.functions.numbers import sum_where
from marketlake.functions.times import MICROS_PER_SECOND, floor_time
from marketlake.operators.instants import with_trailing_aggregates, with_prices_asof
from marketlake.operators.lookup import LookupTable
from marketlake.schemas import INSTRUMENT_KEY, SYMBOL_DAY_KEY


def compute_trailing_price_stats(trades: DataFrame, window_s: int) -> DataFrame:
    """Compute trade count, volume, VWAP, low and high over the trailing ``window_s`` seconds at each trade time."""
    per_timestamp = trades.groupBy(*INSTRUMENT_KEY, "event_time").agg(
        F.count("*").alias("n_trades"),
        F.sum("size").alias("volume"),
        F.expr("sum(price * size) AS value"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    )
    trailing = with_trailing_aggregates(
        per_timestamp,
        INSTRUMENT_KEY,
        window_s,
        ["n_trades", "volume", "value"],
        ["low"],
        ["high"],
    )
    return trailing.selectExpr(
        *INSTRUMENT_KEY,
        "event_time",
        "n_trades",
        "volume",
        "value / volume AS vwap",
        "low",
        "high",
    )


def compute_daily_realized_volatility(trades: DataFrame, sampling_s: int) -> DataFrame:
    """Compute each symbol-day's root sum of squared log returns, using the last price in each sampling bucket."""
    last_price = F.max(F.struct("event_time", "price"))["price"]
    previous_price = F.lag("price").over(
        Window.partitionBy(*SYMBOL_DAY_KEY).orderBy("bucket")
    )
    return (
        trades.groupBy(
            floor_time("event_time", sampling_s).alias("bucket"), *SYMBOL_DAY_KEY
        )
        .agg(last_price.alias("price"))
        .withColumn("move", F.ln(F.col("price") / previous_price))
        .where("move IS NOT NULL")
        .groupBy(*SYMBOL_DAY_KEY)
        .agg(
            F.count("*").alias("n_returns"),
            F.expr("sqrt(sum(move * move)) AS realized_vol"),
            F.expr("max(abs(move)) AS largest_move"),
        )
    )


def compute_markouts(trades: DataFrame, horizons_s: Sequence[int]) -> DataFrame:
    """Compute the size-weighted ratio of markout price to trade price per symbol, taker side and horizon.

    The markout price is that of the last subsequent trade within the horizon. It is the same for all trades
    that share a timestamp, so those are pre-aggregated into sums of size and size / price.
    """
    sides = ("buy", "sell")
    measures = {"n": F.lit(1), "size": F.col("size"), "units": F.expr("size / price")}
    side_aggs = (
        sum_where(F.col("side") == side, measure).alias(f"{side}_{name}")
        for side in sides
        for name, measure in measures.items()
    )
    per_timestamp = trades.groupBy(*INSTRUMENT_KEY, "event_time").agg(
        F.max("price").alias("price"), *side_aggs
    )

    def summarise_side(side: str) -> Column:
        n, size, units = (F.col(f"{side}_{name}") for name in measures)
        is_matched = F.isnotnull("later_price")
        return F.struct(
            F.lit(side).alias("side"),
            F.sum(n).alias("n_trades"),
            sum_where(is_matched, n).alias("n_matched"),
            F.try_divide(
                F.sum(F.col("later_price") * units), sum_where(is_matched, size)
            ).alias("price_ratio"),
        )

    return (
        with_prices_asof(
            per_timestamp,
            INSTRUMENT_KEY,
            "price",
            since_micros=1,
            horizons_s=horizons_s,
        )
        .select("*", F.posexplode("asof_prices").alias("place", "later_price"))
        .groupBy(
            *INSTRUMENT_KEY, F.get(F.lit(list(horizons_s)), "place").alias("horizon_s")
        )
        .agg(F.inline(F.array(*map(summarise_side, sides))))
        .where("n_trades > 0")
        .select(
            *INSTRUMENT_KEY, "side", "horizon_s", "n_trades", "n_matched", "price_ratio"
        )
    )


def compute_hourly_basis(trades: DataFrame, max_age_s: int) -> DataFrame:
    """Summarise the ratio of contract price to latest spot price per symbol and hour.

    Spot prices older than ``max_age_s`` are ignored. Symbols traded in only one market are dropped before the shuffle.
    """
    common_symbols = (
        trades.groupBy("symbol")
        .agg(F.expr("min(asset_type) <> max(asset_type) AS in_both"))
        .where("in_both")
    )
    contract_price = F.expr("if(asset_type = 'contract', price, NULL)")
    spot_price = F.expr("if(asset_type = 'spot', price, NULL)")
    per_timestamp = (
        trades.join(LookupTable(common_symbols).side, "symbol", "left_semi")
        .groupBy("symbol", "event_time")
        .agg(
            F.max(spot_price).alias("spot_price"),
            F.count(contract_price).alias("n"),
            F.sum(contract_price).alias("total"),
            F.min(contract_price).alias("low"),
            F.max(contract_price).alias("high"),
        )
    )
    n_matched = F.expr("sum(if(asof_price IS NULL, 0, n))")
    return (
        with_prices_asof(
            per_timestamp,
            ["symbol"],
            "spot_price",
            since_micros=-max_age_s * MICROS_PER_SECOND,
        )
        .withColumn("asof_price", F.col("asof_prices")[0])
        .where("n > 0")
        .groupBy("symbol", floor_time("event_time", HOUR).alias("hour"))
        .agg(
            F.sum("n").alias("n_trades"),
            n_matched.alias("n_matched"),
            F.try_divide(F.expr("sum(total / asof_price)"), n_matched).alias(
                "mean_ratio"
            ),
            F.expr("min(low / asof_price) AS min_ratio"),
            F.expr("max(high / asof_price) AS max_ratio"),
        )
    )
