"""Funding costs and settlement schedules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.domain import DAY
from marketlake.functions.numbers import is_finite, is_finite_positive, sum_where
from marketlake.functions.times import MICROS_PER_SECOND, floor_time, format_month
from marketlake.operators.chunks import cumulative_frame
from marketlake.operators.ranges import asof_join
from marketlake.operators.series import in_sequence
from marketlake.sources.settlements import IS_SETTLEMENT, current_rates


def with_funding(trades: DataFrame, funding_rates: DataFrame) -> DataFrame:
    """As-of join contract trades to the latest settlement's time and rate, and add the next settlement time.

    The lookback is unbounded, so the matched settlement can be arbitrarily old.
    """
    settlements = current_rates(funding_rates).drop("as_of")
    return asof_join(trades, settlements, ["symbol"]).selectExpr(
        *trades.columns,
        "mark.timestamp AS funding_time",
        "mark.fundingrate",
        "next_mark_time AS next_funding_time",
    )


def compute_monthly_carry(funding_rates: DataFrame, klines: DataFrame) -> DataFrame:
    """Compute the funding paid and received by a long position per contract and month.

    Amounts are reported both as summed rates and as cash per coin, valued at each day's open price.
    """
    rate = F.col("fundingrate")
    has_price = F.isnotnull("open")
    daily_funding = (
        current_rates(funding_rates)
        .where(is_finite("fundingrate"))
        .groupBy("symbol", floor_time("timestamp", DAY).alias("timestamp"))
        .agg(
            F.count("*").alias("n"),
            sum_where(rate > 0, rate).alias("paid"),
            sum_where(rate < 0, -rate).alias("received"),
        )
    )
    opens = klines.where("asset_type = 'contract' AND freq = '1d'").where(
        is_finite_positive("open")
    )
    return (
        daily_funding.join(
            opens.select("symbol", "timestamp", "open"), ["symbol", "timestamp"], "left"
        )
        .groupBy("symbol", format_month("timestamp").alias("month"))
        .agg(
            F.sum("n").alias("n_settlements"),
            F.sum("paid").alias("rate_paid"),
            F.sum("received").alias("rate_received"),
            sum_where(has_price, F.col("n")).alias("n_priced"),
            sum_where(has_price, F.expr("paid * open")).alias("cash_paid"),
            sum_where(has_price, F.expr("received * open")).alias("cash_received"),
        )
    )


def find_funding_schedule_runs(funding_rates: DataFrame) -> DataFrame:
    """Find each contract's maximal runs of equally spaced settlements. A missed settlement forms a one-step run."""
    settlements = (
        funding_rates.where(IS_SETTLEMENT).select("symbol", "timestamp").distinct()
    )
    intervals = (
        in_sequence(settlements, ["symbol"], "timestamp")
        .where("position > 0")
        .selectExpr(
            "symbol",
            "trunc(timestamp, 'month') AS month",
            "previous_timestamp AS run_start",
            "timestamp AS run_end",
            f"(unix_micros(timestamp) - unix_micros(previous_timestamp)) div {MICROS_PER_SECOND} AS interval_s",
            "1L AS n_steps",
        )
    )
    return _merge_adjacent_runs(
        _merge_adjacent_runs(intervals, "symbol", "month"), "symbol"
    )


def _merge_adjacent_runs(runs: DataFrame, *keys: str) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("run_start")
    return (
        runs.withColumn(
            "changed", F.col("interval_s") != F.lag("interval_s").over(window)
        )
        .withColumn("run_no", F.count_if("changed").over(cumulative_frame(window)))
        .groupBy(*keys, "run_no", "interval_s")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("n_steps").alias("n_steps"),
        )
        .select("symbol", "run_start", "run_end", "interval_s", "n_steps")
    )
