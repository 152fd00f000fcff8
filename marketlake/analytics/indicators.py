"""Technical indicators and summary statistics for stored bar series. Indicators never look ahead to later bars."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketlake.analytics.comovement import get_daily_closes, with_daily_return
from marketlake.functions.numbers import is_finite, is_finite_positive
from marketlake.operators.chunks import cumulative_frame
from marketlake.operators.series import (
    LinearRecurrence,
    in_sequence,
    with_rolling_columns,
    with_recurrences,
)
from marketlake.schemas import INSTRUMENT_KEY, SERIES_KEY


def compute_rolling_indicators(
    klines: DataFrame, length: int = 20, atr_length: int = 14
) -> DataFrame:
    """Compute each bar's return, simple moving average, two-sigma Bollinger Bands, price channel and ATR.

    Windows are row-based, so they span gaps in time. A value is null until its window is full.
    """
    valid_bars = klines.where(is_finite_positive("high", "low", "close")).select(
        *SERIES_KEY, "timestamp", "high", "low", "close"
    )
    bars = in_sequence(valid_bars, SERIES_KEY, "close").withColumn(
        "true_range",
        F.expr(
            "greatest(high, low, previous_close) - least(high, low, previous_close)"
        ),
    )

    def build_rolling_columns(window: WindowSpec) -> dict[str, Column]:
        def rolling(aggregate: Column, n_bars: int) -> Column:
            return F.when(
                F.col("position") >= n_bars - 1,
                aggregate.over(window.rowsBetween(1 - n_bars, 0)),
            )

        return {
            "mean": rolling(F.avg("close"), length),
            "deviation": rolling(F.stddev_pop("close"), length),
            "high": rolling(F.max("high"), length),
            "low": rolling(F.min("low"), length),
            "true_range": rolling(F.avg("true_range"), atr_length),
        }

    return with_rolling_columns(
        bars, SERIES_KEY, max(length, atr_length), build_rolling_columns
    ).selectExpr(
        *SERIES_KEY,
        "timestamp",
        "close / previous_close AS price_ratio",
        f"mean AS sma_{length}",
        "mean + 2 * deviation AS band_upper",
        "mean - 2 * deviation AS band_lower",
        f"high AS high_{length}",
        f"low AS low_{length}",
        f"true_range AS atr_{atr_length}",
    )


def compute_exponential_indicators(
    klines: DataFrame, spans: Sequence[int] = (12, 26), rsi_length: int = 14
) -> DataFrame:
    """Compute exponential moving averages and Wilder's relative strength index over each series' full history."""
    position = F.col("position")
    close = F.col("close")

    def build_ema(span: int) -> LinearRecurrence:
        alpha = 2 / (span + 1)
        return LinearRecurrence(
            1 - alpha, F.when(position == 0, close).otherwise(close * alpha)
        )

    def build_wilder_average(change: Column) -> LinearRecurrence:
        """Apply Wilder smoothing. Warm-up values are scaled to offset their decay, so the seed is a simple mean."""
        decay = 1 - 1 / rsi_length
        warmup_scale = F.pow(F.lit(decay), F.least(position - rsi_length, F.lit(0)))
        return LinearRecurrence(
            decay, F.greatest(change, F.lit(0.0)) / rsi_length * warmup_scale
        )

    emas = {f"ema_{span}": build_ema(span) for span in spans}
    delta = close - F.col("previous_close")
    bars = in_sequence(
        klines.where(is_finite_positive("close")).select(
            *SERIES_KEY, "timestamp", "close"
        ),
        SERIES_KEY,
        "close",
    )
    rsi = F.expr("coalesce(100 * try_divide(gain, gain + loss), 50)")
    return with_recurrences(
        bars,
        SERIES_KEY,
        gain=build_wilder_average(delta),
        loss=build_wilder_average(-delta),
        **emas,
    ).select(
        *SERIES_KEY,
        "timestamp",
        *emas,
        F.when(position >= rsi_length, rsi).alias(f"rsi_{rsi_length}"),
    )


def compute_performance_metrics(klines: DataFrame) -> DataFrame:
    """Compute growth, annualised volatility and maximum drawdown (with peak, trough and recovery times) per symbol."""
    window = Window.partitionBy(*INSTRUMENT_KEY)
    earliest_tiebreak = -F.unix_micros("timestamp")
    peak = F.max(F.struct("close", earliest_tiebreak, "timestamp")).over(
        cumulative_frame(window.orderBy("timestamp"))
    )
    drawdown = F.struct(
        F.expr("1 - close / peak.close AS drawdown"),
        earliest_tiebreak,
        "timestamp",
        "peak",
    )
    is_recovered = F.expr(
        "worst.drawdown > 0 AND timestamp > worst.timestamp AND close >= worst.peak.close"
    )
    return (
        with_daily_return(get_daily_closes(klines))
        .withColumn("peak", peak)
        .withColumn("worst", F.max(drawdown).over(window))
        .groupBy(*INSTRUMENT_KEY)
        .agg(
            F.count("*").alias("n_days"),
            (F.max_by("close", "timestamp") / F.min_by("close", "timestamp")).alias(
                "growth"
            ),
            (F.stddev_samp("value") * math.sqrt(365)).alias("volatility"),
            F.max("worst.drawdown").alias("max_drawdown"),
            F.max("worst.peak.timestamp").alias("peak_time"),
            F.max("worst.timestamp").alias("trough_time"),
            F.min(F.when(is_recovered, F.col("timestamp"))).alias("recovery_time"),
        )
    )


def with_price_range(klines: DataFrame, freq: str) -> DataFrame:
    """The bars of one frequency whose high and low make sense, with their ``range``, ln(high / low)."""
    is_valid = (
        (F.col("freq") == freq)
        & is_finite_positive("high", "low")
        & F.expr("high >= low")
    )
    return klines.where(is_valid).withColumn("range", F.expr("ln(high / low)"))


def compute_activity_profile(klines: DataFrame) -> DataFrame:
    """Compute each symbol's mean hourly volume and range by weekday (Monday is 1) and hour.

    ``relative_volume`` is the mean volume divided by the symbol's overall hourly mean.
    """
    window = Window.partitionBy(*INSTRUMENT_KEY)
    overall_mean_volume = F.sum("volume").over(window) / F.sum("n_bars").over(window)
    return (
        with_price_range(klines, "60m")
        .where(is_finite("volume") & (F.col("volume") >= 0))
        .groupBy(
            *INSTRUMENT_KEY,
            (F.weekday("timestamp") + 1).alias("weekday"),
            F.hour("timestamp").alias("hour"),
        )
        .agg(
            F.count("*").alias("n_bars"),
            F.sum("volume").alias("volume"),
            F.avg("volume").alias("mean_volume"),
            F.avg("range").alias("mean_range"),
        )
        .withColumn("relative_volume", F.try_divide("mean_volume", overall_mean_volume))
        .drop("volume")
    )
