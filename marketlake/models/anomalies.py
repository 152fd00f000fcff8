"""Anomaly scoring of hourly trading activity per symbol."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.domain import HOUR
from marketlake.functions.numbers import bounded_ln
from marketlake.functions.times import floor_time
from marketlake.schemas import INSTRUMENT_KEY
from marketlake.session import materialize

# Shrinkage strength: with this many hours of history, a symbol's variance and the market's are weighted equally.
_PRIOR_HOURS = 24

# Keeps the covariance matrix invertible when a signal is constant or two signals are perfectly correlated.
_RIDGE = 0.05


def _signal_columns() -> dict[str, Column]:
    """Return the anomaly signals by name.

    Turnover, price range and order flow imbalance indicate pumps; matched volume indicates wash trading. Ratios are
    weighted by sample size, because a single trade is always one-sided and a single match may be coincidence.
    """
    return {
        "trade_count": F.ln("n_trades"),
        "turnover": bounded_ln("turnover"),
        "price_range": F.sqrt("price_range"),
        "one_sided": F.abs("imbalance") * F.log1p("n_trades"),
        "matched_volume": F.expr("matched_share * ln(greatest(n_matched, 1))"),
    }


def _aggregate_hourly(trades: DataFrame) -> DataFrame:
    """Aggregate trades by instrument and hour.

    ``n_matched`` counts buy/sell pairs of equal size, and ``matched_share`` is their share of the volume.
    """
    stats_by_size = trades.groupBy(
        *INSTRUMENT_KEY, floor_time("event_time", HOUR).alias("hour"), "size"
    ).agg(
        F.count("*").alias("n"),
        F.expr("count_if(side = 'buy') AS buys"),
        F.expr("count_if(side = 'sell') AS sells"),
        F.expr("sum(price * size) AS value"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    )
    return stats_by_size.groupBy(*INSTRUMENT_KEY, "hour").agg(
        F.sum("n").alias("n_trades"),
        F.sum("value").alias("turnover"),
        F.expr("ln(max(high)) - ln(min(low)) AS price_range"),
        F.expr("nanvl(sum((buys - sells) * size) / sum(n * size), 0) AS imbalance"),
        F.expr("sum(least(buys, sells)) AS n_matched"),
        F.expr(
            "nanvl(sum(2 * least(buys, sells) * size) / sum(n * size), 0) AS matched_share"
        ),
    )


def _with_z_scores(hourly_df: DataFrame, signals: list[Column]) -> DataFrame:
    """Add ``z``, each signal's z-score within its symbol, with the variance shrunk towards the market average."""
    instrument_window = Window.partitionBy(*INSTRUMENT_KEY)
    stats_df = materialize(
        hourly_df.withColumns(
            {
                "n_hours": F.count("*").over(instrument_window),
                "excess": F.array(
                    *(
                        signal - F.avg(signal).over(instrument_window)
                        for signal in signals
                    )
                ),
                "variance": F.array(
                    *(F.var_pop(signal).over(instrument_window) for signal in signals)
                ),
            }
        )
    )
    pooled_variances = stats_df.selectExpr(
        *(f"greatest(avg(variance[{i}]), 1e-12)" for i in range(len(signals)))
    ).first()
    symbol_weight = F.col("n_hours") / (F.col("n_hours") + _PRIOR_HOURS)
    z_scores = (
        F.col("excess")[i]
        / F.sqrt(symbol_weight * F.col("variance")[i] + (1 - symbol_weight) * prior)
        for i, prior in enumerate(pooled_variances)
    )
    return stats_df.select(*hourly_df.columns, F.array(*z_scores).alias("z"))


def _mahalanobis_distance(df: DataFrame, n_signals: int) -> Column:
    index_pairs = list(product(range(n_signals), repeat=2))
    moments = df.selectExpr(
        *(f"coalesce(avg(z[{row}] * z[{column}]), 0)" for row, column in index_pairs)
    ).first()
    precision = np.linalg.inv(
        np.reshape(moments, (n_signals, n_signals)) + _RIDGE * np.eye(n_signals)
    )
    squared_distance = " + ".join(
        f"{precision[row, column]:.12e} * z[{row}] * z[{column}]"
        for row, column in index_pairs
    )
    return F.expr(f"round(sqrt(greatest({squared_distance}, 0)), 6)")


def score_hourly_anomalies(trades: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Score each symbol-hour by Mahalanobis distance, and report the signal with the top z-score as ``main_signal``.

    Signals are first standardised against the symbol's own history. Their covariance is then estimated
    across all symbols, so a busy hour is not flagged merely for also having a wide price range.
    """
    signals = _signal_columns()
    hourly_df = _with_z_scores(_aggregate_hourly(trades), list(signals.values()))
    main_signal = F.element_at(
        F.lit(list(signals)), F.expr("int(array_position(z, array_max(z)))")
    )
    return (
        hourly_df.withColumns(
            {
                "score": _mahalanobis_distance(hourly_df, len(signals)),
                "main_signal": main_signal,
            }
        )
        .withColumn("unusual", F.col("score") >= threshold)
        .drop("z")
    )
