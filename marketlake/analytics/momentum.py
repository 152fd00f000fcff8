"""Construct and backtest a daily long-short momentum portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numbers import is_finite
from marketlake.operators.chunks import cumulative_frame, with_rank
from marketlake.operators.lookup import LookupTable
from marketlake.session import materialize
from marketlake.sources.settlements import current_rates

POSITION_SCHEMA = "symbol string, date date, signal double, weight double"

_JOIN_KEYS = ["symbol", "date"]


def _get_lagged_closes(closes: DataFrame, lag_days: int, alias: str) -> DataFrame:
    return closes.select(
        "symbol",
        F.date_add("date", lag_days).alias("date"),
        F.col("close").alias(alias),
    )


def _build_date_spine(closes: DataFrame) -> DataFrame:
    return closes.agg(F.explode(F.sequence(F.min("date"), F.max("date"))).alias("date"))


def momentum_positions(
    closes: DataFrame, lookback_days: int = 7, n_groups: int = 5
) -> DataFrame:
    """Compute each date's positions from daily ``closes``, using only earlier prices to avoid look-ahead bias.

    ``signal`` is the price ratio over the ``lookback_days`` ending the previous day. Symbols are ranked into
    ``n_groups`` quantiles, with the group size rounded up. The top quantile shares a weight of 0.5 and the bottom
    -0.5. Ties are broken by symbol, and dates with only one symbol have no positions.
    """
    if lookback_days < 1 or n_groups < 3:
        raise ValueError(
            "momentum needs a day to look back on, and three groups or more"
        )
    close_pairs = _get_lagged_closes(closes, 1, "latest").join(
        _get_lagged_closes(closes, 1 + lookback_days, "earlier"), _JOIN_KEYS
    )
    signals = materialize(
        close_pairs.selectExpr(*_JOIN_KEYS, "latest / earlier AS signal")
    )
    counts = (
        signals.groupBy("date")
        .agg(F.count("*").alias("n"))
        .where("n >= 2")
        .join(_build_date_spine(closes), "date")
    )
    n_per_side = F.ceil(F.col("n") / n_groups)
    side_weight = F.when(F.col("rank") <= n_per_side, 0.5).when(
        F.col("rank") > F.col("n") - n_per_side, -0.5
    )
    ranked = with_rank(signals, ["date"], "signal", "symbol").join(
        LookupTable(counts).side, "date"
    )
    return ranked.select(
        *_JOIN_KEYS, "signal", (side_weight / n_per_side).alias("weight")
    ).where("weight IS NOT NULL")


def compute_equity_curve(
    positions: DataFrame,
    closes: DataFrame,
    funding_rates: DataFrame,
    fee: float = 0.0005,
) -> DataFrame:
    """Compute turnover (``traded``), ``growth`` and ``equity`` for every date from the first close to the last.

    A position earns its symbol's return (0 if the close is missing) minus that day's funding. ``fee`` is charged on
    every weight change. Only the cumulative product uses an unpartitioned window, with one row per date.
    """
    settlements = current_rates(funding_rates).where(is_finite("fundingrate"))
    funding = settlements.groupBy("symbol", F.to_date("timestamp").alias("date")).agg(
        F.sum("fundingrate").alias("paid")
    )
    daily_pnl = (
        positions.join(_get_lagged_closes(closes, 1, "before"), _JOIN_KEYS)
        .join(_get_lagged_closes(closes, 0, "after"), _JOIN_KEYS, "left")
        .join(funding, _JOIN_KEYS, "left")
        .groupBy("date")
        .agg(
            F.expr("count_if(weight > 0) AS n_per_side"),
            F.expr(
                "sum(weight * (coalesce(after / before - 1, 0) - coalesce(paid, 0))) AS gain"
            ),
        )
    )
    weight_changes = positions.selectExpr(
        "symbol", "stack(2, date, weight, date + 1, -weight) AS (date, change)"
    )
    turnover = (
        weight_changes.groupBy(_JOIN_KEYS)
        .agg(F.abs(F.sum("change")).alias("change"))
        .groupBy("date")
        .sum("change")
    )
    return (
        _build_date_spine(closes)
        .join(daily_pnl, "date", "left")
        .join(turnover.toDF("date", "traded"), "date", "left")
        .selectExpr(
            "date",
            "coalesce(n_per_side, 0) AS n_per_side",
            "coalesce(traded, 0) AS traded",
            "gain",
        )
        .withColumn(
            "growth", 1 + F.coalesce("gain", F.lit(0.0)) - fee * F.col("traded")
        )
        .withColumn(
            "equity", F.product("growth").over(cumulative_frame(Window.orderBy("date")))
        )
        .drop("gain")
    )
