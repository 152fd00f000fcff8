"""Lead-lag analysis based on the cross-correlation of perpetual and spot returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.domain import MARKETS, MINUTE


def compute_lagged_correlations(trades: DataFrame, max_lag: int) -> DataFrame:
    """Correlate contract and spot returns per symbol and ``lag``, from ``-max_lag`` to ``max_lag`` minutes.

    Only symbols with valid trades in both markets are included. ``correlation`` pairs each one-minute contract return
    with the spot return ``lag`` minutes later, so a peak at a positive lag means the contract leads. It is computed
    from ``n_pairs`` observations and is null if either series has zero variance.

    Each minute uses its last price (the highest on ties), and returns are log returns from the previous minute.
    Prices are not forward-filled through minutes without trades, as that would make the less active market appear to
    lag. Returns and pairs never cross a UTC date boundary, which limits each window partition to one day of minutes.
    """
    if max_lag < 0:
        raise ValueError("the largest lag can't be negative")
    day_window = Window.partitionBy("date", "symbol").orderBy("minute")

    def value_at_offset(col_name: str, minutes: int) -> Column:
        return F.max(col_name).over(day_window.rangeBetween(minutes, minutes))

    def log_close(market: str) -> Column:
        market_trade = F.when(
            F.col("asset_type") == market, F.struct("event_time", "price")
        )
        return F.log(F.max(market_trade)["price"]).alias(market)

    minute = F.floor(F.unix_seconds("event_time") / MINUTE).alias("minute")
    return_pairs = (
        trades.groupBy(minute, "date", "symbol")
        .agg(*map(log_close, MARKETS))
        .withColumns(
            {
                f"{market}_return": F.col(market) - value_at_offset(market, -1)
                for market in MARKETS
            }
        )
        .withColumn(
            "around",
            F.array(
                *(
                    value_at_offset("spot_return", lag)
                    for lag in range(-max_lag, max_lag + 1)
                )
            ),
        )
        .selectExpr(
            "symbol",
            *MARKETS,
            "contract_return AS x",
            "posexplode(around) AS (place, y)",
        )
    )
    return (
        return_pairs.groupBy("symbol", (F.col("place") - max_lag).alias("lag"))
        .agg(
            F.expr("count(contract) > 0 AND count(spot) > 0 AS in_both"),
            F.expr("regr_count(y, x) AS n_pairs"),
            F.expr(
                "try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x))) AS correlation"
            ),
        )
        .where("in_both")
        .drop("in_both")
    )
