"""Per-symbol least-squares regression using Spark's regression aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.domain import HOUR
from marketlake.functions.times import floor_time
from marketlake.operators.lookup import LookupTable
from marketlake.session import materialize


def fit_linear_regression(points: DataFrame, min_points: int) -> DataFrame:
    """Regress ``y`` on ``x`` per symbol, dropping symbols with too few points or a constant variable."""
    return (
        points.groupBy("symbol")
        .agg(
            F.count("*").alias("n_points"),
            F.regr_intercept("y", "x").alias("intercept"),
            F.regr_slope("y", "x").alias("slope"),
            F.expr(
                "try_divide(pow(covar_pop(y, x), 2), var_pop(x) * var_pop(y)) AS r_squared"
            ),
            F.expr("min(x) < max(x) AND min(y) < max(y) AS varies"),
        )
        .where(F.col("varies") & (F.col("n_points") >= min_points))
        .drop("varies")
    )


def estimate_betas(returns: DataFrame, min_days: int = 20) -> DataFrame:
    """Estimate ``alpha`` and ``beta`` by regressing each symbol's daily return on the cross-sectional mean."""
    returns = materialize(returns.selectExpr("symbol", "timestamp", "value AS y"))
    market_returns = LookupTable(
        returns.groupBy("timestamp").agg(F.avg("y").alias("x"))
    )
    fits = fit_linear_regression(
        returns.join(market_returns.side, "timestamp"), min_days
    )
    return fits.withColumnsRenamed(
        {"n_points": "n_days", "intercept": "alpha", "slope": "beta"}
    )


def estimate_price_impact(trades: DataFrame, min_hours: int = 10) -> DataFrame:
    """Regress each symbol's hourly log return on that hour's taker imbalance, which ranges from -1 to 1."""
    hourly_points = (
        trades.where("side IS NOT NULL")
        .groupBy(floor_time("event_time", HOUR), "symbol")
        .agg(
            F.expr("sum(if(side = 'buy', size, 0)) AS bought"),
            F.expr("sum(if(side = 'sell', size, 0)) AS sold"),
            F.expr("min(struct(event_time, -price, price)) AS first"),
            F.expr("max(struct(event_time, price)) AS last"),
        )
        .where("first.event_time < last.event_time")
        .selectExpr(
            "symbol",
            "(bought - sold) / (bought + sold) AS x",
            "ln(last.price / first.price) AS y",
        )
    )
    return fit_linear_regression(hourly_points, min_hours).withColumnRenamed(
        "n_points", "n_hours"
    )
