"""Queries that fit models to a snapshot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketlake.analytics.comovement import daily_returns
from marketlake.analytics.indicators import with_price_range
from marketlake.domain import TimeLike
from marketlake.functions.numbers import is_finite
from marketlake.models.anomalies import score_hourly_anomalies
from marketlake.models.factors import compute_pca_loadings
from marketlake.models.forecast import Forecaster
from marketlake.models.garch import fit_garch
from marketlake.models.regression import estimate_betas, estimate_price_impact
from marketlake.models.segments import assign_liquidity_tiers, classify_regimes
from marketlake.quality.outliers import remove_outliers
from marketlake.schemas import INSTRUMENT_KEY
from marketlake.sources.settlements import current_rates
from marketlake.sources.snapshot import read_table, read_trades
from marketlake.sources.trades import USDT_ONLY

RANGE_FORECASTER = Forecaster(
    INSTRUMENT_KEY, lookbacks=(1, 5, 22, 66), min_history=5, lowest=0.0
)
FUNDING_FORECASTER = Forecaster(["symbol"], lookbacks=(1, 3, 21), min_history=3)


def _usdt_contract_returns(spark: SparkSession, folder: str) -> DataFrame:
    return daily_returns(
        read_table(spark, folder, "klines")
        .where("asset_type = 'contract'")
        .where(USDT_ONLY)
    )


def market_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each USDT contract's beta to the mean daily return of all USDT contracts, for hedging."""
    return estimate_betas(_usdt_contract_returns(spark, folder))


def price_impact_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the hourly price impact of taker imbalance for each contract, excluding outlier trades."""
    return estimate_price_impact(
        remove_outliers(read_trades(spark, folder, "contract"))
    )


def volatility_forecast(
    spark: SparkSession,
    folder: str,
    split: TimeLike = date(2024, 2, 1),
    model_dir: str | None = None,
) -> DataFrame:
    """Train on daily price ranges before ``split`` and forecast the later ranges with the saved model."""
    ranges = with_price_range(
        read_table(spark, folder, "klines"), "1d"
    ).withColumnRenamed("range", "actual")
    return RANGE_FORECASTER.backtest(
        ranges.where(is_finite("actual")), split, model_dir
    )


def funding_rate_forecast(
    spark: SparkSession,
    folder: str,
    split: TimeLike = date(2024, 3, 1),
    model_dir: str | None = None,
) -> DataFrame:
    """Train on settlements before ``split`` and forecast the later funding rates with the saved model."""
    rates = current_rates(read_table(spark, folder, "funding_rates")).withColumnRenamed(
        "fundingrate", "actual"
    )
    return FUNDING_FORECASTER.backtest(
        rates.where(is_finite("actual")), split, model_dir
    )


def symbol_liquidity_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster USDT symbols into four liquidity tiers by trade count, mean trade value and active hours."""
    return assign_liquidity_tiers(read_trades(spark, folder).where(USDT_ONLY))


def return_factors(spark: SparkSession, folder: str, n_factors: int = 3) -> DataFrame:
    """Compute the top principal components of USDT contracts' daily returns, with each contract's loadings."""
    return compute_pca_loadings(_usdt_contract_returns(spark, folder), n_factors)


def garch_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a GARCH(1,1) model to each symbol's daily returns and forecast next-day volatility."""
    return fit_garch(daily_returns(read_table(spark, folder, "klines")))


def market_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Label each contract-day as calm, trending or turbulent by clustering bar and funding rate features."""
    return classify_regimes(
        read_table(spark, folder, "klines"), read_table(spark, folder, "funding_rates")
    )


def unusual_trading_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each symbol-hour for signs of pumps or wash trading, using a model fitted to all trades."""
    return score_hourly_anomalies(read_trades(spark, folder))
