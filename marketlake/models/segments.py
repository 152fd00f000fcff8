"""Liquidity tiers and daily market regimes, both assigned by k-means clustering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.analytics.comovement import daily_returns
from marketlake.domain import HOUR
from marketlake.functions.numbers import bounded_ln, is_finite
from marketlake.functions.times import floor_time
from marketlake.models.clustering import k_means
from marketlake.schemas import INSTRUMENT_KEY
from marketlake.session import materialize
from marketlake.sources.settlements import current_rates


def assign_liquidity_tiers(trades: DataFrame, n_tiers: int = 4) -> DataFrame:
    """Cluster symbols by trade count, mean trade value and active hours. Tier 1 has the highest trade count."""
    symbol_stats = trades.groupBy(*INSTRUMENT_KEY).agg(
        F.count("*").alias("n_trades"),
        F.expr("avg(price * size) AS mean_value"),
        F.count_distinct(floor_time("event_time", HOUR)).alias("n_hours"),
    )
    log_features = {
        name: bounded_ln(name) for name in ("n_trades", "mean_value", "n_hours")
    }
    clusters = k_means(symbol_stats, INSTRUMENT_KEY, log_features, n_tiers)
    tiers = {
        cluster_id: tier
        for tier, cluster_id in enumerate(clusters.by_falling("n_trades"), 1)
    }
    return clusters.labelled("tier", tiers, "int")


def classify_regimes(
    klines: DataFrame, funding_rates: DataFrame, days: int = 7
) -> DataFrame:
    """Label each contract-day as calm, trending or turbulent by clustering features over the trailing ``days``.

    Stress measures volatility and absolute funding relative to the contract's medians. The cluster with the
    strongest trend is trending, and of the other two the one with higher stress is turbulent. Labels are fitted
    on the full history, so they have look-ahead bias and must not be used as a trading signal.

    Every date with a daily bar gets a row. The trend is weighted by the window's ``n_returns``, and the label is
    null only for windows with no returns.
    """
    features = {
        "stress": _normalize_by_median(F.col("volatility"))
        + _normalize_by_median(F.abs("funding")) / 4,
        "trend": F.abs("trend") * F.col("n_returns") / days,
    }
    rolling_stats = materialize(_rolling_regime_features(klines, funding_rates, days))
    clusters = k_means(
        rolling_stats.where("n_returns > 0"), ["symbol", "date"], features, 3
    )
    unassigned_ids = set(range(len(clusters.centres)))
    labels = dict.fromkeys(unassigned_ids, "calm")
    for label, feature in (("trending", "trend"), ("turbulent", "stress")):
        if len(unassigned_ids) > 1:
            cluster_id = next(
                candidate
                for candidate in clusters.by_falling(feature)
                if candidate in unassigned_ids
            )
            labels[cluster_id] = label
            unassigned_ids.remove(cluster_id)
    unlabelled = rolling_stats.where("n_returns = 0")
    return clusters.labelled("regime", labels, "string").unionByName(
        unlabelled, allowMissingColumns=True
    )


def _rolling_regime_features(
    klines: DataFrame, funding_rates: DataFrame, days: int
) -> DataFrame:
    """Compute rolling features: ``trend`` is net return / total absolute return, ``funding`` the mean daily total."""
    daily_funding = (
        current_rates(funding_rates)
        .where(is_finite("fundingrate"))
        .groupBy("symbol", F.to_date("timestamp").alias("date"))
        .agg(F.sum("fundingrate").alias("paid"))
    )
    window = (
        Window.partitionBy("symbol")
        .orderBy(F.unix_date("date"))
        .rangeBetween(1 - days, 0)
    )
    daily_return = F.col("value")
    trend = F.try_divide(
        F.sum(daily_return).over(window), F.sum(F.abs(daily_return)).over(window)
    )
    daily_bars = klines.where("asset_type = 'contract' AND freq = '1d'")
    return (
        daily_bars.select("symbol", "timestamp")
        .unionByName(daily_returns(daily_bars), allowMissingColumns=True)
        .groupBy("symbol", F.to_date("timestamp").alias("date"))
        .agg(F.avg("value").alias("value"))
        .join(daily_funding, ["symbol", "date"], "left")
        .select(
            "symbol",
            "date",
            F.count(daily_return).over(window).alias("n_returns"),
            F.sqrt(F.avg(daily_return * daily_return).over(window)).alias("volatility"),
            F.when(
                F.count(daily_return).over(window) > 0, F.coalesce(trend, F.lit(0.0))
            ).alias("trend"),
            F.avg("paid").over(window).alias("funding"),
        )
    )


def _normalize_by_median(value: Column) -> Column:
    """Scale to [-1, 1], with zero at -1 and the contract's median at 0, so outliers can't form their own cluster."""
    median = F.median(value).over(Window.partitionBy("symbol"))
    return F.coalesce(F.try_divide(value - median, value + median), F.lit(0.0))
