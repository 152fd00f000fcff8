"""Daily panel tables combining listings, closes, trades and funding."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.analytics.comovement import get_midnight_closes
from marketlake.functions.numbers import is_finite
from marketlake.operators.chunks import with_rank
from marketlake.plans.units import explode_listed_days
from marketlake.schemas import MEASURE_COLUMNS
from marketlake.session import materialize
from marketlake.sources.settlements import current_rates

PANEL_SCHEMA = (
    "symbol string, date date, quote string, close double, growth_7d double, growth_rank int, "
    "n_trades bigint, n_fundings bigint, last_funding double"
)


def build_daily_overview(
    trade_bars: DataFrame, klines: DataFrame, funding_rates: DataFrame
) -> DataFrame:
    """Full outer join bars computed from trades, the exchange's daily klines and funding, by contract and date."""
    join_keys = ["symbol", "date"]
    date_col = F.to_date("timestamp").alias("date")
    daily_klines = klines.where(
        "asset_type = 'contract' AND freq = '1d' AND timestamp = date(timestamp)"
    )
    exchange_bars = daily_klines.select(
        "symbol",
        date_col,
        F.col("close").alias("kline_close"),
        F.col("volume").alias("kline_volume"),
    )
    grouped_rates = current_rates(funding_rates).groupBy("symbol", date_col)
    funding = grouped_rates.agg(
        F.count("*").alias("n_fundings"),
        F.max_by("fundingrate", "timestamp").alias("last_funding"),
    )
    bars = trade_bars.select("symbol", date_col, *MEASURE_COLUMNS)
    return (
        bars.join(exchange_bars, join_keys, "full")
        .join(funding, join_keys, "full")
        .fillna({"n_fundings": 0})
    )


def build_contract_panel(
    catalog: DataFrame,
    klines: DataFrame,
    trades: DataFrame,
    funding_rates: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Build one row per contract and listed day, even without data, so delisted contracts are retained.

    ``growth_rank`` is the cross-sectional rank of a contract's seven-day growth on each date.
    """
    join_keys = ["symbol", "date"]
    in_date_range = F.col("date").between(first_day, last_day)
    is_contract = "asset_type = 'contract'"
    closes = (
        get_midnight_closes(klines.where(is_contract))
        .where(in_date_range)
        .select(*join_keys, "close")
    )
    trade_counts = (
        trades.where(is_contract)
        .where(in_date_range)
        .groupBy(join_keys)
        .agg(F.count("*").alias("n_trades"))
    )
    funding = (
        current_rates(funding_rates)
        .withColumn("date", F.to_date("timestamp"))
        .where(in_date_range & is_finite("fundingrate"))
        .groupBy(join_keys)
        .agg(
            F.count("*").alias("n_fundings"),
            F.max_by("fundingrate", "timestamp").alias("last_funding"),
        )
    )
    close_7d_ago = F.lag("close", 7).over(Window.partitionBy("symbol").orderBy("date"))
    panel = materialize(
        explode_listed_days(catalog.where(is_contract), first_day, last_day)
        .select(*join_keys, "quote")
        .join(closes, join_keys, "left")
        .join(trade_counts, join_keys, "left")
        .join(funding, join_keys, "left")
        .fillna({"n_trades": 0, "n_fundings": 0})
        .withColumn("growth_7d", F.col("close") / close_7d_ago)
    )
    ranked = with_rank(panel.where("growth_7d IS NOT NULL"), ["date"], "growth_7d")
    unranked = panel.where("growth_7d IS NULL")
    return ranked.unionByName(unranked, allowMissingColumns=True).withColumnRenamed(
        "rank", "growth_rank"
    )
