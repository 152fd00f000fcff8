"""Analytics queries over a snapshot. Queries that write tables take the lake's root directory as ``out_dir``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.analytics import (
    activity,
    bars,
    comovement,
    funding,
    indicators,
    prices,
    relative_value,
    sketches,
)
from marketlake.analytics.bar_upkeep import IncrementalBars
from marketlake.analytics.lead_lag import compute_lagged_correlations
from marketlake.analytics.momentum import (
    POSITION_SCHEMA,
    compute_equity_curve,
    momentum_positions,
)
from marketlake.analytics.panel import (
    PANEL_SCHEMA,
    build_contract_panel,
    build_daily_overview,
)
from marketlake.analytics.spreads import estimate_daily_spreads
from marketlake.analytics.value_bars import build_value_bars
from marketlake.domain import DATA_TYPES, FREQUENCIES, TimeLike, to_utc
from marketlake.lake.layout import Lake
from marketlake.operators.correlation import find_top_k_peers
from marketlake.plans.instruments import build_instruments
from marketlake.quality.outliers import remove_outliers
from marketlake.schemas import MEASURE_COLUMNS
from marketlake.session import materialize, run_concurrently, staged
from marketlake.sources.feeds import RecordedFeed
from marketlake.sources.snapshot import (
    SNAPSHOT_TIME,
    read_table,
    read_trades,
    resolve_as_of,
)
from marketlake.sources.trades import USDT_ONLY, timed_trades, usable_trades


def _load_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return build_instruments(
        read_table(spark, folder, "catalog_docs"), resolve_as_of(spark, folder)
    )


def _load_usdt_contracts(
    spark: SparkSession, folder: str, as_of: TimeLike | None = None
) -> DataFrame:
    return build_instruments(
        read_table(spark, folder, "catalog_docs"),
        resolve_as_of(spark, folder, as_of),
        ["contract"],
        "USDT",
    )


def _load_contract_returns(spark: SparkSession, folder: str) -> DataFrame:
    return comovement.daily_returns(
        read_table(spark, folder, "klines").where("asset_type = 'contract'")
    )


def usdt_daily_bars_from_trades(
    spark: SparkSession,
    folder: str,
    since: TimeLike = date(2024, 1, 1),
    as_of: TimeLike | None = None,
) -> DataFrame:
    """Aggregate trades into daily bars for each USDT-quoted contract, within its listing window."""
    recent_trades = read_trades(
        spark, folder, "contract", first_day=to_utc(since).date()
    )
    trades = bars.filter_to_listing_window(
        recent_trades, _load_usdt_contracts(spark, folder, as_of), since
    )
    return bars.aggregate_trades_to_bars(trades, "1d").select(
        "symbol", "timestamp", *MEASURE_COLUMNS
    )


def usdt_daily_overview(
    spark: SparkSession, folder: str, first_day: date = date(2024, 1, 1)
) -> DataFrame:
    """Join each USDT contract's trade-derived daily bars with the exchange's klines and daily funding."""
    klines, funding_rates = (
        read_table(spark, folder, name, first_day)
        for name in ("klines", "funding_rates")
    )
    overview = build_daily_overview(
        usdt_daily_bars_from_trades(spark, folder, first_day), klines, funding_rates
    )
    return overview.join(_load_usdt_contracts(spark, folder), "symbol", "left_semi")


def bars_all_frequencies(
    spark: SparkSession,
    folder: str,
    freqs: Sequence[str] = tuple(FREQUENCIES),
    out_dir: str | None = None,
) -> DataFrame:
    """Compute and write bars for both markets at every frequency, in a single pass over the trades."""
    table = Lake(spark, out_dir).klines("trade_bars")
    with staged(
        bars.aggregate_trades_to_bars(read_trades(spark, folder), *freqs).select(
            table.columns
        )
    ) as staged_bars:
        table.replace(staged_bars)
    return table.read()


def klines_resample(
    spark: SparkSession,
    folder: str,
    pairs: Sequence[tuple[str, str]] = bars.NESTED_PAIRS,
) -> DataFrame:
    """Resample stored klines to coarser frequencies. Frequency pairs that don't nest are rejected."""
    return bars.resample(read_table(spark, folder, "klines"), pairs)


def turnover_bars(
    spark: SparkSession, folder: str, value_per_bar: int = 50_000
) -> DataFrame:
    """Aggregate each USDT contract's trades into value bars (dollar bars) of roughly equal turnover."""
    return build_value_bars(
        read_trades(spark, folder, "contract").where(USDT_ONLY), value_per_bar
    )


def kline_rolling_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each kline's return, 20-bar moving average, bands and channel, and 14-bar average true range."""
    return indicators.compute_rolling_indicators(read_table(spark, folder, "klines"))


def kline_exponential_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each kline's 12- and 26-bar exponential moving averages and 14-bar relative strength index."""
    return indicators.compute_exponential_indicators(
        read_table(spark, folder, "klines")
    )


def symbol_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's growth, volatility and maximum drawdown from its daily closes."""
    return indicators.compute_performance_metrics(read_table(spark, folder, "klines"))


def intraday_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each symbol's volume and price range by weekday and hour."""
    return indicators.compute_activity_profile(read_table(spark, folder, "klines"))


def daily_trade_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute trade count, volume, average prices and median trade size per symbol and day."""
    return activity.compute_daily_summary(read_trades(spark, folder))


def hourly_order_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Compute taker buy and sell flow per symbol and hour, with running totals."""
    return activity.compute_order_flow(read_trades(spark, folder))


def turnover_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up turnover by market and quote currency, then by base currency, then by month."""
    return activity.compute_turnover_by_currency(
        read_trades(spark, folder), _load_catalog(spark, folder)
    )


def top_symbols_daily(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    """Return the top USDT symbols by turnover per market and day, with their share and previous-day rank."""
    return activity.rank_symbols_by_daily_turnover(
        read_trades(spark, folder).where(USDT_ONLY), top_n
    )


def largest_trades(spark: SparkSession, folder: str, top_n: int = 5) -> DataFrame:
    """Return the largest trades per contract and day, with their share of daily volume."""
    top_trades = activity.get_largest_trades(
        read_trades(spark, folder, "contract"), top_n
    )
    return top_trades.select(
        "symbol",
        "date",
        "rank",
        "event_time",
        "trdmatchid",
        "price",
        "size",
        "volume_share",
    )


def taker_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each taker order's fills into one trade, with the number of price levels swept."""
    return activity.merge_fills(read_trades(spark, folder))


def volume_profile(spark: SparkSession, folder: str, n_bins: int = 20) -> DataFrame:
    """Compute the distribution of each contract's daily volume across price bins."""
    return activity.compute_volume_profile(
        read_trades(spark, folder, "contract"), n_bins
    ).drop("asset_type")


def effective_spreads(
    spark: SparkSession, folder: str, stretch_s: int = 60
) -> DataFrame:
    """Estimate the bid-ask spread per symbol and day from taker buy and sell prices in short time buckets."""
    return estimate_daily_spreads(read_trades(spark, folder), stretch_s)


def trailing_vwap(spark: SparkSession, folder: str, window_s: int = 300) -> DataFrame:
    """Compute each contract's trailing VWAP and price range (five minutes by default) at every trade timestamp."""
    return prices.compute_trailing_price_stats(
        read_trades(spark, folder, "contract"), window_s
    ).drop("asset_type")


def realized_volatility(
    spark: SparkSession, folder: str, sampling_s: int = 300
) -> DataFrame:
    """Compute each symbol's daily realized volatility from sampled prices (five-minute by default), excluding outliers."""
    return prices.compute_daily_realized_volatility(
        remove_outliers(read_trades(spark, folder)), sampling_s
    )


def trade_markouts(
    spark: SparkSession, folder: str, horizons_s: Sequence[int] = (1, 10, 60, 300)
) -> DataFrame:
    """Compute each contract's markouts at the given horizons after taker buys and sells, excluding outliers."""
    return prices.compute_markouts(
        remove_outliers(read_trades(spark, folder, "contract")), horizons_s
    ).drop("asset_type")


def spot_perpetual_basis(
    spark: SparkSession, folder: str, max_age_s: int = 60
) -> DataFrame:
    """Compute each USDT perpetual's hourly basis against its spot pair, matched at trade level."""
    return prices.compute_hourly_basis(
        read_trades(spark, folder).where(USDT_ONLY), max_age_s
    )


def spot_perpetual_lead_lag(
    spark: SparkSession, folder: str, max_lag: int = 3
) -> DataFrame:
    """Measure lead-lag between each USDT perpetual and its spot pair by cross-correlating their minute returns."""
    return compute_lagged_correlations(
        remove_outliers(read_trades(spark, folder).where(USDT_ONLY)), max_lag
    )


def trades_with_funding(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each contract trade with the last settled funding rate and the next settlement time."""
    trades = read_trades(spark, folder, "contract").select(
        "symbol", "event_time", "trdmatchid", "price", "size"
    )
    return funding.with_funding(trades, read_table(spark, folder, "funding_rates"))


def funding_carry_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the funding paid and received by long positions per contract and month."""
    return funding.compute_monthly_carry(
        read_table(spark, folder, "funding_rates"), read_table(spark, folder, "klines")
    )


def funding_schedule_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each contract's funding schedule history, showing interval changes and missed settlements."""
    return funding.find_funding_schedule_runs(
        read_table(spark, folder, "funding_rates")
    )


def futures_term_structure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each dated future's daily annualized basis against the USDT perpetual with the same base currency."""
    return relative_value.compute_term_structure(read_table(spark, folder, "klines"))


def cross_rate_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each spot cross pair's close with the rate implied by its two USDT legs."""
    return relative_value.compute_cross_rates(
        read_table(spark, folder, "klines"), _load_catalog(spark, folder)
    )


def currency_usdt_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each currency's daily USDT rate via the shortest path of spot pairs."""
    return relative_value.compute_usdt_rates(
        read_table(spark, folder, "klines"), _load_catalog(spark, folder)
    )


def return_correlation_peers(
    spark: SparkSession, folder: str, top_n: int = 5
) -> DataFrame:
    """Find each contract's top peers by correlation of daily returns."""
    peers = find_top_k_peers(
        _load_contract_returns(spark, folder), top_n, comovement.MIN_COMMON_DAYS
    )
    return peers.withColumnRenamed("n_common", "n_days")


def correlation_groups(
    spark: SparkSession, folder: str, threshold: float = 0.8
) -> DataFrame:
    """Cluster contracts into connected components, linking those with strongly correlated daily returns."""
    return comovement.cluster_correlated_symbols(
        _load_contract_returns(spark, folder), threshold
    )


def daily_market_panel(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2023, 12, 1),
    last_day: date = date(2024, 3, 6),
    out_dir: str | None = None,
) -> DataFrame:
    """Write and return one row per contract and listed day, with its close, growth, trades and funding."""
    klines, funding_rates = (
        read_table(spark, folder, name, first_day, last_day)
        for name in ("klines", "funding_rates")
    )
    trades = read_trades(
        spark, folder, "contract", first_day=first_day, last_day=last_day
    )
    table = Lake(spark, out_dir).daily_table("daily_panel", "contract", PANEL_SCHEMA)
    table.replace(
        build_contract_panel(
            _load_catalog(spark, folder),
            klines,
            trades,
            funding_rates,
            first_day,
            last_day,
        )
    )
    return table.read()


def momentum_backtest(
    spark: SparkSession,
    folder: str,
    lookback_days: int = 7,
    fee: float = 0.0005,
    out_dir: str | None = None,
) -> DataFrame:
    """Write daily long-short momentum positions in USDT contracts and return the equity curve net of fees and funding."""
    contract_klines = (
        read_table(spark, folder, "klines")
        .where("asset_type = 'contract'")
        .where(USDT_ONLY)
    )
    closes = materialize(comovement.get_midnight_closes(contract_klines))
    table = Lake(spark, out_dir).daily_table(
        "momentum_positions", "contract", POSITION_SCHEMA
    )
    positions = materialize(momentum_positions(closes, lookback_days))
    table.replace(positions, table.units_without(table.read(), positions))
    return compute_equity_curve(
        table.read(), closes, read_table(spark, folder, "funding_rates"), fee
    )


def approx_trade_size_quantiles(
    spark: SparkSession, folder: str, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate trade size percentiles per symbol."""
    return sketches.estimate_size_quantiles(read_trades(spark, folder), percentiles)


def approx_common_trade_sizes(
    spark: SparkSession, folder: str, min_share: float = 0.02
) -> DataFrame:
    """Estimate each symbol's most frequent trade sizes, which indicate standard lots and algorithmic trading."""
    return sketches.estimate_frequent_sizes(read_trades(spark, folder), min_share)


def approx_distinct_trades(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Write a HyperLogLog sketch of trade IDs per contract and day, and estimate distinct trade counts from them."""
    table = Lake(spark, out_dir).daily_table(
        "trade_id_sketches", "contract", sketches.ID_SKETCH_SCHEMA
    )
    table.replace(
        sketches.build_daily_id_sketches(
            read_trades(spark, folder, "contract", view=timed_trades)
        )
    )
    return sketches.estimate_distinct_ids(table.read())
