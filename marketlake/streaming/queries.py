"""Queries that replay snapshot tables through the streaming jobs, each into a new lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.lake.layout import Lake
from marketlake.schemas import FETCH_KEY
from marketlake.sources.snapshot import read_table
from marketlake.streaming.loads import (
    FundingRateStream,
    KlineFetchStream,
    TradeArchiveStream,
)
from marketlake.streaming.markets import (
    BasisAlertStream,
    MinuteBarStream,
    RollingTickerStream,
    TradeSessionStream,
)
from marketlake.streaming.replay import replay_in_order, replay, replay_shuffled


def stream_trades_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the trade archives in arrival order and summarize the stored symbol-days."""
    archives = replay_in_order(
        read_table(spark, folder, "trade_archives"), "archive_id"
    )
    return replay(TradeArchiveStream(Lake(spark)), archives)


def stream_kline_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the kline fetches out of order and return the bars from each symbol-month's latest valid fetch."""
    return replay(
        KlineFetchStream(Lake(spark)),
        replay_shuffled(read_table(spark, folder, "kline_pages"), *FETCH_KEY),
    )


def stream_funding_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the overlapping funding exports and return the latest rate for each settlement."""
    return replay(
        FundingRateStream(Lake(spark)),
        replay_shuffled(read_table(spark, folder, "funding_rates")),
    )


def stream_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the spot trades and return one-minute bars built from the deduplicated trades."""
    return replay(
        MinuteBarStream(Lake(spark)),
        replay_shuffled(read_table(spark, folder, "spot_trades")),
    )


def stream_rolling_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the contract trades and return each contract's rolling 24-hour ticker at every full hour."""
    return replay(
        RollingTickerStream(Lake(spark)),
        replay_shuffled(read_table(spark, folder, "contract_trades")),
    )


def stream_trade_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the contract trades and return the sessions separated by gaps of more than one minute."""
    return replay(
        TradeSessionStream(Lake(spark)),
        replay_shuffled(read_table(spark, folder, "contract_trades")),
    )


def stream_basis_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the contract and spot trades and return the minutes in which their VWAPs differ by more than 0.1%."""
    sources = (
        replay_shuffled(read_table(spark, folder, name))
        for name in ("contract_trades", "spot_trades")
    )
    return replay(BasisAlertStream(Lake(spark)), *sources)
