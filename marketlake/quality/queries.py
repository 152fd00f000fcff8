"""Data quality audits and repairs over a snapshot. Queries that write take the lake directory as ``out_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.domain import TimeLike
from marketlake.functions.numbers import is_false_or_null
from marketlake.lake.layout import Lake, Run
from marketlake.plans.instruments import build_instruments
from marketlake.plans.units import explode_listed_days
from marketlake.quality import klines, trades
from marketlake.quality.ledger import compute_freshness, reconcile_ledger
from marketlake.quality.outliers import find_price_outliers
from marketlake.quality.silences import find_trading_pauses
from marketlake.schemas import INSTRUMENT_KEY, SERIES_KEY
from marketlake.session import run_concurrently
from marketlake.sources.snapshot import read_table, read_trades, resolve_as_of
from marketlake.sources.trades import is_usable, timed_trades


def kline_quality_audit(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine stored bars that fail validation and return one row per bar and violated rule."""
    lake, run = Lake(spark, out_dir), Run()
    lake.quarantine(
        "klines", klines.find_rule_violations(read_table(spark, folder, "klines")), run
    )
    return lake.quarantined("klines", run).select(*SERIES_KEY, "timestamp", "rule")


def kline_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ranges of missing bars within each stored series, as candidates for refetching."""
    return klines.find_gaps(read_table(spark, folder, "klines"))


def kline_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Return every stored series with its gaps forward-filled from the previous close."""
    return klines.fill_gaps(read_table(spark, folder, "klines"))


def kline_frequency_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each day's aggregated hourly bars with its downloaded daily bar."""
    return klines.reconcile_frequencies(read_table(spark, folder, "klines"))


def kline_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change feed between consecutive fetches of each symbol-month."""
    return klines.diff_fetches(read_table(spark, folder, "kline_pages"))


def trade_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count each symbol's stored trades by type of data quality issue."""
    return read_trades(spark, folder, view=trades.flaw_profile)


def trades_deduplicate(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return deduplicated contract trades. Rows that are unusable or have no id are quarantined."""
    lake = Lake(spark, out_dir)
    raw_trades = read_table(spark, folder, "contract_trades")
    schema = trades.CLEAN_TRADE_SCHEMA
    partition_columns = {"date": F.to_date("event_time")}
    clean_table = lake.table(
        "clean_trades",
        schema,
        partition_columns,
        by_symbol="symbol",
        order=["event_time"],
        market="contract",
        large_units=True,
    )
    invalid_trades = raw_trades.where(
        is_false_or_null(is_usable("contract") & F.isnotnull("trdmatchid"))
    )
    run_concurrently(
        spark,
        lambda: clean_table.replace(trades.deduplicate(raw_trades)),
        lambda: lake.quarantine(
            "contract_trades",
            invalid_trades,
            Run(),
            "no usable symbol, id, time, price or size",
        ),
    )
    return clean_table.read()


def spot_trade_id_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gaps in each spot symbol's trade id sequence, which indicate trades missing from the table."""
    return trades.find_id_gaps(read_table(spark, folder, "spot_trades"))


def archive_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid redeliveries of stored archives whose trades differ, with counts of added and removed lines."""
    return trades.find_restatements(read_table(spark, folder, "trade_archives"))


def trade_coverage_gaps(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2024, 2, 22),
    last_day: date = date(2024, 3, 6),
) -> DataFrame:
    """Return each symbol's ranges of listed days with no stored trades, and how many days were logged as empty."""
    catalog = build_instruments(
        read_table(spark, folder, "catalog_docs"), resolve_as_of(spark, folder)
    )
    expected_days = explode_listed_days(catalog, first_day, last_day)
    stored_trades = read_trades(
        spark, folder, view=timed_trades, first_day=first_day, last_day=last_day
    )
    return trades.find_coverage_gaps(
        expected_days, stored_trades, read_table(spark, folder, "ingest_ledger")
    )


def market_silences(spark: SparkSession, folder: str, min_s: int = 300) -> DataFrame:
    """Return market-wide trading pauses of at least ``min_s`` seconds, which suggest outages."""
    return find_trading_pauses(read_trades(spark, folder, view=timed_trades), min_s)


def trade_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return trades priced above twice or below half of their symbol's daily median."""
    return find_price_outliers(read_trades(spark, folder)).selectExpr(
        *INSTRUMENT_KEY,
        "event_time",
        "coalesce(trdmatchid, string(id)) AS trade_id",
        "price",
        "median_price",
    )


def trades_klines_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each symbol-day's stored trades with the exchange's daily bar."""
    return trades.reconcile_with_klines(
        read_trades(spark, folder), read_table(spark, folder, "klines")
    )


def lake_freshness(
    spark: SparkSession, folder: str, as_of: TimeLike | None = None
) -> DataFrame:
    """Return how many hours each instrument's stored trades, bars and funding rates lag the published history."""
    catalog = build_instruments(
        read_table(spark, folder, "catalog_docs"), resolve_as_of(spark, folder, as_of)
    )
    return compute_freshness(read_table(spark, folder, "ingest_ledger"), catalog)


def ledger_lake_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the units whose row counts in the ledger do not match the stored trades or bars."""
    stored_trades = read_trades(spark, folder, view=timed_trades)
    return reconcile_ledger(
        read_table(spark, folder, "ingest_ledger"),
        stored_trades,
        read_table(spark, folder, "klines"),
    )
