"""Readers for the input tables of the named queries, from either a snapshot or a lake.

A snapshot is a single folder with one Parquet table for each kind of request, raw response and stored data. A lake,
as written by the ingestion jobs, contains the catalog, the ledger and the stored data.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake import schemas
from marketlake.domain import MARKETS, TimeLike, to_utc
from marketlake.folders import Folder
from marketlake.functions.times import has_trade_time
from marketlake.lake.layout import Lake
from marketlake.session import prepare
from marketlake.sources.trades import usable_trades

# When the snapshot was taken. Queries use this as their default as-of time.
SNAPSHOT_TIME = datetime(2024, 3, 15, 12, tzinfo=UTC)

TABLES = {
    "catalog_docs": schemas.CATALOG_DOCS,
    "load_requests": schemas.LOAD_REQUESTS,
    "trade_archives": schemas.TRADE_ARCHIVES,
    "kline_pages": schemas.KLINE_PAGES,
    "funding_exports": schemas.FUNDING_EXPORTS,
    "ingest_ledger": schemas.INGEST_LEDGER,
    "contract_trades": schemas.TRADES["contract"],
    "spot_trades": schemas.TRADES["spot"],
    "klines": schemas.KLINES,
    "funding_rates": schemas.FUNDING_RATES,
}
_MARKET_BY_TABLE = {f"{market}_trades": market for market in MARKETS}


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, or the matching table of the lake at ``folder``, with its fixed schema.

    Trades, bars and funding rates can be filtered to an inclusive date range. The filter is pushed down to the scan,
    and in a lake the partitions outside the range are pruned.
    """
    if _is_lake(spark, folder, name):
        df = _read_lake_table(Lake(spark, folder), name, first_day, last_day).select(
            StructType.fromDDL(TABLES[name]).names
        )
    else:
        df = (
            prepare(spark).read.schema(TABLES[name]).parquet(f"{folder}/{name}.parquet")
        )
    if name in _MARKET_BY_TABLE:
        return (
            df.where(has_trade_time(_MARKET_BY_TABLE[name], first_day, last_day))
            if first_day or last_day
            else df
        )
    if first_day:
        df = df.where(F.col("timestamp") >= to_utc(first_day))
    if last_day:
        df = df.where(F.col("timestamp") < to_utc(last_day) + timedelta(days=1))
    return df


def read_trades(
    spark: SparkSession,
    folder: str,
    *markets: str,
    view: Callable[[DataFrame, str], DataFrame] = usable_trades,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Read the stored trades of the given markets (both by default), normalized to a common schema."""
    raw_dfs = {
        market: read_table(spark, folder, f"{market}_trades", first_day, last_day)
        for market in markets or MARKETS
    }
    return reduce(
        DataFrame.unionByName, (view(df, market) for market, df in raw_dfs.items())
    )


def resolve_as_of(
    spark: SparkSession, folder: str, as_of: TimeLike | None = None
) -> datetime:
    """Return a query's as-of time: ``as_of`` if given, otherwise the lake's last load time or the snapshot time."""
    if as_of is None and _is_lake(spark, folder, "ingest_ledger"):
        (as_of,) = (
            Lake(spark, folder).ledger().agg(F.max("as_of").cast("string")).first()
        )
    return to_utc(as_of or SNAPSHOT_TIME)


def _is_lake(spark: SparkSession, folder: str, name: str) -> bool:
    root = Folder(spark, str(folder))
    return not root.has(f"{name}.parquet") and bool(root.glob("{ledger,market=*}"))


def _read_lake_table(
    lake: Lake, name: str, first_day: date | None, last_day: date | None
) -> DataFrame:
    has_date_filter = first_day or last_day
    start = first_day or date.min
    end = last_day or date.max
    if market := _MARKET_BY_TABLE.get(name):
        return lake.trades(market).read(
            **(
                {"date": lake.trade_folders(market, start, end)}
                if has_date_filter
                else {}
            )
        )
    if name == "klines":
        stored_months = lake.klines().stored_folders("month")
        return lake.klines().read(
            month=[
                month
                for month in stored_months
                if str(start)[:7] <= month <= str(end)[:7]
            ]
        )
    readers = {
        "funding_rates": lake.funding().read,
        "catalog_docs": lake.catalog().read,
        "ingest_ledger": lake.ledger,
    }
    if name not in readers:
        raise ValueError(f"a lake has no table {name}; this query needs a snapshot")
    return readers[name]()
