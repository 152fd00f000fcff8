"""Import already typed tables into a lake, for example when migrating from another layout."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numbers import is_false_or_null
from marketlake.functions.times import has_trade_time, parse_trade_time
from marketlake.lake.layout import Lake, Run
from marketlake.lake.ledger import to_ledger_entries, get_stored_units
from marketlake.operators.lookup import LookupTable
from marketlake.schemas import SYMBOL_DAY_KEY
from marketlake.session import materialize, run_concurrently


def import_trades(
    trades_by_market: Mapping[str, DataFrame], lake: Lake, run: Run
) -> None:
    """Store and log each market's raw trades, skipping symbol-days that are already stored.

    Rows without a symbol or a valid timestamp have no partition and are quarantined. Other invalid rows are kept.
    """
    stored = LookupTable(get_stored_units(lake.ledger(), "trades", SYMBOL_DAY_KEY))
    steps = (
        partial(_import_market_trades, raw_trades, market, stored, lake, run)
        for market, raw_trades in trades_by_market.items()
    )
    row_counts = reduce(DataFrame.unionByName, run_concurrently(lake.spark, *steps))
    outcomes = row_counts.selectExpr(
        "*", "date AS period_start", "'written' AS status", "string(NULL) AS error"
    )
    lake.log(to_ledger_entries(outcomes, "trades", run))


def _import_market_trades(
    raw_trades: DataFrame, market: str, stored: LookupTable, lake: Lake, run: Run
) -> DataFrame:
    has_partition_key = (F.col("symbol") != "") & has_trade_time(market)
    new_trades = (
        raw_trades.where(has_partition_key)
        .withColumns(
            {
                "asset_type": F.lit(market),
                "file_symbol": F.col("symbol"),
                "event_time": parse_trade_time(market),
            }
        )
        .withColumn("date", F.to_date("event_time"))
        .join(stored.side, SYMBOL_DAY_KEY, "left_anti")
    )
    row_counts = materialize(
        new_trades.groupBy(*SYMBOL_DAY_KEY).agg(F.count("*").alias("n_rows"))
    )
    run_concurrently(
        lake.spark,
        lambda: lake.trades(market).replace(
            new_trades, sizes=row_counts.withColumnRenamed("symbol", "file_symbol")
        ),
        lambda: lake.quarantine(
            f"{market}_trades",
            raw_trades.where(is_false_or_null(has_partition_key)),
            run,
            "no symbol or time",
        ),
    )
    return row_counts
