"""Jobs that write a snapshot's tables to the lake at ``out_dir`` and report on its ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.domain import FREQUENCIES, MARKETS
from marketlake.lake.imports import import_trades
from marketlake.lake.layout import Lake, Run
from marketlake.lake.ledger import get_current_state, build_status_report
from marketlake.lake.range_reads import summarise_windows, drop_bars_in_empty_months
from marketlake.operators.lookup import LookupTable
from marketlake.schemas import ID_COLUMN, SERIES_KEY, SYMBOL_DAY_KEY
from marketlake.sources.snapshot import read_table


def trades_lake_write(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Write both markets' trades partitioned by date and symbol, then read them back and summarise each symbol-day."""
    lake = Lake(spark, out_dir)
    import_trades(
        {market: read_table(spark, folder, f"{market}_trades") for market in MARKETS},
        lake,
        Run(),
    )

    def summarise_market(market: str) -> DataFrame:
        stored = lake.trades(market).read().withColumn("asset_type", F.lit(market))
        return stored.groupBy(*SYMBOL_DAY_KEY).agg(
            F.count("*").alias("n_rows"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.count_distinct(ID_COLUMN[market]).alias("n_ids"),
        )

    return summarise_market("contract").unionByName(summarise_market("spot"))


def klines_sorted_write(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Write time-sorted bars by frequency, month and symbol. ``row_no`` is each bar's stored position in its unit."""
    table = Lake(spark, out_dir).klines()
    klines = read_table(spark, folder, "klines")
    table.replace(
        klines.where(F.col("freq").isin(*FREQUENCIES)).where(
            "asset_type <> '' AND symbol <> ''"
        )
    )
    stored = table.read(
        "month",
        F.expr("coalesce(month, '') AS period"),
        F.expr("_metadata.row_index AS place"),
    )
    unit_key = [*SERIES_KEY, "period"]
    unit_offsets = LookupTable(
        stored.groupBy(unit_key).agg(F.min("place").alias("unit_start"))
    )
    numbered = stored.join(unit_offsets.side, unit_key).withColumn(
        "row_no", F.expr("place - unit_start")
    )
    return numbered.select(*SERIES_KEY, "timestamp", "month", "row_no", "close")


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored, skipped, missing and failed units of earlier runs, per symbol and data type."""
    return build_status_report(read_table(spark, folder, "ingest_ledger"))


def ledger_compaction(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Write the current state of every unit to a separate table and return it. The ledger is not modified."""
    state = get_current_state(read_table(spark, folder, "ingest_ledger"))
    sort_columns = ["data_type", "symbol", "period_start"]
    table = Lake(spark, out_dir).table(
        "ledger_state", state.schema.toDDL(), {}, order=sort_columns, large_units=True
    )
    table.replace(state)
    return table.read()
