"""Streaming ingestion of trade archives, kline fetches and funding rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.domain import FREQUENCIES, MARKETS
from marketlake.ingest.klines import store_fetches
from marketlake.ingest.trades import store_archives
from marketlake.lake.layout import Run
from marketlake.lake.ledger import (
    IS_STORED_SQL,
    to_ledger_entries,
    get_ledger_entries,
    get_stored_units,
)
from marketlake.lake.table import Table
from marketlake.schemas import SYMBOL_DAY_KEY
from marketlake.session import run_concurrently
from marketlake.sources.archives import (
    explode_body_lines,
    is_delivered,
    get_mirror_attempts,
    with_line_numbers,
    with_symbol_day,
)
from marketlake.sources.settlements import IS_SETTLEMENT
from marketlake.streaming.job import StreamJob


class TradeArchiveStream(StreamJob):
    """Stores the first valid archive of each symbol-day. The ledger tracks which days are already stored."""

    name = "trade_archives"

    def apply(self, batch_df: DataFrame, run: Run) -> None:
        archives, lines = self.unpack(batch_df)
        has_valid_key = F.col("asset_type").isin(*MARKETS) & (F.col("symbol") != "")
        attempts = with_symbol_day(archives).withColumn(
            "symbol", F.when(has_valid_key, F.col("symbol"))
        )
        stored_days = get_stored_units(self.lake.ledger(), "trades", SYMBOL_DAY_KEY)
        outcomes = store_archives(
            attempts, lambda: lines, self.lake, run, except_days=stored_days
        )
        self.lake.log(
            to_ledger_entries(
                outcomes.withColumnRenamed("date", "period_start"), "trades", run
            )
        )

    def unpack(self, batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return one row per archive in the batch, and the lines of the successfully downloaded (``landed``) ones."""
        archives = batch_df.select(
            "asset_type",
            "file_name",
            "archive_id",
            "http_status",
            is_delivered().alias("landed"),
        )
        # Bodies are split exactly, so no trailing CR has been stripped from any line.
        return archives.withColumn("ends_in_cr", F.lit(False)), explode_body_lines(
            batch_df
        )

    def read(self) -> DataFrame:
        """Return each stored symbol-day with its source archive and summary statistics of its trades."""
        trade_stats = (
            self.lake.trade_files()
            .groupBy(*SYMBOL_DAY_KEY)
            .agg(
                F.count("*").alias("n_rows"),
                F.sum("size").alias("volume"),
                F.min("event_time").alias("first_time"),
                F.max("event_time").alias("last_time"),
            )
        )
        entries = (
            get_ledger_entries(self.lake.ledger(), "trades")
            .where(IS_STORED_SQL)
            .select(*SYMBOL_DAY_KEY, "archive_id")
        )
        return entries.join(trade_stats, SYMBOL_DAY_KEY, "left").fillna({"n_rows": 0})


class ArchiveMirrorStream(TradeArchiveStream):
    """A :class:`TradeArchiveStream` for gzip files in a mirror folder, as read by :func:`read_mirror_stream`."""

    name = "archive_mirror"

    def unpack(self, batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return get_mirror_attempts(batch_df), with_line_numbers(batch_df)


class KlineFetchStream(StreamJob):
    """Stores the latest valid fetch of each symbol-month. All pages of a fetch must arrive in the same micro-batch.

    Ledger entries use fetch time rather than arrival time, so a late-arriving older fetch never overwrites newer data.
    """

    name = "kline_fetches"

    @property
    def table(self) -> Table:
        return self.lake.klines(schema=f"{schemas.KLINES}, as_of timestamp")

    def select(self, pages: DataFrame) -> DataFrame:
        return pages.where(
            F.col("freq").isin(*FREQUENCIES) & (F.dayofmonth("period_start") == 1)
        )

    def apply(self, batch_df: DataFrame, run: Run) -> None:
        outcomes = store_fetches(batch_df, self.table, self.lake, run)
        self.lake.log(to_ledger_entries(outcomes, "klines", run, F.col("fetched_at")))

    def read(self) -> DataFrame:
        return self.table.read()


class FundingRateStream(StreamJob):
    """Upserts the most recently exported rate for each settlement and tracks whether it was ever revised."""

    name = "funding_settlements"

    @property
    def table(self) -> Table:
        history_schema = (
            "first_as_of timestamp, lowest_rate double, highest_rate double"
        )
        return self.lake.funding(
            self.name, f"{schemas.FUNDING_RATES}, {history_schema}"
        )

    def apply(self, batch_df: DataFrame, run: Run) -> None:
        updates = batch_df.where(IS_SETTLEMENT).selectExpr(
            "*",
            "as_of AS first_as_of",
            "fundingrate AS lowest_rate",
            "fundingrate AS highest_rate",
        )
        missing_key_df = batch_df.where(f"NOT ({IS_SETTLEMENT})")
        run_concurrently(
            self.lake.spark,
            lambda: self.table.merge(updates, self._combine, run.id),
            lambda: self.lake.quarantine(
                "funding_rates", missing_key_df, run, "no symbol or time"
            ),
        )

    @staticmethod
    def _combine(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return (
            existing.unionByName(updates)
            .groupBy("symbol", "timestamp")
            .agg(
                F.max(F.struct("as_of", "fundingrate")).alias("winner"),
                F.min("first_as_of").alias("first_as_of"),
                F.min("lowest_rate").alias("lowest_rate"),
                F.max("highest_rate").alias("highest_rate"),
            )
            .select("*", "winner.*")
        )

    def read(self) -> DataFrame:
        revised_expr = "(lowest_rate < highest_rate) IS TRUE AS revised"
        return self.table.read().selectExpr(
            "symbol", "timestamp", "fundingrate", "as_of", "first_as_of", revised_expr
        )
