"""Directory layout of a lake.

market=spot/dataset=trades/date=2024-03-01/symbol_key=BTCUSDT/
market=spot/dataset=klines/freq_code=D/month=2024-03/symbol_key=BTCUSDT/
market=spot/dataset=klines/freq_code=D/month=2024-03/symbol_key=shared_7/
market=contract/dataset=funding_rates/symbol_key=BTCUSDT/
market=spot/dataset=catalog_docs/
ledger/data_type=trades/status=written/   outcome of every unit in every run
quarantine/<kind>/                        rejected input, with the reason
landing/<run>/                            raw responses
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake import schemas
from marketlake.domain import MARKETS, require_one_of
from marketlake.folders import Folder, glob_escape, read_matching
from marketlake.functions.text import digest_label, frequency_code
from marketlake.functions.times import format_month
from marketlake.lake.table import NO_CHECKSUM_OPTIONS, Table
from marketlake.session import prepare, run_concurrently, new_scratch_path

# For a symbol-day of trades, archive_id is the source download and first_day/last_day span the actual trade dates.
LEDGER_SCHEMA = f"{schemas.INGEST_LEDGER}, run_id string, archive_id bigint, first_day date, last_day date"


@dataclass(frozen=True)
class Run:
    """A single job execution, with its logical current time and an ID that tags its output."""

    as_of: datetime = field(default_factory=lambda: datetime.now(UTC))
    id: str = field(default_factory=lambda: uuid.uuid4().hex)


class Lake:
    """Access to the tables under ``root``, which defaults to a new folder in the shared checkpoint directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = prepare(spark)
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "lake")

    def table(
        self, name: str, schema: str, partition_columns: Mapping[str, Column], **options
    ) -> Table:
        """Return a table in this lake. See :class:`Table` for the options."""
        return Table(self.spark, self.root, name, schema, partition_columns, **options)

    def daily_table(
        self, name: str, market: str, schema: str, time_column: str = "date"
    ) -> Table:
        """Return a derived table partitioned by the date of ``time_column`` and sorted by symbol."""
        partition_columns = {"date": F.to_date(time_column)}
        return self.table(
            name,
            schema,
            partition_columns,
            order=["symbol", time_column],
            market=market,
            large_units=True,
        )

    def intraday_table(
        self, name: str, market: str, schema: str, time_column: str, hours: int
    ) -> Table:
        """Return a frequently updated derived table, partitioned by date and ``hours``-hour block of ``time_column``."""
        partition_columns = {
            "date": F.to_date(time_column),
            "from_hour": (F.hour(time_column) - F.hour(time_column) % hours).cast(
                "string"
            ),
        }
        return self.table(
            name,
            schema,
            partition_columns,
            order=["symbol", time_column],
            market=market,
            large_units=True,
        )

    def catalog(self) -> Table:
        """Return the table of catalog documents from each market's latest load."""
        return self.table("catalog_docs", schemas.CATALOG_DOCS, {}, large_units=True)

    def trades(self, market: str) -> Table:
        """Return a market's trades table, partitioned by the date and symbol of the source file."""
        require_one_of("market", market, MARKETS)
        schema = f"file_symbol string, date date, {schemas.TRADES[market]}, event_time timestamp"
        partition_columns = {"date": F.col("date")}
        return self.table(
            "trades",
            schema,
            partition_columns,
            by_symbol="file_symbol",
            order=["event_time"],
            market=market,
            large_units=True,
        )

    def trade_folders(self, market: str, first_day: date, last_day: date) -> set[str]:
        """Return the date partitions with trades in the range, using the ledger to find trades in another day's file."""
        stored_dates = self.trades(market).stored_folders("date")
        written_entries = self.ledger().where(
            f"data_type = 'trades' AND status = 'written' AND asset_type = '{market}'"
        )
        overlapping_entries = written_entries.where(
            (F.col("first_day") <= last_day) & (F.col("last_day") >= first_day)
        )
        overlapping_dates = (
            overlapping_entries.select(F.col("period_start").cast("string"))
            .distinct()
            .collect()
        )
        return {
            day for day in stored_dates if str(first_day) <= day <= str(last_day)
        } | {day for (day,) in overlapping_dates}

    def trade_files(self) -> DataFrame:
        """Return the time and size of every stored trade in both markets, keyed by its source file's symbol and date."""
        return reduce(
            DataFrame.unionByName,
            (
                self.trades(market)
                .read("market")
                .selectExpr(
                    "market AS asset_type",
                    "file_symbol AS symbol",
                    "date",
                    "event_time",
                    f"{size_column} AS size",
                )
                for market, size_column in schemas.SIZE_COLUMN.items()
            ),
        )

    def klines(self, name: str = "klines", schema: str = schemas.KLINES) -> Table:
        """Return the bars table for all markets, partitioned by frequency, start month and symbol, and sorted by time."""
        freq = F.col("freq")
        partition_columns = {
            "freq_code": F.coalesce(frequency_code(freq), digest_label(freq)),
            "month": format_month("timestamp"),
        }
        return self.table(
            name, schema, partition_columns, by_symbol="symbol", order=["timestamp"]
        )

    def funding(
        self, name: str = "funding_rates", schema: str = schemas.FUNDING_RATES
    ) -> Table:
        """Return the funding rates table, partitioned by contract symbol."""
        return self.table(
            name,
            schema,
            {},
            by_symbol="symbol",
            order=["timestamp"],
            market="contract",
            large_units=True,
        )

    def seed(self, *steps: Callable[[], None]) -> None:
        """Seed a new lake from existing data. Once all ``steps`` succeed in a single call, later calls are no-ops."""
        folder = Folder(self.spark, self.root)
        if not folder.has("_SEEDED"):
            run_concurrently(self.spark, *steps)
            folder.touch("_SEEDED")

    def ledger(self) -> DataFrame:
        """Return a snapshot of the ledger. Rows appended later are not visible in the returned DataFrame.

        Partitioning by data type and status lets planning prune the ``skipped`` entries of all earlier reruns.
        Unpartitioned ledger files are read as well.
        """
        folder = f"{self.root}/ledger"
        reader = self.spark.read.format("parquet")
        unpartitioned = read_matching(
            self.spark, reader, folder, "*.parquet", LEDGER_SCHEMA
        )
        partitioned = read_matching(
            self.spark,
            reader.option("basePath", folder),
            folder,
            "data_type=*",
            LEDGER_SCHEMA,
        )
        return unpartitioned.drop("_metadata").unionByName(
            partitioned.drop("_metadata")
        )

    def log(self, entries: DataFrame) -> None:
        """Append entries to the ledger, filling missing columns with null. Call only after the data is committed."""
        writer = entries.to(StructType.fromDDL(LEDGER_SCHEMA)).write.partitionBy(
            "data_type", "status"
        )
        writer.mode("append").options(**NO_CHECKSUM_OPTIONS).parquet(
            f"{self.root}/ledger"
        )

    def quarantine(
        self, kind: str, rows: DataFrame, run: Run, reason: str | None = None
    ) -> None:
        """Append rejected rows to the quarantine. Pass ``reason`` unless the rows already have that column."""
        audit_columns = {"run_id": F.lit(run.id)} | (
            {"reason": F.lit(reason)} if reason else {}
        )
        rows.withColumns(audit_columns).write.mode("append").parquet(
            f"{self.root}/quarantine/{kind}"
        )

    def quarantined(self, kind: str, run: Run | None = None) -> DataFrame:
        """Read the quarantined rows of ``kind``, optionally for one ``run``. A kind exists only after its first rows."""
        rows = self.spark.read.parquet(glob_escape(f"{self.root}/quarantine/{kind}"))
        return rows.where(F.col("run_id") == run.id).drop("run_id") if run else rows

    def landing(self, kind: str, run: Run) -> str:
        """Return a unique landing path for a run's raw responses of the given kind."""
        return f"{self.root}/landing/{run.id}/{kind}-{uuid.uuid4().hex[:8]}"
