"""Ingestion jobs that replay a snapshot's recorded responses and write to the lake at ``out_dir``.

A new lake is seeded with the state of the snapshot's earlier runs: its ledger and, if the job depends on
them, its bars or funding rates. Calling a job again with the same ``out_dir`` is a rerun.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.domain import FREQUENCIES, MARKETS, TimeLike, to_utc
from marketlake.ingest.repair import repair_klines
from marketlake.lake.layout import Lake, Run
from marketlake.lake.ledger import IS_STORED_SQL, get_ledger_entries
from marketlake.schemas import INSTRUMENT_KEY, SERIES_KEY, SYMBOL_DAY_KEY, TRADE_FIELDS
from marketlake.session import materialize, new_scratch_path
from marketlake.sources.feeds import RecordedFeed, StoredBarsFeed
from marketlake.sources.paging import PAGED_SCHEMA
from marketlake.sources.settlements import current_rates
from marketlake.sources.snapshot import SNAPSHOT_TIME, read_table

TRADES_START = date(2024, 2, 22)
KLINES_START = date(2023, 12, 1)

_OUTCOME_COLUMNS = ("period_start", "status", "n_rows", "as_of", "error")


def _open_or_seed_lake(
    spark: SparkSession,
    folder: str,
    out_dir: str | None,
    *seed_steps: Callable[[Lake], None],
) -> Lake:
    lake = Lake(spark, out_dir)
    lake.seed(
        partial(lake.log, read_table(spark, folder, "ingest_ledger")),
        *(partial(step, lake) for step in seed_steps),
    )
    return lake


def _open_lake_with_klines(
    spark: SparkSession, folder: str, out_dir: str | None
) -> Lake:
    klines = read_table(spark, folder, "klines")
    return _open_or_seed_lake(
        spark, folder, out_dir, lambda lake: lake.klines().replace(klines)
    )


def kline_repair_run(
    spark: SparkSession,
    folder: str,
    as_of: TimeLike = SNAPSHOT_TIME,
    out_dir: str | None = None,
) -> DataFrame:
    """Refetch months with gaps or invalid bars, and overwrite them if that reduces defects without losing valid bars."""
    return repair_klines(
        RecordedFeed(spark, folder),
        _open_lake_with_klines(spark, folder, out_dir),
        Run(to_utc(as_of)),
    )
