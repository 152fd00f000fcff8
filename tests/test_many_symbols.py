"""Test tables and loads with enough symbols to require shared partitions. All rows and payloads are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import date
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlake import Run, import_downloads, schemas
from marketlake.analytics.bar_upkeep import IncrementalBars
from marketlake.cli import discover_queries
from marketlake.folders import glob_escape
from marketlake.lake import table as table_module
from marketlake.lake.layout import Lake
from marketlake.lake.table import Table, upsert_by_key
from marketlake.sources.archives import read_landed_lines
from marketlake.sources.trades import usable_trades
from tests import builders
from tests.builders import at, bar, contract_trade, make_df, write_snapshot
from tests.compare import (
    assert_same_rows,
    get_file_mtimes,
    run_reference_query,
    collect_sorted_rows,
)

QUERIES = discover_queries()
SYMBOLS = [f"S{i:02}USDT" for i in range(40)]


def max_symbol_partitions(lake: Lake) -> int:
    """Return the maximum number of ``symbol_key`` partitions under any one parent directory."""
    return max(
        Counter(
            path.parent for path in Path(lake.root).glob("market=*/**/symbol_key=*")
        ).values()
    )


def daily_bars(symbols, close: float = 1.0, day: str = "2024-01-01"):
    return make_df([bar(day, close, symbol) for symbol in symbols], schemas.KLINES)


@pytest.fixture
def table(lake) -> Table:
    lake.klines().replace(daily_bars(SYMBOLS))
    return lake.klines()


@pytest.fixture
def traded(tmp_path) -> str:
    times = ["2024-02-29T23:59:30", "2024-03-01T00:00:10", "2024-03-01T00:03:00"]
    trades = [
        contract_trade(time, symbol, price)
        for symbol in SYMBOLS
        for time, price in zip(times, (2.0, 3.0, 1.0))
    ]
    return write_snapshot(tmp_path / "source", contract_trades=trades)


def test_bars_for_many_symbols_use_shared_partitions(spark, lake, traded):
    bars = QUERIES["bars_all_frequencies"](spark, traded, out_dir=lake.root)
    assert_same_rows(
        bars.toArrow(), run_reference_query("bars_all_frequencies", traded)
    )
    assert max_symbol_partitions(lake) == 8


def test_new_units_append_to_shared_partitions_without_rewriting_files(lake, table):
    mtimes_before = get_file_mtimes(lake.root)
    table.replace(daily_bars(["NEW", "shared_1"], 2.0))
    assert (
        mtimes_before.items() < get_file_mtimes(lake.root).items()
        and max_symbol_partitions(lake) == 8
    )
    assert collect_sorted_rows(
        table.read(symbol_key=["NEW", "S07USDT"]), "symbol", "close"
    ) == [("NEW", 2), ("S07USDT", 1)]
    assert table.read().count() == 42


def test_symbol_keeps_dedicated_partition_when_many_symbols_are_added(lake):
    table = lake.klines()
    table.replace(daily_bars(["OLD"]))
    table.replace(daily_bars(["OLD", *SYMBOLS], 2.0))
    table.replace(daily_bars(["OLD", "NEW"], 3.0))
    assert collect_sorted_rows(table.read().groupBy("close").count()) == [
        (2, 40),
        (3, 2),
    ]
    assert max_symbol_partitions(lake) == 9


def test_emptied_units_are_deleted_from_shared_partitions(spark, lake, table):
    table.replace(
        daily_bars(SYMBOLS[:1], 2.0, "2024-01-09"), emptied=daily_bars(SYMBOLS[2:])
    )
    parquet_df = spark.read.parquet(
        glob_escape(f"{lake.root}/market=contract/dataset=klines")
    )
    assert collect_sorted_rows(parquet_df, "symbol", "close") == [
        ("S00USDT", 2),
        ("S01USDT", 1),
    ]


@pytest.mark.parametrize("max_listed", [5000, 0])
def test_merge_only_affects_target_units_in_shared_partition(
    table, monkeypatch, max_listed
):
    monkeypatch.setattr(table_module, "_MAX_LISTED_UNITS", max_listed)
    table.merge(
        daily_bars(SYMBOLS[:1]),
        lambda stored_df, _: stored_df.withColumn("close", F.col("close") * 10),
    )
    assert collect_sorted_rows(table.read(), "symbol", "close") == list(
        zip(SYMBOLS, [10] + [1] * 39)
    )


def test_interrupted_shared_partition_swap_loses_no_data(lake, table, monkeypatch):
    def delete_partition_and_raise(self, partitions_df):
        for path in get_file_mtimes(
            lake.root,
            f"market=*/**/symbol_key={partitions_df.first().symbol_key}/*.parquet",
        ):
            path.unlink()
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Table, "_publish", delete_partition_and_raise)
        table.replace(daily_bars(SYMBOLS[:1], 2.0))
    table.merge(daily_bars(SYMBOLS[1:2], 3.0), upsert_by_key("symbol", "timestamp"))
    assert collect_sorted_rows(table.read(), "symbol", "close") == list(
        zip(SYMBOLS, [2, 3] + [1] * 38)
    )


def spot_catalog() -> list[tuple]:
    listings = (
        builders.listing(symbol, "spot", "2024-01-01T00:00:00Z") for symbol in SYMBOLS
    )
    return [(1, "spot", builders.catalog("spot", *listings))]


@pytest.fixture
def refetched(tmp_path) -> str:
    """Write a snapshot where all symbols lack the 2 January bar and every second symbol has a refetch containing it."""
    payload = builders.page_payload(
        *(builders.record(f"2024-01-0{day}") for day in (1, 2, 3))
    )
    return write_snapshot(
        tmp_path / "source",
        catalog_docs=spot_catalog(),
        klines=[
            bar(f"2024-01-0{day}", 5.0, symbol, market="spot")
            for symbol in SYMBOLS
            for day in (3, 1)
        ],
        kline_pages=[
            ("spot", symbol, "1d", date(2024, 1, 1), at("2024-02-02"), 0, payload)
            for symbol in SYMBOLS[::2]
        ],
    )


def test_import_downloads_writes_many_files_to_shared_partitions(lake, tmp_path):
    day_dir = tmp_path / "downloads" / "spot" / "trades" / "2024-01-01"
    day_dir.mkdir(parents=True)
    for trade_id, symbol in enumerate([*SYMBOLS, ".HIDDEN", "_HIDDEN"]):
        pd.DataFrame({"id": [trade_id], "timestamp": 1704067200000}).to_parquet(
            day_dir / f"{symbol}2024-01-01.parquet"
        )
    (day_dir / "NOBYTES2024-01-01.parquet").touch()
    assert (
        collect_sorted_rows(
            import_downloads(str(tmp_path / "downloads"), lake, Run()), "status"
        )
        == [("written",)] * 40
    )
    assert collect_sorted_rows(lake.trades("spot").read(), "id", "symbol") == list(
        enumerate(SYMBOLS)
    )
    assert max_symbol_partitions(lake) == 8
    with pytest.raises(FileNotFoundError):
        import_downloads(str(tmp_path / "nowhere"), lake, Run())


def test_repair_backfills_gaps_in_shared_partitions_and_preserves_other_symbols(
    spark, lake, refetched
):
    report = QUERIES["kline_repair_run"](spark, refetched, out_dir=lake.root)
    assert_same_rows(
        report.toArrow(), run_reference_query("kline_repair_run", refetched)
    )
    assert collect_sorted_rows(lake.klines().read().groupBy("symbol").count()) == list(
        zip(SYMBOLS, [3, 2] * 20)
    )
    assert max_symbol_partitions(lake) == 8


def test_row_numbers_start_at_zero_for_each_unit_in_shared_file(spark, lake, refetched):
    stored_df = QUERIES["klines_sorted_write"](spark, refetched, lake.root)
    expected = [
        (symbol, *row_no_and_day)
        for symbol in SYMBOLS
        for row_no_and_day in [(0, 1), (1, 3)]
    ]
    assert (
        collect_sorted_rows(stored_df, "symbol", "row_no", "day(timestamp)") == expected
    )
    assert len(get_file_mtimes(lake.root)) == 8


def test_trade_import_uses_shared_partitions_and_is_idempotent(spark, lake, traded):
    summary = QUERIES["trades_lake_write"](spark, traded, lake.root)
    assert_same_rows(
        summary.toArrow(), run_reference_query("trades_lake_write", traded)
    )
    mtimes_before = get_file_mtimes(lake.root)
    QUERIES["trades_lake_write"](spark, traded, lake.root)
    assert (get_file_mtimes(lake.root), max_symbol_partitions(lake)) == (
        mtimes_before,
        8,
    )


def test_deduplicated_trades_use_shared_partitions(spark, lake, traded):
    deduplicated_df = QUERIES["trades_deduplicate"](spark, traded, lake.root)
    assert_same_rows(
        deduplicated_df.toArrow(), run_reference_query("trades_deduplicate", traded)
    )
    assert max_symbol_partitions(lake) == 8


def test_late_trade_rewrites_only_one_shared_file(lake):
    def make_trades(symbols, price: float):
        raw_df = make_df(
            [contract_trade("2024-03-01", symbol, price) for symbol in symbols],
            schemas.TRADES["contract"],
        )
        return usable_trades(raw_df, "contract")

    bars = IncrementalBars(lake, ["1d"])
    bars.build(make_trades(SYMBOLS, 1.0))
    mtimes_before = get_file_mtimes(lake.root)
    bars.add(make_trades(SYMBOLS[:1], 4.0), F.lit("late"))
    assert collect_sorted_rows(bars.read(), "high", "change") == [
        (1, "unchanged")
    ] * 39 + [(4, "updated")]
    assert (
        len(mtimes_before.items() - get_file_mtimes(lake.root).items()),
        max_symbol_partitions(lake),
    ) == (1, 8)


def write_archive_snapshot(snapshot_dir: Path, *days: str) -> str:
    """Write a snapshot with one spot trade per symbol and day."""
    files = {
        f"{symbol}_{day}.csv.gz": f"{builders.SPOT_HEADER}\n1,{builders.epoch_millis(day)},100.0,2.0,buy"
        for day in days
        for symbol in SYMBOLS
    }
    archives = [
        (archive_id, "spot", name, at("2024-03-01"), 200, files[name])
        for archive_id, name in enumerate(files)
    ]
    return write_snapshot(
        snapshot_dir, catalog_docs=spot_catalog(), trade_archives=archives
    )


def test_small_archives_are_packed_into_few_input_partitions(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    day_dir = tmp_path / "asset_type=spot" / "date=2024-01-01"
    day_dir.mkdir(parents=True)
    for i in range(100 * n_cores):
        (day_dir / f"{i}.csv").write_text("line")
    assert (
        read_landed_lines(spark, str(tmp_path))
        .select(F.spark_partition_id())
        .distinct()
        .count()
        <= n_cores
    )


def test_funding_rates_use_shared_partitions_and_upsert_per_symbol(lake):
    def make_rates(symbols, rate: float):
        return make_df(
            [(at("2024-01-01"), symbol, rate, at("2024-02-01")) for symbol in symbols],
            schemas.FUNDING_RATES,
        )

    lake.funding().merge(make_rates(SYMBOLS, 0.1), upsert_by_key("symbol", "timestamp"))
    lake.funding().merge(
        make_rates(SYMBOLS[:1], 0.2), upsert_by_key("symbol", "timestamp")
    )
    assert collect_sorted_rows(lake.funding().read(), "symbol", "fundingrate") == list(
        zip(SYMBOLS, [0.2] + [0.1] * 39)
    )
    assert max_symbol_partitions(lake) == 8


def test_emptying_unit_skips_scan_when_its_partition_receives_other_rows(
    table, monkeypatch
):
    monkeypatch.setattr(
        Table, "_scan_units", lambda *_: pytest.fail("the stored rows were searched")
    )
    table.replace(daily_bars(SYMBOLS[2:], 2.0), emptied=daily_bars(SYMBOLS[:1]))
    assert collect_sorted_rows(table.read(), "symbol", "close") == list(
        zip(SYMBOLS[1:], [1] + [2] * 38)
    )
