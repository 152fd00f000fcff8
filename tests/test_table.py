"""Tests for overwriting and merging partitions of a lake table."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlake.folders import glob_escape
from marketlake.lake import table as table_module
from marketlake.lake.table import Table, upsert_by_key
from marketlake.schemas import KLINES, SERIES_KEY
from tests.builders import bar, make_df
from tests.compare import get_file_mtimes, collect_sorted_rows
from tests.hostile import EDGE_CASE_SYMBOLS

UPSERT = upsert_by_key(*SERIES_KEY, "timestamp")


@pytest.fixture
def bars():
    return lambda *rows: make_df(rows, KLINES)


@pytest.fixture
def table(lake, bars) -> Table:
    klines_table = lake.klines()
    klines_table.replace(
        bars(
            bar("2024-01-02", 1.0),
            bar("2024-01-01", 2.0),
            bar("2024-02-01", 3.0),
            bar("2024-01-01", 4.0, "B"),
        )
    )
    return klines_table


def read_close_prices(table: Table) -> list[float]:
    return [close for (close,) in collect_sorted_rows(table.read(), "close")]


def test_writes_one_file_per_partition_directory(table):
    partition_dirs = sorted(
        str(path.parent.relative_to(table.root)) for path in get_file_mtimes(table.root)
    )
    prefix = "market=contract/dataset=klines/freq_code=D"
    partitions = [
        "month=2024-01/symbol_key=B",
        "month=2024-01/symbol_key=BTCUSDT",
        "month=2024-02/symbol_key=BTCUSDT",
    ]
    assert partition_dirs == [f"{prefix}/{partition}" for partition in partitions]


def test_rows_are_sorted_by_timestamp_with_constant_partition_columns(lake, bars):
    unsorted_df = bars(
        *(bar(f"2024-01-{day:02}", float(day)) for day in (9, 2, 30, 1, 17))
    )
    lake.klines().replace(
        unsorted_df.withColumns({"asset_type": F.lit("spot"), "freq": F.lit("1d")})
    )
    (path,) = get_file_mtimes(lake.root)
    assert pq.ParquetFile(path).read()["close"].to_pylist() == [1, 2, 9, 17, 30]


def test_read_prunes_partitions(table):
    january_df = table.read("month", month=["2024-01", "1999-01"], symbol_key=["B"])
    assert collect_sorted_rows(january_df, "month", "close") == [("2024-01", 4)]
    assert not any("2024-02" in path for path in january_df.inputFiles())
    assert table.read(month=[]).isEmpty()


def test_replace_leaves_other_partitions_untouched(table, bars):
    mtimes_before = get_file_mtimes(table.root)
    table.replace(bars(bar("2024-01-20", 9.0)))
    assert read_close_prices(table) == [3, 4, 9]
    assert len(mtimes_before.items() & get_file_mtimes(table.root).items()) == 2


def test_partition_can_be_truncated_and_repopulated(table, bars):
    table.replace(
        bars(),
        emptied=bars(bar("2024-01-15", 0.0), bar("2024-01-15", 0.0, "NEVERSTORED")),
    )
    assert read_close_prices(table) == [3, 4]
    assert sorted(
        pq.read_metadata(path).num_rows for path in get_file_mtimes(table.root)
    ) == [0, 1, 1]
    assert (
        table.spark.read.parquet(
            glob_escape(f"{table.root}/market=contract/dataset=klines")
        ).count()
        == 2
    )
    table.merge(bars(bar("2024-01-05", 7.0)), UPSERT)
    assert read_close_prices(table) == [3, 4, 7]


def test_edge_case_partition_values_round_trip(lake, bars):
    df = bars(
        *(
            bar("2024-01-01", 1.0, symbol, freq)
            for symbol in ("", *EDGE_CASE_SYMBOLS)
            for freq in ("1m", "1M", "1")
        )
    )
    lake.klines().replace(df)
    assert (
        collect_sorted_rows(lake.klines().read())
        == collect_sorted_rows(lake.klines().read_units(df))
        == collect_sorted_rows(df)
    )


@pytest.mark.parametrize("max_listed", [5000, 0])
def test_merge_preserves_unmatched_rows_in_affected_partitions(
    table, bars, monkeypatch, max_listed
):
    monkeypatch.setattr(table_module, "_MAX_LISTED_UNITS", max_listed)
    mtimes_before = get_file_mtimes(table.root)
    table.merge(bars(bar("2024-01-02", 8.0), bar("2024-01-03", 9.0)), UPSERT)
    assert read_close_prices(table) == [2, 3, 4, 8, 9]
    assert len(mtimes_before.items() & get_file_mtimes(table.root).items()) == 2


def test_merge_is_idempotent_per_commit_id(table, bars):
    for commit_id in ("first", "first", "second"):
        table.merge(
            bars(bar("2024-02-01", 0.0)),
            lambda existing_df, _: existing_df.withColumn("close", F.col("close") * 10),
            commit_id,
        )
    assert read_close_prices(table) == [1, 2, 4, 300]


def test_next_write_recovers_merge_interrupted_during_publish(table, bars, monkeypatch):
    def delete_partition_and_fail(self, df):
        for path in Path(self.root).glob(
            "**/month=2024-01/symbol_key=BTCUSDT/*.parquet"
        ):
            path.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_publish", delete_partition_and_fail)
        table.merge(bars(bar("2024-01-03", 9.0)), UPSERT)
    table.merge(bars(bar("2024-01-04", 10.0)), UPSERT)
    assert read_close_prices(table) == [1, 2, 3, 4, 9, 10]


def test_merge_into_new_partitions_skips_staging_and_is_idempotent_on_retry(
    table, bars, monkeypatch
):
    def publish_and_fail(self, df, original_publish=Table._publish):
        original_publish(self, df)
        raise InterruptedError

    def append_bar(close: float, commit_id: str) -> None:
        table.merge(
            bars(bar("2024-03-01", close)),
            lambda existing_df, new_df: existing_df.unionByName(new_df),
            commit_id,
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_publish", publish_and_fail)
        append_bar(9.0, "backfill")
    append_bar(9.0, "backfill")
    assert read_close_prices(table) == [1, 2, 3, 4, 9]
    assert not list(Path(table.root).glob("_commits/*/staged"))
    append_bar(10.0, "late")
    append_bar(9.0, "backfill")
    assert read_close_prices(table) == [1, 2, 3, 4, 9, 10]
