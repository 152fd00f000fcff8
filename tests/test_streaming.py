"""Test streaming jobs with late, redelivered and interrupted batches of synthetic trades and pages."""

from __future__ import annotations

import gzip
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marketlake import Run, schemas
from marketlake.sources.archives import read_mirror_stream
from marketlake.sources.snapshot import read_table
from marketlake.streaming import markets
from marketlake.streaming.job import StreamJob
from marketlake.streaming.loads import (
    ArchiveMirrorStream,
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
from marketlake.streaming.replay import replay, replay_shuffled
from tests.builders import (
    SPOT_HEADER,
    at,
    contract_trade,
    make_df,
    epoch_millis,
    page_payload,
    record,
)
from tests.compare import (
    assert_same_rows,
    get_file_mtimes,
    run_reference_query,
    collect_sorted_rows,
)

CONTRACT = schemas.TRADES["contract"]
SPOT = schemas.TRADES["spot"]


def process_batch_twice(job: StreamJob, *inputs: tuple[list, str]) -> None:
    """Apply the same micro-batch twice, as Spark does when a query stops before committing its checkpoint."""
    batch = job.select(*(make_df(*rows_and_schema) for rows_and_schema in inputs))
    run = Run()
    job.apply(batch, run)
    job.apply(batch, run)


def spot_trade(trade_id: int, time: str, price: float) -> tuple:
    return trade_id, epoch_millis(time), price, 1.0, "buy", "BTCUSDT"


def test_late_trade_updates_bar_and_duplicate_is_ignored(lake):
    job = MinuteBarStream(lake)
    duplicate_trade = spot_trade(2, "2024-01-01T00:00:00", 102.0)
    process_batch_twice(
        job,
        ([duplicate_trade, duplicate_trade, spot_trade(9, "2024-03-01", 5.0)], SPOT),
    )
    march_mtimes = get_file_mtimes(lake.root, "market=*/*/date=2024-03-01/**/*.parquet")
    process_batch_twice(
        job, ([duplicate_trade, spot_trade(1, "2024-01-01T00:00:00", 100.0)], SPOT)
    )
    assert collect_sorted_rows(job.read(), "open", "close", "n_trades") == [
        (5, 5, 1),
        (100, 102, 2),
    ]
    assert march_mtimes and march_mtimes.items() <= get_file_mtimes(lake.root).items()


def test_late_trade_merges_sessions_across_midnight(lake):
    job = TradeSessionStream(lake)
    process_batch_twice(
        job,
        (
            [
                contract_trade(time, "A", 1.0)
                for time in ("2024-01-01T23:58:30", "2024-01-02T00:00:30")
            ],
            CONTRACT,
        ),
    )
    assert job.read().count() == 2
    process_batch_twice(
        job, ([contract_trade("2024-01-01T23:59:30", "A", 3.0)], CONTRACT)
    )
    assert collect_sorted_rows(job.read()) == [
        ("A", at("2024-01-01T23:58:30"), at("2024-01-02T00:00:30"), 3, 3, 1, 3)
    ]


def test_late_trades_merge_into_sessions_spanning_partitions(lake):
    def process_trades(minutes) -> None:
        trades = [
            contract_trade(at("2024-01-01").timestamp() + 60 * minute, "A", 1.0)
            for minute in minutes
        ]
        job.apply(job.select(make_df(trades, CONTRACT)), Run())

    job = TradeSessionStream(lake)
    process_trades([100, *range(102, 3000), 3100])
    process_trades([101, 1800.5])
    assert collect_sorted_rows(job.read(), "string(session_start)", "n_trades") == [
        ("2024-01-01 01:40:00", 2901),
        ("2024-01-03 03:40:00", 1),
    ]
    assert (
        sum(pq.read_metadata(path).num_rows for path in get_file_mtimes(lake.root)) == 2
    )


def test_late_trade_rewrites_only_affected_file_and_partition_count_is_bounded(
    lake, monkeypatch
):
    monkeypatch.setattr(markets, "_COUNTED_SLOTS", 1)
    job = MinuteBarStream(lake)
    hourly_trades = [
        spot_trade(hour, f"2024-01-01T{hour:02}:30:00", 1.0) for hour in range(24)
    ]
    process_batch_twice(job, (hourly_trades, SPOT))
    mtimes_before = get_file_mtimes(lake.root, "*/dataset=minute_bars/**/*.parquet")
    process_batch_twice(
        job, ([hourly_trades[20], spot_trade(99, "2024-01-01T09:00:00", 2.0)], SPOT)
    )
    assert (
        len(mtimes_before),
        len(mtimes_before.items() & get_file_mtimes(lake.root).items()),
    ) == (6, 5)
    assert (
        job.read().count(),
        job.counted.read().count(),
        job.counted.stored_folders("slot"),
    ) == (25, 25, {"0"})


def test_stream_fails_after_checkpoint_reset(spark, lake, tmp_path):
    input_dir = str(tmp_path / "inbox")
    make_df([contract_trade("2024-01-01T10:00:00", "A", 5.0)], CONTRACT).write.parquet(
        input_dir
    )
    stream_df = spark.readStream.schema(CONTRACT).parquet(input_dir)
    RollingTickerStream(lake).start(stream_df).awaitTermination()
    Path(lake.root, "_progress").rename(tmp_path / "saved progress")
    with pytest.raises(StreamingQueryException, match="saved progress"):
        RollingTickerStream(lake).start(stream_df).awaitTermination()


def test_late_trades_raise_and_retract_an_alert(lake):
    job = BasisAlertStream(lake)
    minute = "2024-01-01T10:00:00"
    process_batch_twice(
        job,
        ([contract_trade(minute, "BTCUSDT", 101.0)], CONTRACT),
        ([spot_trade(1, minute, 100.0)], SPOT),
    )
    assert collect_sorted_rows(job.read(), "ratio", "n_contract", "n_spot") == [
        (1.01, 1, 1)
    ]
    process_batch_twice(job, ([], CONTRACT), ([spot_trade(2, minute, 102.0)], SPOT))
    assert job.read().isEmpty()


def test_empty_fetch_clears_month_and_stale_fetch_is_ignored(lake):
    job = KlineFetchStream(lake)
    for day, records, n_bars in [
        (10, [record("2024-01-01")], 1),
        (20, [], 0),
        (15, [record("2024-01-02")], 0),
    ]:
        page = (
            "spot",
            "A",
            "1d",
            date(2024, 1, 1),
            at(f"2024-01-{day}"),
            0,
            page_payload(*records),
        )
        process_batch_twice(job, ([page], schemas.KLINE_PAGES))
        assert job.read().count() == n_bars
    assert collect_sorted_rows(lake.ledger(), "day(as_of)", "status") == [
        (10, "written"),
        (20, "empty"),
    ]


def test_keeps_first_valid_archive_per_day(lake):
    job = TradeArchiveStream(lake)
    for archive_id, csv_body in enumerate(
        ["1,1", "1,1704067200000,1,2,buy", "1,1704067200000,1,99,buy"]
    ):
        archive = (
            archive_id,
            "spot",
            "A_2024-01-01.csv.gz",
            at("2024-03-01"),
            200,
            f"{SPOT_HEADER}\n{csv_body}",
        )
        process_batch_twice(job, ([archive], schemas.TRADE_ARCHIVES))
    assert collect_sorted_rows(
        job.read(), "symbol", "archive_id", "n_rows", "volume"
    ) == [("A", 1, 1, 2)]
    assert set(
        collect_sorted_rows(lake.quarantined("trade_archives"), "archive_id")
    ) == {(0,)}


def test_new_mirror_files_are_loaded_incrementally(spark, lake, tmp_path):
    job = ArchiveMirrorStream(lake)
    archive_dir = tmp_path / "mirror" / "spot" / "today"
    archive_dir.mkdir(parents=True)
    trade = "1,1704067200000,1,2,buy"
    file_batches = [
        {"A_": [trade, trade], "Ü +%B_": [trade], "C_": ["cut"]},
        {"A": [trade], "C": []},
    ]
    for files in file_batches:
        for prefix, lines in files.items():
            text = "\r\n".join([SPOT_HEADER, *lines])
            (archive_dir / f"{prefix}2024-01-01.csv.gz").write_bytes(
                gzip.compress(text.encode())
            )
        job.start(
            read_mirror_stream(spark, str(tmp_path / "mirror"))
        ).awaitTermination()
    assert collect_sorted_rows(job.read(), "symbol", "n_rows", "volume") == [
        ("A", 2, 4),
        ("C", 0, None),
        ("Ü +%B", 1, 2),
    ]


def test_batch_is_counted_exactly_once_when_stream_fails_after_write(
    spark, lake, tmp_path
):
    class FailsAfterWriting(RollingTickerStream):
        def apply(self, batch, run):
            super().apply(batch, run)
            raise InterruptedError

    input_dir = str(tmp_path / "inbox")
    make_df([contract_trade("2024-01-01T10:00:00", "A", 5.0)], CONTRACT).write.parquet(
        input_dir
    )
    stream_df = spark.readStream.schema(CONTRACT).parquet(input_dir)
    with pytest.raises(StreamingQueryException):
        FailsAfterWriting(lake).start(stream_df).awaitTermination()
    RollingTickerStream(lake).start(stream_df).awaitTermination()
    window_summary = collect_sorted_rows(
        RollingTickerStream(lake).read(),
        "min(window_end)",
        "max(window_end)",
        "sum(n_trades)",
    )
    assert window_summary == [(at("2024-01-01T11:00"), at("2024-01-02T10:00"), 24)]


@pytest.mark.parametrize("deliveries", [1, 5])
def test_funding_upsert_is_independent_of_batch_boundaries(
    spark, hostile, lake, deliveries
):
    recording = replay_shuffled(
        read_table(spark, hostile, "funding_rates"), deliveries=deliveries
    )
    merged_df = replay(FundingRateStream(lake), recording)
    assert_same_rows(
        merged_df.toArrow(), run_reference_query("stream_funding_upsert", hostile)
    )
    null_key_df = recording.rows.where("symbol IS NULL OR timestamp IS NULL")
    assert lake.quarantined("funding_rates").count() == null_key_df.count()
