"""Tests for lake repairs, audits, imports and queries, using synthetic data and hand-computed expected rows."""

from __future__ import annotations

import os
from datetime import date, timedelta

import pandas as pd
import pytest
from marketlake.analytics import queries as analytics
from marketlake.cli import main
from marketlake.ingest.queries import kline_repair_run
from marketlake.quality.queries import archive_restatements, lake_freshness
from marketlake.sources.snapshot import read_table
from tests.builders import (
    CONTRACT_HEADER,
    SPOT_HEADER,
    at,
    bar,
    catalog,
    listing,
    page_payload,
    record,
    write_snapshot,
)
from tests.compare import collect_sorted_rows

JANUARY = date(2024, 1, 1)
CONTRACT_CATALOG_DOCS = [
    (
        1,
        "contract",
        catalog(
            "contract", listing("BTCUSDT", "perpetual", until="2030-01-01T00:00:00Z")
        ),
    )
]


def test_repair_only_writes_fetches_that_fill_gaps_without_data_loss(
    spark, lake, tmp_path
):
    def january_dates_except(*excluded_days: int) -> list[str]:
        return [f"2024-01-{day:02}" for day in range(1, 32) if day not in excluded_days]

    fetched_dates_by_symbol = {
        "EMPTY": [],
        "PART": january_dates_except(9),
        "SAME": january_dates_except(9, 20),
        "SHORT": ["2024-01-01", "2024-01-09"],
        "WHOLE": january_dates_except(),
    }
    snapshot_dir = write_snapshot(
        tmp_path / "source",
        klines=[
            bar(day, 5.0, symbol, market="spot")
            for symbol in fetched_dates_by_symbol
            for day in january_dates_except(9, 20)
        ],
        kline_pages=[
            (
                "spot",
                symbol,
                "1d",
                JANUARY,
                at("2024-02-02"),
                0,
                page_payload(*map(record, dates)),
            )
            for symbol, dates in fetched_dates_by_symbol.items()
        ],
    )
    report_df = kline_repair_run(spark, snapshot_dir, out_dir=lake.root)
    assert collect_sorted_rows(
        report_df, "symbol", "status", "damage_before", "damage_after"
    ) == [
        ("EMPTY", "failed", 2, 2),
        ("PART", "written", 2, 1),
        ("SAME", "failed", 2, 2),
        ("SHORT", "failed", 2, 2),
        ("WHOLE", "written", 2, 0),
    ]
    assert [
        n
        for _, n in collect_sorted_rows(lake.klines().read().groupBy("symbol").count())
    ] == [29, 30, 29, 29, 31]
    rerun_report_df = kline_repair_run(spark, snapshot_dir, out_dir=lake.root)
    assert collect_sorted_rows(rerun_report_df, "symbol") == [
        ("EMPTY",),
        ("PART",),
        ("SAME",),
        ("SHORT",),
    ]


def test_restatements_ignore_malformed_archives(spark, tmp_path):
    buy_line = "1,1704067200000,1,2,buy"
    sell_line = "2,1704067200001,1,2,sell"
    deliveries = [
        ("A", [buy_line, "cut"]),
        ("A", [buy_line, sell_line]),
        ("B", ["cut"]),
        ("B", [buy_line]),
        ("B", [sell_line, "cut"]),
        ("B", [sell_line] * 2),
    ]
    archives = [
        (
            archive_id,
            "spot",
            f"{symbol}_2024-01-01.csv.gz",
            at("2024-03-01"),
            200,
            "\n".join([SPOT_HEADER, *lines]),
        )
        for archive_id, (symbol, lines) in enumerate(deliveries)
    ]
    restatements_df = archive_restatements(
        spark, write_snapshot(tmp_path, trade_archives=archives)
    )
    assert collect_sorted_rows(restatements_df) == [("spot", "B", JANUARY, 3, 5, 2, 1)]


def test_freshness_lag_is_highest_for_instruments_with_no_ingest_attempts(
    spark, tmp_path
):
    listings = [
        listing("AUSDT", "perpetual", "2024-03-12T12:00:00Z"),
        listing("B-29MAR24", "future", "2024-03-14T00:00:00Z"),
    ]
    snapshot_dir = write_snapshot(
        tmp_path,
        catalog_docs=[(1, "contract", catalog("contract", *listings))],
        ingest_ledger=[
            (
                "contract",
                "trades",
                "AUSDT",
                None,
                date(2024, 3, 12),
                "written",
                1,
                at("2024-03-14"),
            )
        ],
    )
    assert collect_sorted_rows(
        lake_freshness(spark, snapshot_dir), "symbol", "data_type", "hours_behind"
    ) == [
        ("AUSDT", "fundingrate", 48),
        ("AUSDT", "klines", 48),
        ("AUSDT", "trades", 36),
        ("B-29MAR24", "klines", 12),
        ("B-29MAR24", "trades", 12),
    ]


def test_queries_read_loaded_lake_and_prune_date_partitions(spark, tmp_path):
    trade_days_by_archive = {
        "01": ["01"],
        "02": ["02", "04"],
        "03": ["03"],
        "04": ["04"],
    }
    lines_by_day = {
        day: f"{at(f'2025-06-{day}T10:00').timestamp()},BTCUSDT,Buy,2,1,PlusTick,m,2e8,2,2"
        for day in trade_days_by_archive
    }
    archives = [
        (
            int(day),
            "contract",
            f"BTCUSDT2025-06-{day}.csv.gz",
            at("2025-07-01"),
            200,
            "\n".join([CONTRACT_HEADER, *map(lines_by_day.get, trade_days)]),
        )
        for day, trade_days in trade_days_by_archive.items()
    ]
    snapshot_dir = write_snapshot(
        tmp_path / "source", catalog_docs=CONTRACT_CATALOG_DOCS, trade_archives=archives
    )
    lake_dir = str(tmp_path / "lake")
    out_dir = str(tmp_path / "bars")
    options = "--market contract --start 2025-06-01 --as-of 2025-06-06".split()
    main(["load", "trades", lake_dir, "--recorded", snapshot_dir, *options])
    assert main(["query", lake_dir, "--out", out_dir]) == 0
    assert collect_sorted_rows(
        spark.read.parquet(out_dir), "day(timestamp)", "volume"
    ) == [(1, 2), (2, 2), (3, 2), (4, 4)]
    last_day_df = analytics.usdt_daily_bars_from_trades(
        spark, lake_dir, since="2025-06-04"
    )
    assert collect_sorted_rows(last_day_df, "volume") == [(4,)]
    assert sorted(path.split("date=")[1][:10] for path in last_day_df.inputFiles()) == [
        "2025-06-02",
        "2025-06-04",
    ]
    with pytest.raises(ValueError, match="needs a snapshot"):
        read_table(spark, lake_dir, "trade_archives")


def test_momentum_backtest_deducts_fees_and_funding(spark, lake, tmp_path):
    growth_rates = {"UPUSDT": 1.1, "FLATUSDT": 1.0, "DOWNUSDT": 0.9}
    snapshot_dir = write_snapshot(
        tmp_path / "source",
        klines=[
            bar(JANUARY + timedelta(day), rate**day, symbol)
            for symbol, rate in growth_rates.items()
            for day in range(10)
        ],
        funding_rates=[(at("2024-01-10T08:00"), "UPUSDT", 0.02, at("2024-02-01"))],
    )
    equity_curve = [
        row[1:]
        for row in collect_sorted_rows(
            analytics.momentum_backtest(spark, snapshot_dir, out_dir=lake.root)
        )
    ]
    assert equity_curve == [(0, 0, 1, 1)] * 8 + [
        pytest.approx((1, 1, 1.0995, 1.0995)),
        pytest.approx((1, 0, 1.09, 1.0995 * 1.09)),
    ]
    positions_df = lake.daily_table(
        "momentum_positions", "contract", analytics.POSITION_SCHEMA
    ).read()
    assert collect_sorted_rows(positions_df, "day(date)", "symbol", "weight")[:2] == [
        (9, "DOWNUSDT", -0.5),
        (9, "UPUSDT", 0.5),
    ]
