"""Test what loads from recorded responses store, skip, quarantine and log. The payloads are synthetic."""

from __future__ import annotations

import gzip
import hashlib
from dataclasses import replace
from datetime import date

import pytest

from marketlake import RecordedFeed
from marketlake.ingest import queries
from marketlake.lake.queries import trades_lake_write
from marketlake.plans.queries import instruments_by_quote
from marketlake.quality.queries import trades_deduplicate
from marketlake.sources.snapshot import read_table
from tests.builders import (
    SPOT_HEADER,
    at,
    bar,
    catalog,
    listing,
    page_payload,
    record,
    write_snapshot,
)
from tests.compare import get_file_mtimes, collect_sorted_rows

JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory) -> RecordedFeed:
    def make_archive(archive_id: int, day: int, status: int, *lines: str) -> tuple:
        body = "\n".join([SPOT_HEADER, *lines])
        return (
            archive_id,
            "spot",
            f"BTCUSDT_2024-01-0{day}.csv.gz",
            at("2024-03-01"),
            status,
            body,
        )

    def make_kline_pages(month: date, as_of: str, *payloads: str) -> list[tuple]:
        return [
            ("spot", "BTCUSDT", "1d", month, at(as_of), page_no, payload)
            for page_no, payload in enumerate(payloads)
        ]

    trade = "1,1704067200000,100.0,2.0,buy"
    listings = [
        listing("BTCUSDT", "spot", "2023-12-30T00:00:00Z", "2024-03-02T00:00:00Z"),
        listing("ETHBTC", "spot"),
    ]
    snapshot_dir = write_snapshot(
        tmp_path_factory.mktemp("recorded"),
        catalog_docs=[(1, "spot", catalog("spot", *listings))],
        trade_archives=[
            make_archive(1, 1, 200, trade, "", "2,oops,1,1,buy"),
            make_archive(2, 1, 200, trade, trade),
            make_archive(3, 1, 200, trade),
            make_archive(4, 2, 200),
            make_archive(5, 3, 404),
            make_archive(6, 4, 503),
        ],
        kline_pages=[
            *make_kline_pages(
                JANUARY,
                "2024-02-02",
                page_payload(
                    record("2024-01-02", 12),
                    record("2024-01-01", 11),
                    record("2023-12-31", 10),
                ),
                page_payload(
                    record("2024-02-01", 14),
                    record("2024-01-03", 13),
                    record("2024-01-02", 99),
                ),
            ),
            *make_kline_pages(
                JANUARY,
                "2024-02-03",
                page_payload(record("2024-01-01", 77)),
                '{"result":{}}',
            ),
            *make_kline_pages(
                MARCH, "2024-03-02", page_payload(record("2024-03-01", 20))
            ),
        ],
    )
    return RecordedFeed(spark, snapshot_dir)


def test_trade_import_stores_or_quarantines_every_row_and_is_idempotent(
    spark, hostile, lake
):
    summary = collect_sorted_rows(trades_lake_write(spark, hostile, lake.root))
    for market in ("spot", "contract"):
        raw_df = read_table(spark, hostile, f"{market}_trades")
        stored_df = lake.trades(market).read()
        quarantined_df = lake.quarantined(f"{market}_trades")
        combined_df = stored_df.select(raw_df.columns).union(
            quarantined_df.select(raw_df.columns)
        )
        assert (
            combined_df.count() == raw_df.count()
            and combined_df.exceptAll(raw_df).isEmpty()
        )
    mtimes_before = get_file_mtimes(lake.root)
    assert collect_sorted_rows(trades_lake_write(spark, hostile, lake.root)) == summary
    assert get_file_mtimes(lake.root) == mtimes_before


def test_deduplication_and_quarantine_counts_reconcile_with_raw_trades(
    spark, hostile, lake
):
    ((n_copies,),) = collect_sorted_rows(
        trades_deduplicate(spark, hostile, lake.root), "sum(n_copies)"
    )
    n_quarantined = lake.quarantined("contract_trades").count()
    assert (
        n_copies + n_quarantined
        == read_table(spark, hostile, "contract_trades").count()
    )
