"""Test downloads using a local mirror and a fake exchange client that returns synthetic responses."""

from __future__ import annotations

import gzip
import io
import json
import os
import sys
from dataclasses import replace
from datetime import timedelta
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark import cloudpickle

from marketlake import RemoteFeed, WebClient
from marketlake.sources import web
from tests.builders import (
    CONTRACT_HEADER,
    at,
    catalog,
    export_reply,
    listing,
    page_payload,
    record,
    workbook,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MINUTE_RECORDS = [
    record((at("2024-01-30") + timedelta(minutes=minute)).isoformat())
    for minute in range(3500)
]
PAGES = {
    start: page_payload(*reversed(MINUTE_RECORDS[start : start + 1000]))
    for start in (0, 1000, 2000, 2880, 3500)
}
REPLIES = {
    "BTCUSDT": export_reply("https://exchange.example/rates.xlsx"),
    "ETHUSD": export_reply("file:///etc/hostname"),
}
RATES_WORKBOOK = workbook(("2024-01-30 08:00:00", "BTCUSDT", 0.0001))


class FakeExchangeClient(WebClient):
    def open(self, url: str):
        parsed_url = urlsplit(url)
        query = dict(parse_qsl(parsed_url.query))
        if parsed_url.scheme == "file":
            return super().open(url)
        if parsed_url.path == "/rates.xlsx":
            return io.BytesIO(RATES_WORKBOOK)
        if parsed_url.path == "/funding":
            return io.BytesIO(REPLIES[query["symbol"]].encode())
        if (query["category"], query["interval"], query["limit"]) != (
            "linear",
            "1",
            "1000",
        ):
            raise HTTPError(url, 503, "busy", None, None)
        return io.BytesIO(
            PAGES[
                sum(int(bar[0]) < int(query["start"]) for bar in MINUTE_RECORDS)
            ].encode()
        )


@pytest.fixture
def feed(spark, tmp_path) -> RemoteFeed:
    (tmp_path / "catalog.json").write_text(
        catalog("contract", *(listing(symbol, "perpetual") for symbol in REPLIES))
    )
    archive_dir = tmp_path / "trading" / "BTCUSDT"
    archive_dir.mkdir(parents=True)
    compressed = gzip.compress(
        f"{CONTRACT_HEADER}\n1706572800.5,BTCUSDT,Buy,2,100,PlusTick,m-1,2e10,2,200\n".encode()
    )
    for day, content in {
        "01-30": compressed,
        "01-31": compressed[:-9],
        "02-01": b"<html>",
    }.items():
        (archive_dir / f"BTCUSDT2024-{day}.csv.gz").write_bytes(content)
    return RemoteFeed(
        spark,
        catalog_urls={"contract": (tmp_path / "catalog.json").as_uri()},
        archive_url=tmp_path.as_uri(),
        kline_url="https://exchange.example/klines",
        funding_url="https://exchange.example/funding",
        connections=2,
        client=FakeExchangeClient(attempts=2, first_pause_s=0),
    )


@pytest.mark.parametrize(
    ("statuses", "pauses"),
    [([429, 502, 200], [4, 8]), ([503] * 5, [4, 8, 16, 32]), ([404], []), ([403], [])],
)
def test_retries_only_transient_errors(monkeypatch, statuses, pauses):
    status_iter, sleep_calls = iter(statuses), []

    def fake_open(self, url: str):
        if (status := next(status_iter)) != 200:
            raise HTTPError(url, status, "refused", None, None)
        return io.BytesIO(b"body")

    monkeypatch.setattr(WebClient, "open", fake_open)
    monkeypatch.setattr(web, "sleep", sleep_calls.append)
    assert WebClient().get("https://exchange.example").status == statuses[-1]
    assert [seconds for seconds in sleep_calls if seconds] == pauses
