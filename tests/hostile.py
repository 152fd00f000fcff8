"""Build a small snapshot of edge cases. All data, including the corrupt payloads, is synthetic test data."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta
from itertools import product
from pathlib import Path

from marketlake.domain import FREQUENCIES
from tests.builders import (
    CONTRACT_HEADER,
    SPOT_HEADER,
    at,
    bar,
    catalog,
    contract_trade,
    export_reply,
    listing,
    epoch_millis,
    page_payload,
    record,
    workbook,
    write_snapshot,
)

# Symbols that could be altered or conflated by file systems, partition paths or loose string comparisons.
EDGE_CASE_SYMBOLS = [
    "btcUSDT",
    " BTCUSDT",
    "BTCUSDT ",
    "Ü币USDT",
    "../A:B=%2F*USDT",
    "_HIDDENUSDT",
    "O'USDT",
    "__HIVE_DEFAULT_PARTITION__",
    "L" * 300 + "USDT",
    "USDT",
    "BTCUSDT_",
    "007",
]
TRADED_SYMBOLS = (
    ["BTCUSDT"] * 12
    + ["ETHUSDT"] * 4
    + ["BTCUSD", "ETHPERP", "ETHBTC", "", *EDGE_CASE_SYMBOLS]
)
INVALID_AMOUNTS = [None, 0.0, -0.0, -1.0, math.nan, math.inf, -math.inf]
TRAILING_JUNK = [" and more", ",{}", "] junk"]
MONTHS = [date(2023, 12, 1), date(2024, 1, 1), date(2024, 2, 1), date(2024, 3, 1)]


def _catalog_docs() -> list[tuple]:
    recent = "2024-02-27T18:00:00Z"
    spot = [
        *(
            listing(symbol, "spot", "2023-11-20T00:00:00")
            for symbol in ("BTCUSDT", "ETHUSDT", "ETHBTC", "USDTUSDT")
        ),
        *(
            listing(symbol, "spot", recent)
            for symbol in ("SOLETH", "SOLBTC", "FARSOL", "EURSOL", "FAREUR", "ISLEBRZ")
        ),
        *(
            listing(symbol, "spot", recent)
            for symbol in ("USDTTRY", "BTCUSD", *EDGE_CASE_SYMBOLS)
        ),
        listing("SWAPUSD", "perpetual", recent),
    ]
    contract = [
        listing("BTCUSDT", "perpetual", "2020-05-28T00:00:00.000Z"),
        listing(
            "ETHUSDT",
            "perpetual",
            "2023-12-30T05:06:07.890123456Z",
            "2024-03-01T00:00:30Z",
        ),
        listing("OLDUSDT", "perpetual", "2020-01-01T00:00:00Z", "2020-06-01T00:00:00Z"),
        listing("NOONUSDT", "perpetual", "2024-03-14T18:00:00Z"),
        listing("BTC-29MAR24", "future", recent),
        *(
            listing(symbol, "perpetual", recent)
            for symbol in (
                "BTCUSD",
                "ETHPERP",
                "XYZUSDC",
                "FLIPUSDT",
                *EDGE_CASE_SYMBOLS,
            )
        ),
    ]
    invalid_times = [
        "2023-02-30T00:00:00Z",
        "2023-01-01T24:00:00Z",
        "2023-01-01",
        "2023-01-01T00:00:00Z\n",
        "soon",
        5,
        None,
    ]
    invalid_listings = [
        None,
        7,
        "text",
        [],
        {},
        listing(None, "spot"),
        *(listing("BTCUSDT", "future", time) for time in invalid_times),
    ]
    updates = [
        listing("FLIPUSDT", "future", recent),
        listing("TYPELESSUSDT", None, recent),
        *invalid_listings,
    ]
    malformed_payloads = [
        None,
        "",
        "[]",
        "<html>",
        '{"datasets":{"symbols":{}}}',
        '{"datasets":{"symbols":null}}',
    ]
    malformed_payloads += [
        catalog("spot", spot[0])[:-1],
        *(catalog("spot", spot[0]) + suffix for suffix in TRAILING_JUNK),
    ]
    documents = [
        ("spot", catalog("spot", *spot)),
        ("contract", catalog("contract", *contract)),
        ("contract", catalog("contract", *updates)),
        ("Spot", catalog("spot", listing("ELSEUSDT", "spot"))),
        ("spot", '{"datasets":{"symbols":[]}}'),
        *(("spot", payload) for payload in malformed_payloads),
    ]
    return [(doc_id, *document) for doc_id, document in enumerate(documents, -2)]


def _load_requests(rng: random.Random) -> list[tuple]:
    valid_times = [None] * 6 + [
        "2024-02-29",
        "2024-01-31 23:59:59.9999999",
        "2024-03-01T02:30:00+08:00",
    ]
    valid_times += [
        "2024-02-01T00:00:00-00:30",
        "2024-03-10T12:00:00Z",
        "2023-12-15",
        "2030-01-01",
    ]
    invalid_times = [
        "",
        "2024-02-30",
        "2024-1-1",
        "2024-01-01Z",
        "2024-01-01T10:00",
        " 2024-01-01",
        "2024-01-01T00:00:60",
    ]
    symbol_lists = [
        None,
        [],
        [None],
        ["BTCUSDT", "BTCUSDT"],
        ["ETHUSDT", "BTCUSDT"],
        ["FLIPUSDT"],
        ["NOPE", "BTCUSD", "NOPE"],
    ]
    requests = [
        (
            rng.choice(["spot", "contract"] * 5 + ["SPOT", None]),
            rng.choice(
                ["trades", "klines", "klines", "fundingrate"] * 3 + ["book", None]
            ),
            rng.choice(["1m", "1d", "1d", "1w", "1M", "60m", "1h", None]),
            rng.choice([None] * 6 + ["USDT"] * 4 + ["FUTURE", "EUR", "*", ""]),
            rng.choice(symbol_lists),
            *(
                rng.choice(invalid_times if rng.random() < 0.03 else valid_times)
                for _ in range(4)
            ),
        )
        for _ in range(250)
    ]
    unfiltered_requests = product(
        ("spot", "contract"), ("trades", "klines", "fundingrate"), ["1d"]
    )
    return [
        (request_id, *request)
        for request_id, request in enumerate([*requests, *unfiltered_requests])
    ]


def _trade_archives(rng: random.Random) -> list[tuple]:
    spot = f"1,{epoch_millis('2024-03-09T10:00:00')},100.5,2,buy"
    contract = f"{at('2024-03-01T00:00:00').timestamp() + 0.1234},BTCUSDT,Buy,2,1e2,PlusTick,m-1,2E+10,2,+200.0"
    valid_lines = {
        "spot": [
            spot,
            spot,
            ",,,,",
            '-9223372036854775808,0,1,1, "sell" ',
            "2,99999999999999,1,1,买\rin",
        ],
        "contract": [
            contract,
            contract,
            ",,,,,,,,,",
            "1710000000000,,,1,1,,,,,",
            "1710000000.9999996,Ü,,1,1,,,,,",
        ],
    }
    malformed_lines = {
        "spot": [
            " ",
            spot + ",",
            "1,2,3",
            "1.0,2,3,4,x",
            "9223372036854775808,1,1,1,x",
            "1,2,NaN,4,x",
            "1,2, 3,4,x",
        ],
        "contract": [
            CONTRACT_HEADER,
            contract[:30],
            contract + "d",
            contract + " ",
            ".5" + contract[15:],
            "٣,,,,,,,,,",
        ],
    }
    archives = []
    for market, symbol, day in product(
        valid_lines, ["BTCUSDT", "BTCUSDT", "ETHUSDT", *EDGE_CASE_SYMBOLS], range(8, 13)
    ):
        header = rng.choice(
            [
                SPOT_HEADER if market == "spot" else CONTRACT_HEADER,
                "",
                "﻿a;b",
                valid_lines[market][0],
            ]
        )
        lines = rng.sample(valid_lines[market] + [""], rng.randrange(6))
        if rng.random() < 0.25:
            lines.insert(
                rng.randrange(len(lines) + 1), rng.choice(malformed_lines[market])
            )
        line_ending = rng.choice(["\n", "\r\n"])
        body = rng.choice(
            [line_ending.join([header, *lines]) + rng.choice([line_ending, ""])] * 12
            + [None]
        )
        file_name = f"{symbol}{rng.choice(['', '_'])}2024-03-{day:02}.csv.gz"
        archives.append(
            (
                market,
                file_name,
                at("2024-03-15"),
                rng.choice([200] * 8 + [404, 503, None]),
                body,
            )
        )
    for market, file_name in (
        ("spot", "_2024-03-09.csv.gz"),
        ("spot", "A2024-02-30.csv.gz"),
        ("other", "A2024-03-09.csv.gz"),
    ):
        archives.append(
            (market, file_name, at("2024-03-15"), 200, f"{SPOT_HEADER}\n{spot}\n")
        )
    rng.shuffle(archives)
    # Each of these days has an archive truncated between CR and LF, followed by a complete one.
    for (market, (line, *_)), (day, suffix) in product(
        valid_lines.items(), [(13, ""), (14, "\r\n")]
    ):
        for body in (
            f"header\r\n{line}{suffix}\r",
            f"header\r\n{line}\r\n{line}\r\n{line}\r\n",
        ):
            archives.append(
                (market, f"BTCUSDT2024-03-{day}.csv.gz", at("2024-03-15"), 200, body)
            )
    return [(archive_id, *archive) for archive_id, archive in enumerate(archives, -5)]


def _kline_pages(rng: random.Random) -> list[tuple]:
    def generate_payload(month: date) -> str | None:
        starts = (
            month + timedelta(days=rng.randrange(-2, 34))
            for _ in range(rng.choice([0, 3, 9, 9]))
        )
        records = [
            record(str(start), rng.choice([11, 11, "11.0", 12])) for start in starts
        ]
        if records and rng.random() < 0.2:
            records[0] = [int(records[0][0]), 10, 12.5, 9e-7, -11, 5, 52]
        if rng.random() < 0.1:
            valid = record(str(month))
            malformed = [
                None,
                "x",
                {},
                [],
                valid[:6],
                valid + ["1"],
                [valid[0] + ".0", *valid[1:]],
                ["9" * 19, *valid[1:]],
            ]
            records.append(
                rng.choice(
                    malformed
                    + [
                        [*valid[:6], last_field]
                        for last_field in ("NaN", None, "1 2", [1], True)
                    ]
                )
            )
        malformed_payloads = [
            None,
            "",
            '{"result":{}}',
            '{"result":{"list":"none"}}',
            page_payload(*records)[:-1],
            page_payload(*records) + "x",
        ]
        return (
            rng.choice(malformed_payloads)
            if rng.random() < 0.06
            else page_payload(*records)
        )

    series = [
        ("contract", symbol, "1d")
        for symbol in (
            "BTCUSDT",
            "ETHUSDT",
            "BTC-29MAR24",
            "FLIPUSDT",
            *EDGE_CASE_SYMBOLS[:5],
        )
    ]
    series += [("spot", "BTCUSDT", freq) for freq in ("1m", "1M", "1w", "1d", "1h")] + [
        ("Other/", "", "1d")
    ]
    pages = []
    for series_key, month in product(series, [*MONTHS, date(2024, 1, 15)]):
        for fetched_at in rng.sample(
            [
                "2024-02-02",
                "2024-03-07T06:00:00",
                "2024-03-09T01:02:03.000456",
                "2024-03-14",
            ],
            3,
        ):
            pages += [
                (
                    *series_key,
                    month,
                    at(fetched_at),
                    page_number,
                    generate_payload(month),
                )
                for page_number in rng.sample(range(4), rng.randint(1, 3))
            ]
    trailing_junk_pages = [
        (
            "contract",
            "BTCUSDT",
            "1d",
            month,
            at("2024-03-15"),
            0,
            page_payload(record(str(month))) + suffix,
        )
        for month, suffix in zip(MONTHS, TRAILING_JUNK)
    ]
    return pages + rng.sample(pages, 30) + trailing_junk_pages


def _funding_exports() -> list[tuple]:
    rows = [
        ("2024-03-01 00:00:00", "BTCUSDT", 0.25),
        (45352.3333333333, "BTCUSDT", "-2.5E-5"),
        (45352, "BTCUSDT", None),
    ]
    xlsx_bytes = workbook(*rows)
    replies = [
        None,
        "<html>",
        "{}",
        '{"ret_code":"0","ret_msg":"text code"}',
        '{"ret_code":7,"ret_msg":"忙"}',
    ]
    replies += [
        export_reply(url)
        for url in (
            "",
            "https://files.example",
            "https://files.example/a b/c%20d.xlsx?v=1/2#x/y",
        )
    ]
    replies += [export_reply() + suffix for suffix in TRAILING_JUNK]
    exports = [("ETHUSDT", reply, None) for reply in replies]
    exports += [
        ("BTCUSDT", export_reply(), content)
        for content in (xlsx_bytes, xlsx_bytes[:-30], b"", workbook(("soon", "X", 1)))
    ]
    return [
        (export_id, symbol, at("2024-03-10"), reply, content)
        for export_id, (symbol, reply, content) in enumerate(exports)
    ]


def _ingest_ledger(rng: random.Random) -> list[tuple]:
    def generate_entry() -> tuple:
        data_type = rng.choice(
            ["trades", "trades", "klines", "klines", "fundingrate", "Trades"]
        )
        day = date(2024, 2, 28) + timedelta(days=rng.randrange(13))
        return (
            rng.choice(["spot", "contract"] * 8 + [""]),
            data_type,
            rng.choice(TRADED_SYMBOLS[8:]),
            rng.choice(
                ["1d", "1d", "1w", "1m", None]
                if data_type == "klines"
                else [None] * 5 + ["1d"]
            ),
            rng.choice(
                MONTHS + [None] if data_type == "klines" else [day] * 6 + [None]
            ),
            rng.choice(["written", "empty", "skipped", "missing", "failed", "Written"]),
            rng.choice([None, 0, 1, 29, -1]),
            at(
                rng.choice(
                    ["2024-02-01", "2024-02-02", "2024-02-05", "2024-03-07T06:00:00"]
                )
            ),
            rng.choice([None, "timeout"]),
        )

    entries = [generate_entry() for _ in range(500)]
    return entries + entries[:40]


def _trades(rng: random.Random, count: int) -> list[tuple]:
    """Generate (epoch milliseconds, symbol, price, size, side, id) rows clustered on whole seconds near a month end."""
    trades = []
    for _ in range(count):
        offset_hours = rng.choice([0, 0, 0, 24, 72, *range(-9, 9)])
        offset_seconds = 3600 * offset_hours + 10 * rng.randrange(-95, 95)
        time_ms = (
            epoch_millis("2024-03-01")
            + 1000 * offset_seconds
            + rng.choice([0, 0, 0, 1, 1000])
        )
        price = rng.choice(
            [100 + rng.randrange(-8, 8) / 4] * 40
            + [50.0, 200.0, 1000.0, 9.5, rng.choice(INVALID_AMOUNTS)]
        )
        size = rng.choice(
            [0.5, 1.0, 1.0, 2.0, 30.0, 1250.0] * 5 + [rng.choice(INVALID_AMOUNTS)]
        )
        side = rng.choice(
            ["Buy", "Sell"] * 5 + ["BUY", "sell", "ſell", "buy ", "", None]
        )
        trades.append(
            (
                time_ms,
                rng.choice(TRADED_SYMBOLS),
                price,
                size,
                side,
                rng.choice([rng.randrange(900)] * 9 + [None]),
            )
        )
    boundary_times = [
        None,
        0,
        -5,
        epoch_millis("2000-01-01") - 1,
        epoch_millis("2000-01-01"),
        epoch_millis("2100-01-01") - 1,
        epoch_millis("2100-01-01"),
    ]
    return (
        trades
        + trades[:60]
        + [
            (time_ms, "ETHBTC", 1.0, 1.0, "Buy", 1)
            for time_ms in (*boundary_times, 2**62)
        ]
    )


def _contract_trades(rng: random.Random) -> list[tuple]:
    trades = [
        contract_trade(
            time_ms and time_ms / 1000,
            symbol,
            price,
            size,
            side,
            trade_id if trade_id is None else str(trade_id),
        )
        for time_ms, symbol, price, size, side, trade_id in _trades(rng, 2500)
    ]
    base_trade = contract_trade("2024-02-25T12:00:00", "BTCUSDT", 100.0, trade_id="")
    trades += [
        (*base_trade[:-1], value) for value in (*INVALID_AMOUNTS, 1e15, 9.9e14, 1e-9)
    ]
    trades += [
        contract_trade(time, "BTCUSDT", 100.0)
        for time in (math.nan, math.inf, base_trade[0] + 0.9999996)
    ]
    return [
        *trades,
        contract_trade("2024-03-01", None, 1.0),
        (*contract_trade("2024-02-23", "BTCUSDT", 1.0)[:-1], None),
        (),
    ]


def _klines(rng: random.Random) -> list[tuple]:
    market_returns = [rng.gauss(0, 0.03) for _ in range(97)]
    bars = []

    def add_series(
        market: str,
        symbol: str,
        freq: str,
        start: str,
        log_returns: list[float],
        gap_rate: float,
    ) -> None:
        close = 100.0
        step = timedelta(seconds=FREQUENCIES[freq].seconds)
        for i, log_return in enumerate(log_returns):
            close *= math.exp(log_return)
            if rng.random() >= gap_rate:
                bars.append(
                    bar(at(start) + i * step, round(close, 6), symbol, freq, market)
                )

    futures_symbols = [
        "BTC-29MAR24",
        "BTC-15JAN24",
        "BTC-30FEB24",
        "BTC-29mar24",
        "A-B-29MAR24",
        "-29MAR24",
        "ETH-01JAN99",
    ]
    spot_symbols = [
        "BTCUSDT",
        "ETHUSDT",
        "ETHBTC",
        "SOLETH",
        "SOLBTC",
        "FARSOL",
        "EURSOL",
        "FAREUR",
        "ISLEBRZ",
        "USDTTRY",
        "USDTUSDT",
    ]
    contract_symbols = [
        "BTCUSDT",
        "ETHUSDT",
        "BTCUSD",
        *futures_symbols,
        *EDGE_CASE_SYMBOLS,
    ]
    for market, symbol in [
        *product(["spot"], [*spot_symbols, "USDT"]),
        *product(["contract"], contract_symbols),
    ]:
        noise_std = rng.choice([0.005, 0.015, 0.02, 0.06])
        add_series(
            market,
            symbol,
            "1d",
            "2023-12-01",
            [log_return + rng.gauss(0, noise_std) for log_return in market_returns],
            0.1,
        )
    for symbol_with_same_returns in ("TWINAUSDT", "TWINBUSDT"):
        add_series(
            "contract", symbol_with_same_returns, "1d", "2023-12-01", market_returns, 0
        )
    add_series("contract", "FLATUSDT", "1d", "2023-12-01", [0.0] * 40, 0)
    add_series(
        "contract", "WAKESUSDT", "1d", "2023-12-01", [0.0] * 40 + market_returns[40:], 0
    )
    add_series("contract", "EARLYUSDT", "1d", "2023-12-01", market_returns[:30], 0)
    add_series("contract", "SKEWEDUSDT", "1d", "2023-12-01T00:00:07", market_returns, 0)
    for freq, series_start, count, gap_rate in [
        ("1m", "2024-01-30T14:40", 2600, 0),
        ("5m", "2024-02-27", 1500, 0.05),
    ]:
        add_series(
            "contract",
            "BTCUSDT",
            freq,
            series_start,
            [rng.gauss(0, 0.001) for _ in range(count)],
            gap_rate,
        )
    add_series("spot", "BTCUSDT", "1m", "2024-02-03", [0.0001] * 1000, 0)
    add_series("spot", "BTCUSDT", "60m", "2024-02-20", [0.001] * 300, 0.01)
    add_series("contract", "FLATUSDT", "60m", "2023-12-01", [0.0] * 48, 0)
    add_series("spot", "BTCUSDT", "1w", "2023-12-04", [0.01] * 14, 0.3)
    bars += [
        bar(start, 5.0, "BTCUSDT", "1M")
        for start in ("1969-11-01", "2023-12-01", "2024-03-01", "2024-03-02")
    ]
    bars += [
        bar(start, 5.0, "SPARSEUSDT", "1m")
        for start in ("2023-12-31T23:59", "2024-01-25", "2024-01-25T00:00:00.5")
    ]
    bars += [
        bar("2024-01-01", 5.0, *series_key)
        for series_key in (
            ("", "1d"),
            ("A", "1h"),
            ("A", ""),
            ("A", "D"),
            ("A", "1d", "Other/"),
        )
    ]
    for row_idx in rng.sample(range(len(bars)), 200):
        col_idx = rng.randrange(4, 10)
        bars[row_idx] = (
            *bars[row_idx][:col_idx],
            rng.choice([*INVALID_AMOUNTS, 90.0]),
            *bars[row_idx][col_idx + 1 :],
        )
    rng.shuffle(bars)
    return bars


def _funding_rates(rng: random.Random) -> list[tuple]:
    rates = [
        (
            rng.choice(
                [at("2024-02-20") + timedelta(hours=8 * rng.randrange(36))] * 30
                + [None]
            ),
            rng.choice([None, *TRADED_SYMBOLS[6:]]),
            rng.choice([0.0001, 0.0001, -0.0003, 0.0025] * 6 + INVALID_AMOUNTS),
            at(rng.choice(["2024-03-04", "2024-03-07"])),
        )
        for _ in range(900)
    ]
    off_schedule = [
        ("1969-12-31T23:00:00", "ETHBTC"),
        ("2024-03-01T00:00:10.5", "BTCUSDT"),
        ("2024-03-01T00:05:00", "BTCUSDT"),
    ]
    return rates + [
        (at(time), symbol, 0.01, at("2024-03-07")) for time, symbol in off_schedule
    ]


def write_adversarial_snapshot(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    return write_snapshot(
        output_dir,
        catalog_docs=_catalog_docs(),
        load_requests=_load_requests(rng),
        trade_archives=_trade_archives(rng),
        kline_pages=_kline_pages(rng),
        funding_exports=_funding_exports(),
        ingest_ledger=_ingest_ledger(rng),
        contract_trades=_contract_trades(rng),
        spot_trades=[
            (trade_id, time_ms, price, size, side, symbol)
            for time_ms, symbol, price, size, side, trade_id in _trades(rng, 1500)
        ],
        klines=_klines(rng),
        funding_rates=_funding_rates(rng),
    )
