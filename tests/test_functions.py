"""Test column expressions and domain rules. The malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from marketlake.domain import can_roll_up, to_utc
from marketlake.functions.numbers import parse_integer, parse_number
from marketlake.functions.symbols import category, parse_currencies, expiry_date
from marketlake.functions.text import parse_json, symbol_label, url_file_name
from marketlake.functions.times import (
    bar_start,
    parse_listing_time,
    parse_time,
    spreadsheet_time,
    parse_trade_time,
)
from tests.builders import at, make_df
from tests.compare import collect_sorted_rows
from tests.hostile import EDGE_CASE_SYMBOLS


@pytest.fixture
def check():
    def check(
        column_fn, cases: dict, data_type: str = "string", column_name: str = "given"
    ) -> None:
        input_df = make_df(
            list(enumerate(cases)), f"place int, {column_name} {data_type}"
        )
        results = collect_sorted_rows(
            input_df.select("place", column_fn(F.col(column_name)).alias("result"))
        )
        assert dict(zip(cases, (result for _, result in results))) == cases

    return check


def test_parse_time_is_strict_and_converts_to_utc(check):
    invalid_inputs = [
        "2024-02-30",
        "2024-1-1",
        "2024-01-01Z",
        "2024-01-01T24:00:00",
        "2024-01-01\n",
        "0000-01-01",
        "now",
        None,
    ]
    valid_cases = {
        "2024-02-29": at("2024-02-29"),
        "2024-01-01 10:00:00.1234569": at("2024-01-01T10:00:00.123456"),
        "2024-01-01T16:00:00+08:00": at("2024-01-01T08:00:00"),
        "2024-01-01T00:00:00-00:30": at("2024-01-01T00:30:00"),
        "2024-01-01T00:00:00+20:00": at("2023-12-31T04:00:00"),
    }
    check(parse_time, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_listing_time_truncates_fractional_seconds(check):
    expected = at("2022-03-04T05:06:07")
    check(
        parse_listing_time,
        {
            "2022-03-04T05:06:07.890Z": expected,
            "2022-03-04T05:06:07Z": expected,
            "2022-03-04": None,
        },
    )


def test_parse_trade_time_rounds_and_nulls_out_of_range_values(check):
    seconds = {
        1704067200.1234: at("2024-01-01T00:00:00.1234"),
        1704067199.9999996: at("2024-01-01"),
    }
    check(
        lambda _: parse_trade_time("contract"),
        seconds | dict.fromkeys([0.0, 1.7e12, 1e300]),
        "double",
        "timestamp",
    )
    millis = {
        946684800000: at("2000-01-01"),
        946684799999: None,
        4102444800000: None,
        2**63 - 1: None,
    }
    check(lambda _: parse_trade_time("spot"), millis, "bigint", "timestamp")


def test_spreadsheet_time_rounds_to_nearest_second(check):
    check(
        spreadsheet_time,
        {
            45293.0: at("2024-01-02"),
            45293.3333333333: at("2024-01-02T08:00"),
            1e300: None,
        },
        "double",
    )


def test_bar_start_floors_to_frequency_boundary(check):
    starts = {
        "1m": "2024-03-03T13:47",
        "6h": "2024-03-03T12:00",
        "1w": "2024-02-26",
        "1M": "2024-03-01",
    }
    cases = {freq: at(start) for freq, start in starts.items()} | {"1h": None}
    check(lambda freq: bar_start(F.lit(at("2024-03-03T13:47:59.999999")), freq), cases)


def test_number_parsing_is_strict(check):
    check(
        parse_number,
        {"-2.5E-5": -2.5e-5, "+7": 7.0}
        | dict.fromkeys(["NaN", " 1", "1.", ".5", "1d", "0x1", "", "1\n"]),
    )
    check(
        parse_integer,
        {"-9223372036854775808": -(2**63)}
        | dict.fromkeys(["9223372036854775808", "1.0", "1e3"]),
    )


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (
            "spot",
            {
                "ETHBTC": "ETH/BTC",
                "USDCUSDT": "USDC/USDT",
                "USDT": "/USDT",
                "BTCUSD": "",
                "btcusdt": "",
            },
        ),
        (
            "perpetual",
            {
                "BTCUSD": "BTC/USD",
                "ETHPERP": "ETH/USDC",
                "XYZUSDC": "",
                "BTCUSDT\n": "",
            },
        ),
        ("future", {"BTC-29DEC23": "FUTURE", "BTCUSDT": "FUTURE"}),
        (None, {"BTCUSDT": ""}),
    ],
)
def test_currencies_are_derived_from_instrument_type_and_suffix(check, kind, cases):
    check(
        lambda symbol: F.concat_ws(
            "/", *parse_currencies(symbol, F.lit(kind)).values()
        ),
        cases,
    )


def test_category_and_expiry_are_derived_from_symbol(check):
    cases = {
        "BTCUSDT": "linear",
        "XUSDC": "linear",
        "ETHPERP": "linear",
        "BTCUSD": "inverse",
        "BTC-29DEC23": None,
    }
    check(lambda symbol: category(F.lit("contract"), symbol), cases)
    invalid_symbols = [
        "BTC-30FEB24",
        "BTC-29mar24",
        "A-B-29MAR24",
        "-29MAR24",
        "BTC-29XXX24",
    ]
    check(
        expiry_date,
        {"BTC-29MAR24": date(2024, 3, 29), "E-01JAN99": date(2099, 1, 1)}
        | dict.fromkeys(invalid_symbols),
    )


def test_parse_json_requires_single_complete_document(check):
    invalid_inputs = ['{"a": 1', '{"a": 1} more', "{'a': 1}", '[{"a": 1}]', "", None]
    check(
        lambda text: parse_json(text, "struct<a int>")["a"],
        {' {"a": 1, "b": []} ': 1} | dict.fromkeys(invalid_inputs),
    )


def test_url_file_name_extracts_last_path_segment(check):
    check(
        url_file_name,
        {
            "https://h/x/a%20b.xlsx?v=1/2#c/d": "a%20b.xlsx",
            "https://h": "",
            "a b.xlsx": "a b.xlsx",
        },
    )


def test_symbol_labels_are_path_safe_and_unique_ignoring_case():
    symbols_df = make_df(
        [(symbol,) for symbol in ("BTCUSDT", "", *EDGE_CASE_SYMBOLS)], "symbol string"
    )
    labels = dict(
        collect_sorted_rows(
            symbols_df.withColumn("label", symbol_label(F.col("symbol")))
        )
    )
    assert labels["BTCUSDT"] == "BTCUSDT"
    assert len({label.lower() for label in labels.values()}) == len(labels)
    assert all(
        label.replace("-", "").replace("~", "").encode().isalnum() and len(label) < 65
        for label in labels.values()
    )


def test_to_utc_normalizes_dates_datetimes_and_strings():
    utc_plus_8 = datetime(2024, 1, 1, 8, tzinfo=timezone(timedelta(hours=8)))
    assert (
        to_utc(date(2024, 1, 1))
        == to_utc(datetime(2024, 1, 1))
        == to_utc(utc_plus_8)
        == to_utc("2024-01-01T00:00:00Z")
    )


def test_can_roll_up_only_to_coarser_exact_multiples():
    assert (
        can_roll_up("1m", "1M") and can_roll_up("12h", "1w") and can_roll_up("2h", "6h")
    )
    assert not any(
        can_roll_up(*pair)
        for pair in [
            ("4h", "6h"),
            ("1w", "1M"),
            ("1d", "1d"),
            ("1d", "60m"),
            ("1M", "1w"),
        ]
    )
