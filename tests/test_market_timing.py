"""Test market-wide trading gaps and spot/perpetual lead-lag correlation. The trades are synthetic."""

from __future__ import annotations

import random

import pytest

from marketlake.analytics.queries import spot_perpetual_lead_lag
from marketlake.quality.queries import market_silences
from tests.builders import at, contract_trade, epoch_millis, write_snapshot
from tests.compare import collect_sorted_rows


def test_any_trade_in_same_market_ends_trading_gap(spark, tmp_path):
    contract_trades = [
        contract_trade("2024-03-01T23:40:01", "A", 1.0),
        contract_trade("2024-03-01T23:45:00", "B", None),
        contract_trade("2024-03-01T23:49:59", "A", 1.0),
        contract_trade("2024-03-01T23:54:59", "A", 1.0),
        contract_trade("2024-03-01T23:54:59", "A", 1.0),
        contract_trade("2024-03-03T00:00:00", "B", 1.0),
        contract_trade(0.0, "A", 1.0),
    ]
    spot_trades = [(1, epoch_millis("2024-03-02T12:00:00"), 1.0, 1.0, "buy", "A")]
    assert collect_sorted_rows(
        market_silences(
            spark,
            write_snapshot(
                tmp_path, contract_trades=contract_trades, spot_trades=spot_trades
            ),
        )
    ) == [
        ("contract", at("2024-03-01T23:49:59"), at("2024-03-01T23:54:59"), 300),
        ("contract", at("2024-03-01T23:54:59"), at("2024-03-03T00:00:00"), 86_701),
    ]


def test_correlation_peaks_at_lag_two_when_spot_lags_by_two_minutes(spark, tmp_path):
    rng = random.Random(0)
    start = at("2024-03-01T10:00:00").timestamp()
    prices = {
        start + 60 * minute: rng.uniform(99, 101)
        for minute in range(200)
        if minute != 50
    }
    contract_trades = [
        contract_trade(time, f"{coin}USDT", price)
        for time, price in prices.items()
        for coin in "ABC"
    ]
    spot_trades = [
        (0, int(time + 120) * 1000, price, 1.0, "buy", "AUSDT")
        for time, price in prices.items()
    ]
    spot_trades += [
        (0, int(time) * 1000, 100.0, 1.0, "buy", "BUSDT") for time in prices
    ]
    outlier_trade = contract_trade(start + 630, "AUSDT", 1000.0)
    snapshot_dir = write_snapshot(
        tmp_path,
        contract_trades=[*contract_trades, outlier_trade],
        spot_trades=spot_trades,
    )

    results = {
        (symbol, lag): stats
        for symbol, lag, *stats in spot_perpetual_lead_lag(
            spark, snapshot_dir
        ).collect()
    }
    assert results.keys() == {
        (symbol, lag) for symbol in ("AUSDT", "BUSDT") for lag in range(-3, 4)
    }
    assert results["AUSDT", 2] == [197, pytest.approx(1)]
    assert all(results["AUSDT", lag][1] < 0.3 for lag in (-3, -2, -1, 0, 1, 3))
    assert results["BUSDT", 0] == [197, None]
