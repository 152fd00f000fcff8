"""Test effective spread estimation on synthetic trades."""

from __future__ import annotations

import pytest

from marketlake.analytics.queries import effective_spreads
from tests.builders import contract_trade, write_snapshot
from tests.compare import collect_sorted_rows


def test_minutes_are_weighted_by_smaller_side_volume_and_one_sided_days_are_retained(
    spark, tmp_path
):
    trades = [
        contract_trade("2024-03-01T10:00:01", "A", 101.0, 1.0, "Buy"),
        contract_trade("2024-03-01T10:00:59", "A", 99.0, 7.0, "Sell"),
        contract_trade("2024-03-01T10:00:30", "A", 1010.0, 1.0, "Buy"),
        contract_trade("2024-03-01T10:01:00", "A", 110.55, 3.0, "BUY"),
        contract_trade("2024-03-01T10:01:30", "A", 109.45, 3.0, "Sell"),
        contract_trade("2024-03-01T10:02:00", "A", 120.0, 9.0, "Buy"),
        contract_trade("2024-03-01T10:00:00", "B", 5.0, 1.0, "Sell"),
        contract_trade("2024-03-01T10:00:00", "B", 6.0, 1.0, None),
    ]
    spreads_df = effective_spreads(
        spark, write_snapshot(tmp_path, contract_trades=trades)
    )
    actual = collect_sorted_rows(
        spreads_df, "symbol", "n_stretches", "n_two_sided", "round(spread_bps, 6)"
    )
    assert actual == [("A", 3, 2, (1 * 200 + 3 * 100) / 4), ("B", 1, 0, None)]


def test_rejects_zero_length_interval(spark, empty):
    with pytest.raises(ValueError, match="a second or more"):
        effective_spreads(spark, empty, stretch_s=0)
