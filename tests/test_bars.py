"""Test bar aggregation, incremental updates, and indicators with no SQL reference. Inline trades are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.analytics.bar_upkeep import IncrementalBars
from marketlake.analytics.bars import aggregate_trades_to_bars, resample
from marketlake.analytics.queries import kline_exponential_indicators, turnover_bars
from marketlake.schemas import MEASURE_COLUMNS, SERIES_KEY
from marketlake.sources.snapshot import read_trades
from marketlake.sources.trades import usable_trades
from tests.builders import contract_trade, make_df, write_snapshot
from tests.compare import (
    assert_same_rows,
    get_file_mtimes,
    run_reference_query,
    collect_sorted_rows,
)


def test_bar_open_breaks_ties_by_trade_id_and_bar_end_is_exclusive():
    trades = [
        (10, 0, 102.0, 1.0),
        (9, 0, 100.0, 2.0),
        (11, 59_999, 99.0, 0.5),
        (12, 60_000, 101.0, 4.0),
    ]
    rows = [
        (trade_id, 1704067200000 + offset_ms, price, size, "buy", "A")
        for trade_id, offset_ms, price, size in trades
    ]
    bars = aggregate_trades_to_bars(
        usable_trades(make_df(rows, schemas.TRADES["spot"]), "spot"), "1m"
    )
    assert collect_sorted_rows(bars, *MEASURE_COLUMNS) == [
        (100, 102, 99, 99, 3.5, 351.5),
        (101, 101, 101, 101, 4, 404),
    ]


@pytest.mark.parametrize("freqs", [("4h", "6h"), ("1w", "1M"), ("5m", "1d")])
def test_resampled_minute_bars_match_bars_from_trades(spark, sample, freqs):
    trades = read_trades(spark, sample, "spot")
    columns = [*SERIES_KEY, "timestamp", *MEASURE_COLUMNS]
    resampled_df = resample(
        aggregate_trades_to_bars(trades, "1m"), [("1m", freq) for freq in freqs]
    )
    assert_same_rows(
        resampled_df.select(columns).toArrow(),
        aggregate_trades_to_bars(trades, *freqs).select(columns).toArrow(),
    )


@pytest.mark.parametrize(
    "pair", [("4h", "6h"), ("1w", "1M"), ("1d", "60m"), ("1m", "1h")]
)
def test_resample_rejects_incompatible_frequencies(pair):
    with pytest.raises(ValueError):
        resample(None, [pair])


@pytest.mark.parametrize("freqs", [(), ("1h",), ("1d", "1D")])
def test_aggregation_rejects_missing_or_unknown_frequencies(freqs):
    with pytest.raises(ValueError):
        aggregate_trades_to_bars(None, *freqs)


def test_late_archive_updates_only_affected_bars_and_is_idempotent(lake):
    def make_trades(*rows):
        raw_df = make_df(
            [contract_trade(*row) for row in rows], schemas.TRADES["contract"]
        )
        return usable_trades(raw_df, "contract")

    bars = IncrementalBars(lake)
    bars.build(
        make_trades(
            ("2024-02-29", "A", 1.0), ("2024-01-05", "A", 2.0), ("2024-03-01", "B", 3.0)
        )
    )
    mtimes_before = get_file_mtimes(lake.root)
    bars.add(make_trades(("2024-03-01", "A", 4.0)), F.lit("late"))
    mtimes_after = get_file_mtimes(lake.root)
    changed_rows = collect_sorted_rows(
        bars.read().where("change <> 'unchanged'"), "freq", "open", "close", "change"
    )
    assert changed_rows == [
        ("1M", 4, 4, "inserted"),
        ("1d", 4, 4, "inserted"),
        ("1w", 1, 4, "updated"),
    ]
    assert [path.parts[-4:-1] for path in mtimes_before.keys() - mtimes_after] == [
        ("freq_code=W", "month=2024-02", "symbol_key=A")
    ]
    bars.add(make_trades(("2024-03-01", "A", 4.0)), F.lit("late"))
    assert get_file_mtimes(lake.root) == mtimes_after


def test_duplicate_trades_are_assigned_to_turnover_bars_individually(spark, tmp_path):
    value_counts = [
        (0.3, 7),
        (12_500.0, 13),
        (50_000.0, 3),
        (1e-9, 5),
        (133_333.33, 4),
        (49_999.99, 6),
        (777.7, 400),
    ]
    trades = [
        contract_trade(1.7e9 + 500 * step, "AUSDT", value)
        for step, (value, n) in enumerate(value_counts)
        for _ in range(n)
    ]
    snapshot_dir = write_snapshot(
        tmp_path,
        contract_trades=trades + [contract_trade(1.7e9, "BUSDT", 25_000.0)] * 9,
    )
    assert_same_rows(
        turnover_bars(spark, snapshot_dir).toArrow(),
        run_reference_query("turnover_bars", snapshot_dir),
    )


def naive_strength(closes: np.ndarray) -> list[float | None]:
    deltas = np.diff(closes)
    gains_losses = np.column_stack([deltas.clip(min=0), (-deltas).clip(min=0)])
    averages = [gains_losses[:14].mean(axis=0)] if len(gains_losses) >= 14 else []
    for gain_loss in gains_losses[14:]:
        averages.append((13 * averages[-1] + gain_loss) / 14)
    rsi_values = [
        100 * gain / (gain + loss) if gain + loss else 50.0 for gain, loss in averages
    ]
    return [np.nan] * (len(closes) - len(rsi_values)) + rsi_values


def test_ema_and_rsi_match_sequential_reference(spark, snapshot):
    closes_sql = """
        SELECT asset_type, freq, symbol, timestamp, close FROM result
        WHERE isfinite(close) AND close > 0 ORDER BY timestamp
    """
    bars = run_reference_query("stored_bars", snapshot, closes_sql).to_pandas()
    closes_by_series = bars.groupby(SERIES_KEY)["close"]
    for span in (12, 26):
        bars[f"ema_{span}"] = (
            closes_by_series.ewm(span=span, adjust=False).mean().droplevel(SERIES_KEY)
        )
    bars["rsi_14"] = closes_by_series.transform(naive_strength)
    expected = pa.Table.from_pandas(bars.drop(columns="close"))
    assert_same_rows(kline_exponential_indicators(spark, snapshot).toArrow(), expected)
