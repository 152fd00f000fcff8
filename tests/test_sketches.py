"""Test sketch-based estimates against exact results."""

from __future__ import annotations

import pytest

from marketlake.analytics import queries
from tests.compare import run_reference_query, collect_sorted_rows


@pytest.fixture(params=["large_sample", "hostile"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def sizes(folder) -> dict:
    trades = run_reference_query(
        "usable_trades", folder, "SELECT asset_type, symbol, size FROM result"
    ).to_pandas()
    return dict(iter(trades.groupby(["asset_type", "symbol"])["size"]))


def test_approx_quantiles_are_observed_sizes_within_rank_tolerance(
    spark, folder, sizes
):
    estimates = collect_sorted_rows(queries.approx_trade_size_quantiles(spark, folder))
    assert len(estimates) == 3 * len(sizes)
    for market, symbol, percentile, n_trades, size in estimates:
        trade_sizes = sizes[market, symbol]
        assert n_trades == len(trade_sizes) and (trade_sizes == size).any()
        assert (
            100 * (trade_sizes < size).mean() - 0.1
            <= percentile
            <= 100 * (trade_sizes <= size).mean() + 0.1
        )


def test_heavy_hitters_include_all_frequent_sizes_and_no_rare_sizes(
    spark, folder, sizes
):
    heavy_hitters = {
        tuple(row[:3]): row[3:]
        for row in collect_sorted_rows(queries.approx_common_trade_sizes(spark, folder))
    }
    for key, trade_sizes in sizes.items():
        for size, count in trade_sizes.value_counts().items():
            if (*key, size) in heavy_hitters:
                n_trades, estimate = heavy_hitters.pop((*key, size))
                assert (
                    n_trades == len(trade_sizes)
                    and abs(estimate - count) <= 0.01 * n_trades <= count
                )
            else:
                assert count < 0.02 * len(trade_sizes)
    assert not heavy_hitters


def test_approx_distinct_counts_are_within_tolerance_for_every_period(spark, folder):
    exact_counts_sql = """
        SELECT symbol, period, count(*), count(DISTINCT trdmatchid)
        FROM (SELECT *, unnest([date::VARCHAR, strftime(date, '%Y-%m'), 'all']) AS period FROM result)
        WHERE symbol IS NOT NULL AND trdmatchid IS NOT NULL AND date IS NOT NULL GROUP BY ALL ORDER BY ALL
    """
    expected = [
        tuple(row.values())
        for row in run_reference_query(
            "all_trades", folder, exact_counts_sql
        ).to_pylist()
    ]
    estimates = collect_sorted_rows(queries.approx_distinct_trades(spark, folder))
    assert [row[:3] for row in estimates] == [row[:3] for row in expected]
    assert [row[3] for row in estimates] == pytest.approx(
        [row[3] for row in expected], rel=0.05, abs=2
    )
