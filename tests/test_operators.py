"""Test operators against brute-force references, using series long enough to cross chunk boundaries."""

from __future__ import annotations

import random
import statistics
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlake.analytics.comovement import cluster_correlated_symbols
from marketlake.operators.chunks import compute_exact_medians, with_rank
from marketlake.operators.components import connected_components
from marketlake.operators.correlation import find_top_k_peers
from marketlake.operators.instants import with_trailing_aggregates, with_prices_asof
from marketlake.operators.ranges import asof_join, range_aggregate
from marketlake.operators.series import (
    LinearRecurrence,
    in_sequence,
    with_rolling_columns,
    with_recurrences,
)
from tests.builders import at, make_df
from tests.compare import collect_sorted_rows

START = at("2024-01-31T23:00:00")


def after(seconds: float):
    return START + timedelta(seconds=seconds)


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def ticks(rng) -> dict[int, float]:
    """Return prices keyed by second offset, mostly multiples of ten so they fall exactly on window boundaries."""
    seconds = {10 * rng.randrange(700) + rng.choice([0, 0, 1]) for _ in range(400)} | {
        90_000
    }
    return {second: float(rng.randrange(1, 99)) for second in sorted(seconds)}


@pytest.fixture
def instants(ticks):
    rows = [("A", after(second), price) for second, price in ticks.items()]
    return make_df(rows, "symbol string, event_time timestamp, price double")


@pytest.fixture
def values(rng) -> list[float]:
    return [rng.uniform(1, 2) for _ in range(12_000)]


@pytest.fixture
def series(values):
    """Return a series that starts with hourly rows and ends with one row every few months."""
    timestamps = [
        after(3600 * step if step < 11_970 else 9e6 * (step - 11_960))
        for step in range(len(values))
    ]
    rows = [("A", timestamp, value) for timestamp, value in zip(timestamps, values)]
    return in_sequence(
        make_df(rows, "symbol string, timestamp timestamp, value double"),
        ["symbol"],
        "value",
    )


def test_medians_are_exact(rng):
    candidates = [5e-324, 1e-9, 0.5, 1.0, 1.0, 1.0001, 1.02, 7.0, 1e300]
    groups = {size: rng.choices(candidates, k=size) for size in range(1, 40)}
    groups[0] = [rng.lognormvariate(0, 0.05) for _ in range(5000)]
    df = make_df(
        [(key, value) for key in groups for value in groups[key]],
        "key int, value double",
    )
    expected = [
        (key, statistics.median_low(group), statistics.median_high(group))
        for key, group in sorted(groups.items())
    ]
    assert collect_sorted_rows(compute_exact_medians(df, ["key"], "value")) == expected


def test_rank_handles_chunk_boundaries_and_ties(rng):
    numbers = [
        0.0,
        0.0,
        float("inf"),
        *(round(rng.lognormvariate(0, 1), 1) for _ in range(500)),
    ]
    ranked_df = with_rank(
        make_df([(1, value) for value in numbers], "key int, value double"),
        ["key"],
        "value",
    )
    assert collect_sorted_rows(ranked_df, "value", "rank") == sorted(
        (value, 1 + sum(other > value for other in numbers)) for value in numbers
    )


def test_positions_and_lags_cross_month_boundaries(series, values):
    assert collect_sorted_rows(series, "position", "previous_value") == list(
        enumerate([None, *values[:-1]])
    )


def test_rolling_windows_cross_block_boundaries(series, values):
    rolling_df = with_rolling_columns(
        series,
        ["symbol"],
        20,
        lambda window: {"total": F.sum("value").over(window.rowsBetween(-19, 0))},
    )
    expected = pd.Series(values).rolling(20, min_periods=1).sum()
    assert [
        total for _, total in collect_sorted_rows(rolling_df, "position", "total")
    ] == pytest.approx(list(expected))


@pytest.mark.parametrize("decay", [0.5, 25 / 27, 0.9999])
def test_recurrences_match_sequential_computation(series, values, decay):
    smoothed_df = with_recurrences(
        series, ["symbol"], y=LinearRecurrence(decay, F.col("value"))
    )
    expected = np.frompyfunc(lambda acc, x: decay * acc + x, 2, 1).accumulate(
        np.array(values, dtype=object)
    )
    assert [
        y for _, y in collect_sorted_rows(smoothed_df, "position", "y")
    ] == pytest.approx(list(expected), rel=1e-11)


def test_trailing_windows_exclude_lower_bound(instants, ticks):
    df = instants.selectExpr("*", "price AS low", "price AS high")
    windows = (
        [
            price
            for tick_time, price in ticks.items()
            if event_time - 300 < tick_time <= event_time
        ]
        for event_time in ticks
    )
    expected = [
        ("A", after(event_time), sum(window), min(window), max(window))
        for event_time, window in zip(ticks, windows)
    ]
    assert (
        collect_sorted_rows(
            with_trailing_aggregates(df, ["symbol"], 300, ["price"], ["low"], ["high"])
        )
        == expected
    )


@pytest.mark.parametrize(
    ("since", "horizons"), [(1e-6, (1, 10, 2000)), (-60, (0,)), (-3000, (0, 30))]
)
def test_asof_prices_cross_chunk_boundaries(instants, ticks, since, horizons):
    non_null_prices = {second: price for second, price in ticks.items() if price > 60}

    def get_asof_price(event_time: int, horizon: int) -> float | None:
        return non_null_prices.get(
            max(
                (
                    t
                    for t in non_null_prices
                    if event_time + since <= t <= event_time + horizon
                ),
                default=None,
            )
        )

    sparse_df = instants.withColumn("price", F.expr("if(price > 60, price, NULL)"))
    actual = collect_sorted_rows(
        with_prices_asof(sparse_df, ["symbol"], "price", round(since * 1e6), horizons),
        "event_time",
        "asof_prices",
    )
    assert actual == [
        (
            after(event_time),
            [get_asof_price(event_time, horizon) for horizon in horizons],
        )
        for event_time in ticks
    ]


def test_asof_join_finds_previous_and_next_rows_across_any_gap():
    mark_times = [-9e8, 3600, 3600.5, 7200, 9e6]
    event_times = [-1e9, 0, 3599.999999, 3600, 3600, 3600.5, 5e5, 9e6, 1e9]
    joined_df = asof_join(
        make_df(
            [(key, after(time)) for key in "AB" for time in event_times],
            "key string, event_time timestamp",
        ),
        make_df(
            [("A", after(time)) for time in mark_times],
            "key string, timestamp timestamp",
        ),
        ["key"],
    )
    expected = [
        (
            key,
            after(time),
            max(
                (
                    after(mark_time)
                    for mark_time in mark_times
                    if mark_time <= time and key == "A"
                ),
                default=None,
            ),
            min(
                (
                    after(mark_time)
                    for mark_time in mark_times
                    if mark_time > time and key == "A"
                ),
                default=None,
            ),
        )
        for key in "AB"
        for time in event_times
    ]
    assert (
        collect_sorted_rows(
            joined_df, "key", "event_time", "mark.timestamp", "next_mark_time"
        )
        == expected
    )


def test_range_aggregate_counts_each_point_once(rng):
    def random_offset() -> int:
        return rng.randrange(-200, 200) * rng.choice([1, 60, 3600, 86_400, 20_000_000])

    points = [random_offset() for _ in range(2000)]
    intervals = [sorted((random_offset(), random_offset())) for _ in range(150)] + [
        [0, 0],
        [3600, 90_000],
    ]
    totals_df = range_aggregate(
        make_df(
            [
                (index, "A", *map(after, interval))
                for index, interval in enumerate(intervals)
            ],
            "number int, key string, window_start timestamp, window_end timestamp",
        ),
        make_df(
            [("A", after(point), 1) for point in points],
            "key string, timestamp timestamp, n int",
        ),
        ["key"],
        {"n": F.sum},
    )
    expected = [
        sum(start <= point < end for point in points) or None
        for start, end in intervals
    ]
    assert collect_sorted_rows(totals_df, "number", "n") == list(enumerate(expected))


def test_connected_components_handles_long_chains_and_hubs(rng):
    chain = rng.sample(range(120), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
        (800, 801),
        (801, 800),
    ]
    roots = dict(
        collect_sorted_rows(connected_components(make_df(edges, "a int, b int")))
    )
    assert roots == dict.fromkeys(range(1, 120), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    ) | {801: 800}


@pytest.fixture
def returns() -> pd.DataFrame:
    """Return series that each correlate with the previous one, forming chains. Some are constant, short or far from zero."""
    rng = np.random.default_rng(3)
    columns = [rng.normal(size=60)]
    for _ in range(39):
        columns.append(0.85 * columns[-1] + 0.53 * rng.normal(size=60))
    table = pd.DataFrame(
        np.transpose(columns), columns=[f"S{index:02}" for index in rng.permutation(40)]
    )
    table = table.mask(rng.random(table.shape) < 0.15)
    first_series = table.iloc[:, 0]
    return table.assign(
        FLAT=0.1,
        WAKES=first_series.where(table.index > 35, 0.1),
        EARLY=first_series[:30],
        FAR=first_series + 1e3,
        FEW=first_series[:9],
    )


def to_long_df(table: pd.DataFrame):
    rows = [
        (symbol, after(86_400 * day), float(value))
        for (day, symbol), value in table.stack().items()
    ]
    return make_df(rows, "symbol string, timestamp timestamp, value double")


def pairwise_correlations(table: pd.DataFrame) -> pd.DataFrame:
    return table.corr(min_periods=20).mask(np.eye(table.shape[1], dtype=bool))


@pytest.mark.parametrize("block_size", [2, 1000])
def test_blockwise_top_k_peers_match_full_correlation_matrix(returns, block_size):
    expected = [
        (symbol, rank, peer)
        for symbol, correlations in sorted(
            pairwise_correlations(returns).round(9).items()
        )
        for rank, peer in enumerate(
            correlations.dropna().sort_index().nlargest(5).index, 1
        )
    ]
    assert (
        collect_sorted_rows(
            find_top_k_peers(to_long_df(returns), 5, 20, block_size),
            "symbol",
            "rank",
            "peer",
        )
        == expected
    )


def test_blockwise_clusters_match_full_correlation_matrix(returns):
    adjacency = (pairwise_correlations(returns) >= 0.8).to_numpy()
    reachability = np.linalg.matrix_power(
        adjacency | np.eye(len(adjacency), dtype=bool), len(adjacency)
    )
    expected = [
        (symbol, min(returns.columns[members]), members.sum(), neighbours.sum())
        for symbol, members, neighbours in zip(returns.columns, reachability, adjacency)
    ]
    assert collect_sorted_rows(
        cluster_correlated_symbols(to_long_df(returns), 0.8, 20, block_size=6)
    ) == sorted(expected)
