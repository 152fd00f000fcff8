"""Test fitted models against brute-force references, held-out data and synthetic data with known patterns."""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.analytics.comovement import daily_returns
from marketlake.models import clustering, queries
from marketlake.models.anomalies import score_hourly_anomalies
from marketlake.models.factors import compute_pca_loadings
from marketlake.models.segments import assign_liquidity_tiers, classify_regimes
from marketlake.sources.snapshot import read_table, read_trades
from marketlake.sources.trades import USDT_ONLY, usable_trades
from tests.builders import at, bar, contract_trade, make_df
from tests.compare import assert_same_rows, run_reference_query, collect_sorted_rows

START_TIME = at("2024-01-01")
VALID_RANGE_FILTER = "freq = '1d' AND isfinite(high) AND low > 0 AND high >= low"


def mean_squared_error(pdf: pd.DataFrame, predicted) -> float:
    return ((pdf["actual"] - predicted) ** 2).mean()


def contract_trades(rows: list[tuple]):
    return usable_trades(make_df(rows, schemas.TRADES["contract"]), "contract")


def test_volatility_forecast_beats_mean_and_naive_baselines(spark, large_sample):
    ranges_sql = f"SELECT *, ln(high / low) AS actual FROM result WHERE {VALID_RANGE_FILTER} ORDER BY timestamp"
    bars = run_reference_query("stored_bars", large_sample, ranges_sql).to_pandas()
    series = bars.groupby(["asset_type", "symbol"])["actual"]
    is_holdout = bars["timestamp"] >= "2024-02-01"
    scored = queries.volatility_forecast(spark, large_sample).toPandas()
    assert sorted(scored["naive"]) == pytest.approx(
        sorted(series.shift()[is_holdout & (series.cumcount() >= 5)])
    )
    assert scored["forecast"].between(0, 10).all()
    assert mean_squared_error(scored, scored["forecast"]) <= 0.85 * mean_squared_error(
        scored, bars["actual"][~is_holdout].mean()
    )
    assert mean_squared_error(scored, scored["forecast"]) < mean_squared_error(
        scored, scored["naive"]
    )


def test_funding_forecast_beats_mean_and_naive_baselines(spark, sample, tmp_path):
    training_mean_sql = (
        "SELECT avg(fundingrate) FROM result WHERE timestamp < '2024-03-01'"
    )
    scored = queries.funding_rate_forecast(
        spark, sample, model_dir=str(tmp_path / "model")
    ).toPandas()
    baselines = (
        scored["naive"],
        run_reference_query("current_rates", sample, training_mean_sql)[0][0].as_py(),
    )
    assert all(
        mean_squared_error(scored, scored["forecast"])
        < mean_squared_error(scored, baseline)
        for baseline in baselines
    )
    assert spark.read.parquet(str(tmp_path / "model")).first().lookbacks == [1, 3, 21]


@pytest.mark.parametrize(
    ("query", "source", "series", "actual", "usable", "split", "min_history"),
    [
        (
            queries.volatility_forecast,
            "stored_bars",
            "asset_type, symbol",
            "ln(high / low)",
            VALID_RANGE_FILTER,
            "02-01",
            5,
        ),
        (
            queries.funding_rate_forecast,
            "current_rates",
            "symbol",
            "fundingrate",
            "isfinite(fundingrate)",
            "03-01",
            3,
        ),
    ],
    ids=["ranges", "funding"],
)
def test_holdout_rows_with_enough_history_get_finite_forecasts(
    spark, hostile, query, source, series, actual, usable, split, min_history
):
    expected_sql = f"""
        SELECT {series}, timestamp, {actual} AS actual, lag({actual}) OVER past AS naive FROM result WHERE {usable}
        WINDOW past AS (PARTITION BY {series} ORDER BY timestamp)
        QUALIFY row_number() OVER past > {min_history} AND timestamp >= '2024-{split}'
    """
    forecasts = query(spark, hostile).toArrow()
    assert_same_rows(
        forecasts.drop_columns("forecast"),
        run_reference_query(source, hostile, expected_sql),
    )
    assert np.isfinite(forecasts["forecast"].to_numpy()).all()


def test_forecasts_do_not_look_ahead_or_depend_on_partitioning():
    values = np.random.default_rng(1).gamma(2, size=200)
    rows = [
        ("A", START_TIME + timedelta(days=day), float(value))
        for day, value in enumerate(values)
    ]
    series_df = make_df(rows, "symbol string, timestamp timestamp, actual double")
    perturbed_df = series_df.withColumn(
        "actual",
        F.when(F.col("timestamp") < rows[170][1], F.col("actual")).otherwise(9.0),
    )

    def run_backtest(history_df, split_day: int) -> list[tuple]:
        return collect_sorted_rows(
            queries.FUNDING_FORECASTER.backtest(history_df, rows[split_day][1]),
            "timestamp",
            "forecast",
            "naive",
        )

    original = run_backtest(series_df, 150)
    perturbed = run_backtest(perturbed_df.repartition(3), 150)
    assert original[:21] == perturbed[:21] and original[21] != perturbed[21]


@pytest.mark.parametrize(("n_training_days", "n_learned"), [(2, 60), (0, 0)])
def test_model_is_saved_with_little_or_no_training_data(
    spark, tmp_path, n_training_days, n_learned
):
    rng = np.random.default_rng(3)
    rows = [
        (
            f"S{level}",
            START_TIME + timedelta(days=day),
            float(rng.normal(level, 10)) * 1e-5,
        )
        for level in range(60)
        for day in range(12)
    ]
    series_df = make_df(rows, "symbol string, timestamp timestamp, actual double")
    model_dir = str(tmp_path / "model")
    scored = queries.FUNDING_FORECASTER.backtest(
        series_df, START_TIME + timedelta(days=n_training_days), model_dir
    ).toPandas()
    assert (len(scored), spark.read.parquet(model_dir).first().n_rows) == (
        540,
        n_learned,
    )
    assert mean_squared_error(scored, scored["forecast"]) < 0.8 * mean_squared_error(
        scored, scored["naive"]
    )


def test_constant_series_is_forecast_exactly():
    rows = [("A", START_TIME + timedelta(days=day), 0.0001) for day in range(130)]
    series_df = make_df(rows, "symbol string, timestamp timestamp, actual double")
    assert set(
        collect_sorted_rows(
            queries.FUNDING_FORECASTER.backtest(series_df, rows[120][1]), "forecast"
        )
    ) == {(0.0001,)}


def reference_garch(returns: np.ndarray, alpha, beta) -> tuple:
    mean_square = np.mean(returns**2)
    loss, variance = 0.0, mean_square
    for value in returns:
        loss += np.log(variance / mean_square) + value**2 / variance
        variance = mean_square * (1 - alpha - beta) + alpha * value**2 + beta * variance
    return mean_square * (1 - alpha - beta), loss, np.sqrt(variance)


def test_garch_fit_is_at_least_as_good_as_grid_search(spark, snapshot):
    returns = run_reference_query(
        "daily_returns", snapshot, "SELECT * FROM result ORDER BY timestamp"
    ).to_pandas()
    histories = {
        key: group.to_numpy()
        for key, group in returns.groupby(["asset_type", "symbol"])["value"]
    }
    grid = np.transpose(
        [(alpha / 20, beta / 20) for alpha in range(20) for beta in range(20 - alpha)]
    )
    fits = collect_sorted_rows(queries.garch_volatility(spark, snapshot))
    assert {fit[:2] for fit in fits} == {
        key
        for key, history in histories.items()
        if len(history) >= 30 and history.any()
    }
    for market, symbol, n_days, omega, alpha, beta, loss, next_volatility in fits:
        history = histories[market, symbol]
        assert n_days == len(history) and min(alpha, beta) >= 0 and alpha + beta <= 0.99
        assert (omega, loss, next_volatility) == pytest.approx(
            reference_garch(history, alpha, beta)
        )
        assert loss <= reference_garch(history, *grid)[1].min() + 1e-6


def test_pca_loadings_match_dense_svd(spark, snapshot):
    predicate = f"asset_type = 'contract' AND {USDT_ONLY}"
    returns = run_reference_query(
        "daily_returns", snapshot, f"SELECT * FROM result WHERE {predicate}"
    ).to_pandas()
    matrix = returns.pivot(index="timestamp", columns="symbol", values="value").dropna(
        axis=1, thresh=20
    )
    _, singular_values, components = np.linalg.svd(
        (matrix - matrix.mean()).fillna(0), full_matrices=False
    )
    actual = compute_pca_loadings(
        daily_returns(read_table(spark, snapshot, "klines").where(predicate))
    )
    actual = actual.toPandas().sort_values(["factor", "symbol"])
    expected_loadings = [
        component * np.sign(component[np.abs(component).argmax()])
        for component in components[:3]
    ]
    assert list(actual["symbol"]) == 3 * list(matrix.columns)
    assert list(actual["loading"]) == pytest.approx(
        list(np.concatenate(expected_loadings)), abs=1e-8
    )
    assert list(actual["explained_share"].unique()) == pytest.approx(
        list(singular_values[:3] ** 2 / np.sum(singular_values**2))
    )


def test_pca_converges_when_basis_cannot_span_all_days():
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(400, 1)) * rng.normal(size=300) + rng.normal(
        size=(400, 300)
    )
    rows = [
        (f"S{symbol:03}", START_TIME + timedelta(days=day), value)
        for (day, symbol), value in np.ndenumerate(matrix)
    ]
    actual = collect_sorted_rows(
        compute_pca_loadings(
            make_df(rows, "symbol string, timestamp timestamp, value double")
        )
    )
    components = np.linalg.svd(matrix - matrix.mean(axis=0), full_matrices=False).Vh[:3]
    assert [abs(loading) for _, _, loading, _ in actual] == pytest.approx(
        list(np.abs(components).ravel()), abs=1e-8
    )


def test_empty_cluster_is_reseeded_at_farthest_point():
    points_df = make_df(
        [([value],) for value in (0.0, 1.0, 10.0, 11.0, 30.0)], "point array<double>"
    )
    trials_df = points_df.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.lit(clustering._NUM_INITS - 1)))
    )
    assert clustering._run_lloyd_iterations(
        trials_df, [[[0.0], [11.0], [999.0]]] * clustering._NUM_INITS
    ) == [[0.5], [10.5], [30.0]]


def test_factor_count_does_not_exceed_matrix_rank():
    signs = {"A": -1, "B": 1, "FLAT": 0}
    rows = [
        (symbol, START_TIME + timedelta(days=day), sign * math.sin(day))
        for symbol, sign in signs.items()
        for day in range(25)
    ]
    loadings_df = compute_pca_loadings(
        make_df(rows, "symbol string, timestamp timestamp, value double")
    )
    assert collect_sorted_rows(
        loadings_df, "factor", "symbol", "round(loading, 4)"
    ) == [(1, "A", 0.7071), (1, "B", -0.7071), (1, "FLAT", 0)]


def test_liquidity_tiers_are_a_stable_kmeans_clustering(spark, snapshot):
    tiers_df = queries.symbol_liquidity_tiers(spark, snapshot)
    tiers_pdf = tiers_df.toPandas()
    log_features = np.log(tiers_pdf[["n_trades", "mean_value", "n_hours"]])
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(tiers_pdf["tier"]).mean()
    nearest_tier = (
        np.linalg.norm(
            points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        ).argmin(axis=1)
        + 1
    )
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids["n_trades"].is_monotonic_decreasing
    )
    assert (nearest_tier == tiers_pdf["tier"]).mean() >= 0.98
    rerun_df = assign_liquidity_tiers(
        read_trades(spark, snapshot).where(USDT_ONLY).repartition(5)
    )
    assert collect_sorted_rows(
        rerun_df, "asset_type", "symbol", "tier"
    ) == collect_sorted_rows(tiers_df, "asset_type", "symbol", "tier")


@pytest.mark.parametrize(
    ("counts", "tiers"),
    [
        ([1], [1]),
        ([3, 3, 3], [1, 1, 1]),
        ([1, 9, 1], [2, 1, 2]),
        ([1, 99, 100, 101], [4, 3, 2, 1]),
    ],
)
def test_small_inputs_get_one_tier_per_distinct_feature_vector(counts, tiers):
    rows = [
        contract_trade("2024-01-01", f"S{index}", 0.1)
        for index, count in enumerate(counts)
        for _ in range(count)
    ]
    assert [
        tier
        for _, tier in collect_sorted_rows(
            assign_liquidity_tiers(contract_trades(rows)), "symbol", "tier"
        )
    ] == tiers


def test_synthetic_regimes_are_recovered():
    rng = np.random.default_rng(2)
    regime_params = {
        "calm": (0, 0.005),
        "trending": (0.012, 0.004),
        "turbulent": (0, 0.08),
    }
    bars, expected = [], {}
    for symbol in "ABCDEFGH":
        regimes = np.repeat(rng.permutation(list(regime_params)), 40)
        closes = 100 * np.exp(
            np.cumsum([rng.normal(*regime_params[regime]) for regime in regimes])
        )
        bars += [
            bar(START_TIME + timedelta(days=day), float(close), symbol)
            for day, close in enumerate(closes)
        ]
        expected |= {
            (symbol, day): regime for day, regime in enumerate(regimes) if day % 40 >= 7
        }
    labelled_df = classify_regimes(
        make_df(bars, schemas.KLINES), make_df([], schemas.FUNDING_RATES)
    )
    actual = {
        (symbol, day): regime
        for symbol, day, regime in collect_sorted_rows(
            labelled_df, "symbol", "dayofyear(date) - 1", "regime"
        )
    }
    assert np.mean([actual[key] == regime for key, regime in expected.items()]) > 0.85


def test_high_funding_alone_triggers_turbulent_regime_and_short_series_are_retained():
    closes = [100.0 * 1.01 ** (day % 2 if day < 60 else day - 60) for day in range(90)]
    bars = [
        bar(START_TIME + timedelta(days=day), close, "A")
        for day, close in enumerate(closes)
    ]
    bars += [
        bar(START_TIME + timedelta(days=day), close, "SHORT")
        for day, close in enumerate(closes[:2])
    ]
    rates = [
        (
            START_TIME + timedelta(days=day),
            "A",
            0.01 if 30 <= day < 54 else 0.0001,
            START_TIME,
        )
        for day in range(90)
    ]
    labelled_df = classify_regimes(
        make_df(bars, schemas.KLINES), make_df(rates, schemas.FUNDING_RATES)
    )
    daily_regimes = [
        row[2:]
        for row in collect_sorted_rows(
            labelled_df, "symbol", "date", "n_returns", "regime"
        )
    ]
    assert [daily_regimes[index] for index in (0, 20, 45, 80, 90)] == [
        (0, None),
        (7, "calm"),
        (7, "turbulent"),
        (7, "trending"),
        (0, None),
    ]
    assert daily_regimes[91:] == [(1, "calm")]


def test_regime_classification_handles_constant_and_invalid_series(spark, hostile):
    regimes = queries.market_regimes(spark, hostile).toPandas()
    symbol_days_sql = "SELECT DISTINCT symbol, timestamp::DATE FROM result WHERE asset_type = 'contract' AND freq = '1d'"
    assert (
        len(regimes)
        == len(regimes.groupby(["symbol", "date"]))
        == run_reference_query("stored_bars", hostile, symbol_days_sql).num_rows
    )
    assert regimes["regime"].isna().equals(regimes["n_returns"] == 0)
    regimes = regimes[regimes["n_returns"] > 0]
    assert np.isfinite(regimes[["volatility", "trend"]]).all(axis=None)
    assert set(regimes["regime"]) == {"calm", "trending", "turbulent"}
    assert (
        regimes["trend"].abs().groupby(regimes["regime"]).mean().idxmax() == "trending"
    )


def test_every_hour_with_valid_trades_gets_a_finite_anomaly_score(spark, hostile):
    hourly_counts_sql = "SELECT asset_type, symbol, date_trunc('hour', event_time) AS hour, count(*) AS n_trades FROM result"
    scores = queries.unusual_trading_scores(spark, hostile).toArrow()
    assert_same_rows(
        scores.select(range(4)),
        run_reference_query(
            "usable_trades", hostile, f"{hourly_counts_sql} GROUP BY ALL"
        ),
    )
    assert np.isfinite(scores["score"].to_numpy()).all()


def test_injected_pump_and_wash_trades_score_highest():
    rng = np.random.default_rng(5)
    start = START_TIME.timestamp()
    rows = [
        contract_trade(
            start + rng.uniform(0, 720_000),
            symbol,
            rng.normal(100, 0.1),
            rng.lognormal(),
            side,
        )
        for symbol in ("PUMPED", "WASHED", "PLAIN")
        for side in ("Buy", "Sell") * 1000
    ]
    rows += [
        contract_trade(
            start + 36_000 + step, "PUMPED", 100 + step / 4, 5.0 + step, "Buy"
        )
        for step in range(100)
    ]
    rows += [
        contract_trade(start + 72_000 + step, "WASHED", 100.0, 7.0, side)
        for step, side in enumerate(("Buy", "Sell") * 3)
    ]
    scores = score_hourly_anomalies(contract_trades(rows)).toPandas()
    signals = dict(scores.nlargest(2, "score")[["symbol", "main_signal"]].to_numpy())
    assert signals == {"WASHED": "matched_volume", "PUMPED": "price_range"}
    assert 2 <= scores["unusual"].sum() <= 0.02 * len(scores)
