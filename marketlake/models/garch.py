"""GARCH(1,1) with variance targeting (Bollerslev, J. Econometrics, 1986), one model per symbol."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.histories import collect_histories
from marketlake.schemas import INSTRUMENT_KEY

MAX_PERSISTENCE = 0.99

_FIT_COLUMNS = ("omega", "alpha", "beta", "loss", "next_volatility")

# The loss can have several local minima, so the grid search runs coarse to fine.
_GRID_STEPS = (0.05, 0.01, 0.002)


def fit_garch(returns: DataFrame, min_days: int = 30) -> DataFrame:
    """Fit a model to each symbol's daily returns, collected into one row, and forecast next-day volatility."""

    @F.pandas_udf(", ".join(f"{name} double" for name in _FIT_COLUMNS))
    def fit_udf(histories: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_fit_series(np.square(history)) for history in histories],
            columns=_FIT_COLUMNS,
        )

    return (
        collect_histories(
            returns,
            INSTRUMENT_KEY,
            min_days,
            n_days=F.count("*"),
            moves=F.expr("sum(value * value) > 0"),
        )
        .where("moves")
        .withColumn("fit", fit_udf("values"))
        .select(*INSTRUMENT_KEY, "n_days", "fit.*")
    )


def _fit_series(squared_returns: np.ndarray) -> tuple[float, ...]:
    mean_square = squared_returns.mean()
    alpha, beta, radius = 0.5, 0.5, 0.5
    for step in _GRID_STEPS:
        offsets = np.arange(-round(radius / step), round(radius / step) + 1) * step
        alphas, betas = (
            axis.ravel().round(6) + 0.0
            for axis in np.meshgrid(alpha + offsets, beta + offsets)
        )
        is_feasible = (alphas >= 0) & (betas >= 0) & (alphas + betas <= MAX_PERSISTENCE)
        alphas = alphas[is_feasible]
        betas = betas[is_feasible]
        losses, next_variances = _compute_losses(
            squared_returns / mean_square, alphas, betas
        )
        best_idx = losses.round(9).argmin()
        alpha, beta, radius = alphas[best_idx], betas[best_idx], step
    omega = mean_square * (1 - alpha - beta)
    return (
        omega,
        alpha,
        beta,
        losses[best_idx],
        np.sqrt(next_variances[best_idx] * mean_square),
    )


def _compute_losses(
    shocks: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the loss and final variance for each (alpha, beta) pair, in units of the mean squared return."""
    losses = np.zeros_like(alphas)
    variances = np.ones_like(alphas)
    omegas = 1 - alphas - betas
    for shock in shocks:
        losses += np.log(variances) + shock / variances
        variances = omegas + alphas * shock + betas * variances
    return losses, variances
