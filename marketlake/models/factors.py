"""Principal component analysis of daily returns.

The number of symbols is unbounded, but there is only one timestamp per day, so the leading eigenvectors are computed
over days using block Krylov iteration. Each pass multiplies the days-by-days Gram matrix by a days-by-32 block, summing
per-symbol contributions. The Gram matrix is never materialized, and each symbol's loading is a final dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.folders import create_empty_df
from marketlake.operators.histories import collect_histories
from marketlake.session import materialize

_BLOCK_SIZE = 32
# At this size, the basis is truncated to its leading Ritz vectors (thick restart).
_MAX_BASIS_SIZE = 8 * _BLOCK_SIZE
_TOLERANCE = 1e-11

# About 700 years of daily data; keeps a broadcast block within 64 MiB.
_MAX_TIMESTAMPS = 2**18

# Components below this explained variance ratio are treated as numerical noise and dropped.
_MIN_VARIANCE_RATIO = 1e-12

# Eigenvalues in descending order, and a matrix with the corresponding eigenvectors (one entry per day) as columns.
Decomposition = tuple[np.ndarray, np.ndarray]


def compute_pca_loadings(
    returns: DataFrame, n_factors: int = 3, min_days: int = 20
) -> DataFrame:
    """Compute each symbol's ``loading`` on the leading components of the centred returns, treating missing ones as 0.

    Each component has unit norm, with its sign chosen so that its largest-magnitude entry is positive.
    """
    sum_of_squares = F.expr("var_pop(value) * count(*)")
    histories = materialize(
        collect_histories(returns, ["symbol"], min_days, spread=sum_of_squares)
    )
    (total_sum_of_squares,) = histories.agg(F.sum("spread")).first()
    if not total_sum_of_squares:
        return create_empty_df(
            returns.sparkSession,
            "factor int, symbol string, loading double, explained_share double",
        )
    days = np.sort(
        histories.select(F.explode("times"))
        .distinct()
        .limit(_MAX_TIMESTAMPS + 1)
        .toArrow()[0]
        .to_numpy()
    )
    if len(days) > _MAX_TIMESTAMPS or n_factors > _BLOCK_SIZE:
        raise ValueError(
            f"this takes up to {_BLOCK_SIZE} factors of daily returns, on up to {_MAX_TIMESTAMPS} timestamps"
        )
    eigenvalues, eigenvectors = _top_eigenpairs(histories, days, n_factors)
    is_significant = eigenvalues > _MIN_VARIANCE_RATIO * total_sum_of_squares
    loadings = materialize(
        _compute_loadings(
            histories,
            days,
            eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant]),
        )
    )
    largest_loadings = loadings.groupBy("place").agg(
        F.expr("min_by(loading, (-round(abs(loading), 12), symbol))")
    )
    signs = [
        1.0 if loading > 0 else -1.0
        for _, loading in sorted(largest_loadings.collect())
    ]
    return loadings.select(
        (F.col("place") + 1).alias("factor"),
        "symbol",
        (F.col("loading") * F.get(F.lit(signs), "place")).alias("loading"),
        F.get(F.lit((eigenvalues / total_sum_of_squares).tolist()), "place").alias(
            "explained_share"
        ),
    )


def _compute_loadings(
    histories: DataFrame, days: np.ndarray, weights: np.ndarray
) -> DataFrame:
    @F.pandas_udf("array<double>")
    def project_returns(times: pd.Series, values: pd.Series) -> pd.Series:
        return pd.Series(
            [
                (returns - returns.mean()) @ weights[days.searchsorted(timestamps)]
                for timestamps, returns in zip(times, values)
            ]
        )

    return histories.select(
        "symbol",
        F.posexplode(project_returns("times", "values")).alias("place", "loading"),
    )


def _top_eigenpairs(
    histories: DataFrame, days: np.ndarray, n_factors: int
) -> Decomposition:
    """Find the Gram matrix's top eigenpairs by Rayleigh-Ritz projection, extending the basis with the residuals."""
    block = np.linalg.qr(
        np.random.default_rng(0).normal(size=(len(days), _BLOCK_SIZE))
    ).Q
    basis = gram_basis = np.empty((len(days), 0))
    while True:
        basis = np.hstack([basis, block])
        gram_basis = np.hstack([gram_basis, _gram_product(histories, days, block)])
        eigenvalues, rotation = np.linalg.eigh(basis.T @ gram_basis)
        eigenvalues = eigenvalues[::-1]
        basis = basis @ rotation[:, ::-1]
        gram_basis = gram_basis @ rotation[:, ::-1]
        residuals = (gram_basis - basis * eigenvalues)[:, :_BLOCK_SIZE]
        if (
            basis.shape[1] == len(days)
            or np.linalg.norm(residuals[:, :n_factors]) <= _TOLERANCE * eigenvalues[0]
        ):
            return eigenvalues[:n_factors], basis[:, :n_factors]
        if basis.shape[1] >= _MAX_BASIS_SIZE:
            basis = basis[:, : 2 * _BLOCK_SIZE]
            gram_basis = gram_basis[:, : 2 * _BLOCK_SIZE]
        block = np.linalg.qr(np.hstack([basis, residuals])).Q[:, basis.shape[1] :]


def _gram_product(
    histories: DataFrame, days: np.ndarray, block: np.ndarray
) -> np.ndarray:
    def compute_partial_product(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        product = np.zeros(block.shape)
        for batch in batches:
            for times, values in zip(batch["times"], batch["values"]):
                day_indices = days.searchsorted(times)
                centred = values - values.mean()
                product[day_indices] += np.outer(centred, centred @ block[day_indices])
        nonzero_indices = np.flatnonzero(product)
        yield pd.DataFrame(
            {"cell": nonzero_indices, "share": product.ravel()[nonzero_indices]}
        )

    sums = (
        histories.mapInPandas(compute_partial_product, "cell bigint, share double")
        .groupBy("cell")
        .sum("share")
        .toArrow()
    )
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), block.size).reshape(
        block.shape
    )
