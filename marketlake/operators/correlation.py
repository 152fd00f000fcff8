"""Exact all-pairs Pearson correlation without materializing a row per pair.

The correlation matrix is split into tiles of up to about ``block_size`` series per side. A task computes a tile
with a few matrix products, and its output is linear in the tile's side length: either each series' top-k
peers, or a spanning forest of the edges that meet a correlation threshold.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.histories import (
    collect_histories,
    histories_to_matrix,
    centred,
)
from marketlake.session import materialize, get_task_slots

BLOCK_SIZE = 1000

# Below this fraction of the sum of squares, a one-pass variance loses too much precision to cancellation.
_CANCELLATION_THRESHOLD = 1e-4


class CorrelationTile(NamedTuple):
    """Correlations of the ``rows`` symbols with the ``columns`` symbols, both sorted; NaN if undefined."""

    rows: np.ndarray
    columns: np.ndarray
    n_common: np.ndarray
    correlation: np.ndarray
    on_diagonal: bool

    def both_ways(self) -> Iterator[CorrelationTile]:
        """Yield this tile and, if it is off the diagonal, its transpose."""
        yield self
        if not self.on_diagonal:
            yield CorrelationTile(
                self.columns, self.rows, self.n_common.T, self.correlation.T, False
            )


def find_top_k_peers(
    df: DataFrame, k: int, min_common: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the ``k`` most correlated peers of each symbol in ``df`` (symbol, timestamp, value).

    Correlations are compared at 9 decimals so that floating-point noise does not affect the ranking.
    """

    def tile_top_k(tile: CorrelationTile) -> pd.DataFrame:
        return pd.concat([_top_k_per_row(view, k) for view in tile.both_ways()])

    schema = (
        "symbol string, peer string, n_common bigint, correlation double, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("score"), "peer")
    )
    return (
        _reduce_tiles(df, min_common, block_size, tile_top_k, schema)
        .select("symbol", rank.alias("rank"), "peer", "n_common", "correlation")
        .where(F.col("rank") <= k)
    )


def find_correlated_edges(
    df: DataFrame, threshold: float, min_common: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return, per tile, each connected ``symbol`` with its degree (``n_links``) and component root (``reaches``).

    The root is the smallest symbol reachable within the tile. Summing ``n_links`` gives a symbol's total degree,
    and the ``symbol``-``reaches`` edges form the same components as all correlations at or above ``threshold``.
    """

    def tile_spanning_forest(tile: CorrelationTile) -> pd.DataFrame:
        return _spanning_forest(tile, threshold)

    schema = "symbol string, n_links bigint, reaches string"
    return _reduce_tiles(df, min_common, block_size, tile_spanning_forest, schema)


def _reduce_tiles(
    df: DataFrame,
    min_common: int,
    block_size: int,
    reduce_fn: Callable[[CorrelationTile], pd.DataFrame],
    schema: str,
) -> DataFrame:
    series = materialize(
        collect_histories(df, ["symbol"], min_common).where(
            "array_min(values) < array_max(values)"
        )
    )
    # n blocks produce about n * n / 2 tiles; aim for at least two tiles per task slot.
    n_blocks = max(
        math.ceil(series.count() / block_size),
        math.ceil(2 * math.sqrt(get_task_slots(df.sparkSession))),
    )
    n_tiles = n_blocks * (n_blocks + 1) // 2

    def reduce_tile(key: tuple[int, int], histories: pd.DataFrame) -> pd.DataFrame:
        return reduce_fn(
            _compute_tile(histories.sort_values("symbol"), *key, min_common)
        )

    return (
        series.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(n_blocks)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        .selectExpr(
            "*",
            "least(block, partner) AS row_block",
            "greatest(block, partner) AS column_block",
        )
        .repartition(
            min(n_tiles, 8 * get_task_slots(df.sparkSession)),
            "row_block",
            "column_block",
        )
        .groupBy("row_block", "column_block")
        .applyInPandas(reduce_tile, schema)
    )


def _compute_tile(
    histories: pd.DataFrame, row_block: int, column_block: int, min_common: int
) -> CorrelationTile:
    """Compute one tile. Days present in only one series are dropped, so one long series can't widen the matrices."""
    days, series_per_day = np.unique(
        np.concatenate(histories["times"].to_list()), return_counts=True
    )
    matrix = histories_to_matrix(
        histories["times"], histories["values"], days[series_per_day > 1]
    )
    symbols = histories["symbol"].to_numpy()
    blocks = histories["block"].to_numpy()
    row_mask = blocks == row_block
    column_mask = blocks == column_block
    with np.errstate(invalid="ignore", divide="ignore"):
        n_common, correlation = _pairwise_pearson(
            matrix[row_mask], matrix[column_mask], min_common
        )
    if row_block == column_block:
        correlation = np.where(
            np.tri(len(correlation), dtype=bool), correlation, correlation.T
        )
        np.fill_diagonal(correlation, np.nan)
    return CorrelationTile(
        symbols[row_mask],
        symbols[column_mask],
        n_common,
        correlation,
        row_block == column_block,
    )


def _pairwise_pearson(
    left: np.ndarray, right: np.ndarray, min_common: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlap count and correlation of each ``left`` row with each ``right`` row, skipping NaNs pairwise."""
    x, y = centred(left), centred(right).T
    has_x = np.isfinite(left).astype(float)
    has_y = np.isfinite(right).astype(float).T
    n = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    sum_xx = (x * x) @ has_y
    sum_yy = has_x @ (y * y)
    sq_dev_x = sum_xx - sum_x**2 / n
    sq_dev_y = sum_yy - sum_y**2 / n
    correlation = (x @ y - sum_x * sum_y / n) / np.sqrt(sq_dev_x * sq_dev_y)
    has_min_common = n >= min_common
    unstable = has_min_common & (
        (sq_dev_x <= _CANCELLATION_THRESHOLD * sum_xx)
        | (sq_dev_y <= _CANCELLATION_THRESHOLD * sum_yy)
    )
    for row in np.flatnonzero(unstable.any(axis=1)):
        correlation[row, unstable[row]] = _two_pass_pearson(
            left[row], right[unstable[row]]
        )
    return n.astype(np.int64), np.where(has_min_common, correlation.clip(-1, 1), np.nan)


def _two_pass_pearson(series: np.ndarray, peers: np.ndarray) -> np.ndarray:
    common_mask = np.isfinite(series) & np.isfinite(peers)
    masked = [np.where(common_mask, values, np.nan) for values in (series, peers)]
    has_variance = np.logical_and(
        *(np.nanmin(values, axis=1) < np.nanmax(values, axis=1) for values in masked)
    )
    x, y = map(centred, masked)
    return np.where(
        has_variance,
        (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1)),
        np.nan,
    )


def _top_k_per_row(tile: CorrelationTile, k: int) -> pd.DataFrame:
    score = tile.correlation.round(9)
    top_k_idx = np.argsort(-score, axis=1, kind="stable")[:, :k]
    row_idx = np.repeat(np.arange(len(top_k_idx)), top_k_idx.shape[1])
    column_idx = top_k_idx.ravel()
    return pd.DataFrame(
        {
            "symbol": tile.rows[row_idx],
            "peer": tile.columns[column_idx],
            "n_common": tile.n_common[row_idx, column_idx],
            "correlation": tile.correlation[row_idx, column_idx],
            "score": score[row_idx, column_idx],
        }
    ).dropna()


def _spanning_forest(tile: CorrelationTile, threshold: float) -> pd.DataFrame:
    symbols = np.union1d(tile.rows, tile.columns)
    adjacency = np.zeros((len(symbols), len(symbols)), dtype=bool)
    for view in tile.both_ways():
        cells = np.ix_(
            np.searchsorted(symbols, view.rows), np.searchsorted(symbols, view.columns)
        )
        adjacency[cells] = view.correlation >= threshold
    degrees = adjacency.sum(axis=1)
    root = np.full(len(symbols), -1)
    for start in np.flatnonzero(degrees):
        frontier = [start] if root[start] < 0 else []
        while len(frontier):
            root[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (root < 0))
    return pd.DataFrame(
        {"symbol": symbols, "n_links": degrees, "reaches": symbols[root]}
    )[degrees > 0]
