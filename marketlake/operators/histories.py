"""Daily series collected into one row each, for fitting models with NumPy inside a task.

A daily series grows by one value per day regardless of trading volume, so a century of data fits in a megabyte.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_histories(
    daily_df: DataFrame, keys: Sequence[str], min_days: int, **extra_aggs: Column
) -> DataFrame:
    """Collect time-ordered ``times`` (epoch microseconds) and ``values`` for series with at least ``min_days`` rows."""
    points = F.sort_array(
        F.collect_list(F.struct(F.unix_micros("timestamp").alias("time"), "value"))
    )
    columns = {"times": points["time"], "values": points["value"]} | extra_aggs
    histories = daily_df.groupBy(*keys).agg(
        *(column.alias(name) for name, column in columns.items())
    )
    return histories.where(F.size("times") >= min_days)


def histories_to_matrix(
    times: pd.Series, values: pd.Series, days: np.ndarray
) -> np.ndarray:
    """Pivot a batch of histories into a matrix with one column per entry in ``days`` and NaN for missing values."""
    row_idx = np.repeat(np.arange(len(times)), times.map(len))
    column_idx = pd.Index(days).get_indexer(np.concatenate(times.to_list()))
    matched = column_idx >= 0
    matrix = np.full((len(times), len(days)), np.nan)
    matrix[row_idx[matched], column_idx[matched]] = np.concatenate(values.to_list())[
        matched
    ]
    return matrix


def centred(matrix: np.ndarray) -> np.ndarray:
    """Mean-center each row and fill missing values with 0."""
    means = np.nansum(matrix, axis=1) / np.isfinite(matrix).sum(axis=1).clip(min=1)
    return np.nan_to_num(matrix - means[:, None])
