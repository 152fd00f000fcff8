"""Lags, rolling windows and linear recurrences over time series of any length.

A series has one row per ``timestamp``. Each window partition is limited to one month or one block of rows,
or to one summary row per month or block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketlake.operators.chunks import preceding_frame, cumulative_frame, chunk_window

BLOCK_ROWS = 512


def in_sequence(rows: DataFrame, keys: Sequence[str], *lag_columns: str) -> DataFrame:
    """Add each row's zero-based ``position`` in its series and ``previous_<name>`` for each of ``lag_columns``."""
    chunked = rows.withColumn("chunk", F.trunc("timestamp", "month"))
    series_window = Window.partitionBy(*keys).orderBy("chunk")
    carry_in = (
        chunked.groupBy(*keys, "chunk")
        .agg(
            F.count("*").alias("n"),
            *(F.max_by(name, "timestamp").alias(name) for name in lag_columns),
        )
        .select(
            *keys,
            "chunk",
            F.coalesce(F.sum("n").over(preceding_frame(series_window)), F.lit(0)).alias(
                "before_chunk"
            ),
            *(
                F.lag(name).over(series_window).alias(f"carried_{name}")
                for name in lag_columns
            ),
        )
    )
    month_window = chunk_window(keys, "timestamp")
    row_number = F.row_number().over(month_window)

    def lag_across_chunks(name: str) -> Column:
        return F.when(row_number == 1, F.col(f"carried_{name}")).otherwise(
            F.lag(name).over(month_window)
        )

    return chunked.join(carry_in, ["chunk", *keys]).select(
        *rows.columns,
        (F.col("before_chunk") + row_number - 1).alias("position"),
        *(lag_across_chunks(name).alias(f"previous_{name}") for name in lag_columns),
    )


def with_rolling_columns(
    rows: DataFrame,
    keys: Sequence[str],
    length: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns whose frames span at most the last ``length`` rows of an :func:`in_sequence` series.

    ``build_columns`` receives the ordered window spec. The last ``length - 1`` rows of each block are
    replicated into the next block so that frames can cross block boundaries.
    """
    block_size = max(BLOCK_ROWS, 16 * length)
    block_ids = F.expr(
        f"sequence(position div {block_size}, (position + {length - 1}) div {block_size})"
    )
    return (
        rows.withColumn("chunk", F.explode(block_ids))
        .withColumns(dict(build_columns(chunk_window(keys, "position"))))
        .where(f"chunk = position div {block_size}")
        .drop("chunk")
    )


class LinearRecurrence(NamedTuple):
    """The recurrence ``y[i] = decay * y[i - 1] + step[i]``, with initial value 0 and ``0.5 <= decay < 1``."""

    decay: float
    step: Column


def with_recurrences(
    rows: DataFrame, keys: Sequence[str], **recurrences: LinearRecurrence
) -> DataFrame:
    """Add linear recurrences over the full history of each :func:`in_sequence` series, using a parallel scan.

    Steps are discounted to the end of their block so that they can be summed. Folding the block sums
    gives each block's initial value.
    """
    rows_to_block_end = F.expr(f"{BLOCK_ROWS - 1} - position % {BLOCK_ROWS}")
    discount = {
        name: F.pow(F.lit(spec.decay), rows_to_block_end)
        for name, spec in recurrences.items()
    }
    steps = rows.withColumn("chunk", F.expr(f"position div {BLOCK_ROWS}")).withColumns(
        {name: spec.step * discount[name] for name, spec in recurrences.items()}
    )
    carry_in = (
        steps.groupBy(*keys, "chunk")
        .agg(*(F.sum(name).alias(name) for name in recurrences))
        .select(
            *keys,
            "chunk",
            *(
                _block_carry_in(keys, name, spec.decay)
                for name, spec in recurrences.items()
            ),
        )
    )
    block_frame = cumulative_frame(chunk_window(keys, "position"))
    values = (
        (
            (F.col(f"inherited_{name}") + F.sum(name).over(block_frame))
            / discount[name]
        ).alias(name)
        for name in recurrences
    )
    return steps.join(carry_in, ["chunk", *keys]).select(*rows.columns, *values)


def _block_carry_in(keys: Sequence[str], name: str, decay: float) -> Column:
    """Return the contribution of earlier blocks, discounted to the end of the current block.

    The window frame stops where the weight underflows to 0 in double precision.
    """
    if not 0.5 <= decay < 1:
        raise ValueError(f"decay of {name} must be from 0.5 to below 1, not {decay}")
    block_decay = decay**BLOCK_ROWS
    lookback = math.ceil(math.log(math.ulp(0.0)) / math.log(block_decay))
    prior_sums = F.collect_list(name).over(
        Window.partitionBy(*keys).orderBy("chunk").rowsBetween(-lookback, -1)
    )
    carry_in = F.aggregate(
        prior_sums, F.lit(0.0), lambda acc, block_sum: (acc + block_sum) * block_decay
    )
    return carry_in.alias(f"inherited_{name}")
