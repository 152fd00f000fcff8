"""Running totals, ranks and medians over groups of any size.

A window over a whole group sorts it in one task. To avoid that, each group is range-partitioned into ordered
chunks. Windows run within each chunk, and the group-wide window sees only one summary row per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_CHUNKS_PER_DOUBLING = 64
_NULL_CHUNK_ID = 2**63 - 1


def chunk_window(keys: Sequence[str], *order_by: Column | str) -> WindowSpec:
    """Return a per-chunk window. ``chunk`` comes first, as Spark sorts faster on a high-cardinality leading key."""
    return Window.partitionBy("chunk", *keys).orderBy(*order_by)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_chunk_totals(
    df: DataFrame, keys: Sequence[str], chunk_id: Column, amount: Column
) -> DataFrame:
    """Add ``chunk`` and three sums of ``amount``: ``before_chunk``, ``in_chunk`` and ``in_group``.

    Rows with a null ``chunk_id`` sort last.
    """
    chunked = df.withColumn("chunk", F.coalesce(chunk_id, F.lit(_NULL_CHUNK_ID)))
    group_window = Window.partitionBy(*keys)
    preceding_total = F.sum("in_chunk").over(
        preceding_frame(group_window.orderBy("chunk"))
    )
    totals = (
        chunked.groupBy(*keys, "chunk")
        .agg(F.sum(amount).alias("in_chunk"))
        .withColumn("before_chunk", F.coalesce(preceding_total, F.lit(0)))
        .withColumn("in_group", F.sum("in_chunk").over(group_window))
    )
    return chunked.join(totals, ["chunk", *keys])


def _log_bucket(value_col: str) -> Column:
    """Map a positive value to a log-scale chunk ID; each chunk spans about one percent."""
    return F.floor(F.log2(value_col) * _CHUNKS_PER_DOUBLING)


def with_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, *tie_breakers: str
) -> DataFrame:
    """Add a 1-based ``rank`` by descending ``value_col``, which must be non-negative. Remaining ties share a rank."""
    rank_in_chunk = F.rank().over(chunk_window(keys, F.desc(value_col), *tie_breakers))
    return with_chunk_totals(df, keys, -_log_bucket(value_col), F.lit(1)).select(
        *df.columns, (F.col("before_chunk") + rank_in_chunk).cast("int").alias("rank")
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, count: Column | int = 1
) -> DataFrame:
    """Compute each group's exact ``lower_median`` and ``upper_median`` of ``value_col``, which must be positive.

    Each row represents ``count`` observations. Equal values are pre-aggregated before the shuffle, and only the
    chunks that contain the median are sorted.
    """
    histogram = df.groupBy(*keys, value_col).agg(F.sum(F.lit(count)).alias("n"))
    median_chunks = with_chunk_totals(
        histogram, keys, _log_bucket(value_col), F.col("n")
    ).where("in_group BETWEEN 2 * before_chunk AND 2 * (before_chunk + in_chunk)")
    cumulative_count = F.col("before_chunk") + F.sum("n").over(
        cumulative_frame(chunk_window(keys, value_col))
    )
    return (
        median_chunks.withColumn("reached", cumulative_count)
        .where("in_group BETWEEN 2 * (reached - n) AND 2 * reached")
        .groupBy(*keys)
        .agg(
            F.min(value_col).alias("lower_median"),
            F.max(value_col).alias("upper_median"),
        )
    )
