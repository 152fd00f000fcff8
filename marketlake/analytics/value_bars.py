"""Value bars (dollar bars), which sample trades by turnover instead of time.

Each trade is assigned to a bar by the cumulative turnover of all preceding trades. Totals use fixed-point
integers in units of 1e-8, because a floating-point sum would depend on the partitioning and could move
a trade into the next bar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.chunks import preceding_frame, with_chunk_totals, chunk_window
from marketlake.operators.instants import time_chunk

_FIXED_POINT_SCALE = 10**8
_SORT_COLUMNS = ("event_time", "trdmatchid", "id", "price", "size", "value")


def build_value_bars(trades: DataFrame, value_per_bar: int) -> DataFrame:
    """Aggregate each symbol's trades into bars of about ``value_per_bar``. Large trades leave gaps in ``bar_no``."""
    distinct_trades = (
        trades.where("turnover > 0 AND turnover < 1e15")
        .withColumn(
            "value",
            F.expr(
                f"cast(cast(turnover AS decimal(23, 8)) * {_FIXED_POINT_SCALE} AS decimal(23, 0))"
            ),
        )
        .groupBy(*_SORT_COLUMNS, "symbol")
        .agg(F.count("*").alias("copies"))
    )
    row_value = F.expr("value * copies")
    window = chunk_window(["symbol"], *_SORT_COLUMNS)
    with_running_totals = with_chunk_totals(
        distinct_trades, ["symbol"], time_chunk(), row_value
    ).withColumns(
        {
            "before": F.col("before_chunk")
            + F.coalesce(F.sum(row_value).over(preceding_frame(window)), F.lit(0)),
            "place": F.shiftleft("chunk", 32) + F.row_number().over(window),
        }
    )
    return (
        _split_duplicates_across_bars(
            with_running_totals, value_per_bar * _FIXED_POINT_SCALE
        )
        .groupBy("symbol", "bar_no")
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.min_by("price", "place").alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", "place").alias("close"),
            F.expr("sum(size * copies) AS volume"),
            F.expr(f"double(sum(value * copies)) / {_FIXED_POINT_SCALE} AS turnover"),
            F.sum("copies").alias("n_trades"),
        )
    )


def _split_duplicates_across_bars(trades: DataFrame, bar_size: int) -> DataFrame:
    """Distribute a duplicated trade's ``copies`` across the bars they start in, producing one row per bar.

    Counts are computed arithmetically rather than by exploding every copy. Copies worth at least ``bar_size``
    each start in a different bar. Smaller copies populate every bar that they span.
    """

    def copies_before_sql(bar_no: str) -> str:
        value_to_bar_start = f"cast({bar_no} AS decimal(19, 0)) * {bar_size} - before"
        return (
            f"greatest(0, least(copies, ({value_to_bar_start} + value - 1) div value))"
        )

    extra_bars = f"least(copies - 1, (before + (copies - 1) * value) div {bar_size} - before div {bar_size})"
    copies_in_bar = f"{copies_before_sql('bar_no + 1')} - {copies_before_sql('bar_no')}"
    return (
        trades.withColumn("more_bars", F.expr(f"if(copies = 1, 0, {extra_bars})"))
        .withColumn("step", F.expr("explode(sequence(0, more_bars))"))
        .withColumn(
            "bar_no",
            F.expr(
                f"if(step = 0, before, before + step * greatest(value, {bar_size})) div {bar_size}"
            ),
        )
        .withColumn("copies", F.expr(f"if(more_bars = 0, copies, {copies_in_bar})"))
    )
