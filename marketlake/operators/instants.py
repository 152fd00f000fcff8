"""As-of lookups, trailing windows and time-weighted averages over irregularly spaced events.

The input must have one row per key and ``event_time``, so callers aggregate simultaneous and duplicate events
first. The work is partitioned by key and a time chunk of a few minutes, which spreads hot keys across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.domain import DAY, MINUTE
from marketlake.functions.times import MICROS_PER_SECOND
from marketlake.operators.chunks import cumulative_frame, chunk_window

CHUNK_SECONDS = 15 * MINUTE


def time_chunk(shift_micros: int = 0, seconds: int = CHUNK_SECONDS) -> Column:
    """Return the ID of the time chunk that contains ``event_time`` shifted by ``shift_micros``."""
    return F.expr(
        f"(unix_micros(event_time) + {shift_micros}) div {seconds * MICROS_PER_SECOND}"
    )


def with_prices_asof(
    events: DataFrame,
    keys: Sequence[str],
    price_col: str,
    since_micros: int,
    horizons_s: Sequence[int] = (0,),
) -> DataFrame:
    """Add ``asof_prices``: for each horizon, the last non-null ``price_col`` as of ``event_time`` plus that horizon.

    Prices before ``event_time + since_micros`` are ignored; the offset may be negative. Rows with a price are
    replicated to the neighboring chunks that need them. The window frames are expanding, so one sorted pass
    computes all horizons.
    """
    source_chunk = time_chunk()
    event_micros = F.unix_micros("event_time")
    has_price = F.isnotnull(price_col)
    target_chunks = F.sequence(
        time_chunk(-max(horizons_s) * MICROS_PER_SECOND),
        time_chunk(max(-since_micros, 0)),
    )

    def price_at_horizon(seconds: int) -> Column:
        window = chunk_window(keys, "at").rangeBetween(
            Window.unboundedPreceding, seconds * MICROS_PER_SECOND
        )
        is_fresh = (
            F.max(F.when(has_price, F.col("at"))).over(window)
            >= F.col("at") + since_micros
        )
        return F.when(is_fresh, F.last(price_col, ignorenulls=True).over(window))

    return (
        events.withColumn("at", event_micros)
        .withColumn(
            "chunk",
            F.explode(
                F.when(has_price, target_chunks).otherwise(F.array(source_chunk))
            ),
        )
        .withColumn("asof_prices", F.array(*map(price_at_horizon, horizons_s)))
        .where(F.col("chunk") == source_chunk)
        .drop("at", "chunk")
    )


def with_trailing_aggregates(
    events: DataFrame,
    keys: Sequence[str],
    seconds: int,
    sums: Sequence[str] = (),
    minima: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the given columns over the trailing window ``(event_time - seconds, event_time]`` of each event.

    Spark's sliding frame rescans all of its rows for every row. With chunks as wide as the window, each
    window is a prefix of one chunk plus a suffix of the previous one. Both are running aggregates, so
    the cost is linear, and no sum loses precision through subtraction.
    """
    replicated = events.select("*", F.explode(F.lit([0, 1])).alias("lent")).withColumns(
        {
            "chunk": time_chunk(seconds=seconds) + F.col("lent"),
            "phase": F.unix_micros("event_time") % (seconds * MICROS_PER_SECOND),
        }
    )
    prefix_window = cumulative_frame(chunk_window(keys, "phase"))
    suffix_window = cumulative_frame(chunk_window(keys, F.desc("phase"), "lent"))

    def partial_aggs(agg_fn, name: str) -> tuple[Column, Column]:
        return (
            agg_fn(F.expr(f"if(lent = 0, {name}, NULL)")).over(prefix_window),
            agg_fn(F.expr(f"if(lent = 1, {name}, NULL)")).over(suffix_window),
        )

    def merge_sums(prefix_sum: Column, suffix_sum: Column) -> Column:
        return prefix_sum + F.coalesce(suffix_sum, F.lit(0))

    aggregates = (
        {name: merge_sums(*partial_aggs(F.sum, name)) for name in sums}
        | {name: F.least(*partial_aggs(F.min, name)) for name in minima}
        | {name: F.greatest(*partial_aggs(F.max, name)) for name in maxima}
    )
    return (
        replicated.withColumns(aggregates)
        .where("lent = 0")
        .select(*keys, "event_time", *aggregates)
    )


def compute_daily_twap(
    events: DataFrame, keys: Sequence[str], price_col: str, sums: Sequence[str] = ()
) -> DataFrame:
    """Compute ``twap`` and unweighted ``sums`` per key and ``date``. A price holds until the next one or midnight."""
    chunked = events.withColumns(
        {"chunk": time_chunk(), "at": F.unix_micros("event_time")}
    )
    duration = F.lead("at").over(chunk_window(keys, "at")) - F.col("at")
    chunk_stats = (
        chunked.withColumn("area", F.col(price_col) * F.coalesce(duration, F.lit(0)))
        .groupBy("chunk", *keys)
        .agg(
            F.to_date(F.min("event_time")).alias("date"),
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
            F.max_by(price_col, "at").alias("last_price"),
            *(F.sum(name).alias(name) for name in ("area", *sums)),
        )
    )
    midnight = (F.unix_date("date") + 1).cast("bigint") * (DAY * MICROS_PER_SECOND)
    next_at = F.lead("first_at").over(
        Window.partitionBy(*keys, "date").orderBy("chunk")
    )
    gap_area = F.col("last_price") * (F.coalesce(next_at, midnight) - F.col("last_at"))
    return (
        chunk_stats.withColumn("area", F.col("area") + gap_area)
        .groupBy(*keys, "date")
        .agg(
            (F.sum("area") / (midnight - F.min("first_at"))).alias("twap"),
            *(F.sum(name).alias(name) for name in sums),
        )
    )
