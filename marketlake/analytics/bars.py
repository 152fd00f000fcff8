"""Aggregate trades into OHLCV bars and resample bars to coarser frequencies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.domain import (
    FREQUENCIES,
    TimeLike,
    can_roll_up,
    require_frequencies,
    to_utc,
)
from marketlake.functions.numbers import is_finite
from marketlake.functions.times import bar_start
from marketlake.operators.bars import (
    bar_aggregates,
    merge_partial_bars,
    build_partial_bars,
)
from marketlake.operators.lookup import LookupTable
from marketlake.schemas import INSTRUMENT_KEY, MEASURE_COLUMNS

NESTED_PAIRS = tuple(
    (source, target)
    for source in FREQUENCIES
    for target in FREQUENCIES
    if can_roll_up(source, target)
)


def filter_to_listing_window(
    trades: DataFrame, catalog: DataFrame, since: TimeLike
) -> DataFrame:
    """Keep trades at or after ``since`` that fall within their instrument's listing window in ``catalog``."""
    listings = LookupTable(catalog.select(*INSTRUMENT_KEY, "start_date", "end_date"))
    return (
        trades.where(F.col("event_time") >= F.lit(to_utc(since)))
        .join(listings.side, INSTRUMENT_KEY)
        .where("event_time BETWEEN start_date AND end_date")
        .select(trades.columns)
    )


def roll_up(
    partials: DataFrame, keys: Sequence[str], freqs: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Merge partial bars into bars at each of ``freqs``. The input buckets must nest within every target frequency."""
    start = bar_start("timestamp", F.col("freq")).alias("timestamp")
    return merge_partial_bars(
        partials.withColumn("freq", F.explode(F.lit(list(freqs)))),
        start,
        "freq",
        *keys,
        **extra_aggs,
    )


def aggregate_trades_to_bars(trades: DataFrame, *freqs: str) -> DataFrame:
    """Aggregate trades into bars at the given frequencies. Empty buckets are omitted; unknown frequencies are rejected.

    Trades are scanned once and aggregated at the coarsest frequency from which all requested ones can be built.
    Hourly and coarser bars are rolled up from hourly bars rather than minute bars.
    """
    freqs = tuple(dict.fromkeys(freqs))
    require_frequencies(freqs)
    base_freq = [
        finer
        for finer in FREQUENCIES
        if all(finer == freq or can_roll_up(finer, freq) for freq in freqs)
    ][-1]
    partials = build_partial_bars(
        trades,
        bar_start("event_time", F.lit(base_freq)).alias("timestamp"),
        *INSTRUMENT_KEY,
    )
    if freqs == (base_freq,):
        return partials.withColumn("freq", F.lit(base_freq))
    fine_freqs = [freq for freq in freqs if can_roll_up(freq, "60m")]
    coarse_freqs = [freq for freq in freqs if freq not in fine_freqs]
    if not (fine_freqs and coarse_freqs):
        return _roll_up_non_overlapping(partials, freqs)
    hourly = roll_up(partials, INSTRUMENT_KEY, ["60m"])
    return _roll_up_non_overlapping(partials, fine_freqs).unionByName(
        _roll_up_non_overlapping(hourly, coarse_freqs)
    )


def _roll_up_non_overlapping(bars: DataFrame, freqs: Sequence[str]) -> DataFrame:
    """Variant of :func:`roll_up` for non-overlapping bars.

    Start timestamps are enough to order the bars, so Spark can use hash aggregation instead of sorting.
    """
    return (
        bars.withColumn("freq", F.explode(F.lit(list(freqs))))
        .groupBy(
            bar_start("timestamp", F.col("freq")).alias("timestamp"),
            "freq",
            *INSTRUMENT_KEY,
        )
        .agg(
            F.min_by("first_trade", "timestamp").alias("first_trade"),
            F.max_by("last_trade", "timestamp").alias("last_trade"),
            *bar_aggregates(),
            F.sum("n_trades").alias("n_trades"),
        )
    )


def resample(
    klines: DataFrame, pairs: Sequence[tuple[str, str]] = NESTED_PAIRS
) -> DataFrame:
    """Resample bars with finite measures for each (``source_freq``, ``freq``) pair. Non-nesting pairs are rejected."""
    for source, target in pairs:
        if not can_roll_up(source, target):
            raise ValueError(f"{source} bars don't add up to {target} bars")
    targets = {
        source: [target for other, target in dict.fromkeys(pairs) if other == source]
        for source, _ in pairs
    }
    target_map = F.create_map(
        *(F.lit(entry) for source in targets for entry in (source, targets[source]))
    )
    return (
        klines.where(is_finite(*MEASURE_COLUMNS) & F.col("freq").isin(*targets))
        .withColumnRenamed("freq", "source_freq")
        .withColumn(
            "freq", F.explode(F.try_element_at(target_map, F.col("source_freq")))
        )
        .groupBy(
            *INSTRUMENT_KEY,
            "source_freq",
            "freq",
            bar_start("timestamp", F.col("freq")).alias("timestamp"),
        )
        .agg(*bar_aggregates(), F.count("*").alias("n_bars"))
    )
