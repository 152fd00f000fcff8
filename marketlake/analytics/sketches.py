"""Approximate aggregations using bounded-size sketches, which each task builds before the shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.times import format_month
from marketlake.schemas import INSTRUMENT_KEY

ID_SKETCH_SCHEMA = "symbol string, date date, n_rows bigint, ids binary"

# 2^14 registers: at most 16 KiB per sketch and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def estimate_size_quantiles(
    trades: DataFrame, percentiles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Estimate trade size percentiles per symbol, with a relative rank error of at most ``1 / accuracy``."""
    size_quantiles = F.percentile_approx(
        "size", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        trades.groupBy(*INSTRUMENT_KEY)
        .agg(
            F.lit(list(percentiles)).alias("percent"),
            F.count("*").alias("n_trades"),
            size_quantiles.alias("size"),
        )
        .select(*INSTRUMENT_KEY, "n_trades", F.inline(F.arrays_zip("percent", "size")))
        .select(*INSTRUMENT_KEY, "percent", "n_trades", "size")
    )


def estimate_frequent_sizes(trades: DataFrame, min_share: float) -> DataFrame:
    """Estimate each symbol's most frequent trade sizes (heavy hitters).

    Includes every size with at least ``min_share`` of the symbol's trades, and none with less than half that share.
    The sketch is sized to keep the count error below ``min_share / 5`` of the symbol's trades.
    """
    share_threshold = 0.75 * min_share
    top_sizes = F.expr(
        f"approx_top_k(size, {math.ceil(2 / min_share)}, {math.ceil(20 / min_share)})"
    )
    return (
        trades.groupBy(*INSTRUMENT_KEY)
        .agg(F.count("*").alias("n_trades"), top_sizes.alias("frequent"))
        .select(
            *INSTRUMENT_KEY,
            "n_trades",
            F.inline("frequent").alias("size", "n_estimate"),
        )
        .where(F.col("n_estimate") >= share_threshold * F.col("n_trades"))
        .select(*INSTRUMENT_KEY, "size", "n_trades", "n_estimate")
    )


def build_daily_id_sketches(trades: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of trade IDs per contract and day.

    IDs are hashed first because the sketch ignores empty strings.
    """
    return (
        trades.where("trdmatchid IS NOT NULL")
        .groupBy("symbol", "date")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("trdmatchid"), _HLL_LG_CONFIG_K).alias("ids"),
        )
    )


def estimate_distinct_ids(sketches: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct ID counts per symbol and ``period`` (day, month and overall)."""
    periods = F.array(F.col("date").cast("string"), format_month("date"), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("symbol", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("n_distinct"),
        )
    )
