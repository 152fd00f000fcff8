"""Bid-ask spread estimation from trades alone, since the archives contain no quote data.

Takers buy at the ask and sell at the bid. Within a short time bucket, the difference between the buy and sell VWAPs
therefore approximates the spread. The error comes from price drift, which averages out over a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numbers import is_finite_positive, sum_where
from marketlake.functions.times import floor_time
from marketlake.quality.outliers import remove_outliers
from marketlake.schemas import SYMBOL_DAY_KEY


def estimate_daily_spreads(trades: DataFrame, bucket_s: int) -> DataFrame:
    """Estimate ``spread_bps`` (basis points of the mid price) per symbol and day from usable trades, excluding outliers.

    ``n_stretches`` counts the time buckets with trades, and ``n_two_sided`` those with both buys and sells. Only
    two-sided buckets contribute, each weighted by the smaller of its buy and sell volumes. The spread is null if
    there are none, and price drift can make it negative if there are few.
    """
    if bucket_s < 1:
        raise ValueError("a stretch lasts a second or more")
    side_totals = (
        sum_where(F.col("side") == side, F.expr(amount_sql)).alias(f"{side}_{name}")
        for side in ("buy", "sell")
        for name, amount_sql in {"size": "size", "value": "price * size"}.items()
    )
    buckets = remove_outliers(trades).groupBy(
        *SYMBOL_DAY_KEY, floor_time("event_time", bucket_s).alias("stretch")
    )
    side_vwaps = {
        "ask": F.try_divide("buy_value", "buy_size"),
        "bid": F.try_divide("sell_value", "sell_size"),
    }
    return (
        buckets.agg(*side_totals)
        .withColumns(side_vwaps)
        .withColumn(
            "weight",
            F.when(is_finite_positive("ask", "bid"), F.least("buy_size", "sell_size")),
        )
        .groupBy(*SYMBOL_DAY_KEY)
        .agg(
            F.count("*").alias("n_stretches"),
            F.count("weight").alias("n_two_sided"),
            F.expr(
                "1e4 * sum(weight * try_divide(ask - bid, ask / 2 + bid / 2)) / sum(weight) AS spread_bps"
            ),
        )
    )
