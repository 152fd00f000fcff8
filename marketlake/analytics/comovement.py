"""Daily returns and correlation-based clustering of symbols.

A daily series grows by one row per day regardless of trading volume, so a window can safely span an entire series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.domain import DAY
from marketlake.functions.numbers import is_finite, is_finite_positive
from marketlake.functions.times import MICROS_PER_SECOND
from marketlake.operators.components import connected_components
from marketlake.operators.correlation import BLOCK_SIZE, find_correlated_edges
from marketlake.operators.lookup import LookupTable
from marketlake.schemas import INSTRUMENT_KEY
from marketlake.session import materialize

MIN_COMMON_DAYS = 20


def get_daily_closes(klines: DataFrame) -> DataFrame:
    """Return the finite, positive close prices of daily bars."""
    return klines.where((F.col("freq") == "1d") & is_finite_positive("close")).select(
        *INSTRUMENT_KEY, "timestamp", "close"
    )


def get_midnight_closes(klines: DataFrame) -> DataFrame:
    """Filter :func:`get_daily_closes` to bars correctly aligned to midnight and add a ``date`` column."""
    return (
        get_daily_closes(klines)
        .withColumn("date", F.to_date("timestamp"))
        .where("timestamp = date")
    )


def with_daily_return(closes: DataFrame) -> DataFrame:
    """Add ``value``, the log return since the close exactly one day earlier; null after a gap."""
    day_micros = DAY * MICROS_PER_SECOND
    previous_day = (
        Window.partitionBy(*INSTRUMENT_KEY)
        .orderBy(F.unix_micros("timestamp"))
        .rangeBetween(-day_micros, -day_micros)
    )
    return closes.withColumn(
        "value", F.ln(F.col("close") / F.max("close").over(previous_day))
    )


def daily_returns(klines: DataFrame) -> DataFrame:
    """Compute each symbol's daily log returns in the ``value`` column."""
    return (
        with_daily_return(get_daily_closes(klines))
        .where(is_finite("value"))
        .drop("close")
    )


def cluster_correlated_symbols(
    returns: DataFrame,
    threshold: float,
    min_common_days: int = MIN_COMMON_DAYS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Cluster one market's symbols into connected components, linking pairs with correlation >= ``threshold``."""
    edges = materialize(
        find_correlated_edges(returns, threshold, min_common_days, block_size)
    )
    components = connected_components(edges.selectExpr("symbol AS a", "reaches AS b"))
    members = materialize(
        returns.select("symbol")
        .distinct()
        .join(
            edges.groupBy("symbol").agg(F.sum("n_links").alias("n_links")),
            "symbol",
            "left",
        )
        .join(components.withColumnRenamed("node", "symbol"), "symbol", "left")
        .selectExpr(
            "symbol",
            "coalesce(root, symbol) AS group_id",
            "coalesce(n_links, 0) AS n_links",
        )
    )
    group_sizes = LookupTable(
        members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    )
    return members.join(group_sizes.side, "group_id").select(
        "symbol", "group_id", "group_size", "n_links"
    )
