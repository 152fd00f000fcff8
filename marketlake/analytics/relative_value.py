"""Relative value analytics: futures term structure, cross rates and USDT conversion rates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.analytics.comovement import get_daily_closes, get_midnight_closes
from marketlake.functions.numbers import is_finite_positive
from marketlake.functions.symbols import expiry_date
from marketlake.operators.lookup import LookupTable
from marketlake.session import materialize

HUB_CURRENCY = "USDT"


def compute_term_structure(klines: DataFrame) -> DataFrame:
    """Compute each dated future's daily price ratio and annualized basis against its base currency's USDT perpetual."""
    closes = get_daily_closes(klines.where("asset_type = 'contract'"))
    futures = (
        closes.withColumns(
            {
                "base": F.substring_index("symbol", "-", 1),
                "expiry": expiry_date(F.col("symbol")),
            }
        )
        .withColumn("days_left", F.datediff("expiry", F.to_date("timestamp")))
        .where("days_left > 0")
        .withColumn("perpetual", F.concat("base", F.lit(HUB_CURRENCY)))
    )
    perpetuals = closes.where(F.col("symbol").endswith(HUB_CURRENCY)).selectExpr(
        "symbol AS perpetual", "timestamp", "close AS perpetual_close"
    )
    return (
        futures.join(perpetuals, ["perpetual", "timestamp"])
        .selectExpr(
            "symbol",
            "timestamp",
            "base",
            "expiry",
            "days_left",
            "close / perpetual_close AS price_ratio",
        )
        .withColumn("annual_basis", F.expr("(price_ratio - 1) * 365 / days_left"))
    )


def compute_cross_rates(klines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare each spot cross pair's close with the rate implied by its two USDT legs for the same bar."""
    closes = (
        klines.where("asset_type = 'spot'")
        .where(is_finite_positive("close"))
        .select("symbol", "freq", "timestamp", "close")
    )
    cross_pairs = catalog.where(
        f"asset_type = 'spot' AND base IS NOT NULL AND quote <> '{HUB_CURRENCY}'"
    ).selectExpr(
        "symbol",
        f"base || '{HUB_CURRENCY}' AS base_leg",
        f"quote || '{HUB_CURRENCY}' AS quote_leg",
    )
    bars = closes.join(LookupTable(cross_pairs).side, "symbol")
    for leg in ("base", "quote"):
        leg_closes = closes.withColumnsRenamed(
            {"symbol": f"{leg}_leg", "close": f"{leg}_close"}
        )
        bars = bars.join(leg_closes, [f"{leg}_leg", "freq", "timestamp"])
    implied_rates = bars.selectExpr(
        "symbol",
        "freq",
        "timestamp",
        "close",
        "base_close / quote_close AS implied_close",
    )
    return implied_rates.withColumn("ratio", F.try_divide("close", "implied_close"))


def compute_usdt_rates(klines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each currency's daily USDT rate via the shortest path of spot pairs, or null if there is no path.

    Runs a breadth-first search from USDT for all dates at once, expanding the frontier with one join per hop.
    Ties between equally short paths are broken by the smallest pair symbol.
    """
    pairs = catalog.where(
        "asset_type = 'spot' AND base <> '' AND quote IS NOT NULL"
    ).select("symbol", "base", "quote")
    bidirectional_edges_sql = (
        "stack(2, base, quote, true, quote, base, false) AS (currency, nearer, is_base)"
    )
    edges = materialize(
        get_midnight_closes(klines.where("asset_type = 'spot'"))
        .join(LookupTable(pairs).side, "symbol")
        .selectExpr("date", "symbol", "close", bidirectional_edges_sql)
    )
    node_key = ["date", "currency"]
    currencies = edges.select(node_key).distinct()
    hub_nodes = currencies.where(F.col("currency") == HUB_CURRENCY)
    levels = [
        LookupTable(
            hub_nodes.selectExpr(
                *node_key, "0 AS hops", "string(NULL) AS via_symbol", "1D AS usdt_rate"
            )
        )
    ]
    while not levels[-1].is_empty:
        neighbors = edges.join(
            levels[-1].side.selectExpr("date", "currency AS nearer", "usdt_rate"),
            ["date", "nearer"],
        )
        for visited in levels[-2:]:
            neighbors = neighbors.join(
                visited.side.select(node_key), node_key, "left_anti"
            )
        next_level = neighbors.groupBy(node_key).agg(
            F.lit(len(levels)).alias("hops"),
            F.min("symbol").alias("via_symbol"),
            F.expr(
                "min_by(if(is_base, usdt_rate * close, usdt_rate / close), symbol) AS usdt_rate"
            ),
        )
        levels.append(LookupTable(next_level))
    return currencies.join(
        reduce(DataFrame.unionByName, (level.rows for level in levels)),
        node_key,
        "left",
    )
