"""Repair stored months of bars. A month is overwritten only if the refetched data is a strict improvement."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.domain import FREQUENCIES
from marketlake.ingest.klines import store_klines
from marketlake.lake.layout import Lake, Run
from marketlake.lake.ledger import to_ledger_entries
from marketlake.operators.lookup import LookupTable
from marketlake.quality.klines import (
    find_months_to_refetch,
    is_valid_bar,
    is_grid_aligned,
)
from marketlake.schemas import KLINE_UNIT_KEY, SERIES_KEY
from marketlake.sources.feeds import Feed

_REJECTION_REASON_SQL = """
    CASE WHEN n_rows = 0 THEN 'the fetch has no bars'
         WHEN n_lost > 0 THEN 'the fetch lacks sound bars that are stored'
         WHEN damage_left >= damage THEN 'the fetch is no better than what is stored' END
"""


def repair_klines(feed: Feed, lake: Lake, run: Run) -> DataFrame:
    """Refetch months with gaps or invalid bars, even finalized ones, and return the outcome for each.

    A month's ``damage`` counts its invalid bars plus those missing between the first and last bar of its series.
    The latest valid fetch overwrites the month if it has a valid bar for every stored valid bar and lower ``damage``.
    Otherwise the month is left unchanged, logged as failed, and retried by the next repair.
    """
    stored = lake.klines().read().where(F.col("freq").isin(*FREQUENCIES))
    bound_aggs = F.min("timestamp").alias("since"), F.max("timestamp").alias("until")
    series_bounds = (
        stored.where(is_grid_aligned()).groupBy(*SERIES_KEY).agg(*bound_aggs)
    )
    months = find_months_to_refetch(stored).withColumn(
        "damage", F.expr("n_missing + n_broken")
    )
    months_to_repair = LookupTable(months.join(series_bounds, SERIES_KEY, "left"))
    outcomes = store_klines(
        months_to_repair.rows,
        feed,
        lake,
        run,
        partial(_validate_refetched_bars, stored, months_to_repair),
    )
    lake.log(to_ledger_entries(outcomes, "klines", run))
    return outcomes.selectExpr(
        *KLINE_UNIT_KEY,
        "n_gaps",
        "n_broken",
        "status",
        "if(status = 'written', n_rows, NULL) AS n_rows",
        "damage AS damage_before",
        "if(status = 'written', damage_left, damage) AS damage_after",
        "error",
    )


def _validate_refetched_bars(
    stored: DataFrame,
    months_to_repair: LookupTable,
    fetches: DataFrame,
    fetched_bars: DataFrame,
) -> DataFrame:
    def select_bar_validity(bars: DataFrame, flag_column: str) -> DataFrame:
        month = F.trunc("timestamp", "month").alias("period_start")
        return bars.select(
            *SERIES_KEY, month, "timestamp", is_valid_bar().alias(flag_column)
        )

    is_expected = is_grid_aligned() & F.col("timestamp").between(
        F.col("since"), F.col("until")
    )

    def flag_defect(flag_column: str) -> Column:
        """Return 1 if the bar is invalid, or expected but missing, and 0 otherwise."""
        return F.coalesce(~F.col(flag_column), is_expected, F.lit(False)).cast("int")

    candidate_months = LookupTable(
        months_to_repair.rows.join(
            fetches.where("error IS NULL AND n_rows > 0"), KLINE_UNIT_KEY, "left_semi"
        )
    )
    comparison = (
        select_bar_validity(stored, "old")
        .unionByName(select_bar_validity(fetched_bars, "new"), allowMissingColumns=True)
        .join(candidate_months.side, KLINE_UNIT_KEY)
        .groupBy("timestamp", *KLINE_UNIT_KEY, "damage", "since", "until")
        .agg(F.bool_and("old").alias("old"), F.bool_and("new").alias("new"))
        .groupBy(*KLINE_UNIT_KEY, "damage")
        .agg(
            F.expr("count_if(old AND new IS NOT TRUE) AS n_lost"),
            (F.col("damage") + F.sum(flag_defect("new") - flag_defect("old"))).alias(
                "damage_left"
            ),
        )
    )
    validated = fetches.join(comparison, KLINE_UNIT_KEY, "left").withColumn(
        "error", F.coalesce("error", F.expr(_REJECTION_REASON_SQL))
    )
    return validated.drop("damage", "n_lost")
