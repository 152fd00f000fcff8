"""Read exact time ranges from bars that are partitioned by month."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numbers import is_finite
from marketlake.lake.ledger import IS_STORED_SQL, get_ledger_entries
from marketlake.operators.lookup import LookupTable
from marketlake.operators.ranges import range_aggregate
from marketlake.schemas import KLINE_UNIT_KEY, SERIES_KEY


def drop_bars_in_empty_months(klines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Drop stale bars from months that the ledger has since marked as empty."""
    empty_months = (
        get_ledger_entries(ledger, "klines")
        .where(IS_STORED_SQL)
        .groupBy(*KLINE_UNIT_KEY)
        .agg(F.expr("max(struct(as_of, status)).status AS status"))
        .where("status = 'empty'")
    )
    klines_with_month = klines.withColumn("period_start", F.trunc("timestamp", "month"))
    return klines_with_month.join(
        LookupTable(empty_months).side, KLINE_UNIT_KEY, "left_anti"
    ).select(klines.columns)


def summarise_windows(
    windows: DataFrame, read_klines: Callable[[date, date], DataFrame]
) -> DataFrame:
    """Add the count, time range, price range and volume of the bars of each window's series that start within it.

    ``read_klines`` is called only for the dates from the earliest window start to the latest window end.
    """
    window_lookup = LookupTable(
        windows, first_day="date(min(window_start))", last_day="date(max(window_end))"
    )
    bars = read_klines(
        window_lookup.totals["first_day"], window_lookup.totals["last_day"]
    ).withColumns(
        {
            "n_bars": F.lit(1),
            "first_bar": F.col("timestamp"),
            "last_bar": F.col("timestamp"),
        }
        | {
            name: F.when(is_finite(name), F.col(name))
            for name in ("high", "low", "volume")
        }
    )
    aggregations = {
        "n_bars": F.sum,
        "first_bar": F.min,
        "last_bar": F.max,
        "high": F.max,
        "low": F.min,
        "volume": F.sum,
    }
    return range_aggregate(window_lookup.rows, bars, SERIES_KEY, aggregations).fillna(
        {"n_bars": 0}
    )
