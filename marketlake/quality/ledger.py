"""Reconcile the ingest ledger with stored data and measure data freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.domain import DATA_TYPES
from marketlake.lake.ledger import IS_STORED_SQL, IS_UNSUCCESSFUL_SQL
from marketlake.schemas import INSTRUMENT_KEY, LEDGER_UNIT_KEY

_FINDING_SQL = """
    CASE WHEN logged_rows IS NULL THEN 'unlogged'
         WHEN logged_rows > 0 AND stored_rows = 0 THEN 'absent'
         WHEN logged_rows = 0 AND stored_rows > 0 THEN 'leftover'
         WHEN logged_rows <> stored_rows THEN 'count_differs' END
"""


def reconcile_ledger(
    ledger: DataFrame, trades: DataFrame, klines: DataFrame
) -> DataFrame:
    """Return units whose latest logged row count differs from the stored count. Trade units have an empty ``freq``."""
    stored_counts = (
        trades.selectExpr(
            "asset_type",
            "'trades' AS data_type",
            "symbol",
            "'' AS freq",
            "date AS period_start",
        )
        .union(
            klines.selectExpr(
                "asset_type", "'klines'", "symbol", "freq", "trunc(timestamp, 'month')"
            )
        )
        .groupBy(*LEDGER_UNIT_KEY)
        .agg(F.count("*").alias("stored_rows"))
    )
    logged_counts = (
        ledger.where(
            f"data_type IN ('trades', 'klines') AND {IS_STORED_SQL} AND period_start IS NOT NULL"
        )
        .withColumn("freq", F.expr("if(data_type = 'trades', '', freq)"))
        .where("freq IS NOT NULL")
        .groupBy(*LEDGER_UNIT_KEY)
        .agg(
            F.expr(
                "max(struct(as_of, coalesce(n_rows, 0) AS n_rows)).n_rows AS logged_rows"
            )
        )
    )
    return (
        logged_counts.join(stored_counts, LEDGER_UNIT_KEY, "full")
        .fillna({"stored_rows": 0})
        .withColumn("finding", F.expr(_FINDING_SQL))
        .where("finding IS NOT NULL")
    )


def compute_freshness(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the high-water mark and lag of stored data per listed instrument, data type and frequency.

    Every instrument gets rows for trades and bars, and perpetual contracts also get one for funding, even if no
    load was ever attempted. ``freq`` is null for bars with no load attempts.

    A unit's high-water mark is the end of its day or month, or the time of the run that stored it if earlier.
    ``hours_behind`` is measured against the end of the published history, so delisted instruments can have zero lag.
    """
    period_end_sql = """
        CASE data_type WHEN 'trades' THEN period_start + 1 WHEN 'klines' THEN add_months(period_start, 1) END
    """
    watermarks = ledger.groupBy(*INSTRUMENT_KEY, "data_type", "freq").agg(
        F.expr(
            f"max(if({IS_STORED_SQL}, least(as_of, timestamp({period_end_sql})), NULL)) AS stored_until"
        ),
        F.expr(f"max(if({IS_UNSUCCESSFUL_SQL}, as_of, NULL)) AS last_failure"),
    )
    lag_hours_sql = "greatest(unix_seconds(end_date) - unix_seconds(greatest(stored_until, start_date)), 0) div 3600"
    is_published_sql = (
        "data_type <> 'fundingrate' OR (asset_type = 'contract' AND type = 'perpetual')"
    )
    return (
        catalog.where("start_date <= end_date")
        .withColumn("data_type", F.explode(F.lit(list(DATA_TYPES))))
        .join(
            watermarks.withColumn("tried", F.lit(True)),
            [*INSTRUMENT_KEY, "data_type"],
            "left",
        )
        .where(f"tried OR {is_published_sql}")
        .selectExpr(
            *watermarks.columns,
            "end_date AS published_until",
            f"{lag_hours_sql} AS hours_behind",
        )
    )
