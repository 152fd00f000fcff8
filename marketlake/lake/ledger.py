"""Build and query ledger entries.

The ledger is append-only, with one row per run and unit. It is the source of truth for whether a unit
is stored. An existing folder is not enough, since a run may have stopped partway through writing it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.lake.layout import LEDGER_SCHEMA, Run
from marketlake.operators.lookup import LookupTable
from marketlake.schemas import LEDGER_UNIT_KEY

STATUSES = ("written", "empty", "skipped", "missing", "failed")
IS_STORED_SQL = "status IN ('written', 'empty')"
IS_UNSUCCESSFUL_SQL = "status IN ('missing', 'failed')"


def get_stored_units(
    ledger: DataFrame, data_type: str, keys: Sequence[str]
) -> DataFrame:
    """Return the stored units of a data type, with the time each was last stored as ``stored_at``.

    ``keys`` may use ``date`` as an alias for the ledger's ``period_start``.
    """
    return (
        get_ledger_entries(ledger, data_type)
        .where(IS_STORED_SQL)
        .groupBy(*keys)
        .agg(F.max("as_of").alias("stored_at"))
    )


def get_ledger_entries(ledger: DataFrame, data_type: str) -> DataFrame:
    """Return the ledger entries of a data type, adding ``date`` as an alias for ``period_start``."""
    return ledger.where(F.col("data_type") == data_type).withColumn(
        "date", F.col("period_start")
    )


def with_null_outcomes(plan: DataFrame) -> DataFrame:
    """Add null outcome columns to the plan of a load that has nothing to fetch."""
    return plan.selectExpr(
        "*", "string(NULL) AS status", "bigint(NULL) AS n_rows", "string(NULL) AS error"
    )


def to_ledger_entries(
    outcomes: DataFrame, data_type: str, run: Run, as_of: Column | None = None
) -> DataFrame:
    """Convert outcomes to the ledger schema. ``as_of`` defaults to ``run.as_of``."""
    return outcomes.withColumns(
        {
            "data_type": F.lit(data_type),
            "n_rows": F.expr(f"if({IS_STORED_SQL}, coalesce(n_rows, 0), NULL)"),
            "error": F.expr("if(status = 'failed', error, NULL)"),
            "as_of": F.lit(run.as_of) if as_of is None else as_of,
            "run_id": F.lit(run.id),
        }
    ).to(StructType.fromDDL(LEDGER_SCHEMA))


def build_status_report(ledger: DataFrame) -> DataFrame:
    """Report entry, distinct unit and row counts and the first and last run, per market, data type, symbol and status."""
    group_keys = ["asset_type", "data_type", "symbol", "status"]
    return (
        ledger.distinct()
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_entries"),
            F.count_distinct(F.struct("freq", "period_start")).alias("n_units"),
            F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
            F.min("as_of").alias("first_run"),
            F.max("as_of").alias("last_run"),
        )
    )


def get_current_state(ledger: DataFrame) -> DataFrame:
    """Return one row per unit with its latest outcome, its stored state, and its failure count since it was last stored."""
    keyed = ledger.withColumn("unit", F.struct(*LEDGER_UNIT_KEY))
    entry = F.struct("as_of", "status", "n_rows")
    last_stored = F.max(F.when(F.expr(IS_STORED_SQL), entry))
    latest = LookupTable(
        keyed.groupBy("symbol", "unit").agg(
            F.max(entry).alias("last"), last_stored.alias("stored")
        )
    )
    failures = (
        keyed.where(IS_UNSUCCESSFUL_SQL)
        .join(latest.side.select("unit", "stored"), "unit")
        .where("stored IS NULL OR as_of > stored.as_of")
        .groupBy("unit")
        .agg(F.count_distinct("as_of").alias("n_failures"))
    )
    return (
        latest.rows.join(failures, "unit", "left")
        .fillna({"n_failures": 0})
        .selectExpr(
            "unit.*",
            "last.status AS last_status",
            "last.as_of AS last_run",
            "stored.status AS stored_status",
            "stored.n_rows AS stored_rows",
            "stored.as_of AS stored_at",
            "n_failures",
        )
    )
