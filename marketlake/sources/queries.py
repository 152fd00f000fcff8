"""Reports on the raw responses in a snapshot. Reports that write output take the lake's root as ``out_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.lake.layout import Lake, Run
from marketlake.session import stage
from marketlake.sources.archives import find_malformed_lines
from marketlake.sources.pages import compute_page_progress, classify_records
from marketlake.sources.snapshot import read_table


def trade_line_rejects(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the lines of delivered trade archives that don't match their market's schema."""
    lake, run = Lake(spark, out_dir), Run()
    lake.quarantine(
        "rejected_lines",
        find_malformed_lines(read_table(spark, folder, "trade_archives")),
        run,
    )
    return lake.quarantined("rejected_lines", run)


def kline_records_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return every parsed record in the landed bar pages, with a status showing whether a load would keep it."""
    return classify_records(read_table(spark, folder, "kline_pages"))


def kline_page_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cursor, new bar count and stop reason for every landed bar page."""
    return compute_page_progress(read_table(spark, folder, "kline_pages"))
