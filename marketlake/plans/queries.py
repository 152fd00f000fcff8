"""Catalog and work plan queries over a snapshot. Queries that write take the lake directory as ``out_dir``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.domain import MARKETS, TimeLike, require_markets
from marketlake.lake.layout import Lake, Run
from marketlake.plans.instruments import (
    ANY_QUOTE,
    classify_catalog_entries,
    build_instruments,
    count_daily_listings,
    build_scoped_instruments,
)
from marketlake.plans.units import (
    build_archive_manifest,
    build_page_manifest,
    get_requested_days,
    get_requested_months,
)
from marketlake.schemas import INSTRUMENT_KEY, SYMBOL_DAY_KEY
from marketlake.sources.feeds import RecordedFeed
from marketlake.sources.snapshot import SNAPSHOT_TIME, read_table, resolve_as_of


def catalog_entry_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return every catalog entry, labeled as kept or with the reason it was excluded."""
    return classify_catalog_entries(read_table(spark, folder, "catalog_docs"))


def instruments_by_quote(
    spark: SparkSession,
    folder: str,
    as_of: TimeLike | None = None,
    markets: Sequence[str] = MARKETS,
    quote: str | None = None,
) -> DataFrame:
    """Return the instrument catalog for each quote filter, or only for ``quote`` if given.

    Raises ``ValueError`` if a market does not support ``quote``.
    """
    require_markets(markets, quote)
    scope = F.col("scope")
    return (
        build_scoped_instruments(
            read_table(spark, folder, "catalog_docs"),
            resolve_as_of(spark, folder, as_of),
        )
        .where(
            F.col("asset_type").isin(*markets)
            & (scope != ANY_QUOTE if quote is None else scope == quote)
        )
        .selectExpr(
            "asset_type", "quote", "symbol AS id", "base", "start_date", "end_date"
        )
    )


def listed_universe_daily(
    spark: SparkSession, folder: str, as_of: TimeLike | None = None
) -> DataFrame:
    """Count active, new and ending listings for each historical date, including instruments since delisted."""
    as_of = resolve_as_of(spark, folder, as_of)
    return count_daily_listings(
        build_instruments(read_table(spark, folder, "catalog_docs"), as_of), as_of
    )
