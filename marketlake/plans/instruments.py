"""Build the instrument catalog, optionally filtered by quote currency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.domain import (
    HISTORY_FLOOR,
    MARKETS,
    TimeLike,
    get_publication_cutoff,
    require_markets,
)
from marketlake.functions.symbols import category, parse_currencies, is_quote_allowed
from marketlake.operators.lookup import LookupTable
from marketlake.operators.ranges import count_daily_overlaps
from marketlake.session import materialize
from marketlake.sources.catalog import parse_catalog_entries

INSTRUMENT_SCHEMA = (
    "asset_type string, symbol string, type string, start_date timestamp, end_date timestamp, "
    "base string, quote string, category string"
)

# The ``scope`` value used when no quote filter applies.
ANY_QUOTE = "*"


def _parse_listings(entries: DataFrame, as_of: TimeLike) -> DataFrame:
    """Return valid entries with their currencies parsed and listing dates clipped to the published history."""
    return (
        entries.where("flaw IS NULL")
        .withColumnRenamed("id", "symbol")
        .withColumns(
            {
                "start_date": F.greatest("available_since", F.lit(HISTORY_FLOOR)),
                "end_date": F.least(
                    "available_to", F.lit(get_publication_cutoff(as_of))
                ),
                **parse_currencies(F.col("symbol"), F.col("type")),
            }
        )
    )


def _get_latest_listings(listings: DataFrame, *scope_columns: str) -> DataFrame:
    attributes = F.struct("type", "start_date", "end_date", "base", "quote")
    return (
        listings.groupBy("asset_type", *scope_columns, "symbol")
        .agg(F.max_by(attributes, F.struct("doc_id", "pos")).alias("facts"))
        .select("asset_type", *scope_columns, "symbol", "facts.*")
        .withColumn("category", category(F.col("asset_type"), F.col("symbol")))
    )


def build_instruments(
    documents: DataFrame,
    as_of: TimeLike,
    markets: Sequence[str] = MARKETS,
    quote: str | None = None,
) -> DataFrame:
    """Return one row per market and symbol, using the latest entry that matches the ``quote`` filter.

    A listing that ends before ``HISTORY_FLOOR`` or starts after the publication cutoff is retained,
    with ``start_date > end_date``. Raises ``ValueError`` if a market does not support ``quote``.
    """
    require_markets(markets, quote)
    listings = _parse_listings(
        parse_catalog_entries(documents.where(F.col("asset_type").isin(*markets))),
        as_of,
    )
    return _get_latest_listings(
        listings if quote is None else listings.where(F.col("quote") == quote)
    )


def build_scoped_instruments(documents: DataFrame, as_of: TimeLike) -> DataFrame:
    """Return the result of :func:`build_instruments` for every quote filter at once.

    ``scope`` holds the quote currency, or ``ANY_QUOTE`` for the unfiltered catalog.
    """
    quote = F.col("quote")
    scopes = F.array_compact(
        F.array(
            F.lit(ANY_QUOTE),
            F.when(is_quote_allowed(F.col("asset_type"), quote), quote),
        )
    )
    return _get_latest_listings(
        _parse_listings(parse_catalog_entries(documents), as_of).withColumn(
            "scope", F.explode(scopes)
        ),
        "scope",
    )


def classify_catalog_entries(documents: DataFrame) -> DataFrame:
    """Label each catalog entry's outcome in ``fate``: unreadable, leading, rejected, superseded or kept."""
    entries = parse_catalog_entries(documents)
    position = F.struct("doc_id", "pos")
    latest = (
        entries.where("flaw IS NULL")
        .groupBy("asset_type", "id")
        .agg(F.max(position).alias("place"))
    )
    latest_lookup = LookupTable(latest.select("place.*", F.lit("kept").alias("kept")))
    return (
        entries.join(latest_lookup.side, ["doc_id", "pos"], "left")
        .withColumn("fate", F.coalesce("flaw", "kept", F.lit("superseded")))
        .drop("flaw", "kept")
    )


def count_daily_listings(catalog: DataFrame, as_of: TimeLike) -> DataFrame:
    """Count active, new and ending listings per market, quote currency and date.

    A listing clipped to ``HISTORY_FLOOR`` or the publication cutoff does not count as new or ending on that date.
    """
    group_keys = ["asset_type", "quote"]
    listed = materialize(
        catalog.where("start_date <= end_date").fillna({"quote": "UNKNOWN"})
    )
    daily_counts = count_daily_overlaps(
        listed, group_keys, "start_date", "end_date", "n_listed"
    )
    for count_col, date_col, limit in (
        ("n_new", "start_date", HISTORY_FLOOR),
        ("n_ending", "end_date", get_publication_cutoff(as_of)),
    ):
        unclipped = listed.where(F.col(date_col) != F.lit(limit)).groupBy(
            *group_keys, F.to_date(date_col).alias("date")
        )
        daily_counts = daily_counts.join(
            unclipped.agg(F.count("*").alias(count_col)), [*group_keys, "date"], "left"
        )
    return daily_counts.fillna(0)
