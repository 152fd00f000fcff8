"""Parse catalog documents, which list every instrument that a market has ever offered."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.domain import MARKETS
from marketlake.functions.text import parse_json
from marketlake.functions.times import parse_listing_time

# Read entries as strings first so that one malformed entry doesn't invalidate the whole document.
_DOCUMENT_SCHEMA = "struct<datasets struct<symbols array<string>>>"
_ENTRY_FIELDS_SQL = "json_tuple(entry, 'id', 'type', 'availableSince', 'availableTo') AS (id, type, since, until)"

# The leading entries of a document are instrument groups, not instruments: one for spot, two for contracts.
_REJECT_REASON_SQL = """
    CASE WHEN pos = -1 THEN 'unreadable'
         WHEN pos < if(asset_type = 'spot', 1, 2) THEN 'leading'
         WHEN id IS NULL OR available_since IS NULL OR available_to IS NULL THEN 'rejected' END
"""


class CatalogUnavailable(ConnectionError):
    """A market's catalog could not be fetched. Continuing would be indistinguishable from a no-op load."""


def require_catalogs(documents: DataFrame, markets: Collection[str]) -> None:
    """Raise :class:`CatalogUnavailable` unless every market has a document with at least one entry."""
    available_markets = (
        parse_catalog_entries(documents)
        .where("pos >= 0")
        .select("asset_type")
        .distinct()
        .collect()
    )
    if missing_markets := set(markets) - {market for (market,) in available_markets}:
        raise CatalogUnavailable(
            f"no readable catalog came for {', '.join(sorted(missing_markets))}"
        )


def parse_catalog_entries(documents: DataFrame) -> DataFrame:
    """Return one row per catalog entry, with its reject reason in ``flaw`` (null for valid instruments).

    A document whose entry list cannot be parsed produces a single row with ``pos`` -1.
    """
    parsed_docs = documents.where(F.col("asset_type").isin(*MARKETS)).select(
        "doc_id",
        "asset_type",
        parse_json("payload", _DOCUMENT_SCHEMA)["datasets"]["symbols"].alias("entries"),
    )
    return (
        parsed_docs.selectExpr("*", "entries IS NULL AS unreadable")
        .selectExpr(
            "doc_id",
            "asset_type",
            "unreadable",
            "posexplode_outer(entries) AS (pos, entry)",
        )
        .where("pos IS NOT NULL OR unreadable")
        .selectExpr("*", _ENTRY_FIELDS_SQL)
        .select(
            "doc_id",
            F.expr("coalesce(pos, -1) AS pos"),
            "asset_type",
            "id",
            "type",
            parse_listing_time(F.col("since")).alias("available_since"),
            parse_listing_time(F.col("until")).alias("available_to"),
        )
        .withColumn("flaw", F.expr(_REJECT_REASON_SQL))
    )
