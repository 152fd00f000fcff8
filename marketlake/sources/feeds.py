"""Feeds that supply a load with catalogs, trade archives, bar pages and funding exports."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial
from typing import BinaryIO, Protocol
from urllib.parse import quote, urlencode, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.domain import PAGE_SIZE
from marketlake.operators.lookup import LookupTable
from marketlake.schemas import KLINE_UNIT_KEY, SYMBOL_DAY_KEY
from marketlake.session import materialize, prepare
from marketlake.sources.archives import (
    ATTEMPT_SCHEMA,
    validate_gzip_stream,
    is_delivered,
    read_gzip_metadata,
    land_bodies,
)
from marketlake.sources.catalog import require_catalogs
from marketlake.sources.exports import with_download
from marketlake.sources.landing import LandingFolder, for_each_file
from marketlake.sources.paging import fetch_pages, paginate_stored_bars
from marketlake.sources.snapshot import read_table
from marketlake.sources.web import WebClient

_ARCHIVES_PER_TASK = 8


class Feed(Protocol):
    """Fetches the data for a whole manifest at once. Failed data requests are returned as rows, never raised.

    Set ``commit_every`` to "day", "month" or "year" if refetching is expensive: a load then commits each period
    before it requests the next. With ``None`` it commits once.
    """

    spark: SparkSession
    archive_url: str
    commit_every: str | None

    def catalog_documents(self, markets: Collection[str] | None = None) -> DataFrame:
        """Return the catalog documents for ``markets`` (default: all). Raises ``CatalogUnavailable`` on failure."""

    def land_archives(
        self, manifest: DataFrame, folder: str, name: Column, first_only: bool
    ) -> DataFrame:
        """Return one row per download attempt for a trade manifest.

        Evaluating the result writes the archives to ``name`` under ``folder``. With ``first_only``, a symbol-day
        is not requested again after its first successful download.
        """

    def kline_pages(self, manifest: DataFrame) -> DataFrame:
        """Return the response pages for a bar manifest."""

    def funding_exports(self, symbols: DataFrame, as_of: datetime) -> DataFrame:
        """Return the funding export responses for the given symbols, including their workbooks."""


@dataclass(frozen=True)
class RecordedFeed:
    """Serves the responses recorded in a snapshot, for replays and offline use."""

    spark: SparkSession
    folder: str
    archive_url: str = "https://archive.example"
    commit_every: str | None = None

    def _answers(
        self, table: str, requests: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        """Return the recorded responses that match ``requests``.

        Most requests in a long backfill have no response. Matching on keys first avoids shuffling the payloads.
        """
        responses = read_table(self.spark, self.folder, table)
        matched_requests = LookupTable(
            requests.join(
                LookupTable(responses.select(join_keys).distinct()).side,
                join_keys,
                "left_semi",
            )
        )
        matched_responses = responses.join(matched_requests.side, join_keys)
        return (
            matched_responses.limit(0)
            if matched_requests.is_empty
            else matched_responses
        )

    def catalog_documents(self, markets: Collection[str] | None = None) -> DataFrame:
        documents = read_table(self.spark, self.folder, "catalog_docs")
        return (
            documents.where(F.col("asset_type").isin(*markets))
            if markets
            else documents
        )

    def land_archives(
        self, manifest: DataFrame, folder: str, name: Column, first_only: bool
    ) -> DataFrame:
        candidate_names = F.array(
            *(F.expr(f"concat(symbol, '{sep}', date, '.csv.gz')") for sep in ("", "_"))
        )
        requests = manifest.select(
            *SYMBOL_DAY_KEY, F.explode(candidate_names).alias("file_name")
        )
        responses = self._answers(
            "trade_archives", requests, ["asset_type", "file_name"]
        )
        if first_only:
            first_ids = (
                responses.where(is_delivered())
                .groupBy(SYMBOL_DAY_KEY)
                .agg(F.min("archive_id").alias("first_id"))
            )
            responses = responses.join(
                LookupTable(first_ids).side, SYMBOL_DAY_KEY, "left"
            )
            responses = responses.where("first_id IS NULL OR archive_id <= first_id")
        return land_bodies(responses, folder, name)

    def kline_pages(self, manifest: DataFrame) -> DataFrame:
        return self._answers(
            "kline_pages", manifest.select(KLINE_UNIT_KEY), KLINE_UNIT_KEY
        )

    def funding_exports(self, symbols: DataFrame, as_of: datetime) -> DataFrame:
        return self._answers("funding_exports", symbols.select("symbol"), ["symbol"])


class StoredBarsFeed(RecordedFeed):
    """Paginates the snapshot's stored bars to backfill a new lake without calling the exchange."""

    def kline_pages(self, manifest: DataFrame) -> DataFrame:
        return paginate_stored_bars(
            read_table(self.spark, self.folder, "klines"), manifest
        )


@dataclass(frozen=True)
class RemoteFeed:
    """Downloads from the exchange, or from a mirror of it, on the executors.

    Bar and funding requests are split across ``connections`` tasks, each rate-limited to its share of
    ``requests_per_second``. Archives are static files with no rate limit and are downloaded by many short tasks.
    """

    spark: SparkSession
    catalog_urls: Mapping[str, str]
    archive_url: str
    kline_url: str
    funding_url: str
    connections: int = 8
    requests_per_second: float = 120.0
    client: WebClient = field(default_factory=WebClient)
    commit_every: str | None = "month"

    def _paced_client(self) -> WebClient:
        return replace(
            self.client, min_interval_s=self.connections / self.requests_per_second
        )

    def catalog_documents(self, markets: Collection[str] | None = None) -> DataFrame:
        client, markets = self._paced_client(), markets or list(self.catalog_urls)
        requests = prepare(self.spark).createDataFrame(
            [
                (doc_id, *entry)
                for doc_id, entry in enumerate(self.catalog_urls.items())
                if entry[0] in markets
            ],
            "doc_id bigint, asset_type string, url string",
        )

        def download_catalog(document: dict) -> Iterator[dict]:
            yield document | {"payload": client.text(document["url"])}

        documents = materialize(
            for_each_file(requests, download_catalog, schemas.CATALOG_DOCS)
        )
        require_catalogs(documents, markets)
        return documents

    def land_archives(
        self, manifest: DataFrame, folder: str, name: Column, first_only: bool
    ) -> DataFrame:
        """Download the manifest's archives, skipping valid files that already exist, e.g. after executor loss."""
        client = self.client
        landing = LandingFolder(self.spark, folder)

        def download_archive(request: dict) -> Iterator[dict]:
            if (
                landing.has(request["name"])
                and (metadata := read_gzip_metadata(landing.open(request["name"])))[
                    "landed"
                ]
            ):
                yield request | {"http_status": 200} | metadata
            else:
                response = client.get(
                    quote(request["url"], safe=":/%"),
                    partial(_land_gzip, landing, request["name"]),
                )
                yield request | {"http_status": response.status} | (
                    response.value or {"landed": False}
                )

        requests = manifest.withColumn(
            "archive_id", F.xxhash64(*SYMBOL_DAY_KEY)
        ).withColumn("name", name)
        n_tasks = max(math.ceil(requests.count() / _ARCHIVES_PER_TASK), 1)
        return for_each_file(
            requests.repartition(n_tasks, "archive_id"),
            download_archive,
            ATTEMPT_SCHEMA,
        )

    def kline_pages(self, manifest: DataFrame) -> DataFrame:
        client, url = self._paced_client(), self.kline_url

        def request_page(unit: dict, cursor_ms: int) -> str | None:
            params = {
                "category": unit["category"],
                "symbol": unit["symbol"],
                "interval": unit["freq_code"],
            }
            return client.text(
                f"{url}?{urlencode(params | {'start': cursor_ms, 'limit': PAGE_SIZE})}"
            )

        return fetch_pages(
            manifest.repartition(self.connections, *KLINE_UNIT_KEY), request_page
        )

    def funding_exports(self, symbols: DataFrame, as_of: datetime) -> DataFrame:
        client = self._paced_client()
        url = self.funding_url
        # The download URL comes from the response, so restrict its scheme to stop a task from reading local files.
        allowed_schemes = ("https:", f"{urlsplit(url).scheme}:")

        def request_export(export: dict) -> Iterator[dict]:
            yield export | {
                "reply": client.text(f"{url}?{urlencode({'symbol': export['symbol']})}")
            }

        def download_workbook(export: dict) -> Iterator[dict]:
            download_url = export["url"] or ""
            yield export | {
                "workbook": (
                    client.get(download_url).value
                    if download_url.startswith(allowed_schemes)
                    else None
                )
            }

        requests = symbols.select(
            F.xxhash64("symbol").alias("export_id"),
            "symbol",
            F.lit(as_of).alias("as_of"),
        )
        partitioned = requests.repartition(self.connections, "symbol")
        responses = with_download(
            for_each_file(
                partitioned, request_export, schemas.FUNDING_EXPORTS, batch_rows=16
            )
        )
        return for_each_file(
            responses, download_workbook, schemas.FUNDING_EXPORTS, batch_rows=16
        )


def _land_gzip(landing: LandingFolder, name: str, body: BinaryIO) -> dict:
    """Stream a download to a file and return its metadata. A truncated download raises before the final rename."""
    metadata: dict = {}
    landing.put(name, validate_gzip_stream(body, metadata))
    return metadata
