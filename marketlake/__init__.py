"""Load a crypto exchange's trades, bars and funding rates into a Parquet lake, and analyse them with Spark."""

import sys

from pyspark import cloudpickle

from marketlake.analytics.queries import usdt_daily_bars_from_trades
from marketlake.ingest.repair import repair_klines
from marketlake.lake.downloads import import_downloads
from marketlake.lake.layout import Lake, Run
from marketlake.session import build_session, prepare
from marketlake.sources.catalog import CatalogUnavailable
from marketlake.sources.feeds import Feed, RecordedFeed, RemoteFeed
from marketlake.sources.web import WebClient

__version__ = "0.2.0"
__all__ = [
    "CatalogUnavailable",
    "Feed",
    "Lake",
    "RecordedFeed",
    "RemoteFeed",
    "Run",
    "WebClient",
    "build_session",
    "import_downloads",
    "prepare",
    "repair_klines",
    "usdt_daily_bars_from_trades",
]

# Pickle the few helpers used in Python tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
