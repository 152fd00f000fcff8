"""Command-line interface to load data, run a query, or list the available queries."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from marketlake.domain import DATA_TYPES, FREQUENCIES, MARKETS, to_utc
from marketlake.ingest.jobs import LoadJob
from marketlake.session import build_session
from marketlake.sources.catalog import CatalogUnavailable
from marketlake.sources.feeds import Feed, RecordedFeed, RemoteFeed
from marketlake.sources.web import WebClient

_QUERY_PACKAGES = (
    "sources",
    "plans",
    "ingest",
    "lake",
    "quality",
    "analytics",
    "streaming",
    "models",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"marketlake.{package}.queries")
        for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    load_parser = subparsers.add_parser(
        "load", help="load what is due into a lake; exits with 1 if anything failed"
    )
    load_parser.add_argument("data_type", choices=DATA_TYPES, nargs="+")
    load_parser.add_argument("lake", help="the lake's folder")
    feed_group = load_parser.add_mutually_exclusive_group(required=True)
    feed_group.add_argument(
        "--endpoints", type=Path, help="JSON file with the arguments of RemoteFeed"
    )
    feed_group.add_argument("--recorded", help="snapshot folder with recorded replies")
    load_parser.add_argument("--market", choices=MARKETS, nargs="+", required=True)
    load_parser.add_argument("--symbols", nargs="+", help="default: the whole catalog")
    load_parser.add_argument(
        "--quote", help="keep instruments with this quote currency"
    )
    load_parser.add_argument(
        "--freq", choices=FREQUENCIES, nargs="+", help="needed for klines"
    )
    load_parser.add_argument("--start", type=to_utc, help="ISO date or time, included")
    load_parser.add_argument("--end", type=to_utc, help="ISO date or time, included")
    load_parser.add_argument(
        "--as-of", type=to_utc, help="the time to take as the present"
    )
    load_parser.set_defaults(command=_load)

    query_parser = subparsers.add_parser(
        "query", help="run a query on a lake or a snapshot"
    )
    query_parser.add_argument(
        "folder", help="a lake, or a snapshot with one Parquet table per name"
    )
    query_parser.add_argument(
        "name",
        nargs="?",
        default="usdt_daily_bars_from_trades",
        help="default: %(default)s",
    )
    query_parser.add_argument(
        "--out",
        help="new folder for the result as Parquet; default: show the first rows",
    )
    query_parser.set_defaults(command=_query)

    subparsers.add_parser("list", help="list the queries").set_defaults(command=_list)
    return parser


def _build_feed(args: argparse.Namespace) -> Feed:
    if args.recorded:
        return RecordedFeed(build_session(), args.recorded)
    endpoints = json.loads(args.endpoints.read_text())
    return RemoteFeed(
        build_session(), client=WebClient(**endpoints.pop("client", {})), **endpoints
    )


def _load(args: argparse.Namespace) -> int:
    as_of_kwargs = {"as_of": args.as_of} if args.as_of else {}
    job = LoadJob(
        args.market,
        args.lake,
        args.symbols,
        args.quote,
        args.start,
        args.end,
        **as_of_kwargs,
    )
    status_counts = dict(
        job.run(_build_feed(args), args.data_type, args.freq)
        .groupBy("status")
        .count()
        .collect()
    )
    print(json.dumps(status_counts, sort_keys=True))
    return int("failed" in status_counts)


def _query(args: argparse.Namespace) -> int:
    if args.name not in discover_queries():
        raise ValueError(f"unknown query {args.name!r}; see the command list")
    result = discover_queries()[args.name](build_session(), args.folder)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=False)
    return 0


def _list(args: argparse.Namespace) -> int:
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        return args.command(args)
    except ValueError as exc:
        parser.error(str(exc))
    except CatalogUnavailable as exc:
        print(exc, file=sys.stderr)
        return 1
