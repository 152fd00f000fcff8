"""Test the query plan and write properties that jobs need to scale across a cluster."""

from __future__ import annotations

import io
import re
from collections import Counter
from contextlib import redirect_stdout
from datetime import date
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake import RecordedFeed, Run, schemas
from marketlake.analytics import bar_upkeep, panel
from marketlake.cli import discover_queries
from marketlake.lake.imports import import_trades
from marketlake.lake.ledger import get_stored_units
from marketlake.operators.lookup import BROADCAST_LIMIT_SETTING, LookupTable
from marketlake.quality import klines
from marketlake.session import get_checkpoint_dir
from marketlake.sources.snapshot import read_table
from marketlake.sources.trades import usable_trades
from tests import builders
from tests.compare import (
    assert_same_rows,
    get_file_mtimes,
    run_reference_query,
    collect_sorted_rows,
)

QUERIES = discover_queries()


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@pytest.fixture
def settings(spark):
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def test_daily_bars_prune_columns_push_down_filters_and_shuffle_once(spark, sample):
    plan = get_query_plan(QUERIES["usdt_daily_bars_from_trades"](spark, sample))
    assert (
        "GreaterThan(price,0.0)" in plan
        and "GreaterThanOrEqual(timestamp,1.7040671999999995E9)" in plan
    )
    assert "tickdirection" not in plan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1


@pytest.mark.parametrize(
    ("name", "bounds"),
    [
        (
            "trade_coverage_gaps",
            [
                "1.7085599999999995E9",
                "1.7097695999999995E9",
                "1708560000000",
                "1709769600000",
            ],
        ),
        (
            "daily_market_panel",
            [
                "1.7013887999999995E9",
                "1.7097695999999995E9",
                "2023-12-01",
                "2024-03-07",
            ],
        ),
    ],
)
def test_date_range_filters_are_pushed_down(spark, hostile, monkeypatch, name, bounds):
    plans = []
    monkeypatch.setattr(
        panel, "materialize", lambda df: plans.append(get_query_plan(df)) or df
    )
    plans.append(get_query_plan(QUERIES[name](spark, hostile)))
    pushed_filters = " ".join(re.findall("PushedFilters: .*", "".join(plans)))
    assert [
        bound for bound in bounds if f"(timestamp,{bound}" not in pushed_filters
    ] == []


def test_planning_prunes_ledger_partitions_of_skipped_units(spark, hostile, lake):
    lake.log(read_table(spark, hostile, "ingest_ledger"))
    (partition_filters,) = re.findall(
        "PartitionFilters: .*",
        get_query_plan(get_stored_units(lake.ledger(), "trades", ["symbol"])),
    )
    assert "= trades" in partition_filters and "IN (written,empty)" in partition_filters


@pytest.mark.parametrize(
    "name",
    [
        "trailing_vwap",
        "trade_markouts",
        "spot_perpetual_basis",
        "turnover_bars",
        "kline_rolling_indicators",
    ],
)
def test_windows_over_high_volume_series_are_partitioned_by_chunk(spark, sample, name):
    plan = get_query_plan(QUERIES[name](spark, sample))
    window_specs = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert window_specs and all("chunk#" in spec for spec in window_specs)
    assert not re.search("Cartesian|NestedLoop|SinglePartition|EvalPython", plan)


def test_lookup_over_broadcast_limit_falls_back_to_skew_join(spark, settings):
    facts_df = spark.range(0, 300_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS value"
    )
    lookup = LookupTable(
        spark.range(1000).groupBy("id").count().withColumnRenamed("id", "key")
    )
    assert "BroadcastHashJoin" in get_query_plan(facts_df.join(lookup.side, "key"))
    settings(BROADCAST_LIMIT_SETTING, str(lookup.n_bytes - 1))
    settings("spark.sql.shuffle.partitions", "64")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    aggregated_df = facts_df.join(lookup.side, "key").groupBy("key").max("value")
    assert len(aggregated_df.collect()) == 1000
    assert "SortMergeJoin(skew=true)" in get_query_plan(aggregated_df)


@pytest.mark.parametrize("name", ["trades_with_funding", "currency_usdt_rates"])
def test_results_do_not_depend_on_broadcast_joins_or_session_time_zone(
    spark, hostile, settings, name
):
    settings(BROADCAST_LIMIT_SETTING, "-1")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.session.timeZone", "Asia/Kathmandu")
    assert_same_rows(
        QUERIES[name](spark, hostile).toArrow(), run_reference_query(name, hostile)
    )


def test_skewed_symbol_day_is_written_by_multiple_tasks(spark, lake, settings):
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "300k")
    trades_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id",
        "1704067200000 + id AS timestamp",
        "double(xxhash64(id)) AS price",
        "1D AS volume",
        "'buy' AS side",
        "if(id % 3 = 0, 'HOT', 'S' || id % 50) AS symbol",
    )
    import_trades({"spot": trades_df}, lake, Run())
    files_per_symbol = Counter(path.parent.name for path in get_file_mtimes(lake.root))
    assert files_per_symbol["symbol_key=HOT"] >= 4
    assert lake.trades("spot").read().count() == 90_000


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_large_manifest_does_not_shuffle_recorded_pages(spark, tmp_path, settings):
    settings(BROADCAST_LIMIT_SETTING, "2000")
    month = date(2024, 1, 1)
    fetched_at = builders.at("2024-02-02")
    pages = [
        ("spot", symbol, "1d", month, fetched_at, page_no, "{}")
        for symbol in ("S7", "X")
        for page_no in (0, 1)
    ]
    feed = RecordedFeed(spark, builders.write_snapshot(tmp_path, kline_pages=pages))
    manifest_exprs = (
        "'spot' AS asset_type",
        "'S' || id AS symbol",
        "'1d' AS freq",
        f"date('{month}') AS period_start",
    )
    responses_df = feed.kline_pages(spark.range(1000).selectExpr(*manifest_exprs))
    assert "hashpartitioning" not in get_query_plan(responses_df)
    assert collect_sorted_rows(responses_df, "symbol", "page_no") == [
        ("S7", 0),
        ("S7", 1),
    ]


def test_gap_detection_sorts_contiguous_runs_instead_of_bars(spark, monkeypatch):
    monkeypatch.setattr(
        klines, "in_sequence", in_sequence_spy := Mock(wraps=klines.in_sequence)
    )
    minutes_df = spark.range(-3200, 3200).where(
        "id NOT IN (-65, -1, 0, 63, 100) AND id NOT BETWEEN 128 AND 299"
    )
    bars_df = minutes_df.union(spark.range(99, 100)).selectExpr(
        "'spot' AS asset_type",
        "'1m' AS freq",
        "'S' AS symbol",
        "timestamp_seconds(id * 60) AS timestamp",
    )
    gaps = collect_sorted_rows(
        klines.find_gaps(bars_df),
        "unix_seconds(gap_start) div 60",
        "unix_seconds(gap_end) div 60",
        "n_missing",
    )
    assert sorted(gaps) == [
        (-65, -64, 1),
        (-1, 1, 2),
        (63, 64, 1),
        (100, 101, 1),
        (128, 300, 172),
    ]
    assert in_sequence_spy.call_args.args[0].count() <= 110


def test_stored_bars_get_row_numbers_without_extra_shuffle(spark, lake, tmp_path):
    bars = [
        builders.bar(day, 1.0) for day in ("2024-01-09", "2024-02-01", "2024-01-02")
    ]
    stored_df = QUERIES["klines_sorted_write"](
        spark, builders.write_snapshot(tmp_path / "source", klines=bars), lake.root
    )
    assert not re.search("hashpartitioning|Window", get_query_plan(stored_df))
    assert collect_sorted_rows(stored_df, "month", "day(timestamp)", "row_no") == [
        ("2024-01", 2, 0),
        ("2024-01", 9, 1),
        ("2024-02", 1, 0),
    ]


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the DataFrame along with an accumulator that is incremented each time one of its rows is computed."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    return df.coalesce(1).mapInArrow(count_rows, df.schema), row_counter


def test_replace_computes_rows_once_when_sizes_are_provided(lake):
    bars_df = builders.make_df(
        [builders.bar("2024-01-01", 1.0, f"S{index}") for index in range(40)],
        schemas.KLINES,
    )
    instrumented_df, row_counter = with_row_counter(bars_df)
    lake.klines().replace(instrumented_df, sizes=bars_df.selectExpr("*", "1 AS n_rows"))
    assert (row_counter.value, len(get_file_mtimes(lake.root))) == (40, 8)
    assert collect_sorted_rows(lake.klines().read()) == collect_sorted_rows(bars_df)


def test_import_reuses_trade_counts_for_partitions_and_ledger(lake):
    rows = [
        (trade_id, 1704067200000, 1.0, 1.0, "buy", symbol)
        for trade_id, symbol in enumerate(["A", "A", "B", ""])
    ]
    trades_df, row_counter = with_row_counter(
        builders.make_df(rows, schemas.TRADES["spot"])
    )
    import_trades({"spot": trades_df}, lake, Run())
    assert row_counter.value == 3 * len(rows)
    assert collect_sorted_rows(lake.ledger(), "symbol", "n_rows") == [
        ("A", 2),
        ("B", 1),
    ]
    assert collect_sorted_rows(lake.trades("spot").read("market"), "id", "market") == [
        (0, "spot"),
        (1, "spot"),
        (2, "spot"),
    ]
    assert collect_sorted_rows(lake.quarantined("spot_trades"), "id") == [(3,)]


def test_late_trades_are_rolled_up_once_and_only_affected_bars_are_rewritten(
    lake, monkeypatch
):
    def make_trades(price: float, *days: str) -> DataFrame:
        raw_df = builders.make_df(
            [builders.contract_trade(day, "S", price) for day in days],
            schemas.TRADES["contract"],
        )
        return usable_trades(raw_df, "contract")

    bars = bar_upkeep.IncrementalBars(lake, ["1d"])
    bars.build(make_trades(1.0, "2024-02-29", "2024-03-01"))
    mtimes_before = get_file_mtimes(lake.root)
    monkeypatch.setattr(
        bar_upkeep, "roll_up", roll_up_spy := Mock(wraps=bar_upkeep.roll_up)
    )
    bars.add(make_trades(4.0, "2024-03-01", "2024-03-02"), F.lit("late"))
    assert collect_sorted_rows(bars.read(), "high", "low", "change") == [
        (1, 1, "unchanged"),
        (4, 1, "updated"),
        (4, 4, "inserted"),
    ]
    assert (
        roll_up_spy.call_count,
        len(mtimes_before.items() - get_file_mtimes(lake.root).items()),
    ) == (1, 1)
