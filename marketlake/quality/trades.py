"""Trade quality checks: profiling, deduplication, gap detection and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numbers import is_false_or_null, is_finite, is_finite_positive
from marketlake.functions.times import has_trade_time, parse_trade_time
from marketlake.lake.ledger import get_ledger_entries
from marketlake.operators.chunks import chunk_window
from marketlake.operators.lookup import LookupTable
from marketlake.schemas import ID_COLUMN, INSTRUMENT_KEY, SIZE_COLUMN, SYMBOL_DAY_KEY
from marketlake.session import materialize
from marketlake.sources.archives import (
    explode_body_lines,
    is_delivered,
    find_malformed_lines,
    with_symbol_day,
)
from marketlake.sources.trades import taker_side, usable_trades

CLEAN_TRADE_SCHEMA = "symbol string, trdmatchid string, event_time timestamp, side string, size double, price double, n_copies bigint"

_ID_BLOCK_BITS = 16


def flaw_profile(raw_trades: DataFrame, market: str) -> DataFrame:
    """Count each symbol's invalid rows by failed check, its exact duplicates, and its ids with conflicting rows.

    Only the ids are shuffled for the full dataset. Entire rows are compared only for ids that occur more than once.
    """
    failure_conditions = {
        "n_no_time": is_false_or_null(has_trade_time(market)),
        "n_bad_price": is_false_or_null(is_finite_positive("price")),
        "n_bad_size": is_false_or_null(is_finite_positive(SIZE_COLUMN[market])),
        "n_bad_side": taker_side().isNull(),
        "n_no_id": F.isnull(ID_COLUMN[market]),
    }
    keyed = raw_trades.withColumn(
        "key",
        F.expr(f"struct(coalesce(symbol, '') AS symbol, {ID_COLUMN[market]} AS id)"),
    )
    duplicate_keys = (
        keyed.groupBy("key.symbol", "key.id")
        .count()
        .where("count > 1")
        .selectExpr("(symbol, id) AS key")
    )
    duplicate_counts = (
        keyed.join(LookupTable(duplicate_keys).side, "key", "left_semi")
        .groupBy(keyed.columns)
        .count()
        .groupBy("key.symbol", "key.id")
        .agg(F.expr("sum(count - 1) AS n_repeats"), F.count("*").alias("n_versions"))
        .groupBy("symbol")
        .agg(
            F.sum("n_repeats").alias("n_repeats"),
            F.expr("count_if(id IS NOT NULL AND n_versions > 1) AS n_conflicting_ids"),
        )
    )
    return (
        keyed.groupBy("key.symbol")
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ),
        )
        .join(duplicate_counts, "symbol", "left")
        .fillna(0)
        .select(F.lit(market).alias("asset_type"), "*")
    )


def deduplicate(contract_trades: DataFrame) -> DataFrame:
    """Deduplicate usable raw trades by symbol and id, keeping the earliest. Ties break on size, price, then side."""
    trades = usable_trades(contract_trades, "contract", F.col("side").alias("raw_side"))
    sort_key = F.struct(
        "event_time",
        "size",
        "price",
        F.isnull("raw_side"),
        F.col("raw_side").alias("side"),
    )
    return (
        trades.where("trdmatchid IS NOT NULL")
        .groupBy("trdmatchid", "symbol")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("n_copies"))
        .select(
            "symbol",
            "trdmatchid",
            "first.event_time",
            "first.side",
            "first.size",
            "first.price",
            "n_copies",
        )
    )


def find_id_gaps(spot_trades: DataFrame) -> DataFrame:
    """Return each spot symbol's ranges of missing trade ids, with the times of the trades before and after.

    Ids are compared within blocks; only the first and last id of each block enter the per-symbol window.
    """
    trade_ids = (
        spot_trades.where("id IS NOT NULL")
        .groupBy("id", "symbol")
        .agg(F.min(parse_trade_time("spot")).alias("time"))
        .select(
            "symbol",
            F.shiftright("id", _ID_BLOCK_BITS).alias("chunk"),
            F.struct("id", "time").alias("trade"),
        )
    )
    block_window = chunk_window(["symbol"], "trade.id")
    within_block_pairs = trade_ids.select(
        "symbol", F.lag("trade").over(block_window).alias("before"), "trade"
    )
    cross_block_pairs = (
        trade_ids.groupBy("chunk", "symbol")
        .agg(F.min("trade").alias("trade"), F.max("trade").alias("last"))
        .select(
            "symbol",
            F.lag("last")
            .over(Window.partitionBy("symbol").orderBy("chunk"))
            .alias("before"),
            "trade",
        )
    )
    return (
        within_block_pairs.unionByName(cross_block_pairs)
        .where("trade.id > before.id + 1")
        .selectExpr(
            "symbol",
            "before.id + 1 AS first_missing",
            "trade.id - 1 AS last_missing",
            "try_subtract(trade.id - 1, before.id) AS n_missing",
            "before.time AS time_before",
            "trade.time AS time_after",
        )
    )


def find_restatements(archives: DataFrame) -> DataFrame:
    """Return valid archives whose lines differ from their symbol-day's first valid archive, which is the one stored.

    Loads skip days that are already stored, so corrections are only visible here. Lines are compared as multisets,
    ignoring order, headers and line endings, and only for files whose checksums differ.
    """
    delivered = with_symbol_day(archives.where(is_delivered())).where("symbol <> ''")
    digests = materialize(
        delivered.select(
            *SYMBOL_DAY_KEY, "archive_id", F.sha2("body", 256).alias("digest")
        )
    )
    changed_days = (
        digests.groupBy(*SYMBOL_DAY_KEY)
        .agg(F.count_distinct("digest").alias("n"))
        .where("n > 1")
    )
    candidates = LookupTable(digests.join(changed_days, SYMBOL_DAY_KEY, "left_semi"))
    malformed_ids = (
        find_malformed_lines(archives.join(candidates.side, "archive_id", "left_semi"))
        .select("archive_id")
        .distinct()
    )
    valid_versions = materialize(
        candidates.rows.join(malformed_ids, "archive_id", "left_anti")
    )
    first_versions = LookupTable(
        valid_versions.groupBy(*SYMBOL_DAY_KEY).agg(
            F.min(F.struct("archive_id", "digest")).alias("first")
        )
    )
    diff_inputs = LookupTable(
        valid_versions.join(first_versions.side, SYMBOL_DAY_KEY)
        .where("digest <> first.digest")
        .selectExpr(
            *SYMBOL_DAY_KEY, "archive_id AS later_id", "first.archive_id AS first_id"
        )
        .selectExpr("*", "stack(2, later_id, 1, first_id, -1) AS (archive_id, sign)")
    )
    pair_key = [*SYMBOL_DAY_KEY, "first_id", "later_id"]
    return (
        explode_body_lines(archives.join(diff_inputs.side, "archive_id", "left_semi"))
        .where("seq > 1 AND line <> ''")
        .join(diff_inputs.side, ["archive_id", "asset_type"])
        .groupBy("line", *pair_key)
        .agg(F.sum("sign").alias("surplus"))
        .where("surplus <> 0")
        .groupBy(*pair_key)
        .agg(
            F.expr("sum(greatest(surplus, 0)) AS n_added"),
            F.expr("sum(greatest(-surplus, 0)) AS n_removed"),
        )
    )


def find_coverage_gaps(
    expected_days: DataFrame, trades: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return each symbol's ranges of consecutive ``expected_days`` with no trades, counting days logged as empty."""
    logged_empty = (
        get_ledger_entries(ledger, "trades")
        .where("status = 'empty'")
        .select(*SYMBOL_DAY_KEY, "status")
        .distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy(*INSTRUMENT_KEY).orderBy("date")
    )
    return (
        expected_days.select(SYMBOL_DAY_KEY)
        .join(trades.select(SYMBOL_DAY_KEY).distinct(), SYMBOL_DAY_KEY, "left_anti")
        .join(logged_empty, SYMBOL_DAY_KEY, "left")
        .withColumn("run", F.date_sub("date", row_number))
        .groupBy(*INSTRUMENT_KEY, "run")
        .agg(
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
            F.count("*").alias("n_days"),
            F.count("status").alias("n_logged_empty"),
        )
        .drop("run")
    )


def reconcile_with_klines(trades: DataFrame, klines: DataFrame) -> DataFrame:
    """Compare each symbol-day's trades with its daily bar: volume coverage and trades outside the low-high range."""
    daily_bars = klines.where("freq = '1d' AND timestamp = date(timestamp)").select(
        *INSTRUMENT_KEY,
        F.to_date("timestamp").alias("date"),
        F.lit(True).alias("has_bar"),
        F.when(is_finite_positive("volume"), F.col("volume")).alias("bar_volume"),
        F.when(is_finite("low", "high"), F.struct("low", "high")).alias("bar"),
    )
    return (
        trades.join(LookupTable(daily_bars).side, SYMBOL_DAY_KEY, "left")
        .groupBy(*SYMBOL_DAY_KEY)
        .agg(
            F.count("*").alias("n_trades"),
            F.sum("size").alias("trade_volume"),
            F.expr("count(has_bar) > 0 AS has_bar"),
            F.expr("sum(size) / max(bar_volume) AS coverage"),
            F.expr("sum(int(price NOT BETWEEN bar.low AND bar.high)) AS n_outside"),
        )
    )
