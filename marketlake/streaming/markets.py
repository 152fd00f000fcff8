"""Streaming jobs that incrementally maintain bars, tickers, sessions and alerts from trades.

Each table is partitioned into time units of ``UNIT_HOURS``, and a micro-batch rewrites only the partitions that its
trades fall into.
"""

from __future__ import annotations

import zlib
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.domain import HOUR, MINUTE
from marketlake.functions.numbers import sum_where
from marketlake.functions.times import floor_time, parse_trade_time
from marketlake.lake.layout import Lake, Run
from marketlake.operators.bars import (
    PARTIAL_BAR_SCHEMA,
    merge_partial_bars,
    build_partial_bars,
)
from marketlake.operators.chunks import preceding_frame, cumulative_frame
from marketlake.session import materialize, run_concurrently, staged
from marketlake.sources.trades import USDT_ONLY, is_usable, usable_trades
from marketlake.streaming.job import StreamJob

UNIT_HOURS = 4

# Hash buckets per day in the deduplication table. Caps the partition count regardless of the number of micro-batches.
_COUNTED_SLOTS = 64

_ACTIVITY_SCHEMA = "high double, low double, volume double, n_trades bigint"


def _unit(time_col: Column | str) -> Column:
    return floor_time(time_col, UNIT_HOURS * HOUR)


def _with_activity_columns(trades: DataFrame) -> DataFrame:
    return trades.selectExpr(
        "*", "price AS high", "price AS low", "size AS volume", "1L AS n_trades"
    )


def _activity_aggregates() -> list[Column]:
    agg_funcs = {"high": F.max, "low": F.min, "volume": F.sum, "n_trades": F.sum}
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


class MinuteBarStream(StreamJob):
    """Maintains one-minute spot bars, deduplicating redelivered trades no matter how late they arrive."""

    name = "minute_bars"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        bar_schema = f"symbol string, timestamp timestamp, {PARTIAL_BAR_SCHEMA}"
        self.bars = lake.intraday_table(
            self.name, "spot", bar_schema, "timestamp", UNIT_HOURS
        )
        trade_schema = f"timestamp bigint, date date, trade struct<{schemas.TRADES['spot']}>, run_id string"
        partition_cols = {
            "date": F.col("date"),
            "slot": (F.crc32("run_id") % _COUNTED_SLOTS).cast("string"),
        }
        self.counted = lake.table(
            "counted_trades",
            trade_schema,
            partition_cols,
            order=["timestamp"],
            market="spot",
            large_units=True,
        )

    def select(self, trades: DataFrame) -> DataFrame:
        """Pack each usable trade into a struct so that trade comparisons are null-safe."""
        trade = F.struct(*schemas.TRADE_FIELDS["spot"], "symbol").alias("trade")
        return trades.where(is_usable("spot")).select(
            "timestamp", F.to_date(parse_trade_time("spot")).alias("date"), trade
        )

    def apply(self, batch_df: DataFrame, run: Run) -> None:
        """Deduplicate the batch against previously processed trades and merge the new ones into the bars.

        Only processed trades within the batch's own dates and time range are read. Valid trade times span one
        century, which bounds the collected list of dates.
        """
        days, min_ts, max_ts = batch_df.agg(
            F.collect_set("date"), F.min("timestamp"), F.max("timestamp")
        ).first()
        self.counted.finish_commits()
        processed_trades = self.counted.read(date=days).where(
            F.col("timestamp").between(min_ts, max_ts)
        )
        prior_trades = processed_trades.where(F.col("run_id") != run.id)
        with staged(
            batch_df.distinct().join(prior_trades, batch_df.columns, "left_anti")
        ) as new_trades:
            minute = floor_time("event_time", MINUTE).alias("timestamp")
            partial_bars = build_partial_bars(
                usable_trades(new_trades.select("trade.*"), "spot"), minute, "symbol"
            )
            run_concurrently(
                self.lake.spark,
                lambda: self._remember(
                    new_trades.withColumn("run_id", F.lit(run.id)), days, run
                ),
                lambda: self.bars.merge(partial_bars, self._combine, run.id),
            )

    def _remember(self, new_trades: DataFrame, days: list, run: Run) -> None:
        """Record new trades in the deduplication table.

        An empty bucket has no data that an interrupted write could lose, so it is written directly instead of merged.
        """
        if str(
            zlib.crc32(run.id.encode()) % _COUNTED_SLOTS
        ) in self.counted.stored_folders("slot", date=days):
            self.counted.merge(
                new_trades,
                lambda existing, updates: existing.where(
                    F.col("run_id") != run.id
                ).unionByName(updates),
                run.id,
            )
        else:
            self.counted.replace(new_trades)

    @staticmethod
    def _combine(existing: DataFrame, partial_bars: DataFrame) -> DataFrame:
        return merge_partial_bars(
            existing.unionByName(partial_bars), "timestamp", "symbol"
        )

    def read(self) -> DataFrame:
        return self.bars.read().drop("first_trade", "last_trade")


class RollingTickerStream(StreamJob):
    """Maintains each contract's last price, high, low and volume over a window of ``hours`` that slides hourly."""

    name = "rolling_ticker"

    def __init__(self, lake: Lake, hours: int = 24):
        super().__init__(lake)
        self.hours = hours
        schema = f"symbol string, window_end timestamp, last struct<event_time timestamp, price double>, {_ACTIVITY_SCHEMA}"
        self.windows = lake.intraday_table(
            self.name, "contract", schema, "window_end", UNIT_HOURS
        )

    def select(self, trades: DataFrame) -> DataFrame:
        return usable_trades(trades, "contract").select(
            "symbol", "event_time", "price", "size"
        )

    def apply(self, batch_df: DataFrame, run: Run) -> None:
        """Pre-aggregate by hour, so that hourly rows rather than individual trades are exploded into the windows."""
        hourly = materialize(
            _with_activity_columns(batch_df)
            .groupBy(floor_time("event_time", HOUR).alias("hour"), "symbol")
            .agg(
                F.max(F.struct("event_time", "price")).alias("last"),
                *_activity_aggregates(),
            )
        )
        window_ends = f"sequence(hour + INTERVAL 1 HOUR, hour + INTERVAL {self.hours} HOURS, INTERVAL 1 HOUR)"
        self.windows.merge(
            hourly.withColumn("window_end", F.explode(F.expr(window_ends))).drop(
                "hour"
            ),
            self._combine,
            run.id,
        )

    @staticmethod
    def _combine(existing: DataFrame, updates: DataFrame) -> DataFrame:
        windows = existing.unionByName(updates).groupBy("symbol", "window_end")
        return windows.agg(F.max("last").alias("last"), *_activity_aggregates())

    def read(self) -> DataFrame:
        return (
            self.windows.read()
            .withColumn("last", F.col("last.price"))
            .withColumnRenamed("last", "last_price")
        )


class TradeSessionStream(StreamJob):
    """Sessionizes each contract's trades, starting a new session after a gap of more than ``pause_s`` seconds.

    A session within ``pause_s`` of a partition boundary is stored separately, in the ``edge`` partition of its end
    date. A micro-batch therefore reads only its own partitions plus these few sessions, and no task sorts more than
    one time partition of a symbol.
    """

    name = "trade_sessions"

    def __init__(self, lake: Lake, pause_s: int = 60):
        super().__init__(lake)
        self.pause_s = pause_s
        self._pause = timedelta(seconds=pause_s)
        schema = f"symbol string, session_start timestamp, session_end timestamp, {_ACTIVITY_SCHEMA}"
        from_hour = F.when(
            self._inside(), F.hour(_unit("session_end")).cast("string")
        ).otherwise("edge")
        partition_cols = {"date": F.to_date("session_end"), "from_hour": from_hour}
        sort_cols = ["symbol", "session_end"]
        self.sessions = lake.table(
            self.name,
            schema,
            partition_cols,
            order=sort_cols,
            market="contract",
            large_units=True,
        )

    def _inside(self) -> Column:
        return _unit(F.col("session_start") - self._pause) == _unit(
            F.col("session_end") + self._pause
        )

    def select(self, trades: DataFrame) -> DataFrame:
        return usable_trades(trades, "contract").select(
            "symbol", "event_time", "price", "size"
        )

    def apply(self, batch_df: DataFrame, run: Run) -> None:
        """Pre-aggregate trades into time slices of ``pause_s`` seconds and merge them into the stored sessions.

        A slice is too short to contain a session gap, so its trades can safely be reduced to a single row.
        """
        time_bounds = F.min("event_time").alias("session_start"), F.max(
            "event_time"
        ).alias("session_end")
        slices = materialize(
            _with_activity_columns(batch_df)
            .groupBy(
                "symbol",
                floor_time("event_time", self.pause_s).alias("slice"),
                _unit("event_time").alias("unit"),
            )
            .agg(*time_bounds, *_activity_aggregates())
            .drop("slice", "unit")
        )
        if not (days := slices.agg(F.collect_set(F.to_date("session_end"))).first()[0]):
            return
        start = F.col("session_start")
        end = F.col("session_end")
        padded_dates = F.sequence(
            F.to_date(start - self._pause), F.to_date(end + self._pause)
        )
        is_recent = F.col("date") >= min(days) - timedelta(days=self._pause.days + 1)
        edge_sessions = self.sessions.read("date", from_hour=["edge"]).where(
            is_recent & F.arrays_overlap(padded_dates, F.lit(days))
        )
        # A slice's session may belong to its time partition or the edge partition. These two timestamps select both.
        probe_times = F.array(
            _unit(start), _unit(start) + timedelta(hours=UNIT_HOURS / 2)
        )
        probe_rows = slices.select(
            F.explode(probe_times).alias("session_start")
        ).withColumn("session_end", start)
        self.sessions.merge(
            slices,
            self._combine,
            run.id,
            also=probe_rows.union(edge_sessions.select(probe_rows.columns)),
        )

    def _combine(self, existing: DataFrame, slices: DataFrame) -> DataFrame:
        """Merge slices into the existing sessions, first within each partition and then across boundaries.

        A session that spans partitions is split at their boundaries, with its volume and trade count assigned to the
        first segment.
        """
        segments = existing.unionByName(slices).withColumn(
            "first_unit", _unit("session_start")
        )
        units = F.sequence(
            "first_unit", _unit("session_end"), F.expr(f"INTERVAL {UNIT_HOURS} HOURS")
        )
        clipped_cols = {
            "session_start": F.greatest("session_start", "unit"),
            "session_end": F.least(
                "session_end", F.col("unit") + timedelta(hours=UNIT_HOURS)
            ),
            "volume": F.expr("if(unit = first_unit, volume, 0)"),
            "n_trades": F.expr("if(unit = first_unit, n_trades, 0)"),
        }
        unit_sessions = self._stitch(
            segments.withColumn("unit", F.explode(units)).withColumns(clipped_cols),
            "unit",
            "symbol",
        )
        return unit_sessions.where(self._inside()).unionByName(
            self._stitch(unit_sessions.where(~self._inside()), "symbol")
        )

    def _stitch(self, segments: DataFrame, *keys: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("session_start")
        previous_end = F.max("session_end").over(preceding_frame(window))
        is_new_session = F.col("session_start") > previous_end + self._pause
        return (
            segments.withColumn("paused", is_new_session)
            .withColumn(
                "session_no", F.count_if("paused").over(cumulative_frame(window))
            )
            .groupBy(*keys, "session_no")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                *_activity_aggregates(),
            )
            .select(self.sessions.columns)
        )

    def read(self) -> DataFrame:
        sessions = self.sessions.read()
        return sessions.select(
            "symbol",
            "session_start",
            "session_end",
            "n_trades",
            "volume",
            "low",
            "high",
        )


class BasisAlertStream(StreamJob):
    """Flags minutes in which a USDT symbol's contract-to-spot VWAP ratio deviates from 1 by more than ``tolerance``.

    The two streams are unioned and aggregated instead of joined, so neither has to wait for the other.
    """

    name = "basis_alerts"
    _SUMS = {
        "contract_value": "double",
        "contract_size": "double",
        "n_contract": "bigint",
        "spot_value": "double",
        "spot_size": "double",
        "n_spot": "bigint",
    }

    def __init__(self, lake: Lake, tolerance: float = 0.001):
        super().__init__(lake)
        self.tolerance = tolerance
        key_schema = "symbol string, minute timestamp"
        alert_schema = "contract_vwap double, spot_vwap double, ratio double, n_contract bigint, n_spot bigint"
        totals_schema = f"{key_schema}, {schemas.to_ddl(self._SUMS)}"
        self.totals = lake.intraday_table(
            "minute_totals", "contract", totals_schema, "minute", UNIT_HOURS
        )
        self.alerts = lake.intraday_table(
            self.name, "contract", f"{key_schema}, {alert_schema}", "minute", UNIT_HOURS
        )

    def select(self, contract_trades: DataFrame, spot_trades: DataFrame) -> DataFrame:
        all_trades = usable_trades(contract_trades, "contract").unionByName(
            usable_trades(spot_trades, "spot")
        )
        return all_trades.where(USDT_ONLY).select(
            "asset_type", "symbol", "event_time", "price", "size"
        )

    def apply(self, batch_df: DataFrame, run: Run) -> None:
        measures = {
            "{}_value": F.expr("price * size"),
            "{}_size": F.col("size"),
            "n_{}": F.lit(1),
        }
        sums = (
            sum_where(F.col("asset_type") == market, measure).alias(
                name_template.format(market)
            )
            for market in ("contract", "spot")
            for name_template, measure in measures.items()
        )
        updates = materialize(
            batch_df.groupBy(
                "symbol", floor_time("event_time", MINUTE).alias("minute")
            ).agg(*sums)
        )
        self.totals.merge(updates, self._combine, run.id)
        alerts = self._alerts_in(self.totals.read_units(updates))
        self.alerts.replace(alerts, self.alerts.units_without(updates, alerts))

    def _combine(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        by_minute = existing.unionByName(updates).groupBy("symbol", "minute")
        return by_minute.agg(*(F.sum(name).alias(name) for name in self._SUMS))

    def _alerts_in(self, totals: DataFrame) -> DataFrame:
        within_tolerance = F.round("ratio", 9).between(
            round(1 - self.tolerance, 9), round(1 + self.tolerance, 9)
        )
        return materialize(
            totals.withColumn(
                "contract_vwap", F.try_divide("contract_value", "contract_size")
            )
            .withColumn("spot_vwap", F.try_divide("spot_value", "spot_size"))
            .withColumn("ratio", F.try_divide("contract_vwap", "spot_vwap"))
            .where(~within_tolerance)
        )

    def read(self) -> DataFrame:
        return self.alerts.read()
