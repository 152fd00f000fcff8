"""Incrementally update stored bars with late-arriving trades, without rescanning historical trades."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.analytics.bars import roll_up
from marketlake.domain import DAY, require_one_of
from marketlake.functions.numbers import sum_where
from marketlake.functions.times import floor_time, format_month
from marketlake.lake.layout import Lake
from marketlake.lake.table import upsert_by_key
from marketlake.operators.bars import PARTIAL_BAR_SCHEMA, build_partial_bars
from marketlake.schemas import INSTRUMENT_KEY, SERIES_KEY
from marketlake.session import materialize, run_concurrently

_DAILY_AND_COARSER_FREQS = ("1d", "1w", "1M")
_INITIAL_BUILD_SOURCE = "history"
_PARTIAL_BAR_KEY = [*INSTRUMENT_KEY, "source", "timestamp"]
_BAR_KEY = [*SERIES_KEY, "timestamp"]


class IncrementalBars:
    """Daily and coarser bars, backed by one mergeable partial bar per symbol, day and trade source.

    A source is one symbol-day of one archive. Its partial bars are stored only once, so reprocessing is idempotent.
    """

    def __init__(self, lake: Lake, freqs: Sequence[str] = _DAILY_AND_COARSER_FREQS):
        for freq in freqs:
            require_one_of("frequency", freq, _DAILY_AND_COARSER_FREQS)
        self._spark, self._freqs = lake.spark, freqs
        base_schema = f"asset_type string, symbol string, timestamp timestamp, {PARTIAL_BAR_SCHEMA}"
        self.bars = lake.klines(
            "maintained_bars", f"{base_schema}, freq string, n_late bigint"
        )
        partition_cols = {
            "month": format_month("timestamp"),
            "delivery": F.col("delivery"),
        }
        self._parts = lake.table(
            "bar_parts",
            f"{base_schema}, source string, delivery string",
            partition_cols,
            large_units=True,
        )

    def build(self, trades: DataFrame) -> None:
        """Build the initial bars from the valid trades stored so far."""
        partials = materialize(self._day_parts(trades, F.lit(_INITIAL_BUILD_SOURCE)))
        run_concurrently(
            self._spark,
            lambda: self.bars.replace(self._bars_of(partials)),
            lambda: self._parts.replace(
                partials.withColumn("delivery", F.lit(_INITIAL_BUILD_SOURCE))
            ),
        )

    def add(self, trades: DataFrame, source: Column) -> None:
        """Merge late-arriving trades, recomputing only the affected bars and rewriting only their month partitions.

        Partial bars are written last, so an interrupted run can safely be retried.
        """
        incoming = materialize(self._day_parts(trades, source))
        existing = self._parts.read(month=self._months_in_reach(incoming)).drop(
            "delivery"
        )
        new_partials = materialize(
            incoming.join(existing, _PARTIAL_BAR_KEY, "left_anti")
        )
        if new_partials.isEmpty():
            return
        related = existing.join(
            new_partials.select(INSTRUMENT_KEY).distinct(), INSTRUMENT_KEY, "left_semi"
        )
        partials = related.unionByName(
            new_partials.withColumn("fresh", F.lit(True)), allowMissingColumns=True
        )
        affected_bars = (
            self._bars_of(partials, touched=F.bool_or("fresh"))
            .where("touched")
            .drop("touched")
        )
        self.bars.merge(materialize(affected_bars), upsert_by_key(*_BAR_KEY))
        self._parts.replace(
            new_partials.withColumn("delivery", F.lit(uuid.uuid4().hex))
        )

    def read(self) -> DataFrame:
        """Return the bars with a ``change`` column: inserted, updated or unchanged since the initial build."""
        change_expr = "CASE n_late WHEN 0 THEN 'unchanged' WHEN n_trades THEN 'inserted' ELSE 'updated' END"
        return self.bars.read().withColumn("change", F.expr(change_expr))

    @staticmethod
    def _day_parts(trades: DataFrame, source: Column) -> DataFrame:
        keyed = trades.withColumns(
            {"source": source, "timestamp": floor_time("event_time", DAY)}
        )
        # Use a hash as the leading key so the sort avoids most string comparisons.
        return build_partial_bars(
            keyed, F.xxhash64(*_PARTIAL_BAR_KEY).alias("lead"), *_PARTIAL_BAR_KEY
        ).drop("lead")

    def _bars_of(self, partials: DataFrame, **extra_aggs: Column) -> DataFrame:
        late_count = sum_where(
            F.col("source") != _INITIAL_BUILD_SOURCE, F.col("n_trades")
        )
        return roll_up(
            partials, INSTRUMENT_KEY, self._freqs, n_late=late_count, **extra_aggs
        )

    @staticmethod
    def _months_in_reach(partials: DataFrame) -> list[str]:
        """Return the months within six days of any partial bar, enough to cover its whole week.

        Trade timestamps span at most one century, which bounds the collected result.
        """
        boundary_days = partials.selectExpr(
            "explode(array(date(timestamp) - 6, date(timestamp) + 6)) AS day"
        )
        return [
            month
            for (month,) in boundary_days.select(format_month("day"))
            .distinct()
            .collect()
        ]
