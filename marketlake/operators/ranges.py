"""Joins and counts over time ranges, implemented as equi-joins and grouped aggregations."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.domain import DAY, HOUR
from marketlake.functions.times import MICROS_PER_SECOND, floor_time
from marketlake.operators.lookup import LookupTable
from marketlake.operators.series import in_sequence

# Widths of the nested time buckets. The last is wider than the supported date range.
_BUCKET_WIDTHS_MICROS = (
    1,
    HOUR * MICROS_PER_SECOND,
    DAY * MICROS_PER_SECOND,
    32 * DAY * MICROS_PER_SECOND,
    2**22 * DAY * MICROS_PER_SECOND,
)


def asof_join(events: DataFrame, marks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add to each event the latest ``mark`` at or before its ``event_time``, and the ``next_mark_time``.

    Marks must be sparse: one row per key and ``timestamp``, a few per day. The intervals between them are
    exploded to one row per day covered, so events join only to their own day's intervals and need no sort by time.
    """
    day = floor_time("event_time", DAY)
    day_bounds = LookupTable(
        events.groupBy(*keys).agg(
            F.min(day).alias("first_day"), F.max(day).alias("last_day")
        )
    )
    mark_structs = marks.select(
        *keys, "timestamp", F.struct(*marks.drop(*keys).columns).alias("mark")
    )
    closed_intervals = in_sequence(mark_structs, keys, "mark").selectExpr(
        *keys, "previous_mark AS mark", "timestamp AS next_mark_time"
    )
    open_intervals = mark_structs.groupBy(*keys).agg(
        F.max_by("mark", "timestamp").alias("mark")
    )
    daily_intervals = (
        closed_intervals.unionByName(open_intervals, allowMissingColumns=True)
        .join(day_bounds.side, list(keys))
        .withColumn(
            "first_day", F.greatest("first_day", floor_time("mark.timestamp", DAY))
        )
        .withColumn("last_day", F.least("last_day", "next_mark_time"))
        .where("first_day <= last_day")
        .selectExpr(
            *keys,
            "mark",
            "next_mark_time",
            "explode(sequence(first_day, last_day)) AS day",
        )
    )
    return (
        events.withColumn("day", day)
        .join(LookupTable(daily_intervals).side, [*keys, "day"], "left")
        .where(
            "(event_time < mark.timestamp OR event_time >= next_mark_time) IS NOT TRUE"
        )
        .select(*events.columns, "mark", "next_mark_time")
    )


def count_daily_overlaps(
    ranges: DataFrame, keys: Sequence[str], start_col: str, end_col: str, count_col: str
) -> DataFrame:
    """Count the inclusive ranges that overlap each ``date`` per key, as ``count_col``. Dates with none are omitted.

    Only the days on which the count changes are shuffled, so a range costs two rows regardless of its length.
    """
    window = Window.partitionBy(*keys).orderBy("day")
    return (
        ranges.selectExpr(
            *keys,
            f"stack(2, date({start_col}), 1, date({end_col}) + 1, -1) AS (day, change)",
        )
        .groupBy(*keys, "day")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                count_col: F.sum("change").over(window),
                "next_day": F.lead("day").over(window),
            }
        )
        .where(F.col(count_col) > 0)
        .selectExpr(*keys, "explode(sequence(day, next_day - 1)) AS date", count_col)
    )


def range_aggregate(
    ranges: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Aggregate the points in ``[window_start, window_end)`` for each distinct row of ``ranges``.

    ``aggregates`` maps columns of ``points`` to ``F.sum``, ``F.min`` or ``F.max``.
    Points are pre-aggregated into hourly, daily and 32-day buckets. A range uses the widest buckets that fit in
    it and finer ones only at its boundaries, so its cost doesn't depend on how many points it covers.
    Buckets that no range can use are pruned before the shuffle.
    """
    levels = F.expr(
        "inline(array({})) AS (span, parent_span)".format(
            ", ".join(
                f"struct({span}L, {parent_span}L)"
                for span, parent_span in pairwise(_BUCKET_WIDTHS_MICROS)
            )
        )
    )
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in aggregates.items()]

    def floor_to_bucket(micros: Column, span_col: str) -> Column:
        return micros - F.pmod(micros, F.col(span_col))

    start_micros = F.unix_micros("window_start")
    end_micros = F.unix_micros("window_end")
    boundary_buckets = F.array_distinct(
        F.array(
            floor_to_bucket(start_micros, "parent_span"),
            floor_to_bucket(end_micros, "parent_span"),
        )
    )

    def is_within_range(start_col: str, span_col: str) -> Column:
        return (F.col(start_col) >= start_micros) & (
            F.col(start_col) + F.col(span_col) <= end_micros
        )

    join_key = F.struct(*keys, "span", "parent").alias("node")
    probes = (
        ranges.select("*", levels)
        .withColumn("parent", F.explode(boundary_buckets))
        .where(~is_within_range("parent", "parent_span"))
    )
    point_micros = F.unix_micros("timestamp")
    bucket_aggs = (
        points.select("*", levels)
        .withColumn("parent", floor_to_bucket(point_micros, "parent_span"))
        .join(
            LookupTable(probes.select(*keys, "span", "parent").distinct()).side,
            [*keys, "span", "parent"],
            "left_semi",
        )
        .groupBy(
            *keys,
            "span",
            "parent",
            floor_to_bucket(point_micros, "span").alias("start"),
        )
        .agg(*agg_exprs)
        .select(join_key, "start", *aggregates)
    )
    keys_match = F.struct(*keys, "span", "parent") == F.col("node")
    return (
        probes.join(bucket_aggs, keys_match & is_within_range("start", "span"), "left")
        .groupBy(*ranges.columns)
        .agg(*agg_exprs)
    )
