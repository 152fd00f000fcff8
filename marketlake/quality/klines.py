"""Kline quality checks: validation, gap detection and filling, reconciliation and revision tracking."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.domain import FREQUENCIES
from marketlake.functions.numbers import is_false_or_null, is_finite
from marketlake.functions.times import add_bars, bar_start, bars_between
from marketlake.operators.bars import bar_aggregates
from marketlake.operators.lookup import LookupTable
from marketlake.operators.series import in_sequence
from marketlake.schemas import (
    FETCH_KEY,
    KLINE_UNIT_KEY,
    MEASURE_COLUMNS,
    SERIES_KEY,
    SYMBOL_DAY_KEY,
)
from marketlake.session import stage, get_task_slots
from marketlake.sources.pages import validate_fetches, parse_fetches

# Long gaps are filled in chunks of this many bars to spread the work across tasks.
_FILL_CHUNK_SIZE = 10_000

_RECONCILE_TOLERANCE = 1e-6


def is_grid_aligned() -> Column:
    """Return whether a bar's timestamp falls on an interval boundary of its frequency."""
    return F.col("timestamp") == bar_start("timestamp", F.col("freq"))


def _violated_rules() -> Column:
    all_finite = is_finite(*MEASURE_COLUMNS)
    rules = {
        "bad_freq": ~F.col("freq").isin(*FREQUENCIES),
        "off_grid": ~is_grid_aligned(),
        "missing_value": is_false_or_null(all_finite),
        "bad_price": all_finite & F.expr("least(open, high, low, close) <= 0"),
        "bad_range": all_finite
        & F.expr("high < greatest(open, close, low) OR low > least(open, close)"),
        "negative_amount": all_finite & F.expr("least(volume, turnover) < 0"),
    }
    return F.array(*(F.when(is_violated, rule) for rule, is_violated in rules.items()))


def is_valid_bar() -> Column:
    """Return whether a bar passes all validation rules."""
    return F.array_max(_violated_rules()).isNull()


def find_rule_violations(klines: DataFrame) -> DataFrame:
    """Return one row per bar and violated validation ``rule``."""
    return klines.withColumn("rule", F.explode(_violated_rules())).where(
        "rule IS NOT NULL"
    )


def _get_bars_after_gaps(bars: DataFrame, *lag_columns: str) -> DataFrame:
    """Return the first bar after each gap, with the gap length ``n_missing`` and the previous bar's values."""
    bars_elapsed = bars_between(
        F.col("previous_timestamp"), F.col("timestamp"), F.col("freq")
    )
    sequenced = in_sequence(
        bars.select(*SERIES_KEY, "timestamp", *lag_columns),
        SERIES_KEY,
        "timestamp",
        *lag_columns,
    )
    return sequenced.withColumn("n_missing", bars_elapsed - 1).where("n_missing > 0")


def _find_consecutive_runs(bars: DataFrame) -> DataFrame:
    """Return runs of consecutive bars as half-open intervals ``[timestamp, run_end)``.

    Each block of 64 grid positions is packed into one bitmap before any shuffle or sort. Runs are split at
    block boundaries, so a long run spans several rows.
    """
    freq = F.col("freq")
    origin = bar_start(F.timestamp_seconds(F.lit(0)), freq)
    first_bits, last_bits = (
        f"filter(sequence(0, 63), bit -> getbit(taken & ~{shift}(taken, 1), bit) = 1)"
        for shift in ("shiftleft", "shiftrightunsigned")
    )
    return (
        bars.select(
            *SERIES_KEY, bars_between(origin, F.col("timestamp"), freq).alias("place")
        )
        .groupBy(F.expr("place - pmod(place, 64) AS block"), *SERIES_KEY)
        .agg(F.expr("bit_or(shiftleft(1L, int(pmod(place, 64)))) AS taken"))
        .selectExpr(
            *SERIES_KEY,
            "block",
            f"inline(arrays_zip({first_bits}, {last_bits})) AS (first_bit, last_bit)",
        )
        .select(
            *SERIES_KEY,
            add_bars(origin, F.expr("block + first_bit"), freq).alias("timestamp"),
            add_bars(origin, F.expr("block + last_bit + 1"), freq).alias("run_end"),
        )
    )


def find_gaps(klines: DataFrame) -> DataFrame:
    """Return each range of missing bars between two stored bars. Misaligned bars count as missing."""
    return (
        in_sequence(
            _find_consecutive_runs(klines.where(is_grid_aligned())),
            SERIES_KEY,
            "run_end",
        )
        .selectExpr(
            *SERIES_KEY, "previous_run_end AS gap_start", "timestamp AS gap_end"
        )
        .where("gap_start < gap_end")
        .withColumn(
            "n_missing",
            bars_between(F.col("gap_start"), F.col("gap_end"), F.col("freq")),
        )
    )


def find_months_to_refetch(klines: DataFrame) -> DataFrame:
    """Return the symbol-months that should be refetched because of gaps or invalid bars.

    ``n_gaps`` counts the gaps overlapping the month, ``n_missing`` its missing bars and ``n_broken`` its invalid bars.
    """
    freq = F.col("freq")
    epsilon = timedelta(microseconds=1)
    gap_months_sql = (
        "sequence(trunc(gap_start, 'MM'), trunc(last_missing, 'MM'), INTERVAL 1 MONTH)"
    )
    bounds = F.expr("greatest(gap_start, timestamp(period_start))"), F.expr(
        "least(gap_end, add_months(period_start, 1))"
    )
    monthly_gaps = (
        find_gaps(klines)
        .withColumn("last_missing", add_bars(F.col("gap_end"), F.lit(-1), freq))
        .withColumn("period_start", F.explode(F.expr(gap_months_sql)))
        .select(
            *KLINE_UNIT_KEY,
            bars_between(
                *(bar_start(bound - epsilon, freq) for bound in bounds), freq
            ).alias("n_missing"),
        )
    )
    invalid_bars = klines.where(~is_valid_bar()).selectExpr(
        *SERIES_KEY, "trunc(timestamp, 'MM') AS period_start", "timestamp"
    )
    return (
        monthly_gaps.unionByName(invalid_bars, allowMissingColumns=True)
        .groupBy(*KLINE_UNIT_KEY)
        .agg(
            F.count("n_missing").alias("n_gaps"),
            F.expr("coalesce(sum(n_missing), 0) AS n_missing"),
            F.count_distinct("timestamp").alias("n_broken"),
        )
    )


def fill_gaps(klines: DataFrame) -> DataFrame:
    """Forward-fill the gaps between usable bars with zero-volume bars at the previous close, flagged ``filled``."""
    usable_bars = klines.where(
        is_grid_aligned() & is_finite(*MEASURE_COLUMNS) & (F.col("close") > 0)
    )
    fill_values = {name: F.col("previous_close") for name in MEASURE_COLUMNS} | {
        "volume": F.lit(0.0),
        "turnover": F.lit(0.0),
    }
    filled_bars = (
        _get_bars_after_gaps(usable_bars, "close")
        .selectExpr(
            "*", f"explode(sequence(1, n_missing, {_FILL_CHUNK_SIZE})) AS piece"
        )
        .repartition(
            get_task_slots(klines.sparkSession), *SERIES_KEY, "timestamp", "piece"
        )
        .selectExpr(
            "*",
            f"explode(sequence(piece, least(piece + {_FILL_CHUNK_SIZE - 1}, n_missing))) AS step",
        )
        .withColumns(
            fill_values
            | {
                "timestamp": add_bars(
                    F.col("previous_timestamp"), F.col("step"), F.col("freq")
                )
            }
        )
    )
    columns = [*SERIES_KEY, "timestamp", *MEASURE_COLUMNS]
    return usable_bars.selectExpr(*columns, "false AS filled").unionByName(
        filled_bars.selectExpr(*columns, "true AS filled")
    )


def reconcile_frequencies(klines: DataFrame) -> DataFrame:
    """Reconcile each day's hourly bars with its daily bar. ``verdict`` is no_daily, incomplete, mismatch or match."""
    usable_bars = klines.where(
        is_grid_aligned() & is_finite(*MEASURE_COLUMNS)
    ).withColumn("date", F.to_date("timestamp"))
    hourly_rollup = (
        usable_bars.where("freq = '60m'")
        .groupBy(*SYMBOL_DAY_KEY)
        .agg(F.count("*").alias("n_hours"), *bar_aggregates())
    )
    daily_bars = usable_bars.where("freq = '1d'").select(
        *SYMBOL_DAY_KEY, F.struct(*MEASURE_COLUMNS).alias("daily")
    )
    mismatch_template = (
        "abs({0} - daily.{0}) > {1}D * greatest(abs({0}), abs(daily.{0}))"
    )
    mismatched_columns = F.concat_ws(
        ",",
        *(
            F.when(F.expr(mismatch_template.format(name, _RECONCILE_TOLERANCE)), name)
            for name in MEASURE_COLUMNS
        ),
    )
    verdict_sql = """
        CASE WHEN daily IS NULL THEN 'no_daily' WHEN n_hours < 24 THEN 'incomplete'
             WHEN differing <> '' THEN 'mismatch' ELSE 'match' END
    """
    return (
        hourly_rollup.join(daily_bars, SYMBOL_DAY_KEY, "left")
        .withColumn("differing", mismatched_columns)
        .withColumn("verdict", F.expr(verdict_sql))
        .selectExpr(
            *SYMBOL_DAY_KEY,
            "n_hours",
            "verdict",
            "if(verdict = 'mismatch', differing, NULL) AS differing",
        )
    )


def diff_fetches(pages: DataFrame) -> DataFrame:
    """Return the bars added, removed or changed between consecutive valid fetches of each symbol-month.

    Each version of a bar is compared with both adjacent fetches. It counts as added if it is absent from the
    previous fetch, and as removed if it is absent from the next one.
    """
    parsed = stage(parse_fetches(pages))
    fetch_window = Window.partitionBy(*KLINE_UNIT_KEY).orderBy("as_of")
    adjacent_fetch_times = {
        "earlier": F.lag("as_of").over(fetch_window),
        "later": F.lead("as_of").over(fetch_window),
    }
    valid_fetches = (
        validate_fetches(parsed).where("sound").withColumns(adjacent_fetch_times)
    )
    refetched = LookupTable(
        valid_fetches.where("earlier IS NOT NULL OR later IS NOT NULL")
    )
    version_window = Window.partitionBy("timestamp", *KLINE_UNIT_KEY).orderBy("as_of")
    previous_version = F.when(
        F.lag("as_of").over(version_window) == F.col("earlier"),
        F.lag("bar").over(version_window),
    )
    is_retained = F.lead("as_of").over(version_window).eqNullSafe(F.col("later"))
    transitions_sql = "stack(2, earlier, as_of, before, bar, as_of, withdrawn_at, bar, NULL) AS (previous_as_of, as_of, old, new)"
    return (
        parsed.where("timestamp IS NOT NULL")
        .join(refetched.side, FETCH_KEY)
        .withColumn("bar", F.struct(*MEASURE_COLUMNS))
        .withColumns(
            {
                "before": previous_version,
                "withdrawn_at": F.when(~is_retained, F.col("later")),
            }
        )
        .selectExpr(*KLINE_UNIT_KEY, "timestamp", transitions_sql)
        .where("previous_as_of < as_of AND old IS DISTINCT FROM new")
        .selectExpr(
            *FETCH_KEY,
            "timestamp",
            "previous_as_of",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
            *(
                f"{version}.{name} AS {version}_{name}"
                for name in ("close", "volume")
                for version in ("old", "new")
            ),
        )
    )
