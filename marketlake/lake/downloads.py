"""Import the output folder of a single-machine downloader, so that its history does not need to be refetched.

    <market>/trades/<date>/<symbol><date>.parquet
    <market>/klines/<frequency>/<symbol>_kline_<month>.parquet
    contract/funding_rates/<any name>.parquet

Column types were inferred per file, so schemas differ. Spark's reader can't mix 64-bit integers with doubles,
so tasks stream the files through Arrow and cast whole columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.domain import FREQUENCIES, MARKETS
from marketlake.folders import Folder
from marketlake.functions.times import parse_trade_time
from marketlake.lake.layout import Lake, Run
from marketlake.lake.ledger import IS_STORED_SQL, to_ledger_entries
from marketlake.operators.lookup import LookupTable
from marketlake.schemas import LEDGER_UNIT_KEY, MEASURE_COLUMNS, TRADE_FIELDS, to_ddl
from marketlake.session import materialize, run_concurrently, staged, get_task_slots
from marketlake.sources.landing import resolve_file_system, for_each_file
from marketlake.sources.settlements import current_rates

_TRADES_PATH_PATTERN = r"/(spot|contract)/trades/(\d{4}-\d\d-\d\d)/([^/]+)\2\.parquet\z"
_KLINES_PATH_PATTERN = rf"/(spot|contract)/klines/({'|'.join(FREQUENCIES)})/([^/]+)_kline_(\d{{4}}-\d\d)\.parquet\z"
_FUNDING_PATH_PATTERN = r"/(contract)/funding_rates/([^/]+)\.parquet\z"

_BYTES_PER_TASK = 2**27
_LISTING_SCHEMA = "path string, is_folder boolean, length bigint, changed timestamp"


def import_downloads(folder: str, lake: Lake, run: Run) -> DataFrame:
    """Import and log the units in ``folder`` that are not yet stored, and return their ledger entries.

    A unit's ``as_of`` is its file's modification time, so later loads resume a month that was still open at that time.
    A file without rows is logged as empty regardless of its schema, and an unreadable file as failed. Funding rates
    are only appended to existing history. Files at other paths are ignored, and ``folder`` is never modified.
    """
    unit_key = F.struct(*LEDGER_UNIT_KEY).alias("unit")
    stored_units = materialize(
        lake.ledger().where(IS_STORED_SQL).select(unit_key).distinct()
    )
    all_files = _list_files(folder, lake).select(
        "*", unit_key, F.least("changed", F.lit(run.as_of)).alias("as_of")
    )
    pending_files = all_files.join(
        stored_units.where("unit.data_type <> 'fundingrate'"), "unit", "left_anti"
    ).drop("unit")
    files = LookupTable(
        pending_files.withColumn("file_id", F.monotonically_increasing_id()),
        length="coalesce(sum(length), 0)",
    )
    n_tasks = max(get_task_slots(lake.spark), files.totals["length"] // _BYTES_PER_TASK)
    partitioned_files = files.rows.repartition(n_tasks, "path")
    steps = [partial(_import_trades, market=market) for market in MARKETS] + [
        _import_klines,
        _import_funding,
    ]
    outcomes = run_concurrently(
        lake.spark, *(partial(step, partitioned_files, lake, run) for step in steps)
    )
    entries = (
        reduce(DataFrame.unionByName, outcomes)
        .select("*", unit_key)
        .join(stored_units, "unit", "left_anti")
        .drop("unit")
    )
    lake.log(entries)
    return entries


def _list_files(folder: str, lake: Lake) -> DataFrame:
    def extract_group(pattern: str, group: int) -> Column:
        return F.nullif(F.regexp_extract("path", pattern, group), F.lit(""))

    def parse_unit_key(
        pattern: str, data_type: str, symbol_group: int, freq: Column, period: Column
    ) -> Column:
        values = (
            extract_group(pattern, 1),
            F.lit(data_type),
            extract_group(pattern, symbol_group),
            freq,
            period.try_cast("date"),
        )
        return F.when(
            F.col("path").rlike(pattern),
            F.struct(*(v.alias(name) for v, name in zip(values, LEDGER_UNIT_KEY))),
        )

    null_string = F.lit(None).cast("string")
    unit_key = F.coalesce(
        parse_unit_key(
            _TRADES_PATH_PATTERN,
            "trades",
            3,
            null_string,
            extract_group(_TRADES_PATH_PATTERN, 2),
        ),
        parse_unit_key(
            _KLINES_PATH_PATTERN,
            "klines",
            3,
            extract_group(_KLINES_PATH_PATTERN, 2),
            extract_group(_KLINES_PATH_PATTERN, 4),
        ),
        parse_unit_key(
            _FUNDING_PATH_PATTERN, "fundingrate", 2, null_string, null_string
        ),
    )
    units = (
        _list_files_recursively(lake.spark, str(folder))
        .withColumn("unit", unit_key)
        .select("path", "length", "changed", "unit.*")
    )
    return units.where("period_start IS NOT NULL OR data_type = 'fundingrate'")


def _list_files_recursively(spark: SparkSession, folder: str) -> DataFrame:
    """List the files under ``folder``, excluding hidden and zero-byte files.

    Tasks list one directory level at a time. Spark's built-in listing would collect every file status on the driver.
    """

    def list_directory(parent: dict) -> Iterator[dict]:
        file_system, path = resolve_file_system(parent["path"])
        for entry in file_system.get_file_info(fs.FileSelector(path)):
            name = entry.base_name
            if not (name.startswith(".") or (name.startswith("_") and "=" not in name)):
                metadata = {
                    "is_folder": entry.type == fs.FileType.Directory,
                    "length": entry.size,
                    "changed": entry.mtime,
                }
                yield {"path": f"{parent['path']}/{name}"} | metadata

    root, levels = Folder(spark, folder), []
    if not root.has(""):
        raise FileNotFoundError(folder)
    parents = spark.range(1).select(F.lit(root.location).alias("path"))
    while not levels or levels[-1].totals["any_folder"]:
        levels.append(
            LookupTable(
                for_each_file(parents, list_directory, _LISTING_SCHEMA),
                any_folder="bool_or(is_folder)",
            )
        )
        parents = (
            levels[-1]
            .rows.where("is_folder")
            .select("path")
            .repartition(get_task_slots(spark), "path")
        )
    return reduce(DataFrame.union, (level.rows for level in levels)).where(
        "NOT is_folder AND length > 0"
    )


def _import_trades(files: DataFrame, lake: Lake, run: Run, market: str) -> DataFrame:
    files = files.where(
        (F.col("data_type") == "trades") & (F.col("asset_type") == market)
    )
    with staged(
        _read_files(files, to_ddl(TRADE_FIELDS[market])).withColumn(
            "event_time", parse_trade_time(market)
        )
    ) as rows:
        date_range_aggs = F.expr("date(min(event_time)) AS first_day"), F.expr(
            "date(max(event_time)) AS last_day"
        )
        outcomes = _build_file_outcomes(files, rows, *date_range_aggs)
        valid_files = outcomes.side.where("status = 'written'")
        trades = rows.join(
            valid_files.selectExpr(
                "file_id", "symbol AS file_symbol", "period_start AS date"
            ),
            "file_id",
        )
        symbol = F.col("symbol" if "symbol" in rows.columns else "file_symbol")
        if not outcomes.is_empty:
            lake.trades(market).replace(trades.withColumn("symbol", symbol))
    return to_ledger_entries(outcomes.rows, "trades", run, F.col("as_of"))


def _import_klines(files: DataFrame, lake: Lake, run: Run) -> DataFrame:
    """Import kline files. A file with a bar outside its month fails, since that bar would overwrite another partition."""
    files = files.where("data_type = 'klines'")
    bars = _read_files(
        files,
        to_ddl({"timestamp": "timestamp"} | dict.fromkeys(MEASURE_COLUMNS, "double")),
    )
    in_month = F.trunc("timestamp", "month").eqNullSafe(F.col("file_period"))
    with staged(bars.withColumn("flawed", F.col("flawed") | ~in_month)) as rows:
        outcomes = _build_file_outcomes(files, rows)
        if not outcomes.is_empty:
            lake.klines().replace(
                rows.join(outcomes.side.where("status = 'written'"), "file_id")
            )
    return to_ledger_entries(outcomes.rows, "klines", run, F.col("as_of"))


def _import_funding(files: DataFrame, lake: Lake, run: Run) -> DataFrame:
    """Import funding rate files. The symbol is taken from the rows, since a file may be named after its export."""
    files = files.where("data_type = 'fundingrate'")
    table = lake.funding()
    with staged(
        _read_files(files, "timestamp timestamp, symbol string, fundingrate double")
    ) as rows:
        outcomes = _build_file_outcomes(files, rows, F.min("symbol").alias("stated"))
        valid_files = outcomes.side.where("status = 'written'")
        rates = current_rates(
            rows.join(valid_files.select("file_id", "as_of"), "file_id")
        )
        new_rates = LookupTable(
            rates.join(table.read(), ["symbol", "timestamp"], "left_anti")
        )
        if not new_rates.is_empty:
            table.merge(new_rates.rows, DataFrame.unionByName)
    symbol_outcomes = outcomes.rows.withColumn("symbol", F.coalesce("stated", "symbol"))
    return to_ledger_entries(symbol_outcomes, "fundingrate", run, F.col("as_of"))


def _build_file_outcomes(
    files: DataFrame, rows: DataFrame, *extra_aggs: Column
) -> LookupTable:
    file_stats = rows.groupBy("file_id").agg(
        F.count("*").alias("n_rows"), F.bool_or("flawed").alias("flawed"), *extra_aggs
    )
    status_sql = (
        "CASE WHEN flawed THEN 'failed' WHEN n_rows > 0 THEN 'written' ELSE 'empty' END"
    )
    outcome_columns = {
        "status": F.expr(status_sql),
        "error": F.lit("the file is unreadable or has rows of another unit"),
    }
    return LookupTable(
        files.drop("path", "length", "changed")
        .join(file_stats, "file_id", "left")
        .withColumns(outcome_columns)
    )


def _read_files(files: DataFrame, columns_ddl: str) -> DataFrame:
    """Read typed rows tagged with ``file_id`` and ``file_period``. A read error adds one row with ``flawed`` set."""
    schema = StructType.fromDDL(
        f"{columns_ddl}, file_id bigint, file_period date, flawed boolean"
    )
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_metadata in (file for batch in batches for file in batch.to_pylist()):
            yield from _read_file(
                file_metadata.pop("path"), file_metadata, arrow_schema
            )

    return files.selectExpr(
        "path", "file_id", "period_start AS file_period"
    ).mapInArrow(read_partition, schema)


def _read_file(
    location: str, file_metadata: dict, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Read a Parquet file into ``schema``, matching column names case-insensitively. Missing columns are null."""
    file_system, path = resolve_file_system(location)
    with file_system.open_input_file(path) as file:
        try:
            for batch in pq.ParquetFile(file).iter_batches(use_threads=False):
                arrays = dict.fromkeys(schema.names, pa.nulls(len(batch)))
                arrays |= zip(map(str.lower, batch.column_names), batch.columns)
                for name, value in (file_metadata | {"flawed": False}).items():
                    arrays[name] = pa.repeat(
                        pa.scalar(value, schema.field(name).type), len(batch)
                    )
                yield pa.record_batch(
                    [_cast_array(arrays[field.name], field.type) for field in schema],
                    schema,
                )
        except (pa.ArrowException, OSError):
            yield pa.RecordBatch.from_pylist([file_metadata | {"flawed": True}], schema)


def _cast_array(values: pa.Array, target_type: pa.DataType) -> pa.Array:
    """Cast ``values`` to ``target_type``, nulling floats that would overflow a 64-bit integer.

    Arrow's safe cast refuses to round large integers and nanoseconds, and its unsafe cast wraps around on overflow.
    """
    if values.type == target_type:
        return values
    if pa.types.is_integer(target_type) and pa.types.is_floating(values.type):
        values = pc.if_else(pc.less(pc.abs(values), 2.0**63), values, None)
    return values.cast(target_type, safe=False)
