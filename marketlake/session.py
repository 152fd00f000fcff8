"""Spark session configuration and helpers for storing intermediate results in a shared directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from marketlake.folders import ScratchFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Static settings that must be set before the session starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Streaming jobs create a few checkpoints per micro-batch and reuse the same generated code in each one.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults, applied only if the session does not already set them.
_PREFERRED_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Plan rows and payloads can be small but expensive to process, so keep small shuffles parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Unlike INT96, this type carries the statistics that time filters need to skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # List a table's date partitions in a single job instead of one job per date.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "8",
    # Most archives are a few KB. The default 4 MB open cost yields a task and an output file for every few archives.
    "spark.sql.files.openCostInBytes": "128k",
    # Rows sent to Python contain whole files or payloads, and both the JVM and Python buffer several batches off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for this library. ``master`` defaults to the one given to spark-submit."""
    builder = SparkSession.builder.appName("marketlake").config(
        map=_STARTUP_SETTINGS | dict(settings or {})
    )
    return prepare((builder.master(master) if master else builder).getOrCreate())


def prepare(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC, which all dates and time buckets rely on, and apply default settings."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            max(16, get_task_slots(spark))
        )
    }
    for key, value in (_PREFERRED_SETTINGS | listing_conf).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks needed to saturate the cluster.

    With dynamic allocation few executors may be running yet, so the shuffle partition count is used as a lower bound.
    """
    dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    min_slots = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) if dynamic_allocation else 0
    )
    return max(spark.sparkContext.defaultParallelism, min_slots)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, which is shared by all executors and survives executor loss."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="marketlake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint. Intended for plans, validation results and summaries."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage(
    df: DataFrame, folder: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Intended for bulk data: later scans can be split and prune columns.

    Filters on the ``partition_by`` columns benefit from partition pruning.
    """
    folder = folder or new_scratch_path(df.sparkSession, "stage")
    df.write.parquet(folder, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def staged(df: DataFrame, partition_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Run :func:`stage` and delete the files on exit. Results needed later must be written inside the block."""
    scratch = ScratchFolder(
        df.sparkSession, get_checkpoint_dir(df.sparkSession), "stage"
    )
    try:
        yield stage(df, scratch.location, partition_by)
    finally:
        scratch.discard()


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows that are expensive to parse if there are fewer input files than task slots."""
    task_slots = get_task_slots(df.sparkSession)
    return (
        df.repartition(task_slots, *keys) if len(df.inputFiles()) < task_slots else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
