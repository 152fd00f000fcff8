"""Replay stored tables through a streaming job, to check it against historical data before it goes live."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.folders import ScratchFolder
from marketlake.session import run_concurrently, get_checkpoint_dir
from marketlake.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3


class ReplaySource(NamedTuple):
    """Rows to replay, with an expression that assigns each row a zero-based batch index."""

    rows: DataFrame
    delivery: Column
    n_deliveries: int


def replay_shuffled(
    df: DataFrame, *keys: str, deliveries: int = DEFAULT_NUM_BATCHES
) -> ReplaySource:
    """Split a Parquet table into batches by hash. Only rows with equal ``keys`` are guaranteed to share a batch."""
    return ReplaySource(
        df,
        F.pmod(F.xxhash64(*keys or ("_metadata.row_index",)), F.lit(deliveries)),
        deliveries,
    )


def replay_in_order(
    df: DataFrame, order_col: str, deliveries: int = DEFAULT_NUM_BATCHES
) -> ReplaySource:
    """Split rows into batches of roughly equal size, in ascending order of ``order_col``."""
    quantiles = [i / deliveries for i in range(1, deliveries)]
    (bounds,) = df.agg(F.percentile_approx(order_col, quantiles)).first()
    return ReplaySource(
        df,
        sum(
            ((F.col(order_col) > bound).cast("int") for bound in bounds or ()), F.lit(0)
        ),
        deliveries,
    )


class _StagedReplay:
    """A replay source written once to a staging folder and exposed to a file stream one batch at a time."""

    def __init__(self, source: ReplaySource):
        spark = source.rows.sparkSession
        self.folder = ScratchFolder(spark, get_checkpoint_dir(spark), "replay")
        batched_df = source.rows.withColumn("delivery", source.delivery)
        batched_df.write.partitionBy("delivery").parquet(self.folder.location)
        self.stream = spark.readStream.schema(source.rows.schema).parquet(
            f"{self.folder.location}/arrived-*"
        )

    def deliver(self, batch_index: int) -> None:
        if self.folder.has(f"delivery={batch_index}"):
            self.folder.move(f"delivery={batch_index}", f"arrived-{batch_index}")


def replay(job: StreamJob, *sources: ReplaySource) -> DataFrame:
    """Feed each source to ``job`` as a file stream and return the job's result.

    The query stops after every batch and restarts from its checkpoint.
    """
    staged_sources = run_concurrently(
        job.lake.spark, *(partial(_StagedReplay, source) for source in sources)
    )
    streams = [staged_source.stream for staged_source in staged_sources]
    for batch_index in range(max(source.n_deliveries for source in sources)):
        for staged_source in staged_sources:
            staged_source.deliver(batch_index)
        job.start(*streams).awaitTermination()
    for staged_source in staged_sources:
        staged_source.folder.discard()
    return job.read()
