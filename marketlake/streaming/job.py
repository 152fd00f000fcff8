"""Base class for the streaming jobs.

Backfills and revisions arrive months late and must still be applied, which rules out watermarks. Without a
watermark, Spark's state store would have to retain every key indefinitely. The result table therefore serves as the
state: each micro-batch is aggregated, merged into the few partitions it affects, and committed under its batch ID.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketlake.folders import Folder
from marketlake.lake.layout import Lake, Run


class StreamJob(ABC):
    """Merges streams into a lake. The checkpoint is stored in the lake too, so a restart resumes from it."""

    name: str

    def __init__(self, lake: Lake):
        self.lake = lake

    def start(
        self, *streams: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process the available data and stop, or keep running if given a ``trigger_interval`` such as "1 minute"."""
        return (
            self.select(*streams)
            .writeStream.foreachBatch(self._deliver)
            .option("checkpointLocation", f"{self.lake.root}/_progress/{self.name}")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .start()
        )

    def _deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        """Without its saved progress a stream counts from 0 again, and its batches would pass for committed ones."""
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        query_markers = Folder(
            self.lake.spark, f"{self.lake.root}/_commits/streams/{self.name}"
        )
        if not query_markers.has(query_id):
            if query_markers.glob("*"):
                raise RuntimeError(
                    f"the saved progress of {self.name} was reset; restore it or use a new lake"
                )
            query_markers.touch(query_id)
        self.apply(batch_df, Run(id=f"{self.name}-{batch_id}"))

    def select(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the rows passed to :meth:`apply`."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, run: Run) -> None:
        """Merge a micro-batch into the lake. Must be idempotent: a restart may replay it with the same run ID."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""
