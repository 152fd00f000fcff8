"""Directory utilities for any file system that Spark is configured to use."""

from __future__ import annotations

import posixpath
import re
import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F


class Folder:
    """A directory accessed through the Hadoop FileSystem API, using the session's configuration.

    The ``location`` attribute is the fully qualified path, including the scheme.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop = spark._jvm.org.apache.hadoop
        path = self._hadoop.fs.Path(location)
        self._files = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location = self._files.makeQualified(path).toString()

    def _path(self, name: str):
        return self._hadoop.fs.Path(f"{self.location}/{name}")

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths matching ``pattern`` under this directory, or an empty list if it doesn't exist."""
        statuses = self._files.globStatus(
            self._hadoop.fs.Path(f"{glob_escape(self.location)}/{pattern}")
        )
        return [status.getPath().toString() for status in statuses or ()]

    def has(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def touch(self, name: str) -> None:
        self._files.create(self._path(name)).close()


class ScratchFolder(Folder):
    """A scratch directory with a newly generated unique name, and therefore the only kind that allows move and delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}.{uuid.uuid4().hex}")

    @staticmethod
    def label_of(location: str) -> str:
        return posixpath.basename(location).rpartition(".")[0]

    def move(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._path(name), self._path(new_name)):
            raise OSError(f"could not move {name} to {new_name} in {self.location}")

    def discard(self) -> None:
        self._files.delete(self._hadoop.fs.Path(self.location), True)


def glob_escape(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


def read_matching(
    spark: SparkSession, reader: DataFrameReader, folder: str, pattern: str, schema: str
) -> DataFrame:
    """Read the paths matching ``pattern``, with ``_metadata`` available. Return an empty DataFrame if none match."""
    if paths := Folder(spark, folder).glob(pattern):
        return reader.schema(schema).load([glob_escape(path) for path in paths])
    return create_empty_df(
        spark, f"{schema}, _metadata struct<file_name string, row_index bigint>"
    )
