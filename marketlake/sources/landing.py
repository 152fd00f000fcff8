"""Landing zone: raw responses are written to files before they are parsed.

Retried tasks can then reread the file instead of calling the exchange again, and payloads that
fail to parse remain available for debugging.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.folders import Folder, glob_escape


def resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path that tasks can use."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), location.removeprefix("file:")
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", location), safe=":/@")
    )


class LandingFolder:
    """A folder on local disk, HDFS or an object store, into which tasks write files."""

    def __init__(self, spark: SparkSession, location: str):
        """A path without a scheme resolves against Spark's default file system, not the executor's local disk."""
        self._files, self._root = resolve_file_system(Folder(spark, location).location)

    def has(self, name: str) -> bool:
        return self._files.get_file_info(f"{self._root}/{name}").is_file

    def open(self, name: str) -> pa.NativeFile:
        return self._files.open_input_file(f"{self._root}/{name}")

    def files_in(self, folder: str, suffix: str) -> list[str]:
        file_infos = self._files.get_file_info(
            fs.FileSelector(f"{self._root}/{folder}")
        )
        return [
            f"{folder}/{info.base_name}"
            for info in file_infos
            if info.base_name.endswith(suffix)
        ]

    def put(self, name: str, chunks: Iterable[bytes]) -> None:
        with self.creating(name) as sink:
            for chunk in chunks:
                sink.write(chunk)

    @contextmanager
    def creating(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a hidden temporary file and rename it on success, so that readers never see a partial file."""
        target_path = f"{self._root}/{name}"
        parent_dir = posixpath.dirname(target_path)
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.part"
        self._files.create_dir(parent_dir)
        sink = self._files.open_output_stream(temp_path, compression=None)
        try:
            with sink:
                yield sink
        except Exception:
            self._files.delete_file(temp_path)
            raise
        self._files.move(temp_path, target_path)


def land_json(responses: DataFrame, folder: str, schema: str) -> DataFrame:
    """Write responses and their request columns as JSON Lines, then read them back."""
    timestamp_options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    responses.select(StructType.fromDDL(schema).names).write.options(
        **timestamp_options
    ).json(folder)
    return (
        responses.sparkSession.read.schema(schema)
        .options(mode="FAILFAST", **timestamp_options)
        .json(glob_escape(folder))
    )


def for_each_file(
    files: DataFrame,
    handler: Callable[[dict], Iterable[dict]],
    schema: str,
    batch_rows: int = 4096,
) -> DataFrame:
    """Apply ``handler`` to each row, for I/O with no Spark connector. A row is one file or request, not one record."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    columns = arrow_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A row may contain a whole file, so convert only one row at a time to Python objects.
        input_rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(batch.num_rows)
        )
        results = (result for row in input_rows for result in handler(row))
        output_rows = (
            {name: result.get(name) for name in columns} for result in results
        )
        for rows in batched(output_rows, batch_rows):
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    return files.mapInArrow(process_batches, schema)
