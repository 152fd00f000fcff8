"""Process texts in Python in slices, so that task memory scales with the longest text rather than the partition."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 2**19


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield ``(row slice, UTF-8 texts)`` chunks of about ``SLICE_BYTES``. Texts are never split; nulls become empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    slice_ids = pc.binary_length(texts).to_numpy().cumsum() // SLICE_BYTES
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    ):
        yield slice(start, end), texts[start:end].to_pylist()


def iter_batch_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Apply :func:`iter_text_slices` to each batch's ``text`` column, yielding the full rows along with their texts."""
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            yield batch[row_slice], texts


def per_text(
    text: Column | str, compute: Callable[[list[bytes]], pa.Array | list], returns: str
) -> Column:
    """Apply ``compute`` to each slice in an Arrow UDF. It must return one value of SQL type ``returns`` per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(returns))

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(compute(chunk), arrow_type)
                for _, chunk in iter_text_slices(texts)
            ]
        )

    return F.arrow_udf(apply_to_slices, returns)(text)


def build_struct_array(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
