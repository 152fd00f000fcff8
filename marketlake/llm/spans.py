"""Utilities for text spans, given as ``start`` and exclusive ``end`` offsets in code points.

Spark's ``substring`` scans from the start of the string on every call, which is quadratic for a long text with many
spans. These column functions decode each text only once.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_spans(text: str, spans: Iterable[Mapping], marker: str) -> str:
    """Replace each span of ``text`` with ``marker``. Spans must be sorted by start; overlapping spans are merged."""
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], marker]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def remove_spans(text: Column | str, spans: Column | str) -> Column:
    """Remove the spans from the text. Where ``spans`` is null, the text passes through without being decoded."""

    def remove_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        has_spans = span_lists.is_valid()
        pairs = zip(
            texts.filter(has_spans).to_pylist(),
            span_lists.filter(has_spans).to_pylist(),
        )
        return pc.replace_with_mask(
            texts,
            has_spans,
            pa.array([replace_spans(*pair, "") for pair in pairs], texts.type),
        )

    return F.arrow_udf(remove_batch, "string")(text, spans)


def extract_span_texts(text: Column | str, spans: Column | str) -> Column:
    """Return an array with the substring covered by each span."""

    def extract_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        substrings = [
            [row_text[span["start"] : span["end"]] for span in row_spans]
            for row_text, row_spans in pairs
        ]
        return pa.array(substrings, pa.list_(texts.type))

    return F.arrow_udf(extract_batch, "array<string>")(text, spans)
