"""Passage-level deduplication: remove repeated passages from documents, keeping the first occurrence of each.

Paragraphs (lines) are MinHashed and LSH-banded for high recall. Candidates are verified by exact Jaccard similarity
and clustered into connected components, and only the first paragraph of each component is kept.

Paragraph matching misses passages that are embedded in a longer paragraph or span several short ones. To catch
these, word n-grams are also selected by content rather than position (winnowing; Schleimer et al., SIGMOD 2003).
These n-grams, flagged as ``floating``, are matched exactly by a 64-bit fingerprint. Overlapping matches are merged,
and each merged span is extended word by word for as long as it matches its first occurrence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.batches import iter_batch_slices, build_struct_array
from marketlake.llm.collisions import find_key_collisions
from marketlake.llm.corpus import deduplicate_by_id
from marketlake.llm.minhash import MinHash
from marketlake.llm.similarity import find_candidate_groups, cluster_similar_texts
from marketlake.llm.spans import remove_spans, extract_span_texts
from marketlake.llm.words import TokenHashes, hash_lowercase_words
from marketlake.operators.lookup import LookupTable
from marketlake.session import spread, stage, staged

_SKETCH_SCHEMA = (
    "id struct<doc_id bigint, start int, end int>, floating boolean, keys array<bigint>"
)
_WORD_PATTERN = re.compile(r"[^ \t-\r]+")
# Winnowed n-grams can miss a few words at either end of a repeat. Compare this many characters per missed word.
_CHARS_PER_WORD = 16


def remove_repeated_passages(
    docs: DataFrame,
    scheme: MinHash | None = None,
    min_words: int = 36,
    certain_words: int = 50,
) -> DataFrame:
    """Remove previously seen passages from each ``(doc_id, text)`` document and report the removed spans.

    A passage counts as seen if it occurs in a document with a smaller id, or earlier in the same document.
    ``removed`` lists the spans as ``start`` and ``end`` code point offsets into the original text, ``removed_chars``
    is their total length, and ``first_seen_in`` lists the documents in which the passages first occur.

    Repeats shorter than ``min_words`` words are kept. Longer paragraphs are removed if they are near-duplicates under
    ``scheme`` (by default five-word shingles and a 0.8 threshold, with 0.999 recall at the threshold). An exact
    repeat of at least ``certain_words`` words is always removed, regardless of position; a shorter one may be.

    Null and empty texts and rows with a null id are returned unchanged. Rows are deduplicated by id, keeping the
    text that sorts last. Other columns are ignored.
    """
    scheme = scheme or MinHash(n_hashes=64, miss_rate=1e-3)
    if not scheme.shingle_words <= min_words <= certain_words:
        raise ValueError(
            "min_words must lie between the words of a shingle and certain_words"
        )
    docs = deduplicate_by_id(
        docs.select(
            F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
        )
    )
    sketch_fn = partial(
        _sketch_passages,
        scheme=scheme,
        min_words=min_words,
        certain_words=certain_words,
    )
    with staged(
        spread(docs.where("doc_id IS NOT NULL")).mapInArrow(sketch_fn, _SKETCH_SCHEMA)
    ) as sketches:
        candidates = find_candidate_groups(sketches.where("NOT floating"))
        collisions = find_key_collisions(sketches.where("floating")).selectExpr(
            "id.*", "first", "first.doc_id AS source"
        )
        exact_matches = stage(
            _merge_overlapping_cuts(
                collisions,
                F.expr("min_by(first, start) AS head"),
                F.expr("max_by(first, end) AS tail"),
            )
        )

    margin_chars = _CHARS_PER_WORD * (certain_words - min_words + 1)
    margins = _get_margin_spans(exact_matches, margin_chars)
    spans = candidates.selectExpr("id", "true AS whole").union(
        margins.selectExpr("explode(array(own, source))", "false")
    )
    with staged(_with_span_texts(docs, spans)) as span_texts:
        clusters = cluster_similar_texts(candidates, span_texts.where("whole"), scheme)
        extensions = stage(
            _extend_cuts_into_margins(
                margins, span_texts.where("NOT whole"), margin_chars
            )
        )
    exact_cuts = exact_matches.selectExpr(
        "doc_id", "start", "end", "explode(sources) AS source"
    )
    cuts = (
        _merge_overlapping_cuts(
            exact_cuts.union(extensions).union(clusters.select("id.*", "root.doc_id"))
        )
        .groupBy("doc_id")
        .agg(
            F.expr("sum(end - start) AS removed_chars"),
            F.expr("sort_array(collect_list(struct(start, end))) AS removed"),
            F.expr(
                "sort_array(array_distinct(flatten(collect_list(sources)))) AS first_seen_in"
            ),
        )
    )
    return docs.join(LookupTable(cuts).side, "doc_id", "left").select(
        "doc_id",
        F.isnotnull("removed").alias("has_repeats"),
        F.expr("coalesce(removed_chars, 0) AS removed_chars"),
        F.expr("coalesce(removed, array()) AS removed"),
        F.expr("coalesce(first_seen_in, array()) AS first_seen_in"),
        remove_spans("text", "removed").alias("text"),
    )


def _merge_overlapping_cuts(cuts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge overlapping or adjacent cuts within each document and collect the ``sources`` of each merged span."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = cuts.withColumn("opens", F.col("start") > prev_max_end)
    grouped = flagged.withColumn(
        "stretch", F.count_if("opens").over(doc_window)
    ).groupBy("doc_id", "stretch")
    bounds = F.min("start").alias("start"), F.max("end").alias("end")
    return grouped.agg(
        *bounds, F.collect_set("source").alias("sources"), *extra_aggs
    ).drop("stretch")


def _get_margin_spans(matches: DataFrame, margin_chars: int) -> DataFrame:
    """Return the left and right margins of each match, paired with the same margins of its first occurrence."""

    def span_before(prefix: str) -> str:
        return f"struct({prefix}doc_id, greatest({prefix}start - {margin_chars}, 0) AS start, {prefix}start AS end)"

    def span_after(prefix: str) -> str:
        return f"struct({prefix}doc_id, {prefix}end AS start, {prefix}end + {margin_chars} AS end)"

    left = f"struct(true AS leftward, {span_before('')} AS own, {span_before('head.')} AS source)"
    right = f"struct(false AS leftward, {span_after('')} AS own, {span_after('tail.')} AS source)"
    return matches.selectExpr(f"inline(array({left}, {right}))").where(
        "own.start < own.end"
    )


def _extend_cuts_into_margins(
    margins: DataFrame, span_texts: DataFrame, margin_chars: int
) -> DataFrame:
    """Return additional cuts for the part of each margin that matches the margin of the first occurrence."""

    def compute_match_lengths(
        own_texts: pa.Array, source_texts: pa.Array, leftward: pa.Array
    ) -> pa.Array:
        steps = (-1 if is_left else 1 for is_left in leftward.to_pylist())
        rows = zip(own_texts.to_pylist(), source_texts.to_pylist(), steps)
        return pa.array(
            [
                _common_prefix_length(own[::step], source[::step], margin_chars)
                for own, source, step in rows
            ],
            pa.int32(),
        )

    for side in ("own", "source"):
        margins = margins.join(
            span_texts.selectExpr(f"id AS {side}", f"text AS {side}_text"), side
        )
    return margins.withColumn(
        "n",
        F.arrow_udf(compute_match_lengths, "int")(
            "own_text", "source_text", "leftward"
        ),
    ).selectExpr(
        "own.doc_id",
        "if(leftward, own.end - n, own.start) AS start",
        "if(leftward, own.end, own.start + n) AS end",
        "source.doc_id AS source",
    )


def _common_prefix_length(text: str, source: str, margin_chars: int) -> int:
    """Return the length in characters of the prefix of ``text`` that matches ``source`` word by word.

    A word that ends at ``margin_chars`` may have been truncated, so it does not count as a match.
    """
    prefix_length = 0
    for word, source_word in zip(
        _WORD_PATTERN.finditer(text), _WORD_PATTERN.finditer(source)
    ):
        if (
            margin_chars in (word.end(), source_word.end())
            or word[0].encode().lower() != source_word[0].encode().lower()
        ):
            break
        prefix_length = word.end()
    return prefix_length


def _with_span_texts(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add the ``text`` of each distinct span ``(id, whole)``, using a single join with the documents."""
    spans_by_doc = spans.groupBy("id.doc_id").agg(
        F.collect_set(F.struct("id.start", "id.end", "whole")).alias("span")
    )
    joined = docs.join(LookupTable(spans_by_doc).side, "doc_id").withColumn(
        "text", extract_span_texts("text", "span")
    )
    exploded = joined.select("doc_id", F.inline(F.arrays_zip("span", "text")))
    return exploded.select(
        F.struct("doc_id", "span.start", "span.end").alias("id"), "span.whole", "text"
    )


class _WordOffsets:
    """Word offsets for a batch of texts. Words are indexed consecutively across the whole batch."""

    def __init__(self, doc_ids: pa.Array, texts: list[bytes]):
        self.words = hash_lowercase_words(texts)
        self._doc_ids = doc_ids
        data = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
        is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
        self._starts, self._ends = (
            (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
        )
        self._text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self._continuation_bytes = np.flatnonzero(data >> 6 == 0b10)
        self.line_bounds = np.searchsorted(
            self._starts, np.flatnonzero(data == ord("\n"))
        )

    def _code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(self._continuation_bytes, byte_offsets)

    def sketches(
        self,
        first_words: np.ndarray,
        n_words: np.ndarray | int,
        keys: TokenHashes,
        floating: bool,
    ) -> pa.RecordBatch:
        text_indices = np.searchsorted(self.words.bounds, first_words, side="right") - 1
        text_offsets = self._code_points(self._text_starts)[text_indices]
        start = self._code_points(self._starts[first_words]) - text_offsets
        end = self._code_points(self._ends[first_words + n_words - 1]) - text_offsets
        ids = build_struct_array(
            doc_id=self._doc_ids.take(text_indices),
            start=start.astype(np.int32),
            end=end.astype(np.int32),
        )
        return pa.record_batch(
            {
                "id": ids,
                "floating": np.full(len(ids), floating),
                "keys": keys.to_arrow(),
            }
        )


def _sketch_passages(
    batches: Iterator[pa.RecordBatch],
    scheme: MinHash,
    min_words: int,
    certain_words: int,
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_batch_slices(batches):
        offsets = _WordOffsets(rows["doc_id"], texts)
        lines = TokenHashes(offsets.words.values, np.diff(offsets.line_bounds))
        is_long = lines.sizes >= min_words
        paragraphs = TokenHashes(
            lines.values[np.repeat(is_long, lines.sizes)], lines.sizes[is_long]
        )
        band_keys = scheme.band_keys(paragraphs.ngrams(scheme.shingle_words))
        yield offsets.sketches(
            lines.bounds[:-1][is_long], paragraphs.sizes, band_keys, floating=False
        )

        ngrams = offsets.words.ngrams(min_words)
        selected = _winnow(ngrams, certain_words - min_words + 1)
        fingerprints = TokenHashes(ngrams.values[selected], np.ones(len(selected)))
        yield offsets.sketches(
            offsets.words.ngram_starts(min_words)[selected],
            min_words,
            fingerprints,
            floating=True,
        )


def _winnow(ngrams: TokenHashes, window_size: int) -> np.ndarray:
    """Return the indices of the minimum hash in each sliding window of ``window_size`` n-grams.

    The first and last n-gram of each text are always included, so that exact copies are removed in full.
    """
    selected = np.zeros(len(ngrams.values), bool)
    non_empty = ngrams.sizes > 0
    selected[ngrams.bounds[:-1][non_empty]] = selected[
        ngrams.bounds[1:][non_empty] - 1
    ] = True
    starts = ngrams.ngram_starts(window_size)
    if len(starts):
        selected[
            starts
            + sliding_window_view(ngrams.values, window_size).argmin(axis=1)[starts]
        ] = True
    return np.flatnonzero(selected)
