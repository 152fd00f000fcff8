"""Heuristic quality filters based on word counts, repetition and compression ratio.

Prose has a predictable compression ratio for its length. Templates, logs and spam compress better, while encoded
binaries and random strings compress worse. Each document is checked both as a whole and in fixed-size chunks, since
a repetitive half and a random half can average out to a normal ratio. Menus and symbol spam interleave their
repetitive content with words, so symbols are checked separately, by how much they add to the compressed size.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.batches import per_text, build_struct_array
from marketlake.llm.words import hash_words
from marketlake.session import spread

SYMBOLS = b"#*$%&|<>"
_SYMBOL_PATTERN = re.compile(b"[%s]" % re.escape(SYMBOLS))
_WHITE_SPACE = b" \t\n\v\f\r"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# (text length in bytes, min compressed bytes per character, max compressed bytes per byte) at zstandard level 3.
# The lower bound is below repetitive prose such as licences, and the upper bound just below Base64-encoded random
# data. Using characters for the lower bound and bytes for the upper keeps multi-byte scripts within the band.
PROSE_COMPRESSION_BANDS = (
    (128, 0.58, 0.95),
    (256, 0.54, 0.86),
    (1024, 0.45, 0.77),
    (4096, 0.39, 0.72),
    (16384, 0.34, 0.70),
    (65536, 0.29, 0.68),
    (1048576, 0.22, 0.66),
)

_METRICS_SCHEMA = (
    "struct<n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "zstd_ratio double, band_side int, n_chunks bigint, n_repetitive_chunks bigint, n_incompressible_chunks bigint, "
    "padding_share double>"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Compression limits are interpolated between ``bands`` by log length and clamped outside."""

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[int, float, float], ...] = PROSE_COMPRESSION_BANDS
    chunk_bytes: int = 2048
    max_odd_chunk_share: float = 1 / 3
    max_padding_share: float = 0.1


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return quality metrics, a ``kept`` flag and any rejection ``reason`` for each ``(doc_id, text)`` row.

    ``n_repeat_words`` counts the words in trigrams that occur more than once, and ``n_dup_lines`` counts non-blank
    lines that duplicate an earlier line. ``base_failed`` flags texts with too few words or too many repeated words.
    Other texts are kept if they and enough of their chunks compress within the band for their length, and they have
    little padding. ``padding_share`` is the fraction of the text taken up by symbols if those compress below the
    band, and 0 otherwise.

    A null text is treated as empty and rejected as too short. Each row is assessed on its text alone, regardless of
    its id and without deduplication. Other columns are ignored.
    """
    with_metrics = spread(docs.select("doc_id", "text")).select(
        "doc_id", _build_metrics_column(rules).alias("measures")
    )
    metrics = F.col("measures")
    return with_metrics.select(
        "doc_id",
        "measures.*",
        _base_rejection_reason(metrics, rules).isNotNull().alias("base_failed"),
        _rejection_reason(metrics, rules).isNull().alias("kept"),
        _rejection_reason(metrics, rules).alias("reason"),
    ).drop("band_side")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Filter to the rows that :func:`assess_quality` keeps, preserving all columns. Requires no shuffle."""
    return docs.where(_rejection_reason(_build_metrics_column(rules), rules).isNull())


def _build_metrics_column(rules: QualityRules) -> Column:
    return per_text("text", partial(_compute_metrics, rules=rules), _METRICS_SCHEMA)


def _base_rejection_reason(metrics: Column, rules: QualityRules) -> Column:
    exceeds_repeat_limit = (
        100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
    )
    return F.when(metrics.n_words < rules.min_words, "too_short").when(
        exceeds_repeat_limit, "repeated_words"
    )


def _rejection_reason(metrics: Column, rules: QualityRules) -> Column:
    n_outlier_chunks = metrics.n_repetitive_chunks + metrics.n_incompressible_chunks
    return (
        _base_rejection_reason(metrics, rules)
        .when(metrics.band_side < 0, "repetitive")
        .when(metrics.band_side > 0, "incompressible")
        .when(
            n_outlier_chunks > rules.max_odd_chunk_share * metrics.n_chunks,
            "odd_chunks",
        )
        .when(metrics.padding_share > rules.max_padding_share, "padded")
    )


def _compute_metrics(texts: list[bytes], rules: QualityRules) -> pa.StructArray:
    words = hash_words([text.split() for text in texts])
    in_repeated_trigram = np.zeros(len(words.values), bool)
    in_repeated_trigram[
        words.ngram_starts(3)[words.ngrams(3).repeated(first_too=True), None]
        + np.arange(3)
    ] = True
    ratios, band_sides = _compute_compression_ratios(texts, rules)
    chunks_by_text = [_split_into_chunks(text, rules.chunk_bytes) for text in texts]
    n_chunks = np.array([len(chunks) for chunks in chunks_by_text], np.int64)
    _, chunk_band_sides = _compute_compression_ratios(
        [chunk for chunks in chunks_by_text for chunk in chunks], rules
    )
    text_indices = np.repeat(np.arange(len(texts)), n_chunks)
    return build_struct_array(
        n_words=words.sizes,
        word_chars=[
            len(text.translate(None, _WHITE_SPACE + _CONTINUATION_BYTES))
            for text in texts
        ],
        n_symbols=[len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        n_dup_lines=[_count_repeated_lines(text) for text in texts],
        n_repeat_words=words.sums(in_repeated_trigram),
        zstd_ratio=pa.array(ratios, from_pandas=True),
        band_side=band_sides,
        n_chunks=n_chunks,
        n_repetitive_chunks=np.bincount(
            text_indices[chunk_band_sides < 0], minlength=len(texts)
        ),
        n_incompressible_chunks=np.bincount(
            text_indices[chunk_band_sides > 0], minlength=len(texts)
        ),
        padding_share=_compute_padding_shares(texts, rules),
    )


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _split_into_chunks(text: bytes, size: int) -> list[bytes]:
    """Split into chunks of exactly ``size`` bytes; the last may overlap the previous one. Shorter texts have none."""
    if len(text) < size:
        return []
    return [
        *(text[start : start + size] for start in range(0, len(text) - size, size)),
        text[-size:],
    ]


def _compute_compression_ratios(
    texts: list[bytes], rules: QualityRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's compressed-to-original size ratio, and -1, 0 or 1 for below, within or above the band."""
    compressed_sizes, n_chars = _measure_text_sizes(texts)
    n_bytes = np.array([len(text) or np.nan for text in texts])
    lower, upper = _interpolate_band_limits(n_bytes, rules)
    return compressed_sizes / n_bytes, (compressed_sizes > upper * n_bytes).astype(
        np.int32
    ) - (compressed_sizes < lower * n_chars)


def _compute_padding_shares(texts: list[bytes], rules: QualityRules) -> np.ndarray:
    """Compute each text's padding share by compressing it with and without symbols.

    Whitespace is collapsed to single spaces first, so indentation does not count as padding.
    """
    indices = [i for i, text in enumerate(texts) if _SYMBOL_PATTERN.search(text)]
    normalized = [b" ".join(texts[i].split()) for i in indices]
    compressed_sizes, n_chars = _measure_text_sizes(normalized)
    stripped_compressed_sizes, n_stripped_chars = _measure_text_sizes(
        [b" ".join(text.translate(None, SYMBOLS).split()) for text in normalized]
    )
    lower, _ = _interpolate_band_limits(
        np.array([len(text) for text in normalized]), rules
    )
    n_symbol_chars = n_chars - n_stripped_chars
    shares = np.zeros(len(texts))
    shares[indices] = (
        (compressed_sizes - stripped_compressed_sizes < lower * n_symbol_chars)
        * n_symbol_chars
        / np.maximum(n_chars, 1)
    )
    return shares


def _measure_text_sizes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the compressed size in bytes and the character count of each text."""
    compressor = zstandard.ZstdCompressor(level=3, write_content_size=False)
    compressed_sizes = np.array([len(compressor.compress(text)) for text in texts])
    return compressed_sizes, np.array(
        [len(text.translate(None, _CONTINUATION_BYTES)) for text in texts]
    )


def _interpolate_band_limits(
    n_bytes: np.ndarray, rules: QualityRules
) -> list[np.ndarray]:
    """Return the lower and upper compression ratio limits for the given text lengths."""
    lengths, *limits = zip(*rules.bands)
    return [np.interp(np.log(n_bytes), np.log(lengths), limit) for limit in limits]
