"""Score documents with count-based language models trained on the corpus itself.

Both models assign a fixed log probability to each *key* of a text (a byte n-gram or a word). One pass counts the
keys, and a second sums their log probabilities per text. The most frequent keys are looked up in a size-limited
broadcast table and the rest through a join, which supports models of any size and keeps hot keys out of the join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.batches import per_text, iter_batch_slices, build_struct_array
from marketlake.llm.context_tree import (
    MAX_DEPTH,
    extract_byte_ngrams,
    compute_ngram_log_probs,
)
from marketlake.llm.words import TokenHashes, hash_words
from marketlake.session import run_concurrently, spread, stage

BROADCAST_KEYS = 2**18
# Each task pre-aggregates its counts and flushes them once they exceed this many keys.
_TALLY_KEYS = 2**20
_WORD_SMOOTHING = 0.1

KeyExtractor = Callable[[Sequence[bytes]], TokenHashes]


def is_held_out(folds: int = 10) -> Column:
    """Return whether a document is in the fold excluded from training. Rows with a null id are always held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(True))


def score_documents(
    docs: DataFrame, held_out: Column | None = None, depth: int = 4
) -> DataFrame:
    """Score each ``(doc_id, text)`` row, ASCII-lowercased, with models trained on the rows that are not ``held_out``.

    ``score`` is the log10 probability of the text and its end marker under context-tree weighting with ``depth``
    bytes of context. ``bits_per_byte`` expresses the same value as a code length, counting the end marker as a byte.
    ``base_score`` is a baseline: the log10 probability under a unigram model with add-0.1 smoothing and a single
    unknown word. Its tokens are the words plus an end marker; ``n_known`` of a text's ``n_tokens`` occur among the
    ``train_tokens``. Words are identified by a 64-bit hash.

    A null text is treated as empty and has only the end marker. Every row is scored and counted, regardless of its id
    and without deduplication. With no training data, every byte costs eight bits. Other columns are ignored.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must lie between 0 and {MAX_DEPTH}")
    held_out = is_held_out() if held_out is None else F.coalesce(held_out, F.lit(True))
    docs = spread(docs.select("doc_id", held_out.alias("held_out"), "text"))
    extract_ngrams = partial(_extract_lowercase_ngrams, depth=depth)
    (word_model, train_tokens), ngram_model = run_concurrently(
        docs.sparkSession,
        lambda: _fit_unigram_model(docs),
        lambda: _fit_context_tree_model(docs, extract_ngrams, depth),
    )
    score_cols = {
        "words": _score_frequent_keys(word_model, _extract_token_keys),
        "grams": _score_frequent_keys(ngram_model, extract_ngrams),
    }
    scores = stage(
        docs.withColumns(score_cols | {"row": F.monotonically_increasing_id()}).drop(
            "text"
        )
    )
    scores = _add_rare_key_scores(
        _add_rare_key_scores(scores, scores, "words", word_model),
        scores,
        "grams",
        ngram_model,
    )
    return scores.select(
        "doc_id",
        "held_out",
        F.col("words.n").alias("n_tokens"),
        F.col("words.n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        F.col("words.log10_p").alias("base_score"),
        F.col("grams.log10_p").alias("score"),
        F.expr("grams.n - 1 AS n_bytes"),
        F.expr("-grams.log10_p / log10(2) / grams.n AS bits_per_byte"),
    )


def _extract_token_keys(texts: Sequence[bytes]) -> TokenHashes:
    """Hash each text's lowercased words plus an end marker: the empty token, which cannot occur as a word."""
    return hash_words([[*text.lower().split(), b""] for text in texts])


def _extract_lowercase_ngrams(texts: Sequence[bytes], depth: int) -> TokenHashes:
    return extract_byte_ngrams([text.lower() for text in texts], depth)


def _fit_unigram_model(docs: DataFrame) -> tuple[DataFrame, int]:
    counts = _count_keys(docs, _extract_token_keys)
    n_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(n_train), 0)", "count_if(n_train > 0)"
    ).first()
    probability = (F.col("n_train") + _WORD_SMOOTHING) / (
        n_tokens + _WORD_SMOOTHING * (vocab_size + 1)
    )
    return counts.withColumn("log10_p", F.log10(probability)), n_tokens


def _fit_context_tree_model(
    docs: DataFrame, extract_ngrams: KeyExtractor, depth: int
) -> DataFrame:
    counts = _count_keys(docs, extract_ngrams)
    return stage(counts.join(compute_ngram_log_probs(counts, depth), "key"))


def _count_keys(docs: DataFrame, keys_of: KeyExtractor) -> DataFrame:
    """Count each key's occurrences in all rows (``n``) and in the training rows (``n_train``)."""
    partial_counts = docs.select("held_out", "text").mapInArrow(
        partial(_count_partition_keys, keys_of=keys_of),
        "key bigint, n bigint, held_out boolean",
    )
    return stage(
        partial_counts.groupBy("key").agg(
            F.sum("n").alias("n"), F.expr("sum(if(held_out, 0, n)) AS n_train")
        )
    )


def _count_partition_keys(
    batches: Iterator[pa.RecordBatch], keys_of: KeyExtractor
) -> Iterator[pa.RecordBatch]:
    def merge_counts() -> pa.Table:
        sums = (
            pa.concat_tables(partial_counts)
            .group_by(["key", "held_out"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        return sums.select(["key", "n_sum", "held_out"]).rename_columns(
            ["key", "n", "held_out"]
        )

    partial_counts: list[pa.Table] = []
    for rows, texts in iter_batch_slices(batches):
        held_out_flags = rows["held_out"].to_pylist()
        for flag in set(held_out_flags):
            keys = keys_of(
                [
                    text
                    for text, row_flag in zip(texts, held_out_flags)
                    if row_flag == flag
                ]
            )
            distinct_keys, counts = (
                pa.array(keys.values.view(np.int64)).value_counts().flatten()
            )
            partial_counts.append(
                pa.table(
                    {
                        "key": distinct_keys,
                        "n": counts,
                        "held_out": np.full(len(counts), flag),
                    }
                )
            )
        if sum(map(len, partial_counts)) > 2 * _TALLY_KEYS:
            partial_counts = [merge_counts()]
            if len(partial_counts[0]) > _TALLY_KEYS:
                yield from partial_counts.pop().to_batches()
    if partial_counts:
        yield from merge_counts().to_batches()


def _score_frequent_keys(model: DataFrame, keys_of: KeyExtractor) -> Column:
    """Build a column that sums each text's scores over the most frequent keys and lists the rest as ``rare``."""
    frequency_bucket = F.floor(4 * F.log2("n"))
    capacity, min_bucket = BROADCAST_KEYS, 2**31
    for bucket, n_keys in sorted(
        model.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if (capacity := capacity - n_keys) >= 0:
            min_bucket = bucket
    frequent_keys = (
        model.where(frequency_bucket >= min_bucket)
        .select("key", "n_train", "log10_p")
        .toArrow()
    )
    keys, n_train, log10_p = (column.to_numpy() for column in frequent_keys.columns)
    # Missing keys get index -1, which selects the appended defaults (False and 0.0).
    table = (
        pd.Index(keys.view(np.uint64)),
        np.append(n_train > 0, False),
        np.append(log10_p, 0.0),
    )
    lookup_fn = partial(
        _lookup_key_scores,
        table=model.sparkSession.sparkContext.broadcast(table),
        keys_of=keys_of,
    )
    return per_text(
        "text",
        lookup_fn,
        "struct<n bigint, n_known bigint, log10_p double, rare array<bigint>>",
    )


def _lookup_key_scores(
    texts: list[bytes], table: Broadcast, keys_of: KeyExtractor
) -> pa.StructArray:
    index, is_known, log10_p = table.value
    keys = keys_of(texts)
    positions = index.get_indexer(keys.values)
    rare_keys = keys.where(positions < 0).to_arrow()
    return build_struct_array(
        n=keys.sizes,
        n_known=keys.sums(is_known[positions]),
        log10_p=keys.sums(log10_p[positions]),
        rare=rare_keys,
    )


def _add_rare_key_scores(
    scores: DataFrame, staged_scores: DataFrame, name: str, model: DataFrame
) -> DataFrame:
    """Add the scores of each row's rare keys, as listed in ``staged_scores``, to the partial sums in column ``name``."""
    rare_keys = staged_scores.select(
        "row", F.explode(f"{name}.rare").alias("key")
    ).join(model, "key")
    rare_sums = rare_keys.groupBy("row").agg(
        F.expr("count_if(n_train > 0) AS n_known"), F.sum("log10_p").alias("log10_p")
    )
    totals = (
        F.expr(f"{name}.{field} + coalesce({field}, 0) AS {field}")
        for field in ("n_known", "log10_p")
    )
    return (
        scores.join(rare_sums, "row", "left")
        .withColumn(name, F.struct(f"{name}.n", *totals))
        .drop("n_known", "log10_p")
    )
