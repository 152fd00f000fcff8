"""Select documents similar to a target corpus using importance resampling (Xie et al., NeurIPS 2023).

The target and raw corpora are each modelled by their hashed unigram and bigram frequencies. A document's importance
weight is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and taking the top k
samples k documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.batches import per_text, iter_batch_slices
from marketlake.llm.corpus import uniform
from marketlake.llm.words import TokenHashes, hash_lowercase_words
from marketlake.session import run_concurrently, spread, stage

MAX_BUCKETS = 2**22


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, n_buckets: int = 2**18, prior: float = 10.0
) -> np.ndarray:
    """Return each hash bucket's log probability ratio between the ``text`` columns of ``target`` and ``raw``.

    Both inputs are counted without sampling. Target counts are smoothed towards the raw model with a pseudocount of
    ``prior``, so the ratio is near 1 for buckets with few observations, and for all buckets if the target is empty.
    """
    if not 0 < n_buckets <= MAX_BUCKETS:
        raise ValueError(
            f"the model is broadcast, and so is limited to {MAX_BUCKETS} buckets"
        )
    count_jobs = (partial(_count_buckets, docs, n_buckets) for docs in (target, raw))
    target_counts, raw_counts = run_concurrently(raw.sparkSession, *count_jobs)
    p_raw = (raw_counts + 1) / (raw_counts.sum() + n_buckets)
    ratios = (target_counts + prior) / (p_raw * target_counts.sum() + prior)
    return np.log(ratios / (ratios @ p_raw))


def resample(
    docs: DataFrame,
    log_ratios: np.ndarray,
    k: int,
    seed: str = "",
    max_ngrams: int = 256,
) -> DataFrame:
    """Return the ``log_weight`` and sampling ``rank`` of each row ``(doc_id, text)``, marking the top ``k`` selected.

    For texts with more than ``max_ngrams`` n-grams, the log weight is normalized to that length so that document
    length does not dominate. For a given model, the sample depends only on ``seed``, ids and texts.

    Texts that are null or have no words get a null weight, rank last and are never ``selected``. Duplicate rows tie
    and receive consecutive ranks. Null ids are treated like any other id. Other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_log_weights(texts: list[bytes]) -> pa.Array:
        features = _extract_hashed_features(texts, len(model.value))
        n_features = sum(buckets.sizes for buckets in features)
        log_ratio_sums = sum(
            buckets.sums(model.value[buckets.values]) for buckets in features
        )
        return pa.array(
            log_ratio_sums * max_ngrams / np.maximum(n_features, max_ngrams),
            mask=n_features == 0,
        )

    gumbel_noise = -F.log(-F.log(uniform(f"resample {seed}", "doc_id", "text")))
    weighted = spread(docs.select("doc_id", "text")).withColumn(
        "log_weight", per_text("text", compute_log_weights, "double")
    )
    perturbed = stage(
        weighted.select(
            "doc_id", "log_weight", (F.col("log_weight") + gumbel_noise).alias("draw")
        )
    )
    ranked = _with_global_row_number(
        perturbed, F.desc_nulls_last("draw"), F.asc("doc_id")
    )
    return ranked.select(
        "doc_id",
        ((F.col("rank") <= k) & F.isnotnull("draw")).alias("selected"),
        "log_weight",
        "rank",
    )


def _extract_hashed_features(texts: list[bytes], n_buckets: int) -> list[TokenHashes]:
    """Return the hash buckets of each text's unigrams and bigrams."""
    words = hash_lowercase_words(texts)
    return [
        TokenHashes((ngrams.values % n_buckets).view(np.int64), ngrams.sizes)
        for ngrams in (words, words.ngrams(2))
    ]


def _count_buckets(docs: DataFrame, n_buckets: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for _, texts in iter_batch_slices(batches):
            for buckets in _extract_hashed_features(texts, n_buckets):
                counts += np.bincount(buckets.values, minlength=n_buckets)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    totals = (
        spread(docs.select("text"))
        .mapInArrow(count_partition, "bucket bigint, n bigint")
        .groupBy("bucket")
        .sum("n")
    )
    buckets, counts = (column.to_numpy() for column in totals.toArrow().columns)
    return np.bincount(buckets, counts, n_buckets)


def _with_global_row_number(df: DataFrame, *sort_columns: Column) -> DataFrame:
    """Add a 1-based global ``rank``. Each task sorts one range partition, and only partition stats are collected."""
    sorted_df = df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
    numbered = stage(
        sorted_df.withColumns(
            {"range": F.spark_partition_id(), "rank": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        numbered.groupBy("range").agg(F.min("rank"), F.count("*")).collect()
    )
    start_ranks = accumulate((n_rows for *_, n_rows in partition_stats), initial=1)
    offsets = [
        (partition_id, start_rank - min_id)
        for (partition_id, min_id, _), start_rank in zip(partition_stats, start_ranks)
    ]
    offsets = df.sparkSession.createDataFrame(offsets, "range int, shift bigint")
    return numbered.join(F.broadcast(offsets), "range").select(
        *df.columns, F.expr("rank + shift AS rank")
    )
