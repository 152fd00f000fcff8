"""Bound similarity across clusters by each text's share of private shingles, which occur in no other cluster.

Texts that share a long template collide in very large LSH buckets without being similar. Private shingles allow
such pairs to be pruned: two texts with private shares ``a`` and ``b`` can reach a Jaccard similarity of ``t`` only if
``a / (1 - a) + b / (1 - b) <= (1 - t) / t``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.batches import iter_batch_slices
from marketlake.llm.collisions import PACKED_SCHEMA, pack_entries, unpack
from marketlake.llm.minhash import MinHash
from marketlake.session import get_task_slots

# One entry per (shingle, text) pair. A shingle known not to be private is collapsed to a single entry with class 0.
_ENTRY_DTYPE = np.dtype(
    [("shingle", "u8"), ("class", "i8"), ("member", "i8"), ("n_shingles", "i4")]
)
# Treat a shingle found in more texts than this within one batch slice as not private, to avoid skewed buckets.
_MAX_DOCS_PER_SHINGLE = 8
_TEXT_BYTES_PER_BUCKET = 2**23


def estimate_private_shares(
    texts: DataFrame, total_bytes: float, scheme: MinHash
) -> DataFrame:
    """Return a lower bound on the ``private_share`` of each ``(member, root, text)`` row.

    ``member`` is a numeric id for the text, ``root`` identifies its cluster, and ``total_bytes`` is the approximate
    size of all texts. Texts missing from the result have a share of 0.
    """
    n_slots = max(
        get_task_slots(texts.sparkSession), int(total_bytes // _TEXT_BYTES_PER_BUCKET)
    )
    with_cluster_ids = texts.select(
        "member", F.xxhash64("root").bitwiseOR(1).alias("class"), "text"
    )
    packed = with_cluster_ids.mapInArrow(
        partial(_pack_shingles, scheme=scheme, n_slots=n_slots), PACKED_SCHEMA
    )
    shares = packed.groupBy("slot").applyInArrow(
        _compute_bucket_private_shares, "member bigint, share double"
    )
    return shares.groupBy("member").agg(F.sum("share").alias("private_share"))


def _flag_single_cluster_shingles(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-based shingle code per entry, and a flag per code for whether it occurs in only one cluster."""
    codes, shingles = pd.factorize(entries["shingle"])
    reference_cluster = np.empty(len(shingles), np.int64)
    reference_cluster[codes] = entries["class"]
    return codes, np.bincount(codes, entries["class"] != reference_cluster[codes]) == 0


def _pack_shingles(
    batches: Iterator[pa.RecordBatch], scheme: MinHash, n_slots: int
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_batch_slices(batches):
        shingles = scheme.shingles(texts).distinct()
        text_indices = shingles.owners()
        text_columns = (
            rows["class"].to_numpy(),
            rows["member"].to_numpy(),
            shingles.sizes,
        )
        entries = np.rec.fromarrays(
            [shingles.values, *(values[text_indices] for values in text_columns)],
            _ENTRY_DTYPE,
        )
        codes, is_single_cluster = _flag_single_cluster_shingles(entries)
        is_common = (~is_single_cluster | (np.bincount(codes) > _MAX_DOCS_PER_SHINGLE))[
            codes
        ]
        entries["class"][is_common] = 0
        entries = entries[~(is_common & pd.Series(codes).duplicated().to_numpy())]
        yield pack_entries(entries, entries["shingle"] % n_slots)


def _compute_bucket_private_shares(slot: pa.Table) -> pa.Table:
    entries = unpack(slot, _ENTRY_DTYPE)
    codes, is_single_cluster = _flag_single_cluster_shingles(entries)
    private_entries = entries[is_single_cluster[codes] & (entries["class"] != 0)]
    member_codes, members = pd.factorize(private_entries["member"])
    return pa.table(
        {
            "member": members,
            "share": np.bincount(
                member_codes, 1 / private_entries["n_shingles"]
            ).astype(float),
        }
    )
