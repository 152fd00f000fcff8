"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, IEEE Trans. Inf. Theory 1995).

Each byte is modelled as eight binary decisions, most significant bit first. Each bit *prefix* has its own context
tree, whose nodes represent the preceding 0 to ``depth`` bytes. A node's weighted probability is the average of its
Krichevsky-Trofimov (KT) estimate and the product of its children's weighted probabilities, which gives a mixture
over all tree structures.

An *n-gram* key packs ``depth`` context bytes and the next byte into one integer, with the next byte least
significant. A *node* key uses the same layout, but its lowest byte holds a leading 1 bit followed by the prefix, so
dropping the highest byte gives the parent key. Trees are stored as tables with one row per node, and each node has
at most 256 children.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import mul

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.corpus import checkpoint_iteration
from marketlake.llm.words import TokenHashes

MAX_DEPTH = 6
# This byte never occurs in UTF-8, so it serves as both the initial context padding and the end-of-text marker.
BOUNDARY = b"\xff"


def extract_byte_ngrams(texts: Sequence[bytes], depth: int) -> TokenHashes:
    """Return one packed n-gram per byte of each text, plus one for the end-of-text marker."""
    data = b"".join([*(BOUNDARY * depth + text + BOUNDARY for text in texts), bytes(8)])
    byte_windows = np.ndarray(len(data) - 8, ">u8", data, strides=(1,))
    sizes = np.array([len(text) + 1 for text in texts], np.int64)
    valid_mask = np.ones(len(byte_windows), bool)
    valid_mask[(sizes + depth).cumsum()[:, None] - 1 - np.arange(depth)] = False
    return TokenHashes((byte_windows >> np.uint64(8 * (7 - depth)))[valid_mask], sizes)


def compute_ngram_log_probs(ngram_counts: DataFrame, depth: int) -> DataFrame:
    """Return ``(key, log10_p)``, the log probability of each n-gram's last byte given its context.

    The model is fitted on the training counts ``(key, n_train)``. To score unseen n-grams, include them with a
    count of 0.
    """
    n_decisions = 8 * ngram_counts.count()
    decisions = ngram_counts.selectExpr(
        "key", "n_train", "explode(sequence(0, 7)) AS place"
    ).selectExpr(
        "key",
        "n_train",
        "(key & -256) | shiftright((key & 255) | 256, place + 1) AS node",
        "shiftright(key, place) & 1 AS bit",
    )
    leaves = decisions.groupBy("node").agg(
        F.expr("sum(n_train * (1 - bit)) AS zeros"),
        F.expr("sum(n_train * bit) AS ones"),
    )
    nodes = leaves.withColumns(
        {"log_weighted": _log_kt_probability(), "trust": F.lit(1.0)}
    )
    n_nodes = n_decisions
    levels = []
    for n_bytes in range(depth, -1, -1):
        level, metrics = checkpoint_iteration(
            nodes.withColumn("parent", F.col("node") % 256**n_bytes), n_nodes
        )
        levels.append(level)
        nodes = _aggregate_parent_level(level)
        n_nodes = metrics["n_rows"]

    mixed = _mix_level_estimates(
        levels.pop().withColumns({"p_one": F.lit(0.0), "undecided": F.lit(1.0)})
    )
    for level in reversed(levels):
        mixed = _mix_level_estimates(
            level.join(mixed.withColumnRenamed("node", "parent"), "parent")
        )
    log10_p = F.expr("sum(log10(if(bit = 1, p_one, 1 - p_one))) AS log10_p")
    return decisions.join(mixed, "node").groupBy("key").agg(log10_p)


def _aggregate_parent_level(level: DataFrame) -> DataFrame:
    """Aggregate nodes by parent. ``trust`` is the posterior probability that longer contexts add no information."""
    parent_totals = level.groupBy(F.col("parent").alias("node")).agg(
        F.sum("zeros").alias("zeros"),
        F.sum("ones").alias("ones"),
        F.sum("log_weighted").alias("log_split"),
    )
    return parent_totals.withColumn("log_own", _log_kt_probability()).selectExpr(
        "node",
        "zeros",
        "ones",
        "greatest(log_own, log_split) + log1p(exp(-abs(log_own - log_split))) - ln(2) AS log_weighted",
        "1 / (1 + exp(log_split - log_own)) AS trust",
    )


def _mix_level_estimates(level: DataFrame) -> DataFrame:
    """Add each node's KT estimate to the mixture. ``undecided`` is the weight not yet assigned to shorter contexts."""
    kt_estimate = "(ones + 0.5D) / (zeros + ones + 1)"
    return level.selectExpr(
        "node",
        f"p_one + undecided * trust * {kt_estimate} AS p_one",
        "undecided * (1 - trust) AS undecided",
    )


def _log_kt_probability() -> Column:
    """Return the log KT probability of a bit sequence with the counts in the ``zeros`` and ``ones`` columns."""
    zeros, ones = F.col("zeros"), F.col("ones")
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series, evaluated at ``x + 8`` where it is accurate to nine digits."""
    z = x + 8
    series = 1 / (12 * z) - 1 / (360 * z * z * z) + 1 / (1260 * z * z * z * z * z)
    rising_factorial = reduce(mul, (x + offset for offset in range(8)))
    return (
        (z - 0.5) * F.log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - F.log(rising_factorial)
    )
