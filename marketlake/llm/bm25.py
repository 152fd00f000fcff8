"""A BM25 inverted index, searched with block-max WAND (Ding and Suel, SIGIR 2011).

Spark computes the posting weights. Each task then runs a vectorized search over all its queries: every iteration
advances each active query by one pivot, which amortizes the loop overhead across thousands of queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.corpus import checkpoint_iteration
from marketlake.llm.words import TokenHashes
from marketlake.session import stage

K1, B = 1.2, 0.75
# The score of an entry against itself. Impacts are integers so that upper bounds and scores sum exactly.
FULL_SCORE = 2**30


def compute_posting_impacts(entries_df: DataFrame) -> DataFrame:
    """Compute postings ``(entry, term, impact)`` from entries ``(entry, terms)``.

    An impact is the term's BM25 weight normalized by the entry's score against itself, so that one threshold works
    for both long and short entries.
    """
    entries_df = stage(entries_df.withColumn("length", F.size("terms")))
    n_entries, n_terms = entries_df.agg(
        F.count("*"), F.coalesce(F.sum("length"), F.lit(0))
    ).first()
    term_freqs = entries_df.select(
        "entry", "length", F.explode("terms").alias("term")
    ).groupBy("entry", "length", "term")
    term_freqs, _ = checkpoint_iteration(
        term_freqs.agg(F.count("*").alias("tf")), n_terms
    )
    doc_freqs, _ = checkpoint_iteration(
        term_freqs.groupBy("term").agg(F.count("*").alias("df")), n_terms
    )
    idf = F.log1p((n_entries - F.col("df") + 0.5) / (F.col("df") + 0.5))
    length_norm = K1 * (1 - B + B * F.col("length") * (n_entries / max(n_terms, 1)))
    weight = idf * F.col("tf") * (K1 + 1) / (F.col("tf") + length_norm)
    weighted_df = term_freqs.join(doc_freqs, "term").withColumn("weight", weight)
    normalized_weight = F.col("weight") / F.sum("weight").over(
        Window.partitionBy("entry")
    )
    return checkpoint_iteration(
        weighted_df.select(
            "entry", "term", F.ceil(normalized_weight * FULL_SCORE).alias("impact")
        ),
        n_terms,
    )[0]


def build_index(
    terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray, block_size: int = 16
) -> dict:
    """Build the arrays of a :class:`BlockMaxIndex` from postings. Entries are numbered from 0.

    A posting's *slot* is the composite key ``term id * stride + entry``, so one sorted array holds all posting lists.
    Each list ends with a zero-impact sentinel whose entry is ``stride - 1``, where exhausted cursors stop.
    """
    vocabulary, term_ids = np.unique(terms, return_inverse=True)
    stride = int(entries.max(initial=0)) + 2
    slots = np.concatenate(
        [term_ids * stride + entries, np.arange(1, len(vocabulary) + 1) * stride - 1]
    )
    order = np.argsort(slots)
    impacts = np.concatenate([impacts, np.zeros(len(vocabulary), np.int64)])[order]
    posting_lists = TokenHashes(slots[order], np.bincount(term_ids) + 1)
    block_starts = np.flatnonzero(posting_lists.positions() % block_size == 0)
    return {
        "vocabulary": pd.Index(vocabulary),
        "stride": stride,
        "slots": posting_lists.values,
        "impacts": impacts,
        "term_max": np.maximum.reduceat(impacts, posting_lists.bounds[:-1]),
        "block_max": np.maximum.reduceat(impacts, block_starts),
        "block_last": np.maximum.reduceat(posting_lists.values, block_starts),
    }


@dataclass(frozen=True)
class BlockMaxIndex:
    vocabulary: pd.Index
    stride: int
    slots: np.ndarray
    impacts: np.ndarray
    term_max: np.ndarray
    block_max: np.ndarray
    block_last: np.ndarray

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield every ``(query, entry, score)`` with a score of at least ``threshold``, which must be positive.

        ``queries`` and ``terms`` are parallel arrays. Terms are deduplicated per query, and unknown terms are ignored.
        """
        term_ids = self.vocabulary.get_indexer(terms)
        is_known = term_ids >= 0
        n_terms = max(len(self.vocabulary), 1)
        sentinel = self.stride - 1
        query, term = np.divmod(
            pd.unique(queries[is_known] * n_terms + term_ids[is_known]), n_terms
        )
        can_match = np.bincount(query, self.term_max[term])[query] >= threshold
        query, term = query[can_match], term[can_match]
        entry = self.slots[self._seek(term, 0)] % self.stride
        while len(query):
            order = np.argsort(query * self.stride + entry)
            query = query[order]
            term = term[order]
            entry = entry[order]
            is_query_start = np.diff(query, prepend=-1) != 0
            starts = np.flatnonzero(is_query_start)
            query_idx = is_query_start.cumsum() - 1

            # The pivot is the first entry at which the cumulative upper bound of the cursors reaches the threshold.
            upper_bound = self.term_max[term].cumsum()
            upper_bound -= (upper_bound[starts] - self.term_max[term[starts]])[
                query_idx
            ]
            pivot = np.minimum.reduceat(
                np.where(upper_bound >= threshold, entry, sentinel), starts
            )
            is_active = pivot[query_idx] < sentinel
            up_to_pivot = np.flatnonzero(is_active & (entry <= pivot[query_idx]))

            # Score the pivot only if the maxima of the blocks containing it add up to at least the threshold.
            blocks = np.searchsorted(
                self.block_last,
                term[up_to_pivot] * self.stride + pivot[query_idx[up_to_pivot]],
            )
            is_candidate = (
                np.bincount(query_idx[up_to_pivot], self.block_max[blocks], len(starts))
                >= threshold
            )
            to_score = up_to_pivot[is_candidate[query_idx[up_to_pivot]]]
            postings = self._seek(term[to_score], pivot[query_idx[to_score]])
            has_pivot = self.slots[postings] % self.stride == pivot[query_idx[to_score]]
            scores = np.bincount(
                query_idx[to_score], self.impacts[postings] * has_pivot, len(starts)
            ).astype(np.int64)
            is_match = scores >= threshold
            yield from zip(
                query[starts[is_match]].tolist(),
                pivot[is_match].tolist(),
                scores[is_match].tolist(),
            )

            # Otherwise skip ahead: no entry can match until one of those blocks ends or the next cursor is reached.
            next_boundary = entry.copy()
            next_boundary[up_to_pivot] = np.minimum(
                self.block_last[blocks] % self.stride + 1, sentinel
            )
            target = np.where(
                is_candidate, pivot + 1, np.minimum.reduceat(next_boundary, starts)
            )
            entry[up_to_pivot] = (
                self.slots[
                    self._seek(term[up_to_pivot], target[query_idx[up_to_pivot]])
                ]
                % self.stride
            )
            is_active &= entry < sentinel
            query = query[is_active]
            term = term[is_active]
            entry = entry[is_active]

    def _seek(self, terms: np.ndarray, entries: np.ndarray | int) -> np.ndarray:
        """Return the index of the first posting at or after the given entry in each term's posting list."""
        return np.searchsorted(self.slots, terms * self.stride + entries)
