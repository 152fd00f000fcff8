"""Vectorized word and n-gram hashing for batches of texts, stored as flat NumPy arrays.

A word is a run of characters other than ASCII whitespace, matching how ``bytes.split`` tokenizes UTF-8.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def fold(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the next element of its sequence."""
    return (hashes ^ (hashes >> np.uint64(29))) * _HASH_MULTIPLIER + next_values


class TokenHashes:
    """A ragged array of 64-bit hashes per text. The hashes of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, values: np.ndarray, sizes: Sequence[int] | np.ndarray):
        self.values = values
        self.sizes = np.asarray(sizes, np.int64)
        self.bounds = np.concatenate([[0], self.sizes.cumsum()])

    def owners(self) -> np.ndarray:
        """Return the index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def positions(self) -> np.ndarray:
        """Return the position of each hash within its text."""
        return np.arange(len(self.values)) - np.repeat(self.bounds[:-1], self.sizes)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights``, which has one entry per hash, for each text."""
        totals = np.zeros(len(self.sizes), np.result_type(weights, np.int64))
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.bounds[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> TokenHashes:
        return TokenHashes(self.values[mask], self.sums(mask))

    def ngram_starts(self, n: int) -> np.ndarray:
        """Return the start index in ``values`` of every n-gram that lies within a single text."""
        counts = np.maximum(self.sizes - n + 1, 0)
        return np.arange(counts.sum()) + np.repeat(
            self.bounds[:-1] - (counts.cumsum() - counts), counts
        )

    def ngrams(self, n: int) -> TokenHashes:
        """Return one hash for every n-gram of each text."""
        count = max(len(self.values) - n + 1, 0)
        hashes = self.values[:count]
        for offset in range(1, n):
            hashes = fold(hashes, self.values[offset : offset + count])
        return TokenHashes(
            hashes[self.ngram_starts(n)], np.maximum(self.sizes - n + 1, 0)
        )

    def repeated(self, first_too: bool) -> np.ndarray:
        """Return a mask of duplicate hashes within each text. With ``first_too``, first occurrences are also marked."""
        text_scoped_hashes = pd.Series(
            fold(self.values, self.owners().astype(np.uint64))
        )
        return text_scoped_hashes.duplicated(
            keep=False if first_too else "first"
        ).to_numpy()

    def distinct(self) -> TokenHashes:
        """Deduplicate the hashes within each text."""
        return self.where(~self.repeated(first_too=False))

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array matching Spark's ``array<bigint>``."""
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.view(np.int64)
        )


def hash_words(texts: Sequence[Sequence[bytes]]) -> TokenHashes:
    """Hash each word of already tokenized texts."""
    sizes = [len(words) for words in texts]
    return TokenHashes(
        np.fromiter(
            map(xxhash.xxh3_64_intdigest, chain.from_iterable(texts)),
            np.uint64,
            sum(sizes),
        ),
        sizes,
    )


def hash_lowercase_words(texts: Sequence[bytes]) -> TokenHashes:
    """Lowercase ASCII letters, split on whitespace and hash each word."""
    return hash_words([text.lower().split() for text in texts])
