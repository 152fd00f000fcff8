"""MinHash signatures, LSH band keys and exact Jaccard similarity for word shingles."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from itertools import accumulate

import numpy as np

from marketlake.llm.words import TokenHashes, fold, hash_words

_CACHE_SIZED_CELLS = 2**17


class MinHash:
    """A MinHash LSH scheme for finding texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Shingles are ``shingle_words`` words long, with ASCII letters lowercased. A shorter text is padded to a single
    shingle, and a text with no words has no shingles and matches nothing. To minimize false positives, the
    ``n_hashes`` signature values are split into the longest bands that keep the false negative rate within
    ``miss_rate`` for a pair exactly at the threshold.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        threshold: float = 0.8,
        n_hashes: int = 256,
        miss_rate: float = 1e-5,
    ):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle needs a word"
            )
        self.shingle_words = shingle_words
        self.threshold = Fraction(str(threshold))
        # Allocate 90% of the false negative budget to banding and 10% to signature comparison.
        band_miss_rates = {
            rows: (1 - threshold**rows) ** (n_hashes // rows)
            for rows in range(1, n_hashes + 1)
        }
        self.band_rows = max(
            (rows for rows, rate in band_miss_rates.items() if rate <= 0.9 * miss_rate),
            default=0,
        )
        if not self.band_rows:
            raise ValueError(
                f"{n_hashes} hashes are too few for a miss rate of {miss_rate}"
            )
        self.n_bands = n_hashes // self.band_rows
        self.least_agreement = _binomial_quantile(
            n_hashes, self.threshold, 0.1 * miss_rate
        )
        factors, self._offsets = np.random.RandomState(0).randint(
            0, 2**32, (2, n_hashes, 1), np.uint32
        )
        self._factors = factors | 1

    def _words(self, text: bytes) -> list[bytes]:
        words = text.lower().split()
        return (
            words + [b""] * (self.shingle_words - len(words))
            if 0 < len(words) < self.shingle_words
            else words
        )

    def shingles(self, texts: Sequence[bytes]) -> TokenHashes:
        return hash_words([self._words(text) for text in texts]).ngrams(
            self.shingle_words
        )

    def signatures(self, shingles: TokenHashes) -> np.ndarray:
        """Return one signature row per text with shingles, holding the minimum of each multiply-add hash function."""
        values = (shingles.values >> np.uint64(32)).astype(np.uint32)
        starts = shingles.bounds[:-1][shingles.sizes > 0]
        min_hashes = np.empty((len(self._factors), len(starts)), np.uint32)
        block_size = _CACHE_SIZED_CELLS // (len(values) + 1) or 1
        for block_start in range(0, len(min_hashes), block_size):
            hashed = self._factors[block_start : block_start + block_size] * values
            hashed += self._offsets[block_start : block_start + block_size]
            min_hashes[block_start : block_start + block_size] = np.minimum.reduceat(
                hashed, starts, axis=1
            )
        return np.ascontiguousarray(min_hashes.T)

    def band_keys(self, shingles: TokenHashes) -> TokenHashes:
        """Return one LSH key per band, with the band number hashed in. Texts without shingles get no keys."""
        min_hashes = self.signatures(shingles)[
            :, : self.n_bands * self.band_rows
        ].astype(np.uint64)
        band_numbers = np.arange(1, self.n_bands + 1, dtype=np.uint64)
        keys = reduce(fold, np.split(min_hashes, self.band_rows, axis=1), band_numbers)
        return TokenHashes(keys.ravel(), (shingles.sizes > 0) * self.n_bands)

    def shingle_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the text's set of unhashed shingles."""
        words = self._words(text)
        return set(zip(*(words[offset:] for offset in range(self.shingle_words))))

    def are_similar(self, left: set, right: set) -> bool:
        intersection_size = len(left & right)
        union_size = len(left) + len(right) - intersection_size
        return (
            intersection_size > 0
            and intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )


def _binomial_quantile(n_trials: int, p: Fraction, tail_prob: float) -> int:
    """Return the largest ``k`` such that ``P(X < k) <= tail_prob`` for ``X ~ Binomial(n_trials, p)``."""
    pmf = (
        math.comb(n_trials, k) * p**k * (1 - p) ** (n_trials - k)
        for k in range(n_trials + 1)
    )
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > tail_prob)
