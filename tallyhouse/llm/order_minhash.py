"""Order MinHash (Marçais et al. 2019): locality-sensitive hashing for edit distance."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_RANKS_PER_BATCH = 2**20


@dataclass(frozen=True)
class OrderMinHash:
    """Computes ``sketches`` hashes per text, each of ``picks`` shingles of ``shingle_words`` words.

    Texts with alignment similarity s collide on a given hash with probability at least about
    ``s ** picks``. With the defaults, a pair at 0.8 shares no hash in 3 out of a million cases.
    """

    shingle_words: int = 5
    picks: int = 4
    sketches: int = 24

    def shingles(self, text: str) -> np.ndarray:
        """Hash each lowercased shingle, in text order. A short text yields a single shingle."""
        words = text.lower().encode().split()
        words += [b""] * (self.shingle_words - len(words))
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        num_shingles = len(words) - self.shingle_words + 1
        return _combine_hashes(
            [hashes[i : i + num_shingles] for i in range(self.shingle_words)]
        )

    def hashes(self, shingles: np.ndarray) -> np.ndarray:
        """Return one hash per random permutation of the occurrence-labelled shingles.

        Each hash combines up to ``picks`` of the lowest-ranked shingles, in text order.
        """
        items = hash_with_occurrence(shingles)
        picks = min(self.picks, len(shingles))
        batch_size = max(_MAX_RANKS_PER_BATCH // len(items), 1)
        indices = np.empty((self.sketches, picks), np.int64)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, self.sketches, batch_size)
        ):
            indices[batch] = np.argpartition(
                self._orders[batch, None] * items, picks - 1
            )[:, :picks]
        return _combine_hashes([self._orders, *shingles[np.sort(indices)].T])

    @cached_property
    def _orders(self) -> np.ndarray:
        """Odd multipliers, each of which defines a permutation of the 64-bit integers."""
        factors = [
            xxhash.xxh3_64_intdigest(b"order", seed) | 1
            for seed in range(self.sketches)
        ]
        return np.array(factors, np.uint64)


def hash_with_occurrence(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index so that repeated shingles get distinct hashes."""
    order = np.argsort(shingles, kind="stable")
    sorted_shingles = shingles[order]
    occurrences = np.empty_like(shingles)
    occurrences[order] = np.arange(len(order)) - np.searchsorted(
        sorted_shingles, sorted_shingles
    )
    return _combine_hashes([shingles, occurrences])


def _combine_hashes(parts: list[np.ndarray]) -> np.ndarray:
    """Combine the arrays element-wise into an order-sensitive hash."""
    state = np.zeros_like(parts[0])
    for part in parts:
        state += part
        state *= _MULTIPLIER
        state ^= state >> 29
    return state
