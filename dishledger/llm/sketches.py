"""MinHash sketches of shingle sets, split into bands for locality-sensitive hashing (LSH).

The algorithm follows Dahlgaard, Knudsen and Thorup, "Fast similarity sketching" (2017).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from dishledger.llm.words import mix64, derive_seeds

EMPTY_BIN = np.iinfo(np.uint64).max
_ROUND_BITS = 16


@dataclass(frozen=True)
class LshBanding:
    """LSH banding parameters. Two sets collide if their sketches match on all `rows` of any band."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, max_miss_rate: float, max_size: int) -> LshBanding:
        """Return the most selective banding that satisfies `max_miss_rate` at `threshold`."""
        for rows in range(max_size, 0, -1):
            for bands in range(1, max_size // rows + 1):
                if cls(bands, rows).miss_rate(threshold) <= max_miss_rate:
                    return cls(bands, rows)
        raise ValueError(
            f"No sketch of {max_size} coordinates has a miss rate of {max_miss_rate}"
        )

    @property
    def size(self) -> int:
        """The number of coordinates in a sketch."""
        return self.bands * self.rows

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no bucket."""
        return (1 - similarity**self.rows) ** self.bands

    def keys(self, sketches: np.ndarray) -> np.ndarray:
        """Compute one bucket key for each band of each sketch."""
        salted_hashes = mix64(sketches + derive_seeds(np.arange(self.size)))
        return salted_hashes.reshape(-1, self.bands, self.rows).sum(axis=2)


def sketch_sets(
    elements: np.ndarray, set_indices: np.ndarray, num_sets: int, size: int
) -> np.ndarray:
    """Compute a sketch of `size` coordinates per set; `set_indices` maps each element to its set.

    Each round hashes every element to a bin and a value, and each bin keeps the minimum value from
    the earliest round that hit it. A set is complete once all its bins are filled, which takes about
    `size * log(size)` insertions or one round, whichever is more. After `size` rounds, each further
    round assigns all elements to the next bin in turn, so only empty sets have `EMPTY_BIN`
    coordinates. Two sets match on a coordinate with probability equal to their Jaccard similarity,
    and the number of matches obeys the same Chernoff bounds as with independent hashes.
    """
    sketches = np.full((num_sets, size), EMPTY_BIN, np.uint64)
    rounds_done = 0
    while len(elements):
        # Later rounds never overwrite earlier ones, so rounds can be batched for small sets.
        rounds = np.arange(
            rounds_done, min(rounds_done + rounds_done // 2 + 1, 2 * size)
        )
        hashes = mix64(derive_seeds(rounds)[:, None] + elements)
        bins = ((hashes & 0xFFFFFFFF) * size >> 32).view(np.int64)
        bins[rounds >= size] = rounds[rounds >= size, None] - size
        values = (
            rounds.astype(np.uint64)[:, None] << (64 - _ROUND_BITS)
            | hashes >> _ROUND_BITS
        )
        np.minimum.at(
            sketches.ravel(), (set_indices * size + bins).ravel(), values.ravel()
        )
        is_incomplete = (sketches.max(axis=1) == EMPTY_BIN)[set_indices]
        elements = elements[is_incomplete]
        set_indices = set_indices[is_incomplete]
        rounds_done = rounds_done + len(rounds)
    return sketches
