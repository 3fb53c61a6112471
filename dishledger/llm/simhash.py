"""SimHash fingerprints of sliding windows, and exact search within a Hamming radius.

The index follows Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index
hashing" (2012).
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np

from dishledger.llm.batches import offsets, concat_ranges

MAX_WINDOW = 255
_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
_CHUNK_SIZE = 16_384


def window_fingerprints(
    features: np.ndarray, window_sizes: Collection[int]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield `(size, offset, fingerprints)` for consecutive windows starting at `offset`.

    A fingerprint is the bitwise majority of its window's 64-bit features. A single prefix sum with
    a one-byte counter per bit serves all window sizes up to `MAX_WINDOW`. The counters overflow into
    each other, but this cancels out when the sums at the two ends of a window are subtracted.
    """
    for offset in range(0, len(features), _CHUNK_SIZE):
        chunk = np.insert(features[offset : offset + _CHUNK_SIZE + MAX_WINDOW], 0, 0)
        prefix_sums = (
            np.unpackbits(chunk.view(np.uint8))
            .view(np.uint64)
            .reshape(-1, 8)
            .cumsum(axis=0)
        )
        for size in window_sizes:
            end_sums = prefix_sums[size : size + _CHUNK_SIZE]
            bit_counts = (end_sums - prefix_sums[: len(end_sums)]).view(np.uint8)
            yield size, offset, np.packbits(bit_counts > size // 2).view(np.uint64)


class HammingIndex:
    """Index for finding all stored fingerprints within Hamming distance `radius` of a query.

    In any match, at least one of the four 16-bit blocks differs in at most `radius // 4` bits. Each
    block has a lookup table that indexes a fingerprint under its nearby block values.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        all_values = np.arange(_BLOCK_VALUES).astype(np.uint16)
        self._tables = []
        for block_idx, block_values in enumerate(_split_into_blocks(fingerprints)):
            flip_masks = all_values[
                np.bitwise_count(all_values) <= (radius - block_idx) // _BLOCKS
            ]
            neighbours = (block_values[:, None] ^ flip_masks).ravel()
            entries = np.repeat(
                np.arange(len(fingerprints), dtype=np.int32), len(flip_masks)
            )
            counts = np.bincount(neighbours, minlength=_BLOCK_VALUES)
            starts = offsets(counts).astype(np.int32)
            self._tables.append(
                (counts > 0, starts, entries[np.argsort(neighbours, kind="stable")])
            )

    def search(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return all (query index, fingerprint index) pairs within the Hamming radius."""
        pairs = set()
        for block_values, (occupied, starts, entries) in zip(
            _split_into_blocks(queries), self._tables
        ):
            hits = np.flatnonzero(occupied.take(block_values))
            hit_values = block_values.take(hits).astype(np.intp)
            hit_starts = starts.take(hit_values)
            counts = starts.take(hit_values + 1) - hit_starts
            query_indices = np.repeat(hits, counts)
            entry_indices = entries.take(concat_ranges(hit_starts, counts))
            distances = np.bitwise_count(
                queries.take(query_indices) ^ self._fingerprints.take(entry_indices)
            )
            within_radius = distances <= self._radius
            pairs.update(
                zip(
                    query_indices[within_radius].tolist(),
                    entry_indices[within_radius].tolist(),
                )
            )
        return pairs


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T)
