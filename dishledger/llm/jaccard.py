"""Verify near-duplicate texts using the exact Jaccard similarity of their word shingles."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import chain, count

import numpy as np

from dishledger.llm.words import CharMapFactory, between_spaces, shingle_set

_COLUMN_BLOCK_SIZE = 2048


@dataclass(frozen=True)
class Jaccard:
    """Matches texts whose `width`-word shingle sets have Jaccard similarity >= `threshold`.

    A text with fewer than `width` words forms a single shingle. A text without words never matches.
    """

    threshold: float = 0.8
    width: int = 5
    spelling: CharMapFactory = between_spaces

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "The threshold must lie in (0, 1] and the width be positive"
            )

    def shingles(self, text: str) -> set[tuple[str, ...]]:
        """Return the full shingle set of a text."""
        return shingle_set(text, self.width, self.spelling)

    def similar(self, left: set, right: set) -> bool:
        """Return whether two full shingle sets meet the similarity threshold."""
        return self._reached(len(left & right), len(left) + len(right))

    def bridges(
        self, texts: Sequence[str], group_ids: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield index pairs of similar texts that form a spanning forest over the given groups."""
        shingle_sets = [self.shingles(text) for text in texts]
        sizes = np.fromiter(map(len, shingle_sets), np.int64)
        group_ids = group_ids.copy()
        for i, intersection_sizes in enumerate(
            _compute_intersection_sizes(shingle_sets, sizes)
        ):
            is_similar = self._reached(
                intersection_sizes.astype(np.int64), sizes[i] + sizes
            )
            for j in np.flatnonzero(is_similar & (group_ids != group_ids[i])):
                if group_ids[j] != group_ids[i]:
                    group_ids[group_ids == group_ids[j]] = group_ids[i]
                    yield i, j

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def _reached(self, overlap, total_size):
        numerator, denominator = self._ratio
        return (overlap > 0) & (
            overlap * denominator >= (total_size - overlap) * numerator
        )


def _compute_intersection_sizes(sets: list[set], sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes as the incidence matrix times its transpose.

    Only off-diagonal entries are valid, since shingles unique to one set are skipped.
    """
    shingle_ids = defaultdict(count().__next__)
    cols = np.fromiter(
        map(shingle_ids.__getitem__, chain.from_iterable(sets)), np.int64
    )
    rows = np.repeat(np.arange(len(sets)), sizes)
    is_shared = np.bincount(cols) > 1
    rows = rows[is_shared[cols]]
    cols = (np.cumsum(is_shared) - 1)[cols[is_shared[cols]]]

    intersection_sizes = np.zeros((len(sets), len(sets)), np.int32)
    for start in range(0, is_shared.sum(), _COLUMN_BLOCK_SIZE):
        in_block = (start <= cols) & (cols < start + _COLUMN_BLOCK_SIZE)
        incidence = np.zeros((len(sets), _COLUMN_BLOCK_SIZE), np.float32)
        incidence[rows[in_block], cols[in_block] - start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int32)
    return intersection_sizes
