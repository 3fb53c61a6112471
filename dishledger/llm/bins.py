"""Bin packing for one shard of items: best-fit decreasing, then swap-based local search.

A bin is a list of item sizes. Items of equal size are interchangeable, so individual items are
assigned to positions only at the end.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

Bin = list[int]


class _SwapCandidate(NamedTuple):
    """Items that can be swapped out of a bin. Valid only while the bin's contents are unchanged."""

    giver: Bin
    contents: Bin
    bundle: tuple[int, ...]

    def stands(self) -> bool:
        return self.giver == self.contents


def pack_items(sizes: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Return `(bin index, offset)` for each item, heuristically minimising the number of bins."""
    slots_by_size = defaultdict(list)
    for bin_idx, items in enumerate(
        improve_packing(best_fit_decreasing(sizes, capacity), capacity)
    ):
        offset = 0
        for size in items:
            slots_by_size[size].append((bin_idx, offset))
            offset += size
    return [slots_by_size[size].pop() for size in sizes]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins: list[Bin] = []
    bins_by_free_space: dict[int, list[Bin]] = defaultdict(list)
    free_space_mask = (
        0  # Bit r is set while some bin has exactly r units of free space.
    )
    for size in sorted(sizes, reverse=True):
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            target = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, target = capacity, []
            bins.append(target)
        target.append(size)
        bins_by_free_space[free_space - size].append(target)
        free_space_mask |= 1 << (free_space - size)
    return bins


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Swap items between underfull bins until no swap helps or the bin count hits its lower bound.

    A swap moves one or two items into a target bin in exchange for up to two of smaller total
    size, leaving the target fuller than the source was. Each swap increases the sum of squared
    loads, so the search terminates. Free space accumulates in the least-loaded bins until they
    are empty and can be dropped.
    """
    min_bins = -(-sum(map(sum, bins)) // capacity)
    while len(bins) > min_bins and _run_swap_pass(
        [b for b in bins if sum(b) < capacity], capacity
    ):
        bins = [items for items in bins if items]
    return bins


def _run_swap_pass(underfull_bins: list[Bin], capacity: int) -> bool:
    """Apply the highest-gain swap for each bin, fullest first. Return whether any was applied."""
    underfull_bins.sort(key=sum, reverse=True)
    candidates_by_size: dict[int, list[_SwapCandidate]] = defaultdict(list)
    for source in underfull_bins:
        snapshot = source.copy()
        for size, subset in _index_subsets_by_size(source).items():
            candidates_by_size[size].append(_SwapCandidate(source, snapshot, subset))
    candidate_size_mask = sum(1 << size for size in candidates_by_size)

    swapped = False
    for target in underfull_bins:
        load, best_gain, best_swap = sum(target), 0, None
        fit_mask = (2 << (capacity - load)) - 1
        for outgoing_size, outgoing_items in _index_subsets_by_size(target).items():
            gain_mask = (candidate_size_mask >> outgoing_size) & fit_mask
            while (gain := gain_mask.bit_length() - 1) > best_gain:
                gain_mask ^= 1 << gain
                candidate = _find_swap_candidate(
                    candidates_by_size[outgoing_size + gain], target
                )
                if candidate and sum(candidate.giver) < load + gain:
                    best_gain = gain
                    best_swap = (candidate, outgoing_items)
        if best_swap:
            candidate, outgoing_items = best_swap
            _move_items(candidate.bundle, candidate.giver, target)
            _move_items(outgoing_items, target, candidate.giver)
            swapped = True
    return swapped


def _index_subsets_by_size(items: Bin) -> dict[int, tuple[int, ...]]:
    """Map each total size reachable with at most two items to one subset with that total."""
    sizes = [
        size for size, copies in Counter(items).items() for _ in range(min(copies, 2))
    ]
    return {
        sum(subset): subset
        for count in (2, 1, 0)
        for subset in combinations(sizes, count)
    }


def _find_swap_candidate(
    candidates: list[_SwapCandidate], target: Bin
) -> _SwapCandidate | None:
    while candidates and not candidates[-1].stands():
        candidates.pop()
    return next(
        (c for c in reversed(candidates) if c.giver is not target and c.stands()), None
    )


def _move_items(items: tuple[int, ...], source: Bin, target: Bin) -> None:
    for size in items:
        source.remove(size)
        target.append(size)
