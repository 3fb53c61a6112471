"""Split batches of texts into words and word shingles, as 64-bit hashes with their offsets."""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import pairwise

import numpy as np

from dishledger.llm.batches import offsets, concat_ranges

# Returns a lookup table from each code point to its normalized form. Separators map to a space.
CharMapFactory = Callable[[], np.ndarray]

_SPACE = ord(" ")
# The odd multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


@cache
def between_spaces() -> np.ndarray:
    """Return a character map that splits on ASCII whitespace and lowercases only A to Z."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    table[ord("\t") : ord("\r") + 1] = _SPACE
    return table


@cache
def letters_and_digits() -> np.ndarray:
    """Return a character map that lowercases Unicode alphanumerics and splits on anything else."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    characters = np.arange(len(table), dtype=np.uint32).view("U1")
    is_alnum = np.char.isalnum(characters)
    table[is_alnum] = np.char.lower(characters[is_alnum]).astype("U1").view(np.uint32)
    return table


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix uint64 values bijectively, so that each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(_FIRST_MIX)
    values ^= values >> 27
    values *= np.uint64(_SECOND_MIX)
    values ^= values >> 31
    return values


def derive_seeds(indices: np.ndarray) -> np.ndarray:
    """Derive a pseudorandom 64-bit seed from each small integer."""
    return mix64((indices.astype(np.uint64) + 1) * np.uint64(_GOLDEN))


@dataclass(frozen=True)
class Shingles:
    """Word shingles, each with a hash, a word range `[first, after)` and its text's row index."""

    hashes: np.ndarray
    first: np.ndarray
    after: np.ndarray
    row: np.ndarray


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order. Text `i` spans `bounds[i]` to `bounds[i + 1]`.

    `starts` and `ends` are code point offsets relative to the text that contains the word.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], char_map: CharMapFactory) -> Words:
        """Split all texts into words and hash them as one batch."""
        code_points, text_starts, starts, ends = _find_word_boundaries(texts, char_map)
        bounds = np.searchsorted(starts, text_starts)
        base_offsets = np.repeat(text_starts[:-1], np.diff(bounds))
        return cls(
            _span_hashes(code_points, starts, ends),
            starts - base_offsets,
            ends - base_offsets,
            bounds,
        )

    def shingles(self, width: int, *, short_texts: bool = False) -> Shingles:
        """Return all `width`-word shingles. With `short_texts`, a shorter text is one shingle."""
        lengths = np.diff(self.bounds)
        counts = np.maximum(lengths - width + 1, (lengths > 0) & short_texts)
        row_indices = np.repeat(np.arange(len(counts)), counts)
        starts = concat_ranges(self.bounds[:-1], counts)
        ends = np.minimum(starts + width, self.bounds[1:][row_indices])
        return Shingles(
            _span_hashes(self.hashes, starts, ends), starts, ends, row_indices
        )


def count_words(texts: Sequence[str], char_map: CharMapFactory) -> np.ndarray:
    """Return the number of words in each text."""
    _, text_starts, starts, _ = _find_word_boundaries(texts, char_map)
    return np.diff(np.searchsorted(starts, text_starts))


def stem_hashes(
    words: Sequence[str], char_map: CharMapFactory, prefix_lengths: Sequence[int]
) -> np.ndarray:
    """Hash the prefixes of each word, returning one row per length in `prefix_lengths`."""
    code_points, _, starts, ends = _find_word_boundaries(words, char_map)
    return mix64(
        _span_hashes(
            code_points, starts, np.minimum(np.add.outer(prefix_lengths, starts), ends)
        )
    )


def distinct_by_row(
    values: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sorted distinct values and their rows. `row_indices` must be sorted."""
    values = values.copy()
    is_first = np.diff(row_indices, prepend=-1) != 0
    for start, end in pairwise([*np.flatnonzero(is_first).tolist(), len(row_indices)]):
        values[start:end].sort()
    is_first[1:] |= values[1:] != values[:-1]
    return values[is_first], row_indices[is_first]


def shingle_set(
    text: str, width: int, char_map: CharMapFactory
) -> set[tuple[str, ...]]:
    """Return a text's shingles as word tuples, for exact comparison without hash collisions."""
    normalized = _normalize_code_points(text, char_map).tobytes().decode("utf-32-le")
    words = list(filter(None, normalized.split(" ")))
    return set(zip(*[words[offset:] for offset in range(min(width, len(words)))]))


def _normalize_code_points(text: str, char_map: CharMapFactory) -> np.ndarray:
    return char_map().take(np.frombuffer(text.encode("utf-32-le"), np.uint32))


def _find_word_boundaries(
    texts: Sequence[str], char_map: CharMapFactory
) -> tuple[np.ndarray, ...]:
    """Return the concatenated code points and the text start, word start and word end offsets."""
    code_points = _normalize_code_points(" ".join(["", *texts, ""]), char_map)
    in_word = code_points != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    text_starts = 1 + offsets(np.fromiter(map(len, texts), np.int64) + 1)
    return code_points, text_starts, boundaries[::2], boundaries[1::2]


def _span_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the polynomial hash of each `values[start:end]` from prefix sum differences."""
    powers, inverse_powers = _powers(1 << len(values).bit_length())
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values, powers[: len(values)], out=prefix_sums[1:])
    np.cumsum(prefix_sums, out=prefix_sums)
    raw_hashes = (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    return mix64(raw_hashes * np.uint64(_GOLDEN) + (ends - starts).astype(np.uint64))


@lru_cache(maxsize=4)
def _powers(count: int) -> tuple[np.ndarray, ...]:
    bases = _GOLDEN, pow(_GOLDEN, -1, 1 << 64)
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)
