"""Two interpolated Kneser-Ney bigram models, one for each class, that share their backoff counts.

For class c, with d the discount and s the share of an n-gram's pooled count assigned to c:

    P(w | v, c)  is proportional to  s(v w) * (count(v w) - d)  +  s(v) * unclaimed(v) * B(w | c)
    B(w | c)     is proportional to  s(w) * continuations(w)

A word's continuation count is d for each stored bigram that ends in it, plus its occurrences in
bigrams seen only once. An n-gram's class shares follow its observed counts only as far as the
evidence supports. Otherwise they shrink to the backoff prediction, which favours neither class.

A bigram backs off to its word, and a word to progressively shorter stems. A word seen at most once
maps to its longest stored stem, so an unseen form of an insult is scored like the known forms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise, starmap

import numpy as np
import pandas as pd
import pyarrow as pa

from dishledger.llm.batches import offsets, concat_ranges
from dishledger.llm.words import Words, distinct_by_row, letters_and_digits, stem_hashes

# An n-gram key packs two 32-bit word IDs. The first three IDs are reserved: they form the keys of
# totals, such as (v, ANY) for all bigrams that begin with v, and mark the start of a text.
# Word and stem counts use a negative key: the bitwise complement of (next shorter stem, own ID).
ANY, _TEXTS, START = range(3)
LOW_32_BITS_MASK = 0xFFFFFFFF
ALL_BIGRAMS = ANY << 32 | ANY
ALL_TEXTS = _TEXTS << 32 | ANY

PASSAGE_COLUMNS = """log_ratio double, length long,
    pending array<int>, words array<long>, pairs array<long>"""

# Bounds memory use: hashing takes dozens of bytes per character, and workers cache power tables.
_HASH_CHUNK_CHARS = 100_000
_STEM_LENGTHS = (3, 5, 7)
NUM_STEMS = len(_STEM_LENGTHS)
# A word resolves to itself or to one of its stems.
_NUM_WORD_FORMS = NUM_STEMS + 1
# Prior probability that an n-gram discriminates between the classes.
_INFORMATIVE_PRIOR = 0.01
# How closely uninformative n-grams follow the predicted shares. Language and topic add variance.
_CONCENTRATION = 20


@dataclass(frozen=True)
class EncodedWords:
    """The words of a batch of texts in order, as indices into its `vocabulary` of word IDs."""

    places: np.ndarray
    row: np.ndarray
    vocabulary: np.ndarray
    # Stem IDs by stem length and vocabulary word, or `ANY` where the word is too short.
    stems: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> EncodedWords:
        """Tokenize the texts in chunks and encode them with a shared vocabulary."""
        word_ids, starts, ends, lengths = map(
            np.concatenate, zip(*_tokenize_in_chunks(texts))
        )
        row = np.repeat(np.arange(len(texts)), lengths)
        codes, vocabulary = pd.factorize(word_ids)
        first = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
        starts, ends = starts[first], ends[first]
        tokens = [
            texts[i][start:end] for i, start, end in zip(row[first], starts, ends)
        ]
        stems = _hashes_to_word_ids(
            stem_hashes(tokens, letters_and_digits, _STEM_LENGTHS)
        )
        stems[np.greater.outer(_STEM_LENGTHS, ends - starts)] = ANY
        return cls(codes, row, vocabulary, stems)

    def bigrams(self, vocab_ids: np.ndarray) -> np.ndarray:
        """Return the key of the bigram ending at each word, given an ID per vocabulary entry."""
        ids = vocab_ids[self.places]
        return (
            np.where(np.diff(self.row, prepend=-1) != 0, START, np.roll(ids, 1)) << 32
            | ids
        )

    def use_keys(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield count keys and a mask of the words that have one, from shortest stem to word."""
        parent_ids = np.full(len(self.vocabulary), ANY)
        for ids in [*self.stems, self.vocabulary]:
            present = ids != ANY
            yield ~(parent_ids << 32 | ids)[present], present
            parent_ids = np.where(present, ids, parent_ids)


def count_ngrams(texts: Sequence[str], is_positive: np.ndarray) -> list[np.ndarray]:
    """Return the keys of bigrams, words, stems and totals, with their overall and positive counts.

    Each kind of key is aggregated separately, so the raw occurrences are never all in memory.
    """
    words = EncodedWords.of(texts)
    bigrams, row = distinct_by_row(words.bigrams(words.vocabulary), words.row)
    weights = np.stack([np.ones(len(texts)), is_positive])
    bigrams, counts = _sum_by_key(bigrams, weights[:, row])
    last_word = pd.Index(words.vocabulary).get_indexer(bigrams & LOW_32_BITS_MASK)
    word_counts = np.stack([np.bincount(last_word, values) for values in counts])
    entries = [
        (bigrams & ~LOW_32_BITS_MASK, counts),
        *((keys, word_counts[:, present]) for keys, present in words.use_keys()),
        (np.full(len(words.vocabulary), ALL_BIGRAMS), word_counts),
        (np.full(len(texts), ALL_TEXTS), weights),
    ]
    keys, totals = map(
        np.hstack, zip((bigrams, counts), *starmap(_sum_by_key, entries))
    )
    return [keys, *totals.astype(np.int64)]


@dataclass(frozen=True)
class PassageScores:
    """Each passage's source row, log-likelihood ratio (positive to negative) and bigram count."""

    row: np.ndarray
    log_ratio: np.ndarray
    length: np.ndarray

    def overlapped(self) -> PassageScores:
        """Merge each passage with the next in its text, leaving single-passage texts unchanged."""
        has_next = np.diff(self.row, append=-1) == 0
        mask = has_next | (np.diff(self.row, prepend=-1) != 0)
        merged = (
            arr + np.roll(arr, -1) * has_next for arr in (self.log_ratio, self.length)
        )
        return PassageScores(self.row[mask], *(arr[mask] for arr in merged))


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter with one modulo hash. Saturation adds lookups but no false negatives."""

    bits: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return True for every inserted key, with possible false positives."""
        slots = keys % (64 * len(self.bits) - 1)
        return self.bits[slots >> 6] >> (slots & 63) & 1 == 1


@dataclass(frozen=True)
class ClassModels:
    """The part of the models that a task holds in memory.

    `words` and `pairs` are sorted for binary search, as hash tables would double their memory use
    on each worker. The other arrays have one row per class, negative first, and a final column for
    unknown keys.
    """

    words: np.ndarray
    pairs: np.ndarray
    direct: np.ndarray
    backoff_weight: np.ndarray
    backoff: np.ndarray

    def probabilities(self, bigrams: np.ndarray) -> np.ndarray:
        """Return the per-class probability of each bigram's word given its context."""
        context = find_sorted_indices(self.words, bigrams >> 32)
        word = find_sorted_indices(self.words, bigrams & LOW_32_BITS_MASK)
        lower_order = self.backoff_weight.take(context, axis=1) * self.backoff.take(
            word, axis=1
        )
        return (
            self.direct.take(find_sorted_indices(self.pairs, bigrams), axis=1)
            + lower_order
        )

    def passages(
        self,
        texts: Sequence[str],
        max_words: int,
        word_filter: BloomFilter,
        bigram_filter: BloomFilter,
    ) -> list:
        """Split each text into one or more equal passages; return their rows and `PASSAGE_COLUMNS`.

        Distinct bigrams whose words resolve in memory are scored. The rest are left in `pending` as
        the IDs of both words and their stems. `words` and `pairs` list the keys to look up.
        """
        words = EncodedWords.of(texts)
        lengths = np.bincount(words.row, minlength=len(texts))
        num_parts = np.maximum(-(-lengths // max_words), 1)
        part = (
            concat_ranges(np.zeros_like(lengths), lengths)
            * num_parts[words.row]
            // lengths[words.row]
        )
        passage = offsets(num_parts)[words.row] + part
        row = np.repeat(np.arange(len(texts)), num_parts)

        def group_by_passage(values: np.ndarray, passage_ids: np.ndarray) -> pa.Array:
            return pa.ListArray.from_arrays(
                offsets(np.bincount(passage_ids, minlength=len(row))), values
            )

        def get_lookup_keys(
            keys: np.ndarray,
            passage_ids: np.ndarray,
            cached_keys: np.ndarray,
            bloom: BloomFilter,
        ):
            candidates = np.flatnonzero(bloom.may_hold(keys))
            missing = candidates[find_sorted_indices(cached_keys, keys[candidates]) < 0]
            return group_by_passage(
                *distinct_by_row(keys[missing], passage_ids[missing])
            )

        forms = np.vstack([words.vocabulary, words.stems[::-1]]).T
        forms = np.vstack([forms, np.full(_NUM_WORD_FORMS, START)])
        in_memory = find_sorted_indices(self.words, forms) >= 0
        word_ids = forms[np.arange(len(forms)), in_memory.argmax(axis=1)]
        maybe_stored = word_filter.may_hold(forms) & ~in_memory & (forms != ANY)
        needs_lookup = ~in_memory[:, 0] & maybe_stored.any(axis=1)
        # Defer all words that may resolve to the same stem, so each bigram is counted only once.
        resolved = ~np.isin(word_ids, word_ids[needs_lookup])
        previous = np.where(
            np.diff(words.row, prepend=-1) != 0, -1, np.roll(words.places, 1)
        )
        ready = resolved[previous] & resolved[words.places]
        pending = np.hstack(
            [forms[previous[~ready]], forms[words.places[~ready]]]
        ).ravel()
        pending_passage = np.repeat(passage[~ready], 2 * _NUM_WORD_FORMS)
        return [
            row,
            *self._weigh(words.bigrams(word_ids)[ready], passage[ready], len(row)),
            group_by_passage(pending, pending_passage),
            get_lookup_keys(pending, pending_passage, self.words, word_filter),
            get_lookup_keys(
                words.bigrams(words.vocabulary), passage, self.pairs, bigram_filter
            ),
        ]

    def weigh_pending(
        self, pending: pa.ListArray, fetched: ClassModels
    ) -> list[np.ndarray]:
        """Return each passage's additional log ratio and length, using the `fetched` words."""
        word_ids = pending.flatten().to_numpy().astype(np.int64)
        cached = np.setdiff1d(find_sorted_indices(self.words, word_ids), [-1])
        words, order = np.unique(
            np.append(self.words[cached], fetched.words), return_index=True
        )
        order = np.append(order, -1)
        merged = replace(
            fetched,
            words=words,
            backoff_weight=np.hstack(
                [self.backoff_weight[:, cached], fetched.backoff_weight]
            )[:, order],
            backoff=np.hstack([self.backoff[:, cached], fetched.backoff])[:, order],
        )
        longest = (
            (find_sorted_indices(merged.words, word_ids) >= 0)
            .reshape(-1, _NUM_WORD_FORMS)
            .argmax(axis=1)
        )
        resolved_ids = word_ids[np.arange(len(longest)) * _NUM_WORD_FORMS + longest]
        passage = np.repeat(np.arange(len(pending)), pending.value_lengths())[
            :: 2 * _NUM_WORD_FORMS
        ]
        return merged._weigh(
            resolved_ids[::2] << 32 | resolved_ids[1::2], passage, len(pending)
        )

    def _weigh(
        self, bigrams: np.ndarray, passage: np.ndarray, num_passages: int
    ) -> list[np.ndarray]:
        bigrams, passage = distinct_by_row(bigrams, passage)
        negative, positive = self.probabilities(bigrams)
        return [
            np.bincount(passage, weights, num_passages)
            for weights in (np.log(positive / negative), None)
        ]


def find_sorted_indices(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in `sorted_keys`, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(keys.shape, -1)
    indices = np.searchsorted(sorted_keys, keys)
    return np.where(sorted_keys.take(indices, mode="clip") == keys, indices, -1)


def _tokenize_in_chunks(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield word IDs, start and end offsets, and per-text word counts for each chunk of texts."""
    sizes = np.fromiter(map(len, texts), np.int64)
    boundaries = np.flatnonzero(np.diff(offsets(sizes)[:-1] // _HASH_CHUNK_CHARS)) + 1
    for start, stop in pairwise([0, *boundaries, len(texts)]):
        words = Words.of(texts[start:stop], letters_and_digits)
        yield _hashes_to_word_ids(words.hashes), words.starts, words.ends, np.diff(
            words.bounds
        )


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes, unique_keys = pd.factorize(keys)
    return unique_keys, np.stack([np.bincount(codes, weights) for weights in values])


def _hashes_to_word_ids(hashes: np.ndarray) -> np.ndarray:
    return np.maximum(hashes >> 33, START + 1).astype(np.int64)


def estimate_class_shares(
    positive: np.ndarray, total: np.ndarray, predicted: np.ndarray
) -> np.ndarray:
    """Estimate class shares of pooled counts, shrinking uninformative n-grams to `predicted`."""
    log_gamma = np.vectorize(math.lgamma, otypes=[float])

    def log_evidence(a, b):
        log_beta = (
            log_gamma(a + positive)
            + log_gamma(b + total - positive)
            - log_gamma(a + b + total)
        )
        return log_beta - (log_gamma(a) + log_gamma(b) - log_gamma(a + b))

    predicted = predicted.clip(1e-6, 1 - 1e-6)
    log_informative = log_evidence(0.5, 0.5) + math.log(_INFORMATIVE_PRIOR)
    log_neutral = log_evidence(
        _CONCENTRATION * predicted, _CONCENTRATION * (1 - predicted)
    )
    posterior = np.exp(log_informative - np.logaddexp(log_informative, log_neutral))
    share = (
        posterior * (positive + predicted) / (total + 1) + (1 - posterior) * predicted
    )
    return np.stack([1 - share, share])
