"""Detect benchmark contamination with sliding-window SimHash, verified by weighted shingles.

Words are runs of letters and digits, and matching ignores case, whitespace and punctuation.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    sort_array,
    struct,
)

from dishledger.llm.batches import (
    split_batch,
    map_batches,
    offsets,
    prepare_executors,
    get_texts,
)
from dishledger.llm.simhash import MAX_WINDOW, HammingIndex, window_fingerprints
from dishledger.llm.words import Words, count_words, letters_and_digits, mix64
from dishledger.operators.joins import lookup
from dishledger.operators.ordered import running_sum, with_preceding
from dishledger.scratch import pin

_LEAK_COLUMNS = "doc_id long, item_id long, start int, end int, similarity double"


@dataclass(frozen=True)
class LeakDetectionConfig:
    """Thresholds and search settings for benchmark leak detection.

    A window of about the item's length slides over each document one word at a time, and its word
    bigrams are hashed with SimHash. Windows within Hamming distance `radius` of the item's
    fingerprint are candidates: verbatim copies always qualify, and lightly edited ones nearly
    always. A candidate is a leak if the cosine similarity of the two vectors of
    `shingle_words`-word shingles, weighted by character count, is at least `threshold`. One edit
    changes `shingle_words` shingles, so the defaults can miss an edited item of under 30 words.
    Use two-word shingles if edited copies of short items matter.

    Phrases shorter than `min_words` words occur by chance in any corpus. Such items count as leaks
    only if their words exactly match a whole line, consecutive lines or a whole document.

    The benchmark is sent to the executors in blocks of `block_chars` plus at most one item. Each
    block requires one scan of the documents, which are never shuffled.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 11
    min_words: int = 8
    block_chars: int = 2_000_000


DEFAULT_LEAK_CONFIG = LeakDetectionConfig()


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: LeakDetectionConfig = DEFAULT_LEAK_CONFIG,
) -> DataFrame:
    """Return the best match per document and item: `doc_id`, `item_id`, span and `similarity`.

    `benchmark_df` must have `item_id` and `text` columns. Ties go to the earliest match. Items
    without words never match, and duplicate items count once. Null and empty documents have no
    leaks, and long ones are searched in full. Rows are searched independently, regardless of id.
    """
    leak_dfs = [
        pin(
            map_batches(
                docs_df.select("doc_id", "text"), matcher.describe, _LEAK_COLUMNS
            )
        )
        for matcher in _build_matchers(benchmark_df, config)
    ]
    return reduce(DataFrame.union, leak_dfs)


def flag_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: LeakDetectionConfig = DEFAULT_LEAK_CONFIG,
) -> DataFrame:
    """Return each `doc_id` with `contaminated`, its maximum `similarity` (or 0) and its `leaks`.

    See `find_leaks`. Rows with a null id are dropped, and duplicate rows each get an output row.
    """
    leak = struct("start", "end", "item_id", "similarity")
    leaks_by_doc = find_leaks(docs_df, benchmark_df, config).groupBy("doc_id")
    leaks_df = leaks_by_doc.agg(sort_array(collect_set(leak)).alias("leaks"))
    return lookup(docs_df.select("doc_id").dropna(), leaks_df, "doc_id").select(
        "doc_id",
        col("leaks").isNotNull().alias("contaminated"),
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
        coalesce("leaks", array()).alias("leaks"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: LeakDetectionConfig = DEFAULT_LEAK_CONFIG,
) -> DataFrame:
    """Drop the documents in which `find_leaks` finds a match, preserving all columns."""
    prepare_executors(docs_df.sparkSession)
    for block_idx, matcher in enumerate(_build_matchers(benchmark_df, config)):
        # Materialise between blocks so that a task holds only one index in memory at a time.
        docs_df = (pin(docs_df) if block_idx else docs_df).filter(
            matcher.is_clean("text")
        )
    return docs_df


def _build_matchers(
    benchmark_df: DataFrame, config: LeakDetectionConfig
) -> Iterator[_BenchmarkMatcher]:
    items_df = (
        benchmark_df.select(col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    sizes_df = items_df.withColumn("chars", F.length("text") + 1)
    offsets_df = with_preceding(
        sizes_df, [], ["item_id", "text"], before=running_sum("chars")
    )
    blocks_df = pin(
        offsets_df.withColumn("block", expr(f"nvl(before, 0) div {config.block_chars}"))
    )
    for block_idx in range((blocks_df.agg(F.max("block")).first()[0] or 0) + 1):
        block_items = blocks_df.filter(col("block") == block_idx).toArrow().to_pydict()
        yield _BenchmarkMatcher(block_items["item_id"], block_items["text"], config)


@dataclass(frozen=True)
class _BenchmarkMatcher:
    """Matches document batches against a block of benchmark items. The index is built per task."""

    item_ids: list[int | None]
    item_texts: list[str]
    rule: LeakDetectionConfig

    def describe(self, batch: pa.RecordBatch) -> list:
        """Return the leaks in a batch as columns matching `_LEAK_COLUMNS`."""
        leaks = self._leaks(batch)
        row_indices, *columns = zip(*leaks) if leaks else [()] * 5
        return [batch["doc_id"].take(pa.array(row_indices, pa.int64())), *columns]

    def is_clean(self, text_col: str) -> Column:
        """Return a boolean column that is true where the text contains none of the items."""

        def has_no_leaks(texts: pa.Array) -> pa.Array:
            clean_flags = []
            for chunk in split_batch(pa.record_batch({"text": texts})):
                contaminated_rows = {row for row, *_ in self._leaks(chunk)}
                clean_flags += [
                    row not in contaminated_rows for row in range(chunk.num_rows)
                ]
            return pa.array(clean_flags, pa.bool_())

        return arrow_udf(has_no_leaks, "boolean")(text_col)

    def _leaks(self, batch: pa.RecordBatch) -> list[tuple]:
        texts = get_texts(batch)
        words = Words.of(texts, letters_and_digits)
        items = self._items
        candidates = {*self._candidates(words), *self._whole_lines(texts, words)}
        best_matches: dict[tuple[int, int], tuple] = {}
        for row, item, start, end in sorted(candidates):
            item_vector = self._vector(
                items, items.bounds[item], items.bounds[item + 1]
            )
            similarity = _cosine_similarity(
                item_vector, self._vector(words, start, end)
            )
            if (
                similarity >= self.rule.threshold
                and similarity > best_matches.get((row, item), [0])[-1]
            ):
                span = words.starts[start], words.ends[end - 1]
                best_matches[row, item] = (row, self.item_ids[item], *span, similarity)
        return list(best_matches.values())

    @cached_property
    def _items(self) -> Words:
        return Words.of(self.item_texts, letters_and_digits)

    @cached_property
    def _indexes(self) -> dict[int, tuple[HammingIndex, list[tuple[int, int]]]]:
        """Indexes of each item's first, middle and last windows, keyed by window size.

        Each index is paired with the `(item, offset)` of its entries.
        """
        fingerprints = defaultdict(list)
        locations = defaultdict(list)
        for item, hashes in enumerate(
            np.split(self._items.hashes, self._items.bounds[1:-1])
        ):
            if len(hashes) >= max(self.rule.min_words, 2):
                bigrams = _hash_bigrams(hashes)
                size = _choose_window_size(len(bigrams))
                item_fingerprints = np.concatenate(
                    [chunk for *_, chunk in window_fingerprints(bigrams, [size])]
                )
                for offset in {
                    0,
                    len(item_fingerprints) // 2,
                    len(item_fingerprints) - 1,
                }:
                    fingerprints[size].append(item_fingerprints[offset])
                    locations[size].append((item, offset))
        return {
            size: (
                HammingIndex(np.array(fingerprints[size]), self.rule.radius),
                locations[size],
            )
            for size in locations
        }

    @cached_property
    def _short_items(self) -> dict[int, dict[bytes, list[int]]]:
        """Items too short for `_indexes`, keyed by word count and then by word hashes."""
        items = defaultdict(dict)
        for item, hashes in enumerate(
            np.split(self._items.hashes, self._items.bounds[1:-1])
        ):
            if 0 < len(hashes) < max(self.rule.min_words, 2):
                items[len(hashes)].setdefault(hashes.tobytes(), []).append(item)
        return items

    def _whole_lines(
        self, texts: list[str], words: Words
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield short-item matches that start and end on line boundaries; see `_candidates`."""
        if not self._short_items:
            return
        lines = [line for text in texts for line in text.splitlines()]
        line_bounds = np.unique(offsets(count_words(lines, letters_and_digits)))
        for length, items in self._short_items.items():
            starts = line_bounds[np.isin(line_bounds + length, line_bounds)]
            rows = words.bounds.searchsorted(starts, side="right") - 1
            within_doc = starts + length <= words.bounds[rows + 1]
            for row, start in zip(rows[within_doc], starts[within_doc]):
                for item in items.get(
                    words.hashes[start : start + length].tobytes(), ()
                ):
                    yield row, item, start, start + length

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield `(row, item, start, end)` candidates, with the word range aligned to the item."""
        item_lengths = np.diff(self._items.bounds)
        bigrams = _hash_bigrams(words.hashes)
        for size, chunk_start, fingerprints in window_fingerprints(
            bigrams, self._indexes
        ):
            index, locations = self._indexes[size]
            for window, entry in index.search(fingerprints):
                item, offset = locations[entry]
                start = chunk_start + window - offset
                row = (
                    words.bounds.searchsorted(
                        chunk_start + window + size // 2, side="right"
                    )
                    - 1
                )
                doc_start, doc_end = words.bounds[row : row + 2]
                yield row, item, max(start, doc_start), min(
                    start + item_lengths[item], doc_end
                )

    def _vector(self, words: Words, start: int, end: int) -> Counter:
        hashes = words.hashes[start:end].tolist()
        word_lengths = (words.ends[start:end] - words.starts[start:end]).tolist()
        width, vector = self.rule.shingle_words, Counter()
        for i in range(max(len(hashes) - width + 1, 1)):
            vector[tuple(hashes[i : i + width])] += sum(word_lengths[i : i + width])
        return vector


def _hash_bigrams(word_hashes: np.ndarray) -> np.ndarray:
    """Hash adjacent word pairs.

    With unigrams, frequent words would make all fingerprints in a language similar.
    """
    return mix64(3 * word_hashes[:-1] + word_hashes[1:])


def _choose_window_size(num_features: int) -> int:
    """Return the largest window size that fits, from a series of odd sizes about 25% apart."""
    size = 1
    while (next_size := (size + size // 4 + 1) | 1) <= min(num_features, MAX_WINDOW):
        size = next_size
    return size


def _cosine_similarity(a: Counter, b: Counter) -> float:
    def dot(left: Counter, right: Counter) -> int:
        return sum(weight * right[shingle] for shingle, weight in left.items())

    return dot(a, b) / math.sqrt(dot(a, a) * dot(b, b))
