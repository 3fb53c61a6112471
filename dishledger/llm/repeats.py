"""Deduplicate paragraphs and passages across documents.

Paragraphs of any length are matched by MinHash banding, which also finds edited copies. A single
edit can prevent a short paragraph from matching, so consecutive short paragraphs are also matched
as a unit. Paragraph matching misses quotations that start mid-paragraph. To catch those, each
sliding window of words gets its own single-band MinHash and must match exactly.

Words are runs of letters and digits. Matching ignores case and punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
)

from dishledger.llm.batches import map_batches, get_texts
from dishledger.llm.collisions import (
    COLLISION_COLUMNS,
    filter_collisions,
    flag_local_collisions,
    filter_later_occurrences,
)
from dishledger.llm.jaccard import Jaccard
from dishledger.llm.similar_groups import SKETCH_COLUMNS, Candidates, sketch_texts
from dishledger.llm.sketches import LshBanding
from dishledger.llm.spans import merge_spans, replace_spans
from dishledger.llm.steps import shuffle_hash_join, passing_steps, settle
from dishledger.llm.words import (
    Shingles,
    Words,
    count_words,
    distinct_by_row,
    letters_and_digits,
)
from dishledger.operators.merge import union_all

_PARAGRAPH_SPAN_COLUMNS = (
    "id struct<doc_id: long, start: int, end: int>, first int, after int"
)


class Repeats(NamedTuple):
    """Result of `find_repeats`. Both DataFrames have `doc_id` and `start`/`end` text offsets."""

    # Each paragraph with its `cluster`, identified by the cluster's first paragraph by id and
    # start. `first` (inclusive) and `after` (exclusive) are word offsets within the document.
    paragraphs: DataFrame
    # Word windows that also appear in a document with a smaller id.
    passages: DataFrame


class _Paragraph(NamedTuple):
    start: int
    end: int
    first: int
    after: int


def remove_repeats(docs: DataFrame, *, min_run_words: int = 20, **options) -> DataFrame:
    """Return each document's `doc_id`, deduplicated `text`, `removed` spans and `removed_chars`.

    Removes all passages reported by `find_repeats`, and paragraphs whose cluster starts in another
    document. The document with the smallest id therefore keeps its copy, and text repeated only
    within one document is preserved. Boilerplate such as headings is also preserved: duplicate
    paragraphs are removed only if they reach `min_run_words` words, alone or in a consecutive run.
    Spans refer to the original text.

    Null and empty texts are unchanged, and long texts are not truncated. Rows with a null id are
    dropped. Identical rows do not count as duplicates of each other and get the same result.
    """
    with passing_steps(docs.sparkSession) as materialize_output:
        paragraphs, passages = find_repeats(docs, **options)
        duplicates = _filter_by_run_length(
            paragraphs.filter("doc_id != cluster.doc_id"), min_run_words
        )
        spans = materialize_output(
            merge_spans(duplicates.select(*passages.columns).union(passages), "doc_id")
        )
    texts_with_spans = shuffle_hash_join(_select_texts(docs), spans, "doc_id")
    removed_spans = coalesce("spans", array())
    return texts_with_spans.select(
        "doc_id",
        replace_spans(col("text"), col("spans"), "").alias("text"),
        removed_spans.alias("removed"),
        aggregate(
            removed_spans, lit(0), lambda acc, span: acc + span["end"] - span["start"]
        )
        .cast("long")
        .alias("removed_chars"),
    )


def find_repeats(
    docs: DataFrame,
    *,
    min_words: int = 50,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-3,
    sketch_size: int = 128,
) -> Repeats:
    """Cluster all paragraphs and find duplicate windows of `min_words` words.

    Every line containing a word is a paragraph. Consecutive short lines are also merged into
    paragraphs of at least `min_words` words, with leftover lines appended to the preceding group.

    Paragraphs are linked if the exact Jaccard similarity of their shingles is at least `threshold`,
    and each connected component is a cluster. The LSH bands are tuned for a false-negative rate of
    at most `miss_rate` for pairs exactly at the threshold.

    Adjacent windows usually share a MinHash, so the first pass shuffles only about one key per
    dozen words. Windows whose key also occurs in another document are then compared by a hash of
    all their words. Identical windows have identical keys, so there are no false negatives.
    """
    texts = _select_texts(docs)
    measure = Jaccard(threshold, shingle_words, letters_and_digits)
    banding = LshBanding.tuned(threshold, miss_rate, sketch_size)

    def sketch_paragraphs(batch: pa.RecordBatch) -> list:
        *span_columns, paragraph_texts = _split_paragraphs(batch, min_words)
        return [*span_columns, *sketch_texts(paragraph_texts, measure, banding)]

    sketches = map_batches(
        texts, sketch_paragraphs, f"{_PARAGRAPH_SPAN_COLUMNS}, {SKETCH_COLUMNS}"
    )
    key_subset_exprs = [
        f"filter(keys, (key, band) -> band % 2 = {parity})" for parity in range(2)
    ]
    compute_window_keys = partial(_compute_window_keys, width=min_words)
    split_paragraphs = partial(_split_paragraphs, min_words=min_words)
    with passing_steps(docs.sparkSession) as materialize_output:
        candidates = Candidates.from_sketches(sketches, measure, key_subset_exprs)
        window_keys = settle(
            map_batches(texts, compute_window_keys, f"doc_id long, {COLLISION_COLUMNS}")
        )
        # Shuffle the corpus only once to fetch texts for both paragraph and window verification.
        collisions = union_all(
            [
                filter_collisions(window_keys, "doc_id"),
                candidates.compared.select("node.doc_id"),
            ]
        )
        keys_by_doc = settle(
            collisions.groupBy("doc_id").agg(collect_set("key").alias("keys"))
        )
        candidate_docs = materialize_output(
            shuffle_hash_join(texts, keys_by_doc, "doc_id", "inner")
        )
        groups = candidates.groups(
            map_batches(
                candidate_docs,
                split_paragraphs,
                f"{_PARAGRAPH_SPAN_COLUMNS}, text string",
            )
        )
        with_offsets = shuffle_hash_join(
            groups, candidates.sketches.select("id", "first", "after").distinct(), "id"
        )
        paragraphs = materialize_output(
            with_offsets.selectExpr("id.*", "first", "after", "component as cluster")
        )

    windows = map_batches(
        candidate_docs,
        partial(_find_candidate_windows, width=min_words),
        f"doc_id long, start int, end int, {COLLISION_COLUMNS}",
    )
    return Repeats(paragraphs, filter_later_occurrences(windows, "doc_id").drop("key"))


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").filter(
        "doc_id is not null"
    )


def _filter_by_run_length(paragraphs: DataFrame, min_words: int) -> DataFrame:
    """Keep paragraphs that belong to a contiguous run of at least `min_words` words."""
    doc_window = Window.partitionBy("doc_id").orderBy("first", "after")
    prev_max_end = F.max("after").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_starts = paragraphs.withColumn("opens", col("first") > prev_max_end)
    with_run_ids = with_run_starts.withColumn("run", count_if("opens").over(doc_window))
    run_window = Window.partitionBy("doc_id", "run")
    with_run_lengths = with_run_ids.withColumn(
        "words", F.max("after").over(run_window) - F.min("first").over(run_window)
    )
    return with_run_lengths.filter(col("words") >= min_words)


def _split_paragraphs(batch: pa.RecordBatch, min_words: int) -> list:
    """Return the `_PARAGRAPH_SPAN_COLUMNS` and text of each paragraph."""
    texts = get_texts(batch)
    lines_by_text = [text.split("\n") for text in texts]
    all_lines = [line for text_lines in lines_by_text for line in text_lines]
    word_counts = iter(count_words(all_lines, letters_and_digits).tolist())
    paragraphs = []
    for row, text_lines in enumerate(lines_by_text):
        lines, start, word_start = [], 0, 0
        for line, word_count in zip(text_lines, word_counts):
            if word_count:
                lines.append(
                    _Paragraph(
                        start, start + len(line), word_start, word_start + word_count
                    )
                )
            start, word_start = start + len(line) + 1, word_start + word_count
        paragraphs += [
            (row, *paragraph)
            for paragraph in [*lines, *_merge_short_lines(lines, min_words)]
        ]
    row_indices, starts, ends, word_starts, word_ends = (
        np.array(paragraphs, np.int64).reshape(-1, 5).T
    )
    id_fields = [batch["doc_id"].take(row_indices), starts, ends]
    ids = pa.StructArray.from_arrays(id_fields, ["doc_id", "start", "end"])
    return [
        ids,
        word_starts,
        word_ends,
        [texts[row][start:end] for row, start, end, *_ in paragraphs],
    ]


def _merge_short_lines(lines: list[_Paragraph], min_words: int) -> Iterator[_Paragraph]:
    for is_short, run in groupby(
        lines, lambda line: line.after - line.first < min_words
    ):
        if is_short:
            run, first_line = list(run), None
            for line in run:
                first_line = first_line or line
                remaining_words = run[-1].after - line.after
                if (
                    line.after - first_line.first >= min_words
                    and not 0 < remaining_words < min_words
                ):
                    yield _Paragraph(
                        first_line.start, line.end, first_line.first, line.after
                    )
                    first_line = None


def _compute_window_keys(batch: pa.RecordBatch, width: int) -> list:
    windows, keys = _build_windows(
        Words.of(get_texts(batch), letters_and_digits), width
    )
    is_run_start = np.diff(windows.row, prepend=-1) != 0
    is_run_start[1:] |= keys[1:] != keys[:-1]
    keys, row_indices = distinct_by_row(keys[is_run_start], windows.row[is_run_start])
    return [
        batch["doc_id"].take(row_indices),
        *flag_local_collisions(keys, row_indices),
    ]


def _find_candidate_windows(batch: pa.RecordBatch, width: int) -> list:
    words = Words.of(get_texts(batch), letters_and_digits)
    windows, keys = _build_windows(words, width)
    is_candidate = np.isin(keys.view(np.int64), batch["keys"].flatten().to_numpy())
    doc_ids = batch["doc_id"].to_numpy()[windows.row[is_candidate]]
    starts = words.starts[windows.first[is_candidate]]
    ends = words.ends[windows.after[is_candidate] - 1]
    return [
        doc_ids,
        starts,
        ends,
        *flag_local_collisions(windows.hashes[is_candidate], doc_ids),
    ]


def _build_windows(words: Words, width: int) -> tuple[Shingles, np.ndarray]:
    """Return all sliding windows and the minimum hash of each window's half-width shingles."""
    shingle_width = width // 2 + 1
    shingles = words.shingles(shingle_width)
    windows = words.shingles(width)
    min_hashes = np.zeros(len(words.hashes), np.uint64)
    min_hashes[shingles.first] = shingles.hashes
    num_covered = 1
    shingles_per_window = width - shingle_width + 1
    while num_covered < shingles_per_window:
        step = min(num_covered, shingles_per_window - num_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        num_covered = num_covered + step
    return windows, min_hashes[windows.first]
