"""Spark SQL helpers for text spans, given as zero-based code point offsets `[start, end)`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    collect_list,
    concat,
    floor,
    lead,
    length,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_CHUNK_SIZE = 1024


def merge_spans(spans: DataFrame, *key_cols: str) -> DataFrame:
    """Merge overlapping and adjacent spans into one sorted `spans` array per key."""
    ordered_window = Window.partitionBy(*key_cols).orderBy("start", "end")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts = spans.select(
        *key_cols,
        "start",
        "end",
        F.max("end").over(preceding_window).alias("covered"),
        F.max("end").over(full_window).alias("last"),
    ).filter("covered is null or start > covered")
    merged = run_starts.withColumn(
        "end", coalesce(lead("covered").over(ordered_window), "last")
    )
    sorted_spans = sort_array(collect_list(struct("start", "end")))
    return merged.groupBy(*key_cols).agg(sorted_spans.alias("spans"))


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span from `merge_spans` in `text`. If `spans` is null, the text is unchanged.

    `substring` scans from the start of a string, so the text is first split into chunks. This keeps
    the cost linear even for long texts with many spans.
    """
    gap_starts = concat(array(lit(0)), spans["end"]).cast("array<int>")
    gap_ends = concat(spans["start"], array(length(text))).cast("array<int>")

    def rebuild_text(chunks: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            first_chunk, last_chunk = (
                floor(offset / _CHUNK_SIZE).cast("int") for offset in (start, end)
            )
            enclosing_text = array_join(
                F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
            )
            return substring(enclosing_text, start % _CHUNK_SIZE + 1, end - start)

        return array_join(zip_with(gap_starts, gap_ends, extract_gap), replacement)

    # Bind the chunks with a lambda over a single-element array so they are computed only once.
    wrapped_chunks = array(
        regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_SIZE}}}+"), 0)
    )
    return when(spans.isNull(), text).otherwise(
        transform(wrapped_chunks, rebuild_text)[0]
    )
