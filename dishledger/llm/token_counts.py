"""Exact corpus token statistics, all derived from a single histogram of document lengths.

A corpus of n tokens has at most about sqrt(2n) distinct lengths, so the histogram is small and
worth persisting: later queries do not need to tokenize the corpus again.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, inline, lit, struct, when

from dishledger.llm.batches import BATCH_BYTES, map_batches
from dishledger.llm.tokens import Encoder
from dishledger.operators.ordered import running_sum, with_preceding
from dishledger.scratch import pin


def length_histogram(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Return one row per distinct document length `n_tokens`, with its document count `n_docs`.

    - `docs_at_least`, `tokens_at_least`: document and token counts for documents of at least that
      length. At the minimum length these are the corpus totals.
    - `truncated_tokens`: the tokens left in the corpus if that length is the context limit.
    - `quantile`: the fraction of documents of at most that length.

    Duplicate rows are counted, and only `text` is read. A null or empty text has zero tokens,
    long texts are encoded without truncation, and an empty input returns no rows.
    """

    def count_lengths(batch: pa.RecordBatch) -> tuple:
        _, token_offsets = encoder.encode(batch["text"])
        return np.unique(np.diff(token_offsets), return_counts=True)

    batch_counts = map_batches(
        docs.select("text"), count_lengths, "n_tokens long, n_docs long", BATCH_BYTES
    )
    length_counts = pin(
        batch_counts.groupBy("n_tokens")
        .agg(F.sum("n_docs").alias("n_docs"))
        .withColumn("tokens", col("n_tokens") * col("n_docs"))
    )
    total_docs, total_tokens = (
        length_counts.agg(F.sum(name)).scalar() for name in ("n_docs", "tokens")
    )
    suffix_sums = {
        "longer_docs": running_sum("n_docs"),
        "longer_tokens": running_sum("tokens"),
    }
    cumulative = with_preceding(
        length_counts, [], [desc("n_tokens")], **suffix_sums
    ).fillna(0)
    excess_tokens = col("longer_tokens") - col("longer_docs") * col("n_tokens")
    return cumulative.select(
        "n_tokens",
        "n_docs",
        (col("longer_docs") + col("n_docs")).alias("docs_at_least"),
        (col("longer_tokens") + col("tokens")).alias("tokens_at_least"),
        (total_tokens - excess_tokens).alias("truncated_tokens"),
        ((total_docs - col("longer_docs")) / total_docs).alias("quantile"),
    )


def corpus_totals(histogram: DataFrame) -> DataFrame:
    """Return one row with the corpus totals `n_docs` and `n_tokens`, both 0 if it is empty."""
    return histogram.agg(
        _max_or_zero(col("docs_at_least")).alias("n_docs"),
        _max_or_zero(col("tokens_at_least")).alias("n_tokens"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each `share`, return the smallest `n_tokens` that covers that fraction of documents."""

    def build_quantile(probability: float) -> Column:
        docs_at_most = col("all_docs") - col("docs_at_least") + col("n_docs")
        meets_quantile = docs_at_most >= col("all_docs") * lit(
            Decimal(str(probability))
        )
        length = F.min(when(meets_quantile, col("n_tokens")))
        return struct(lit(float(probability)).alias("share"), length.alias("n_tokens"))

    with_total = histogram.withColumn(
        "all_docs", corpus_totals(histogram).select("n_docs").scalar()
    )
    return with_total.agg(
        array(*map(build_quantile, probabilities)).alias("answers")
    ).select(inline("answers"))


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """For each `context_limit`, count the `truncated_docs` and the remaining `truncated_tokens`."""

    def build_totals(limit: int) -> Column:
        exceeds_limit = col("n_tokens") > limit
        truncated_docs = _max_or_zero(when(exceeds_limit, col("docs_at_least")))
        excess_tokens = (
            _max_or_zero(when(exceeds_limit, col("tokens_at_least")))
            - truncated_docs * limit
        )
        return struct(
            lit(limit).cast("long").alias("context_limit"),
            truncated_docs.alias("truncated_docs"),
            (_max_or_zero(col("tokens_at_least")) - excess_tokens).alias(
                "truncated_tokens"
            ),
        )

    return histogram.agg(array(*map(build_totals, limits)).alias("answers")).select(
        inline("answers")
    )


def _max_or_zero(values: Column) -> Column:
    return coalesce(F.max(values), lit(0))
