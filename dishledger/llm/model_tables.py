"""Estimate the `kneser_ney` models as Spark tables, which may be of any size.

In column pairs such as `backoff0` and `backoff1`, 0 is the negative class and 1 the positive.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    when,
)

from dishledger.llm.batches import map_batches
from dishledger.llm.kneser_ney import (
    ALL_BIGRAMS,
    ALL_TEXTS,
    ANY,
    LOW_32_BITS_MASK,
    START,
    NUM_STEMS,
    ClassModels,
    BloomFilter,
    estimate_class_shares,
    find_sorted_indices,
)
from dishledger.llm.steps import shuffle_hash_join, settle
from dishledger.operators.merge import union_all

WORD_COLUMNS = ("word", "weight0", "weight1", "backoff0", "backoff1")

_FILTER_LONGS = 1 << 21
_FIRST = "shiftright(key, 32)"
_SECOND = f"(key & {LOW_32_BITS_MASK})"


@dataclass(frozen=True)
class StoredModels(ClassModels):
    """The complete models, with frequent words and bigrams in memory and the rest in tables."""

    prior_log_odds: float
    # The `WORD_COLUMNS` of words and stems.
    rare_words: DataFrame
    # Each bigram's `key`, and its log-ratio `gain` over using the backoff alone.
    rare_pairs: DataFrame

    @property
    def frequent(self) -> ClassModels:
        """The in-memory part of the models, which can be sent to tasks."""
        return ClassModels(
            self.words, self.pairs, self.direct, self.backoff_weight, self.backoff
        )


def estimate_models(
    counts: DataFrame, discount: float, min_frequency: float
) -> StoredModels:
    """Build both models from aggregated `count_ngrams` output: `key`, `total` and `positive`."""
    total_rows = counts.filter(col("key").isin(ALL_BIGRAMS, ALL_TEXTS)).collect()
    totals = {row.key: (row.total, row.positive) for row in total_rows}
    total_bigrams, positive_bigrams = totals.get(ALL_BIGRAMS, (0, 0))
    total_texts, positive_texts = totals.get(ALL_TEXTS, (0, 0))
    base_rate = (positive_bigrams + 0.5) / (total_bigrams + 1)

    ngrams = counts.selectExpr("*", f"{_FIRST} as context", f"{_SECOND} as word")
    ngrams = ngrams.filter(col("context") >= START)
    stem_links = counts.filter("key < 0").withColumn("key", bitwise_not("key"))
    words = settle(
        _split_word_counts_by_class(
            _aggregate_word_counts(stem_links, ngrams, discount), base_rate, discount
        )
    )
    root_count, *known_mass = (
        words.groupBy()
        .sum("root_uses", *_class_column_names("backoff"))
        .fillna(0)
        .first()
    )
    unknown_mass = np.array([1 - base_rate, base_rate]) * max(
        total_bigrams - root_count, discount
    )
    total_mass = (unknown_mass + known_mass).tolist()
    words = words.withColumns(
        {
            n: col(n) / mass
            for n, mass in zip(_class_column_names("backoff"), total_mass)
        }
    )
    bigrams = settle(
        _split_bigram_counts_by_class(
            ngrams.filter(col("word") != ANY), words, discount
        )
    )
    words = settle(_with_backoff_weights(words, bigrams))

    word_threshold = _compute_count_threshold(words, min_frequency)
    is_frequent_word = (col("total") > word_threshold) | (col("word") == START)
    is_frequent_bigram = col("total") > max(
        word_threshold, _compute_count_threshold(bigrams, min_frequency)
    )
    keys, direct = _direct_probabilities(
        bigrams.filter(is_frequent_bigram), words.filter(is_frequent_word)
    )
    word_models = build_word_models(
        words.filter(is_frequent_word).select(*WORD_COLUMNS).toArrow(),
        unknown_mass / total_mass,
    )
    return StoredModels(
        word_models.words,
        keys,
        direct,
        word_models.backoff_weight,
        word_models.backoff,
        math.log((positive_texts + 0.5) / (total_texts - positive_texts + 1)),
        words.filter(~is_frequent_word).select(*WORD_COLUMNS),
        bigrams.filter(~is_frequent_bigram).select("key", "gain"),
    )


def build_word_models(words: pa.Table, unknown_backoff: np.ndarray) -> ClassModels:
    """Build models without bigrams from a table of `WORD_COLUMNS`, ignoring duplicate rows."""
    word_ids, weight, backoff = _collect_sorted_arrays(
        words, "word", "weight", "backoff"
    )
    weight[:, -1], backoff[:, -1] = 1, unknown_backoff
    return ClassModels(
        word_ids, np.zeros(0, np.int64), np.zeros((2, 1)), weight, backoff
    )


def build_bloom_filter(df: DataFrame, key_col: str) -> BloomFilter:
    """Build a Bloom filter of bounded size that contains every value of `key_col`."""
    bits = np.zeros(min(df.count() + 1, _FILTER_LONGS), np.int64)
    slots = df.select(pmod(key_col, lit(64 * len(bits) - 1)).cast("int").alias("slot"))
    bitmasks = slots.groupBy(shiftright("slot", 6)).agg(
        expr("bit_or(shiftleft(1L, slot % 64))")
    )
    for batch in bitmasks.toArrow().to_batches():
        indices, values = (column.to_numpy() for column in batch.columns)
        bits[indices] = values
    return BloomFilter(bits)


def _direct_probabilities(
    bigrams: DataFrame, words: DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bigram keys and their discounted counts, normalized by context mass."""
    keys, direct = _collect_sorted_arrays(
        bigrams.select("key", *_class_column_names("claimed")).toArrow(),
        "key",
        "claimed",
    )
    word_ids, mass = _collect_sorted_arrays(
        words.select("word", *_class_column_names("mass")).toArrow(), "word", "mass"
    )
    direct[:, :-1] /= mass[:, find_sorted_indices(word_ids, keys >> 32)]
    return keys, direct


def _collect_sorted_arrays(
    table: pa.Table, key_col: str, *prefixes: str
) -> list[np.ndarray]:
    """Return sorted distinct keys and, per prefix, aligned class values plus a final zero column.

    The arrays are filled batch by batch to avoid copying an entire value column.
    """
    batches = table.to_batches()
    keys = np.concatenate(
        [np.zeros(0, np.int64), *(batch[key_col].to_numpy() for batch in batches)]
    )
    keys.sort()
    keys = keys[np.diff(keys, prepend=-1) != 0]
    arrays = {prefix: np.zeros((2, len(keys) + 1)) for prefix in prefixes}
    for batch in batches:
        indices = np.searchsorted(keys, batch[key_col].to_numpy())
        for prefix, array in arrays.items():
            array[:, indices] = _stack_class_columns(batch, prefix)
    return [keys, *arrays.values()]


def _aggregate_word_counts(
    stem_links: DataFrame, ngrams: DataFrame, discount: float
) -> DataFrame:
    """Return each word or stem with its next shorter `stem` and its pooled counts."""
    word_counts = stem_links.groupBy(expr(_SECOND).alias("word")).agg(
        expr(f"nullif(min({_FIRST}), {ANY}) as stem"),
        F.sum("total").alias("uses"),
        F.sum("positive").alias("positive"),
    )
    is_bigram = col("word") != ANY
    adjustment = discount - col("total")
    backoff_mass = (
        when(is_bigram, adjustment).otherwise(col("total")).alias("unclaimed")
    )
    entries = [
        word_counts.selectExpr("*", "uses as total", "double(uses) as continuations"),
        word_counts.dropna().selectExpr(
            "stem as word", "double(-uses) as continuations"
        ),
        ngrams.filter(is_bigram).select(
            "word", "total", adjustment.alias("continuations")
        ),
        ngrams.select(col("context").alias("word"), "total", backoff_mass),
    ]
    count_cols = ("uses", "positive", "continuations", "unclaimed")
    sums = [_zero_if_null(F.sum(name)).alias(name) for name in count_cols]
    by_word = union_all(entries).groupBy("word")
    return settle(
        by_word.agg(*sums, F.min("stem").alias("stem"), F.max("total").alias("total"))
    )


def _split_word_counts_by_class(
    words: DataFrame, base_rate: float, discount: float
) -> DataFrame:
    """Split counts by class, using each stem's share as the prior for its longer stems and words."""

    def compute_shares(batch: pa.RecordBatch) -> list:
        share = np.full(batch.num_rows, base_rate)
        for level in range(NUM_STEMS, -1, -1):
            positive, total = (
                batch[f"{name}{level}"].fill_null(0).to_numpy() for name in count_cols
            )
            seen = total > 0
            share[seen] = estimate_class_shares(
                positive[seen], total[seen], share[seen]
            )[1]
        continuations, backoff_mass = (
            np.maximum(batch[name].to_numpy(), discount)
            for name in ("continuations", "unclaimed")
        )
        passthrough = batch.select(["word", "total", "root_uses"]).columns
        return [
            *passthrough,
            share,
            backoff_mass,
            (1 - share) * continuations,
            share * continuations,
        ]

    def get_level_aliases(level: int) -> dict[str, str]:
        return {name: f"{name}{level}" for name in ("stem", *count_cols)}

    count_cols = ("positive", "uses")
    stem_chains = words.selectExpr(
        "*", "nvl2(stem, 0, uses) as root_uses"
    ).withColumnsRenamed(get_level_aliases(0))
    for level in range(NUM_STEMS):
        stems = words.selectExpr(f"word as stem{level}", "stem", *count_cols)
        stem_chains = shuffle_hash_join(
            stem_chains,
            stems.withColumnsRenamed(get_level_aliases(level + 1)),
            f"stem{level}",
        )
    schema = """word long, total long, root_uses long,
        share double, unclaimed double, backoff0 double, backoff1 double"""
    return map_batches(stem_chains, compute_shares, schema)


def _split_bigram_counts_by_class(
    bigrams: DataFrame, words: DataFrame, discount: float
) -> DataFrame:
    bigrams = shuffle_hash_join(
        bigrams, words.select("word", *_class_column_names("backoff")), "word"
    )
    bigrams = shuffle_hash_join(
        bigrams, words.selectExpr("word as context", "share", "unclaimed"), "context"
    )
    schema = "key long, total long, claimed0 double, claimed1 double, gain double"
    return map_batches(
        bigrams, partial(_compute_discounted_counts, discount=discount), schema
    )


def _compute_discounted_counts(batch: pa.RecordBatch, discount: float) -> list:
    positive, total, share = (
        batch[name].to_numpy() for name in ("positive", "total", "share")
    )
    predicted = np.stack([1 - share, share]) * _stack_class_columns(batch, "backoff")
    discounted = (total - discount) * estimate_class_shares(
        positive, total, predicted[1] / predicted.sum(axis=0)
    )
    gains = np.log1p(discounted / (predicted * batch["unclaimed"].to_numpy()))
    return [batch["key"], total, *discounted, gains[1] - gains[0]]


def _with_backoff_weights(words: DataFrame, bigrams: DataFrame) -> DataFrame:
    """Add each context's total `mass` and its `weight`, the fraction reserved for the backoff."""
    by_context = bigrams.groupBy(expr(_FIRST).alias("word"))
    words = shuffle_hash_join(
        words,
        by_context.agg(*[F.sum(n).alias(n) for n in _class_column_names("claimed")]),
        "word",
    )
    for label, share in enumerate([1 - col("share"), col("share")]):
        backoff_mass = share * col("unclaimed")
        mass = backoff_mass + _zero_if_null(col(f"claimed{label}"))
        words = words.withColumns(
            {f"mass{label}": mass, f"weight{label}": backoff_mass / mass}
        )
    return words.select(*WORD_COLUMNS, *_class_column_names("mass"), "total")


def _compute_count_threshold(df: DataFrame, min_frequency: float) -> int:
    """Return the smallest `total` that at most `1 / min_frequency` rows exceed."""
    cumulative_count = 0
    for total, count in sorted(df.groupBy("total").count().collect(), reverse=True):
        cumulative_count += count
        if cumulative_count * min_frequency > 1:
            return total
    return 0


def _zero_if_null(column: Column) -> Column:
    return coalesce(column, lit(0))


def _class_column_names(prefix: str) -> list[str]:
    return [f"{prefix}0", f"{prefix}1"]


def _stack_class_columns(batch: pa.RecordBatch, prefix: str) -> np.ndarray:
    return np.stack([batch[name].to_numpy() for name in _class_column_names(prefix)])
